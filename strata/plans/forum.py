"""Jobs over a second feed, posts of a web forum (forum_posts: id, userId, title, body,
_ingestion_time)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import stamp_micros, stamp_to_timestamp, timestamp_literal, utc_date
from strata.operators import guard_non_empty
from strata.operators.transforms import clean_body, clean_title
from strata.plans.near_duplicates import merged, near_duplicate_groups
from strata.sources.catalog import table
from strata.sources.workspace import new_workspace

DEFAULT_RUN_TS = "2024-04-01T00:00:00"


def author_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors by the week of their first post, and how many of them post in each week from
    then to the last week of the feed. Weeks start on Monday in UTC; posts without an owner or
    a readable stamp are left out."""
    week = F.trunc(utc_date(stamp_to_timestamp("_ingestion_time")), "week")
    posts = table(spark, tables_dir, "forum_posts").select("userId", week.alias("week")).dropna()
    # a set per author holds one date per week at most, however much they write
    authors = posts.groupBy("userId").agg(F.collect_set("week").alias("weeks")).withColumn("cohort_week", F.array_min("weeks"))
    active = authors.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active").alias("authors"))
    last = active.agg(F.max("week").alias("last"))
    weeks = F.explode(F.sequence("cohort_week", "last", F.expr("interval 7 days"))).alias("week")
    every = cohorts.crossJoin(F.broadcast(last)).select("cohort_week", "authors", weeks)
    count = F.coalesce("active", F.lit(0)).cast("long")
    return every.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "authors", count.alias("active"), (count / F.col("authors")).alias("retention")
    )


def forum_feed_to_gold(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Clean the forum's posts into silver, then count each user's originals and reposts in gold.

    Of posts with nearly the same text the earliest is the original and the others are reposts;
    a post that resembles no other is an original. Gold stays untouched when silver is empty.
    """
    ws = workspace or new_workspace(spark, "forum")
    posts = table(spark, tables_dir, "forum_posts")
    cleaned = posts.withColumns({"title": clean_title(F.col("title")), "body": clean_body(F.col("body"))})
    cleaned.write.mode("overwrite").parquet(f"{ws}/silver")
    silver = spark.read.parquet(f"{ws}/silver")
    schema = "user_id long, post_count long, original_count long, repost_count long, calculated_at timestamp"
    if not guard_non_empty(silver, "skip"):
        return spark.createDataFrame([], schema)
    text = F.concat_ws("\n", "title", "body")
    groups = near_duplicate_groups(silver.select("id", text.alias("text")), "id", "text").select("id", "group_id")
    stamp = stamp_micros("_ingestion_time")
    first = F.min(F.struct(stamp.isNull().alias("unknown"), stamp.alias("stamp"), "id"))["id"]
    originals = merged(groups, silver, "id").groupBy("group_id").agg(first.alias("original"))
    reposts = merged(groups, originals, "group_id").where("id <> original").select("id", F.lit(1).alias("repost"))
    counts = merged(silver, reposts, "id", "left").groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("post_count"), F.count(F.when(F.col("repost").isNull(), 1)).alias("original_count"), F.count("repost").alias("repost_count")
    )
    counts.withColumn("calculated_at", timestamp_literal(run_ts)).write.mode("overwrite").parquet(f"{ws}/gold")
    return spark.read.parquet(f"{ws}/gold")
