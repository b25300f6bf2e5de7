"""Jobs and reports over the bronze feed as read with the fixed schema (post_feed).

post_feed holds one row per delivered record: userId, id, title, body,
_ingestion_time, the date folder (year, month, day) of its file and the load run
(run_id) in which the file first became visible.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.stamps import stamp_micros, stamp_to_timestamp, utc_date
from strata.operators import align_to_schema, rename_columns, stamp_audit
from strata.operators.transforms import clean_body, clean_title
from strata.plans.stages import OWNER_RENAME, latest_delivery
from strata.schemas import SILVER_SCHEMA
from strata.sources.catalog import table

DEFAULT_RUN_TS = "2024-04-01T00:00:00"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "post_feed")


# ------------------------------------------------------------------ projections


def rename_owner_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with its owner field userId renamed user_id; rows and values unchanged."""
    return rename_columns(_feed(spark, tables_dir), OWNER_RENAME)


def stamp_audit_time(spark: SparkSession, tables_dir: str, run_ts: str | None = DEFAULT_RUN_TS) -> DataFrame:
    """The feed with updated_at = the run time on every row (current time when None)."""
    return stamp_audit(_feed(spark, tables_dir), "updated_at", run_ts)


def align_to_target_schema(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Prepared feed rows projected onto silver's columns by name and type; the date
    folders and run id fall away, repeats stay."""
    prepared = stamp_audit(rename_columns(_feed(spark, tables_dir), OWNER_RENAME), "updated_at", run_ts)
    return align_to_schema(prepared, SILVER_SCHEMA)


def folder_date_between(first: date | str, last: date | str) -> Column:
    """Predicate on year, month, day folder columns for first <= folder date <= last.

    Written as comparisons on the three columns themselves so that Spark prunes date
    folders (or Parquet row groups) before reading them.
    """
    d1 = date.fromisoformat(str(first))
    d2 = date.fromisoformat(str(last))
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    after = (y > d1.year) | ((y == d1.year) & ((m > d1.month) | ((m == d1.month) & (d >= d1.day))))
    before = (y < d2.year) | ((y == d2.year) & ((m < d2.month) | ((m == d2.month) & (d <= d2.day))))
    return after & before


def read_bronze_date_range(
    spark: SparkSession, tables_dir: str, first_day: str = "2024-03-10", last_day: str = "2024-03-12"
) -> DataFrame:
    """Feed rows whose date folder lies in [first_day, last_day]; selection by folder only."""
    return _feed(spark, tables_dir).where(folder_date_between(first_day, last_day))


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with cleaned text, as silver's load would take it: bodies with normalised
    line endings, no control characters and no trailing blanks; titles with stray
    white space collapsed. Every row and every other column is kept."""
    feed = _feed(spark, tables_dir)
    return feed.withColumns({"title": clean_title(F.col("title")), "body": clean_body(F.col("body"))})


# ------------------------------------------------------------------ dedup and lineage


def dedup_latest_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id over the whole feed: latest stamp, then higher run, then greater
    title, body, owner. All feed columns are returned unchanged."""
    return latest_delivery(_feed(spark, tables_dir), prefer=("run_id",))


def first_last_seen_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post id: first and last stamp (UTC times), first and last run, deliveries."""
    feed = _feed(spark, tables_dir).where(F.col("id").isNotNull())
    ts = stamp_to_timestamp("_ingestion_time")
    return feed.groupBy("id").agg(
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def post_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post id: deliveries, distinct runs, distinct (title, body) versions with NULL
    equal to NULL, and distinct owners."""
    feed = _feed(spark, tables_dir).where(F.col("id").isNotNull())
    return feed.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.struct("title", "body")).alias("versions"),
        F.count_distinct("userId").alias("owners"),
    )


def redelivered_ids_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, distinct ids, ids delivered more than once in the run, and ids
    already delivered in an earlier run.

    The feed is first reduced to one row per (run, id); the first run of each id is
    then a grouping over at most one row per run, however hot the id.
    """
    per_run_id = _feed(spark, tables_dir).groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n"))
    first_run = (
        per_run_id.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("run_id").alias("first_run"))
    )
    keyed = per_run_id.join(first_run, "id", "left")
    has_id = F.col("id").isNotNull()
    return keyed.groupBy("run_id").agg(
        F.sum("n").alias("row_count"),
        F.count(F.when(has_id, 1)).alias("distinct_ids"),
        F.count(F.when(has_id & (F.col("n") > 1), 1)).alias("repeated_in_run"),
        F.count(F.when(has_id & (F.col("run_id") > F.col("first_run")), 1)).alias("seen_before"),
    )


def ids_with_conflicting_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered under two or more owners: sorted owners and the first owner (earliest
    stamp, NULL latest; then lower run; then smaller owner)."""
    feed = _feed(spark, tables_dir).where(F.col("id").isNotNull() & F.col("userId").isNotNull())
    us = stamp_micros("_ingestion_time")
    first_key = F.struct(us.isNull(), us, F.col("run_id"), F.col("userId"))
    agg = feed.groupBy("id").agg(
        F.sort_array(F.collect_set("userId")).alias("owners"),
        F.min_by("userId", first_key).alias("first_owner"),
    )
    return agg.where(F.size("owners") >= 2)


def stale_overwrite_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose latest run delivered an older stamp than an earlier run did.

    last_run_stamp is the newest stamp among rows of the id's highest run; newest_stamp
    the newest overall, with newest_run_id the first run carrying it. Stamps come back
    as the text of a row holding that time.
    """
    us = stamp_micros("_ingestion_time")
    feed = _feed(spark, tables_dir).where(F.col("id").isNotNull()).withColumn("__us", us)
    feed = feed.where(F.col("__us").isNotNull())
    agg = feed.groupBy("id").agg(
        F.max(F.struct("run_id", "__us", "_ingestion_time")).alias("last"),
        F.max(F.struct(F.col("__us"), (-F.col("run_id")).alias("neg_run"), F.col("_ingestion_time"))).alias("newest"),
    )
    return agg.where(F.col("last.__us") < F.col("newest.__us")).select(
        "id",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last._ingestion_time").alias("last_run_stamp"),
        (-F.col("newest.neg_run")).alias("newest_run_id"),
        F.col("newest._ingestion_time").alias("newest_stamp"),
    )


def late_data_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose text differs between a run-by-run load and a full reload.

    Run by run, the id ends with the top row of its highest run; a full reload takes
    the top row over all runs (ties after the stamp to the higher run). Top means
    latest stamp (NULL earliest), then greater title, body, owner (NULL lowest), which
    is exactly Spark's ordering of the structs below, so each choice is one max().
    """
    us = stamp_micros("_ingestion_time")
    feed = _feed(spark, tables_dir).where(F.col("id").isNotNull()).withColumn("__us", us)
    payload = ["title", "body", "userId", "_ingestion_time"]
    agg = feed.groupBy("id").agg(
        F.max(F.struct("run_id", "__us", *payload)).alias("inc"),
        F.max(F.struct("__us", "run_id", *payload)).alias("full"),
    )
    same = F.col("inc.title").eqNullSafe(F.col("full.title")) & F.col("inc.body").eqNullSafe(F.col("full.body"))
    return agg.where(~same).select(
        "id",
        F.col("inc.title").alias("incremental_title"),
        F.col("full.title").alias("full_title"),
        F.col("inc._ingestion_time").alias("incremental_stamp"),
        F.col("full._ingestion_time").alias("full_stamp"),
    )


def new_posts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids first seen per UTC day (first-seen = earliest readable stamp of the id)."""
    ts = stamp_to_timestamp("_ingestion_time")
    feed = _feed(spark, tables_dir).where(F.col("id").isNotNull()).withColumn("__ts", ts)
    first = feed.where(F.col("__ts").isNotNull()).groupBy("id").agg(F.min("__ts").alias("first_seen"))
    return first.groupBy(utc_date("first_seen").alias("first_date")).agg(F.count(F.lit(1)).alias("new_ids"))


def partition_stamp_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose date folder differs from the UTC date of their own stamp, counted per
    (folder, stamp date)."""
    feed = _feed(spark, tables_dir).withColumn("stamp_date", utc_date(stamp_to_timestamp("_ingestion_time")))
    folder = F.make_date("year", "month", "day")
    return (
        feed.where(F.col("stamp_date").isNotNull() & (folder != F.col("stamp_date")))
        .groupBy("year", "month", "day", "stamp_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def merge_source_key_check(spark: SparkSession, tables_dir: str, run_id: int = 500) -> DataFrame:
    """Ids occurring more than once in one run's batch before deduplication, with their
    rows and distinct versions; the merge must not run on such a batch as it is."""
    batch = _feed(spark, tables_dir).where((F.col("run_id") == run_id) & F.col("id").isNotNull())
    agg = batch.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("userId", "title", "body", "_ingestion_time")).alias("distinct_versions"),
    )
    return agg.where(F.col("row_count") > 1)


# ------------------------------------------------------------------ volume monitoring


def feed_volume_anomalies(
    spark: SparkSession, tables_dir: str, window_runs: int = 24, low: float = 0.5, high: float = 2.0
) -> DataFrame:
    """Load runs whose delivered rows fall below `low` or above `high` times the median of
    the previous `window_runs` runs that delivered rows; runs with fewer than
    `window_runs` earlier runs are not judged.

    Rows are counted per run first, so the window holds one row per run, a size set by
    the schedule.
    """
    per_run = _feed(spark, tables_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("run_id").rowsBetween(-window_runs, -1)
    # the trailing counts, at most window_runs of them, sorted; the median is the middle
    # one, or the mean of the two middle ones for an even number
    trail = F.array_sort(F.collect_list("rows").over(earlier))
    n = F.size(trail)
    upper = F.try_element_at(trail, (n / 2).cast("int") + 1)
    lower = F.try_element_at(trail, ((n + 1) / 2).cast("int"))
    judged = per_run.select(
        "run_id",
        "rows",
        ((upper + lower) / F.lit(2.0)).alias("trailing_median"),
        n.alias("__earlier"),
    ).where(F.col("__earlier") == window_runs)
    ratio = F.col("rows") / F.col("trailing_median")
    flagged = judged.where((ratio < low) | (ratio > high))
    return flagged.select(
        "run_id",
        "rows",
        F.col("trailing_median").cast("double").alias("trailing_median"),
        F.when(ratio < low, F.lit("low")).otherwise(F.lit("high")).alias("direction"),
    )


# ------------------------------------------------------------------ approximate monitors


def approx_distinct_ids_per_run(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per run: exact rows and a HyperLogLog++ estimate of distinct ids."""
    return _feed(spark, tables_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"),
    )


def id_sketches(feed: DataFrame, group: list[str], lg_k: int = 12) -> DataFrame:
    """HLL sketches of distinct ids per group; sketches of disjoint parts (runs) merge
    with hll_union_agg into the sketch of their union."""
    return feed.groupBy(*group).agg(F.hll_sketch_agg("id", lg_k).alias("ids_sketch"))


def approx_distinct_posts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered owner (NULL a group), estimated distinct ids over the whole feed,
    built from per-run sketches merged per owner."""
    per_run = id_sketches(_feed(spark, tables_dir), ["userId", "run_id"])
    merged = per_run.groupBy("userId").agg(F.hll_union_agg("ids_sketch").alias("ids_sketch"))
    return merged.select("userId", F.hll_sketch_estimate("ids_sketch").cast("double").alias("approx_posts"))


def approx_body_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per run: bodies and approximate 50th, 90th and 99th percentile of body length in
    characters; rank error about 1/accuracy."""
    feed = _feed(spark, tables_dir).where(F.col("body").isNotNull())
    q = F.percentile_approx(F.length("body"), [0.5, 0.9, 0.99], accuracy)
    agg = feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("bodies"), q.alias("q"))
    return agg.select(
        "run_id",
        "bodies",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
