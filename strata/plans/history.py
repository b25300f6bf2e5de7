"""Reports and reads over the kept silver and gold snapshots.

silver_history and gold_history hold every kept snapshot with its run_id and run_ts;
a snapshot is valid only when the run log (load_runs) shows its layer's stage
succeeded for that run, so a partial write of a failed run is never read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import count_by_key
from strata.schemas import GOLD_COLUMNS, RUN_ID, RUN_TS, SILVER_COLUMNS
from strata.sources.catalog import table
from strata.sources.tables import as_of_read, complete_snapshots, current_state, latest_run, snapshot_rows


def _silver(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "silver_history"), table(spark, tables_dir, "load_runs")


def current_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest silver snapshot whose silver stage succeeded."""
    history, runs = _silver(spark, tables_dir)
    return current_state(history, runs, "silver")[1]


def latest_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest stored gold snapshot."""
    gold = table(spark, tables_dir, "gold_history")
    run = gold.agg(F.max(RUN_ID)).first()[0]
    return snapshot_rows(gold, run)


def user_post_counts(silver: DataFrame) -> DataFrame:
    """Posts (non-NULL ids) per user_id; a NULL owner is a group of its own."""
    return count_by_key(silver, ["user_id"], "id", "post_count")


# ------------------------------------------------------------------ reads


def read_current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current silver: the newest complete snapshot, without bookkeeping columns."""
    return current_silver(spark, tables_dir).select(*SILVER_COLUMNS)


def silver_as_of_read(
    spark: SparkSession, tables_dir: str, run_id: int | None = 72, as_of: datetime | str | None = None
) -> DataFrame:
    """Silver as it stood at a run or a time, from valid snapshots only; with neither,
    every valid snapshot with its run_id."""
    history, runs = _silver(spark, tables_dir)
    df = as_of_read(history, runs, "silver", run_id, as_of)
    return df.select(RUN_ID, *SILVER_COLUMNS)


def gold_as_of_read(
    spark: SparkSession, tables_dir: str, run_id: int | None = 50, as_of: datetime | str | None = None
) -> DataFrame:
    """Gold as it stood at a run or a time, from snapshots whose gold stage succeeded."""
    gold = table(spark, tables_dir, "gold_history")
    runs = table(spark, tables_dir, "load_runs")
    return as_of_read(gold, runs, "gold", run_id, as_of).select(RUN_ID, *GOLD_COLUMNS)


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword name and run sql over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


SILVER_GOLD_SQL = """
SELECT s.user_id, count(s.id) AS silver_posts, max(g.post_count) AS gold_posts
FROM source_data s LEFT JOIN gold_data g ON s.user_id = g.user_id
GROUP BY s.user_id
"""


def sql_over_named_frames(spark: SparkSession, tables_dir: str, sql: str = SILVER_GOLD_SQL) -> DataFrame:
    """Current silver as source_data and the newest gold as gold_data, queried with SQL."""
    return query_views(
        spark,
        sql,
        source_data=current_silver(spark, tables_dir),
        gold_data=latest_gold(spark, tables_dir),
    )


# ------------------------------------------------------------------ per-user counts


def count_posts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold measure over current silver: posts per user_id, NULL owner a group."""
    return user_post_counts(current_silver(spark, tables_dir))


def top_users_by_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users (NULL excluded) owning most posts in current silver, ties to the
    smaller user_id, ranked 1..k. Spark keeps only a top-k per partition."""
    counts = user_post_counts(current_silver(spark, tables_dir).where(F.col("user_id").isNotNull()))
    top = counts.orderBy(F.col("post_count").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("post_count").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "post_count")


def power_of_two_floor(c: F.Column) -> F.Column:
    """Largest power of two not above c (c >= 1), exact: a floating-point guess corrected
    by one step either way with integer arithmetic."""
    guess = F.pow(F.lit(2.0), F.floor(F.log2(c))).cast("long")
    fixed = F.when(guess > c, (guess / 2).cast("long")).otherwise(guess)
    return F.when(fixed * 2 <= c, fixed * 2).otherwise(fixed)


def post_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per power-of-two bucket of their post count (0 for users with none)."""
    counts = user_post_counts(current_silver(spark, tables_dir).where(F.col("user_id").isNotNull()))
    bucket = F.when(F.col("post_count") == 0, F.lit(0).cast("long")).otherwise(power_of_two_floor(F.col("post_count")))
    return counts.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("post_count").cast("long").alias("posts")
    )


def gold_counts_over_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per user in every valid silver snapshot."""
    history, runs = _silver(spark, tables_dir)
    snaps = complete_snapshots(history, runs, "silver")
    return snaps.groupBy(RUN_ID, "user_id").agg(
        F.first(RUN_TS).alias(RUN_TS), F.count("id").alias("post_count")
    ).select(RUN_ID, RUN_TS, "user_id", "post_count")


def gold_reconciliation(spark: SparkSession, tables_dir: str, gold_run: int | None = None) -> DataFrame:
    """Stored gold counts against a recount of current silver, per non-NULL user:
    match, mismatch, gold_only or silver_only."""
    gold = table(spark, tables_dir, "gold_history")
    gold_run = gold_run if gold_run is not None else gold.agg(F.max(RUN_ID)).first()[0]
    g = snapshot_rows(gold, gold_run).where(F.col("user_id").isNotNull())
    g = g.groupBy("user_id").agg(F.max("post_count").alias("gold_count"))
    s = user_post_counts(current_silver(spark, tables_dir).where(F.col("user_id").isNotNull()))
    s = s.withColumnRenamed("post_count", "silver_count")
    j = g.join(s, "user_id", "full_outer")
    status = (
        F.when(F.col("silver_count").isNull(), F.lit("gold_only"))
        .when(F.col("gold_count").isNull(), F.lit("silver_only"))
        .when(F.col("gold_count") == F.col("silver_count"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("user_id", "gold_count", "silver_count", status.alias("status"))


def gold_only_users(spark: SparkSession, tables_dir: str, gold_run: int | None = None) -> DataFrame:
    """Gold rows (non-NULL user) whose user owns no row of current silver."""
    gold = table(spark, tables_dir, "gold_history")
    gold_run = gold_run if gold_run is not None else gold.agg(F.max(RUN_ID)).first()[0]
    g = snapshot_rows(gold, gold_run).where(F.col("user_id").isNotNull())
    owners = current_silver(spark, tables_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return g.join(owners, "user_id", "left_anti").select(*GOLD_COLUMNS)


# ------------------------------------------------------------------ bronze against silver


def owner_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose deliveries name another owner than the one current silver keeps (the
    upsert never changes an owner): the other owners, sorted, and how many deliveries
    carry them. Only ids present in both silver and the feed are reported.

    The feed is first counted per (id, owner), so a hot id costs one row per owner
    before the join with silver.
    """
    feed = table(spark, tables_dir, "post_feed").where(F.col("id").isNotNull() & F.col("userId").isNotNull())
    per_owner = feed.groupBy("id", "userId").agg(F.count(F.lit(1)).alias("n"))
    silver = current_silver(spark, tables_dir).where(F.col("id").isNotNull())
    owners = silver.select("id", F.col("user_id").alias("silver_user_id")).distinct()
    other = per_owner.join(owners, "id").where(~F.col("userId").eqNullSafe(F.col("silver_user_id")))
    return other.groupBy("id", "silver_user_id").agg(
        F.sort_array(F.collect_set("userId")).alias("other_owners"),
        F.sum("n").cast("long").alias("other_deliveries"),
    )


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str, up_to_run: int = 744) -> DataFrame:
    """Post ids delivered to bronze up to a run but missing from the silver of that run
    ('bronze_only'), and silver ids bronze does not hold up to that run ('silver_only')."""
    history, runs = _silver(spark, tables_dir)
    run = latest_run(complete_snapshots(history, runs, "silver"), up_to_run)
    silver_ids = snapshot_rows(history, run).where(F.col("id").isNotNull()).select("id").distinct()
    feed = table(spark, tables_dir, "post_feed")
    bronze_ids = feed.where((F.col(RUN_ID) <= up_to_run) & F.col("id").isNotNull()).select("id").distinct()
    j = bronze_ids.withColumn("b", F.lit(True)).join(silver_ids.withColumn("s", F.lit(True)), "id", "full_outer")
    return j.where(F.col("b").isNull() | F.col("s").isNull()).select(
        "id", F.when(F.col("s").isNull(), F.lit("bronze_only")).otherwise(F.lit("silver_only")).alias("side")
    )


def gold_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of consecutive stored gold snapshots, the owners (NULL owner left out)
    whose post count changed, appeared or vanished: old_count is NULL for a new owner,
    new_count NULL for one gone, to audit what each gold run altered.

    Snapshots are paired with a window over their run ids (one row per snapshot, a size
    set by the schedule); counts are compared with one full outer join per pair.
    """
    gold = table(spark, tables_dir, "gold_history").where(F.col("user_id").isNotNull())
    counts = gold.groupBy(RUN_ID, "user_id").agg(F.max("post_count").alias("post_count"))
    order = gold.select(RUN_ID).distinct()
    pairs = order.select(F.col(RUN_ID).alias("prev_run_id"), F.lead(RUN_ID).over(Window.orderBy(RUN_ID)).alias(RUN_ID))
    pairs = F.broadcast(pairs.where(F.col(RUN_ID).isNotNull()))
    old = counts.join(pairs.withColumnRenamed(RUN_ID, "__next").withColumnRenamed("prev_run_id", RUN_ID), RUN_ID).select(
        F.col("__next").alias(RUN_ID), F.col(RUN_ID).alias("prev_run_id"), "user_id", F.col("post_count").alias("old_count")
    )
    new = counts.join(pairs, RUN_ID).select(RUN_ID, "prev_run_id", "user_id", F.col("post_count").alias("new_count"))
    j = old.join(new, [RUN_ID, "prev_run_id", "user_id"], "full_outer")
    return j.where(~F.col("old_count").eqNullSafe(F.col("new_count"))).select(
        RUN_ID, "prev_run_id", "user_id", "old_count", "new_count"
    )


# ------------------------------------------------------------------ data quality


# Age buckets of silver_staleness_report: (label, lower bound in hours, upper bound).
STALENESS_BUCKETS = [("under_1h", 0, 1), ("1h_to_1d", 1, 24), ("1d_to_7d", 24, 168), ("over_7d", 168, None)]


def silver_staleness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ago the posts of current silver were last delivered: rows per age bucket
    of (snapshot run_ts - updated_at), with the oldest updated_at of each bucket.

    Silver never deletes, so posts the feed stopped delivering keep an old updated_at;
    a growing old bucket shows the feed dropping posts.
    """
    history, runs = _silver(spark, tables_dir)
    run = current_state(history, runs, "silver")[0]
    rows = history.where(F.col(RUN_ID) == F.lit(run)) if run is not None else history.where(F.lit(False))
    hours = (F.unix_micros(RUN_TS) - F.unix_micros("updated_at")) / F.lit(3_600_000_000)
    bucket = F.lit(None).cast("string")
    for label, low, high in reversed(STALENESS_BUCKETS):
        cond = hours >= low if high is None else (hours >= low) & (hours < high)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    bucket = F.when(hours < 0, F.lit("future")).otherwise(bucket)
    return rows.groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("updated_at").alias("oldest_updated_at")
    )



def null_key_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid silver snapshot: rows, rows without id, rows without owner, distinct ids."""
    history, runs = _silver(spark, tables_dir)
    snaps = complete_snapshots(history, runs, "silver")
    return snaps.groupBy(RUN_ID).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id_rows"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_owner_rows"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def silver_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid silver snapshot and column: rows, NULLs and distinct non-NULL values.

    Columns are unpivoted to (column_name, value) with values as exact text (times as
    epoch microseconds), so one grouping profiles all of them.
    """
    history, runs = _silver(spark, tables_dir)
    snaps = complete_snapshots(history, runs, "silver")

    def as_text(c: str) -> F.Column:
        if c == "updated_at":
            return F.unix_micros(F.col(c)).cast("string")
        return F.col(c).cast("string")

    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in SILVER_COLUMNS])
    long = snaps.select(RUN_ID, F.explode(cells).alias("cell")).select(RUN_ID, "cell.*")
    return long.groupBy(RUN_ID, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
    )


def guard_non_empty(spark: SparkSession, tables_dir: str, mode: str = "skip") -> DataFrame:
    """Per silver snapshot (and run 0 for an empty table): rows and whether gold may
    proceed. In 'fail' mode an empty input stops the job instead."""
    history = table(spark, tables_dir, "silver_history")
    counts = history.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("row_count"))
    empty = spark.range(1).select(F.lit(0).cast("long").alias(RUN_ID), F.lit(0).cast("long").alias("row_count"))
    report = counts.unionByName(empty).withColumn("proceed", F.col("row_count") > 0)
    if mode == "fail":
        report = report.withColumn(
            "proceed",
            F.when(F.col("proceed"), F.lit(True)).otherwise(F.raise_error(F.lit("input table is empty"))),
        )
    return report


def row_count_per_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (layer, run): bronze from the feed, silver and gold from their snapshots."""
    parts = []
    for layer, name in (("bronze", "post_feed"), ("silver", "silver_history"), ("gold", "gold_history")):
        df = table(spark, tables_dir, name)
        parts.append(df.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), RUN_ID, "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------------ snapshot comparison


def _require_complete(history: DataFrame, runs: DataFrame, layer: str, *run_ids: int) -> None:
    found = {
        r[0]
        for r in complete_snapshots(history.where(F.col(RUN_ID).isin(*run_ids)), runs, layer)
        .select(RUN_ID)
        .distinct()
        .collect()
    }
    missing = [r for r in run_ids if r not in found]
    if missing:
        raise ValueError(f"{layer} snapshots {missing} are not complete")


def silver_snapshot_diff(spark: SparkSession, tables_dir: str, old_run: int = 48, new_run: int = 96) -> DataFrame:
    """Every non-NULL id of two complete snapshots classified as inserted, deleted,
    updated (owner, text or first stamp changed), restamped or unchanged."""
    history, runs = _silver(spark, tables_dir)
    _require_complete(history, runs, "silver", old_run, new_run)
    attrs = ["user_id", "title", "body", "_ingestion_time", "updated_at"]

    def side(run: int, tag: str) -> DataFrame:
        rows = snapshot_rows(history, run).where(F.col("id").isNotNull())
        return rows.select("id", F.struct(*attrs).alias(tag))

    j = side(old_run, "a").join(side(new_run, "b"), "id", "full_outer")
    same = F.lit(True)
    for c in attrs[:-1]:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = (
        F.when(F.col("a").isNull(), F.lit("inserted"))
        .when(F.col("b").isNull(), F.lit("deleted"))
        .when(~same, F.lit("updated"))
        .when(~F.col("a.updated_at").eqNullSafe(F.col("b.updated_at")), F.lit("restamped"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("id", change.alias("change"))


def silver_growth_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of consecutive complete silver snapshots, how many non-NULL ids were
    inserted, deleted, updated (owner, text or first stamp changed), only restamped or
    unchanged, as silver_snapshot_diff classifies them.

    Every snapshot's rows are keyed to the pair in which they are the old or the new
    side (a window over the snapshot run ids, a size set by the schedule), so all pairs
    are compared in one full outer join on (pair, id).
    """
    history, runs = _silver(spark, tables_dir)
    snaps = complete_snapshots(history, runs, "silver").where(F.col("id").isNotNull())
    order = snaps.select(RUN_ID).distinct()
    pairs = F.broadcast(
        order.select(F.col(RUN_ID).alias("prev_run_id"), F.lead(RUN_ID).over(Window.orderBy(RUN_ID)).alias("next_run_id"))
        .where(F.col("next_run_id").isNotNull())
    )
    attrs = ["user_id", "title", "body", "_ingestion_time", "updated_at"]
    rows = snaps.select(RUN_ID, "id", F.struct(*attrs).alias("v"))
    old = rows.join(pairs, F.col(RUN_ID) == F.col("prev_run_id")).select("next_run_id", "prev_run_id", "id", F.col("v").alias("a"))
    new = rows.join(pairs, F.col(RUN_ID) == F.col("next_run_id")).select("next_run_id", "prev_run_id", "id", F.col("v").alias("b"))
    j = old.join(new, ["next_run_id", "prev_run_id", "id"], "full_outer")
    same = F.lit(True)
    for c in attrs[:-1]:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = (
        F.when(F.col("a").isNull(), F.lit("inserted"))
        .when(F.col("b").isNull(), F.lit("deleted"))
        .when(~same, F.lit("updated"))
        .when(~F.col("a.updated_at").eqNullSafe(F.col("b.updated_at")), F.lit("restamped"))
        .otherwise(F.lit("unchanged"))
    )
    counted = j.groupBy("next_run_id", "prev_run_id").agg(
        *[F.count(F.when(change == k, 1)).alias(k) for k in ("inserted", "deleted", "updated", "restamped", "unchanged")]
    )
    return counted.select(F.col("next_run_id").alias(RUN_ID), "prev_run_id", "inserted", "deleted", "updated", "restamped", "unchanged")


def scd2_history_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals per version of each post from the valid silver snapshots.

    A version is a run of consecutive snapshots holding the id with the same owner and
    text; it is valid from its first snapshot's run_ts to the next snapshot's run_ts
    (NULL when it reaches the newest snapshot). Each window partition holds one id's
    rows of one content, at most one per snapshot (plus exact repeats), so it stays
    bounded by the number of snapshots.
    """
    history, runs = _silver(spark, tables_dir)
    snaps = complete_snapshots(history, runs, "silver")
    order = snaps.select(RUN_ID, RUN_TS).distinct()
    seq = Window.orderBy(RUN_ID)
    order = order.select(
        RUN_ID,
        RUN_TS,
        F.row_number().over(seq).alias("idx"),
        F.lead(RUN_TS).over(seq).alias("next_ts"),
    )
    rows = snaps.where(F.col("id").isNotNull()).join(F.broadcast(order.drop(RUN_TS)), RUN_ID)
    # gaps and islands: within one (id, owner, title, body), consecutive snapshot numbers
    # minus their dense rank are constant, so each constant is one version; a repeated
    # row of a snapshot shares its rank and so its version
    sig = ["id", "user_id", "title", "body"]
    island = F.col("idx") - F.dense_rank().over(Window.partitionBy(*sig).orderBy("idx"))
    versions = rows.withColumn("__island", island).groupBy(*sig, "__island").agg(
        F.min_by(RUN_TS, F.col("idx")).alias("valid_from"),
        F.max_by(F.col("next_ts"), F.col("idx")).alias("valid_to"),
    )
    return versions.select(*sig, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def exact_content_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of current silver sharing exactly the same title and body with another id:
    group_id = smallest id of the group, group_size = its distinct ids.

    Groups are found by aggregation (partial, so a very large group of copies is
    combined before the shuffle) and joined back on the text.
    """
    rows = current_silver(spark, tables_dir).where(
        F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("body").isNotNull()
    )
    groups = rows.groupBy("title", "body").agg(
        F.min("id").alias("group_id"), F.count_distinct("id").alias("group_size")
    ).where(F.col("group_size") >= 2)
    return rows.join(groups, ["title", "body"]).select("id", "group_id", "group_size").distinct()


# ------------------------------------------------------------------ retention


def expiry_plan(snapshot_runs: DataFrame, complete_runs: DataFrame, keep: int) -> DataFrame:
    """keep or expire per stored snapshot run: the `keep` newest complete snapshots and
    any incomplete one newer than the newest complete (maybe in progress) are kept.

    Both inputs hold one row per run, a size set by the schedule, not by the data.
    """
    if keep < 1:
        raise ValueError("keep at least one snapshot")
    runs = snapshot_runs.select(RUN_ID).distinct()
    done = complete_runs.select(RUN_ID).distinct().withColumn("complete", F.lit(True))
    runs = runs.join(F.broadcast(done), RUN_ID, "left").withColumn("complete", F.coalesce("complete", F.lit(False)))
    w_rank = Window.orderBy(F.col(RUN_ID).desc())
    ranked = runs.withColumn(
        "__rank", F.when(F.col("complete"), F.sum(F.col("complete").cast("int")).over(w_rank))
    ).withColumn("__newest", F.max(F.when(F.col("complete"), F.col(RUN_ID))).over(Window.partitionBy()))
    keep_it = (F.col("complete") & (F.col("__rank") <= keep)) | (
        ~F.col("complete") & (F.col("__newest").isNull() | (F.col(RUN_ID) > F.col("__newest")))
    )
    return ranked.select(RUN_ID, "complete", F.when(keep_it, "keep").otherwise("expire").alias("action"))


def expire_old_snapshots(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Which kept silver snapshots retention removes: all but the `keep` newest complete
    ones (and any incomplete one newer than those)."""
    history, runs = _silver(spark, tables_dir)
    from strata.sources.runlog import succeeded_runs

    return expiry_plan(history.select(RUN_ID), succeeded_runs(runs, "silver"), keep)
