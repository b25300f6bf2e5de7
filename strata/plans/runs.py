"""Reports over the run log (load_runs: run_id, layer, scheduled_at, started_at,
finished_at, status, error). Rows reported twice count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.stamps import whole_seconds_between
from strata.sources.catalog import table
from strata.sources.runlog import LAYERS, SUCCEEDED, distinct_stages


def _stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stages(table(spark, tables_dir, "load_runs"))


def run_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run: status of each stage, start, finish, duration, and ok."""
    stages = _stages(spark, tables_dir)
    status = {l: F.max(F.when(F.col("layer") == l, F.col("status"))).alias(f"{l}_status") for l in LAYERS}
    per_run = stages.groupBy("run_id").agg(
        F.min("scheduled_at").alias("scheduled_at"),
        *status.values(),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    )
    ok = F.coalesce(
        F.col("bronze_status") == SUCCEEDED, F.lit(False)
    ) & F.coalesce(F.col("silver_status") == SUCCEEDED, F.lit(False)) & F.coalesce(
        F.col("gold_status") == SUCCEEDED, F.lit(False)
    )
    return per_run.select(
        "run_id",
        "scheduled_at",
        "bronze_status",
        "silver_status",
        "gold_status",
        "started_at",
        "finished_at",
        whole_seconds_between("started_at", "finished_at").alias("duration_seconds"),
        ok.alias("ok"),
    )


def missed_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs where some stage did not succeed: the first such stage, its status and error,
    and the next run whose three stages all succeeded."""
    stages = _stages(spark, tables_dir)
    layer_order = F.when(F.col("layer") == "bronze", 0).when(F.col("layer") == "silver", 1).otherwise(2)
    failing = stages.where(F.col("status") != SUCCEEDED).withColumn("__order", layer_order)
    first_fail = failing.groupBy("run_id").agg(
        F.min_by(F.struct("layer", "status", "error"), F.col("__order")).alias("f")
    )
    runs = stages.groupBy("run_id").agg(
        (F.count(F.when(F.col("status") == SUCCEEDED, 1)) == len(LAYERS)).alias("__good")
    )
    w = Window.orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    runs = runs.withColumn("next_good_run", F.min(F.when(F.col("__good"), F.col("run_id"))).over(w))
    return first_fail.join(runs, "run_id").select(
        "run_id",
        F.col("f.layer").alias("failed_layer"),
        F.col("f.status").alias("status"),
        F.col("f.error").alias("error"),
        "next_good_run",
    )


def stage_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage: runs by status and mean and longest duration of successful stages."""
    stages = _stages(spark, tables_dir)
    ok = F.col("status") == SUCCEEDED
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return stages.groupBy("layer").agg(
        F.count_distinct("run_id").alias("runs"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("succeeded", "failed", "timed_out", "not_run")],
        F.avg(F.when(ok, secs)).alias("mean_seconds"),
        F.max(F.when(ok, whole_seconds_between("started_at", "finished_at"))).alias("max_seconds"),
    )
