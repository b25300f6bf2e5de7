"""The run log: one row per scheduled run and layer with the stage's status.

Rows may be reported twice; rows equal in (run_id, layer) are copies, so any one of
them stands for the stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType, LongType

from strata.functions.stamps import timestamp_literal

LAYERS = ["bronze", "silver", "gold"]
SUCCEEDED = "succeeded"

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("layer", StringType()),
        StructField("scheduled_at", TimestampType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_written", LongType()),
    ]
)


def distinct_stages(load_runs: DataFrame) -> DataFrame:
    """One row per (run_id, layer)."""
    return load_runs.dropDuplicates(["run_id", "layer"])


def succeeded_runs(load_runs: DataFrame, layer: str) -> DataFrame:
    """run_id of every run whose stage for layer succeeded."""
    return (
        load_runs.where((F.col("layer") == layer) & (F.col("status") == SUCCEEDED))
        .select("run_id")
        .distinct()
    )


def run_times(load_runs: DataFrame, layer: str | None = None) -> DataFrame:
    """(run_id, scheduled_at) per run."""
    df = load_runs if layer is None else load_runs.where(F.col("layer") == layer)
    return df.groupBy("run_id").agg(F.min("scheduled_at").alias("scheduled_at"))


def stage_record(
    spark: SparkSession,
    run_id: int,
    layer: str,
    scheduled_at: datetime | str,
    started_at: datetime | str | None,
    finished_at: datetime | str | None,
    status: str,
    error: str | None = None,
    rows_read: int | None = None,
    rows_written: int | None = None,
) -> DataFrame:
    """One run-log row for a stage, with the rows it read and wrote if it succeeded."""
    def ts(v):
        return timestamp_literal(v) if v is not None else F.lit(None).cast("timestamp")

    return spark.range(1).select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(layer).alias("layer"),
        ts(scheduled_at).alias("scheduled_at"),
        ts(started_at).alias("started_at"),
        ts(finished_at).alias("finished_at"),
        F.lit(status).alias("status"),
        F.lit(error).cast("string").alias("error"),
        F.lit(rows_read).cast("long").alias("rows_read"),
        F.lit(rows_written).cast("long").alias("rows_written"),
    )
