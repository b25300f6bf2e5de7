"""Hourly arrival monitoring of the feed as a stream.

Rows fall in the UTC hour of their ingestion stamp. No row is dropped for arriving
late, so there is no watermark: exact distinct ids and owners per hour come from
streaming dropDuplicates on (hour, id) and (hour, owner) followed by a count, kept in
the state store. Each count is written, whole, as a small table after every batch
(one row per hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.stamps import stamp_to_timestamp, utc_hour_start


def _overwrite(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_hourly_arrivals(feed_stream: DataFrame, out_root: str, checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the three per-hour counts (records, distinct ids, distinct owners)."""
    hours = feed_stream.withColumn("window_start", utc_hour_start(stamp_to_timestamp("_ingestion_time"))).where(
        F.col("window_start").isNotNull()
    )
    counts = {
        "records": hours.groupBy("window_start").agg(F.count(F.lit(1)).alias("records")),
        "ids": hours.where(F.col("id").isNotNull())
        .select("window_start", "id")
        .dropDuplicates()
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("distinct_ids")),
        "users": hours.where(F.col("userId").isNotNull())
        .select("window_start", "userId")
        .dropDuplicates()
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("distinct_users")),
    }
    queries = []
    for name, df in counts.items():
        w = (
            df.writeStream.outputMode("complete")
            .foreachBatch(_overwrite(f"{out_root}/{name}"))
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def hourly_arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    """The current per-hour table assembled from the three stored counts."""
    records = spark.read.parquet(f"{out_root}/records")
    ids = spark.read.parquet(f"{out_root}/ids")
    users = spark.read.parquet(f"{out_root}/users")
    joined = records.join(ids, "window_start", "left").join(users, "window_start", "left")
    return joined.select(
        "window_start",
        "records",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
    )
