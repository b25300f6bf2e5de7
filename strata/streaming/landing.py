"""Continuous bronze landing from a stream of fetched API responses.

Each micro-batch is parsed once and stored in a folder of its own, from which its
quarantine and its bronze lines are written. The lines are staged beside the stream's progress and then
moved into the day folders. A batch that is replayed after a stop writes the same folders again and
moves only the files that had not arrived, so no record lands twice. Bronze holds plain
files: it can be compacted like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.functions.json import OK
from strata.plans.payloads import landing_rows, stamped_responses
from strata.sources import fs
from strata.sources.bronze import publish, write_bronze


def start_landing(
    payload_stream: DataFrame,
    responses_path: str,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    stamp: Column | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream. Under responses_path and quarantine_path each micro-batch has a folder
    batch=N. The checkpoint has to be on the same file system as bronze."""

    def land(batch: DataFrame, number: int) -> None:
        spark, own = batch.sparkSession, f"{responses_path}/batch={number}"
        stamped_responses(batch, stamp).write.mode("overwrite").parquet(own)
        responses = spark.read.parquet(own)
        rejected = responses.where(responses["reason"] != OK).select("fetch_id", "url", "requested_at", "status", "reason")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch={number}")
        staged = f"{checkpoint}/landed/batch={number}"
        if not fs.exists(spark, f"{staged}/_SUCCESS"):
            write_bronze(landing_rows(responses), staged, mode="overwrite")
        publish(spark, staged, bronze_path)

    writer = payload_stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
