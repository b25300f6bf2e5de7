"""Incremental silver (and gold) loads from a stream of bronze rows.

Each micro-batch holds the bronze rows not seen before (the stream's checkpoint
records which files were read). The batch's runs are applied in run order in one
pass (see load_runs_in_order) to the newest silver snapshot below the batch and the
result is written as the batch's own snapshot, so a replayed batch rewrites the same
snapshot from the same starting state. A rerun with no new files runs no batch.

The checkpoint's file log is the only stream state; no watermark is needed. Streaming
dropDuplicates is not used: it would keep the first version of a post and discard
every later update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.stamps import utc_text
from strata.plans.stages import gold_counts, load_runs_in_order
from strata.schemas import RUN_ID, SILVER_SCHEMA
from strata.sources.tables import SnapshotTable


def start_incremental_load(
    bronze_stream: DataFrame,
    silver: SnapshotTable,
    run_times: DataFrame,
    checkpoint: str,
    initial: DataFrame | None = None,
    gold: SnapshotTable | None = None,
    available_now: bool = True,
    null_keys: str = "keep",
) -> StreamingQuery:
    """Start loading bronze micro-batches into silver (and refreshing gold after each).

    run_times maps run_id to the run's time (run_id, updated_at); a batch's rows are
    stamped with their run's time. initial is the silver state before the first batch
    when the store holds none. With gold, gold is recounted from the new silver after
    every batch and written as the batch's gold snapshot.
    """
    spark = bronze_stream.sparkSession

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        run = batch_id + 1
        if silver.latest_run(before=run) is not None:
            base = silver.current(before=run)
        elif initial is not None:
            base = initial
        else:
            base = spark.createDataFrame([], SILVER_SCHEMA)
        merged = load_runs_in_order(base, batch, RUN_ID, run_times, null_keys=null_keys)
        new_silver = silver.write(merged, run, None)
        if gold is not None:
            last = batch.agg(F.max(RUN_ID)).first()[0]
            when = run_times.where(F.col(RUN_ID) == F.lit(last)).select(utc_text("updated_at")).first()
            gold.write(gold_counts(new_silver, None if when is None else when[0]), run, None)

    writer = bronze_stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
