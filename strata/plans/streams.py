"""Streaming jobs over the exported tables: each reads its table as a stream, runs
until every available row is consumed, and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.payloads import landing_rows
from strata.plans.versions import SilverVersions, start_versioned_load
from strata.schemas import GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from strata.sources.catalog import stream_table, table
from strata.sources.runlog import run_times
from strata.sources.tables import SnapshotTable, current_state
from strata.sources.workspace import new_workspace
from strata.streaming.arrivals import hourly_arrivals, start_hourly_arrivals
from strata.streaming.incremental import start_incremental_load
from strata.streaming.landing import start_landing


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _start_and_times(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current silver, run times) that loads of the feed start from."""
    runs = table(spark, tables_dir, "load_runs")
    initial = current_state(table(spark, tables_dir, "silver_history"), runs, "silver")[1].select(*SILVER_COLUMNS)
    return initial, run_times(runs).withColumnRenamed("scheduled_at", "updated_at")


def _load_versions(spark: SparkSession, tables_dir: str, ws: str) -> SilverVersions:
    initial, times = _start_and_times(spark, tables_dir)
    silver = SilverVersions(spark, f"{ws}/silver_versions")
    if not silver.loads.exists():
        silver.start(initial)
    _await(start_versioned_load(stream_table(spark, tables_dir, "post_feed"), silver, times, f"{ws}/checkpoint"))
    return silver


def incremental_silver_load(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Load the feed into current silver as a stream, each run on top of the one before; returns
    silver after the last run. Its state after every other run stays readable too."""
    return _load_versions(spark, tables_dir, workspace or new_workspace(spark, "incremental")).current()


def silver_at_every_run(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The same load, told as the versions of silver rows with the runs from and to which each held."""
    return _load_versions(spark, tables_dir, workspace or new_workspace(spark, "versions")).versions()


def streaming_posts_per_user(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Load the feed into silver as a stream and refresh gold after every batch; returns
    the final posts per user."""
    ws = workspace or new_workspace(spark, "incremental-gold")
    initial, times = _start_and_times(spark, tables_dir)
    # bucketed by id: from the second micro-batch on, each merge reads the previous
    # snapshot already partitioned by id and shuffles only the batch
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    silver = SnapshotTable(spark, f"{ws}/silver", SILVER_SCHEMA, bucket_by="id", buckets=buckets)
    gold = SnapshotTable(spark, f"{ws}/gold", GOLD_SCHEMA)
    _await(start_incremental_load(stream_table(spark, tables_dir, "post_feed"), silver, times, f"{ws}/checkpoint", initial=initial, gold=gold))
    return gold.current().select("user_id", "post_count")


def streaming_bronze_landing(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Land fetched responses continuously (validate, stamp with fetch time, write
    date-partitioned bronze, quarantine rejects); returns the landed records."""
    ws = workspace or new_workspace(spark, "landing-stream")
    paths = [f"{ws}/{part}" for part in ("responses", "bronze", "quarantine", "checkpoint")]
    _await(start_landing(stream_table(spark, tables_dir, "api_payloads"), *paths))
    return landing_rows(spark.read.parquet(paths[0]))


def streaming_hourly_arrivals(
    spark: SparkSession, tables_dir: str, workspace: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Records, distinct ids and distinct owners per UTC hour of ingestion stamp, from
    the feed read as a stream.

    The stateful queries keep their state in state_partitions partitions (default: the
    cluster's parallelism), fixed when a query first starts; they run in a session of
    their own so the caller's shuffle setting is left as it is.
    """
    ws = workspace or new_workspace(spark, "arrivals")
    state = spark.newSession()
    state.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    _await(start_hourly_arrivals(stream_table(state, tables_dir, "post_feed"), f"{ws}/out", f"{ws}/checkpoint"))
    return hourly_arrivals(spark, f"{ws}/out")
