"""Landing records as bronze files and reading them back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.json import STAMP_FIELD, set_field
from strata.functions.stamps import date_partition_values, timestamp_literal, utc_text
from strata.schemas import BRONZE_FIELDS, FEED_SCHEMA
from strata.sources.bronze import PARTITIONS, feed_records, read_bronze, write_bronze
from strata.sources.catalog import table
from strata.sources.workspace import new_workspace


def land_feed(feed: DataFrame, path: str) -> None:
    """Append feed rows as JSON records (the five fields, nulls kept) under the date
    folders given by their year, month and day columns, zero-padded."""
    records = feed.select(
        feed_records(BRONZE_FIELDS).alias("record"),
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
        F.lpad(F.col("day").cast("string"), 2, "0").alias("day"),
    )
    write_bronze(records, path)


def land_bronze_files(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Land every feed row as line-delimited JSON under year=YYYY/month=MM/day=DD and
    read the files back with the fixed schema, folder values as text."""
    path = f"{workspace or new_workspace(spark, 'landing')}/bronze"
    land_feed(table(spark, tables_dir, "post_feed"), path)
    landed = read_bronze(spark, path, FEED_SCHEMA, partitions_as_text=True)
    return landed.select(*PARTITIONS, *BRONZE_FIELDS)


def land_records(records: DataFrame, path: str, run_ts: datetime | str, record_col: str = "record") -> None:
    """Stamp JSON object records (text) with the run time as _ingestion_time and append
    them under the date folders of the run time."""
    when = timestamp_literal(run_ts)
    stamped = records.select(set_field(F.from_json(record_col, "map<string,variant>"), STAMP_FIELD, utc_text(when)).alias("record"))
    parts = date_partition_values(when)
    write_bronze(stamped.select("record", *[c.alias(n) for n, c in parts.items()]), path)


def round_trip(spark: SparkSession, records: DataFrame, path: str, run_ts: datetime | str, schema: StructType) -> DataFrame:
    """Land records stamped with run_ts, then read them back with a fixed schema."""
    land_records(records, path, run_ts)
    return read_bronze(spark, path, schema)
