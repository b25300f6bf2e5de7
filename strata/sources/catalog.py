"""Named Parquet tables in one folder: <folder>/<name>.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table name from folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table name from folder as a stream of its files, with the table's schema.

    A table stored as a directory streams its files as they arrive. A table stored as
    a single file is matched with a one-file pattern under its folder, since a file
    stream needs a directory to watch.
    """
    base = folder.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        return reader.option("basePath", base).parquet(f"{base}/{name}.parque[t]")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p))
