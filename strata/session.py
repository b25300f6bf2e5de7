"""Spark settings these jobs are written for.

Adaptive execution re-plans each stage from real sizes: it coalesces small shuffle
partitions, splits skewed sort-merge join partitions and turns joins with a small
measured side into broadcasts. Shuffle partitions start high (one per ~advisory size
of the largest shuffle) and adaptive execution merges them down.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(shuffle_partitions: int = 2000, advisory_mb: int = 128) -> dict[str, str]:
    """Settings for large runs; shuffle_partitions should be about the largest shuffle's
    size divided by advisory_mb."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{advisory_mb}m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def configure(builder: SparkSession.Builder, **kwargs) -> SparkSession.Builder:
    """Apply recommended_settings(**kwargs) to a session builder."""
    for key, value in recommended_settings(**kwargs).items():
        builder = builder.config(key, value)
    return builder
