"""Shared helpers: bounded work inside Python tasks, and frames cut from their lineage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.workspace import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The frame computed once and stored in the shared checkpoint folder, so that later
    steps reread it and a lost executor costs no more than its own partitions."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def spans_by_size(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence of sizes into consecutive (start, end) runs of at most `limit` in
    sum; one item larger than the limit is a run of its own."""
    start = total = 0
    for at, size in enumerate(sizes):
        if at > start and total + size > limit:
            yield start, at
            start, total = at, 0
        total += size
    if len(sizes):
        yield start, len(sizes)


def spread_join(rows: DataFrame, counts: DataFrame, keys: list[str], by: list[str], carry: Sequence[str] = (), most: int = 20_000) -> DataFrame:
    """`rows` whose keys are in `counts`, with its columns `carry` and their shard. `counts` holds each key
    once, with the number n of its rows. A key with more than `most` rows, and more than a thousandth of
    all, is split into shards by the columns `by`, so that no task gets all its rows. Such keys
    are sent to every task; there are under a thousand."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where(F.col("n") > max(most, total // 1000)).select(*keys, ((F.col("n") / most).cast("int") + 1).alias("shards"))
    shards = F.coalesce("shards", F.lit(1))
    split = rows.join(F.broadcast(common), keys, "left").withColumn("shard", F.pmod(F.xxhash64(*by), shards).cast("int")).drop("shards")
    wanted = counts.join(F.broadcast(common), keys, "left").select(*keys, *carry, F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"))
    return split.join(wanted, [*keys, "shard"])
