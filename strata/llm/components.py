"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import saved


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame, join: str | None = None, store: Callable[[DataFrame], DataFrame] = saved) -> DataFrame:
    """(node, root) for every node of `edges` (two columns of one orderable type) that is not
    itself its component's smallest node; `root` is that smallest node.

    Alternates two contractions until the edges stop changing: every node links its larger
    neighbours to its smallest one, then links itself and its smaller neighbours to the
    smallest of them. Chains shrink geometrically, so a path of n nodes takes about log n
    rounds. Minima are pre-aggregated, and a hub's edges join against one row, which
    adaptive execution can split. Rows with a null end and self-links are ignored.
    `join` is a join hint for Spark, such as "merge" to send no side through the driver;
    `store` keeps the edges of each round.
    """
    a, b = edges.columns
    hinted = (lambda df: df.hint(join)) if join else (lambda df: df)
    current = store(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    before = _checksum(current)
    while True:
        both = current.select(F.col("high").alias("n"), F.col("low").alias("v")).unionByName(
            current.select(F.col("low").alias("n"), F.col("high").alias("v"))
        )
        lowest = both.groupBy("n").agg(F.least(F.min("v"), F.col("n")).alias("m"))
        large = both.where("v > n").join(hinted(lowest), "n").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("m"))
        moved = large.join(hinted(smallest), "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        current = store(moved.unionByName(smallest.select("high", F.col("m").alias("low"))).distinct())
        after = _checksum(current)
        if after == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = after
