"""Nearest neighbours by cosine through multi-index hashing of learned binary codes.

Vectors are centred, rotated so that the signs of their coordinates lose little, and reduced
to these signs. The codes are cut into substrings, each with an index of its own. If two codes
differ in at most r bits, they differ in at most r/m (rounded down) bits of one of m substrings,
so probing every substring with that many flips finds all codes within r. Those are ranked by
the original vectors. The score of the k-th bounds the bits in which a nearer vector can differ;
a query searched less far than that is searched again, so no neighbour is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import read_table


@dataclass
class BinaryCodes:
    """A centre and a rotation (dimensions by bits), learned on a sample."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, vectors: np.ndarray, bits: int, rounds: int = 30) -> BinaryCodes:
        """Principal directions, then the rotation under which coordinates lie closest to
        their signs (iterative quantisation)."""
        centre = vectors.mean(axis=0)
        _, _, axes = np.linalg.svd(vectors - centre, full_matrices=True)
        reduced = (vectors - centre) @ axes[:bits].T
        width = reduced.shape[1]
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
            turn = (left @ right).T
        return cls(centre, axes[:bits].T @ turn)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The rotated coordinates of vectors, made unit length first."""
        return (vectors / np.linalg.norm(vectors, axis=1)[:, None] - self.centre) @ self.rotation

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bits per vector."""
        return self.places(vectors) > 0


class CodeIndex:
    """Posting lists of a block of codes for every value of every substring."""

    def __init__(self, codes: np.ndarray, substrings: int):
        self.codes = _words(codes)
        self.parts = np.array_split(np.arange(codes.shape[1]), substrings)
        self.lists = []
        for part in self.parts:
            values = codes[:, part] @ (1 << np.arange(len(part)))
            starts = np.searchsorted(np.sort(values), np.arange((1 << len(part)) + 1))
            self.lists.append((np.argsort(values, kind="stable"), starts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Numbers of all codes that differ from `code` in at most `radius` bits."""
        flips, wanted = radius // len(self.parts), _words(code[None])
        if radius >= len(code):
            return np.arange(len(self.codes))
        if 2 * flips >= len(self.parts[0]):  # most values would be probed: comparing all codes is faster
            return np.flatnonzero(np.bitwise_count(self.codes ^ wanted).sum(axis=1, dtype=np.int64) <= radius)
        seen = np.zeros(len(self.codes), bool)
        for part, (order, starts) in zip(self.parts, self.lists, strict=True):
            value = int(code[part] @ (1 << np.arange(len(part))))
            for probe in value ^ _flips(len(part), min(flips, len(part))):
                seen[order[starts[probe] : starts[probe + 1]]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ wanted).sum(axis=1, dtype=np.int64) <= radius]


def _words(codes: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(codes, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


@lru_cache
def _flips(bits: int, most: int) -> np.ndarray:
    """All masks of `bits` bits with at most `most` set."""
    return np.array([sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)])


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def cosines(vectors: np.ndarray, sizes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row, of length `sizes`, with `query`; equal rows get equal values wherever they stand."""
    return (vectors * query).sum(axis=1) / (sizes * np.sqrt((query * query).sum()))


def usual_radius(codes: BinaryCodes, sample: np.ndarray, k: int, share: float = 0.99, queries: int = 200) -> int:
    """The Hamming radius that holds `share` of the true k nearest neighbours of rows drawn from
    all of the sample: how far a first search goes."""
    bits, sizes, apart = codes.encode(sample), lengths(sample), []
    for q in np.random.default_rng(0).choice(len(sample), min(queries, len(sample)), replace=False):
        score = cosines(sample, sizes, sample[q])
        score[q] = -np.inf
        near = np.argsort(-score)[: min(k, len(sample) - 1)]
        apart.extend((bits[near] != bits[q]).sum(axis=1))
    return int(np.quantile(apart, share, method="higher")) if apart else 0


def secure_radius(place: np.ndarray, score: float) -> int:
    """The most bits in which the code of a vector with at least cosine `score` can differ from
    that of a query at `place`. Unit vectors lie 2 - 2 cos apart, squared, and a coordinate with
    another sign takes at least its own square of that."""
    return int(np.searchsorted(np.cumsum(np.sort(place * place)), 2 - 2 * score + 1e-9, side="right"))


def search_block(index: CodeIndex, own: np.ndarray, table: np.ndarray, sizes: np.ndarray, unit: np.ndarray, query: int, vector: np.ndarray, place: np.ndarray, k: int, radius: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the k rows of a block that are nearest to a query, among those of at least
    cosine `floor`; rows below may be missing. The search starts with `radius` and widens until that is certain.
    Single-precision products with `unit`, the rows made unit length, spare most rows below `floor` the exact measure."""
    radius = min(radius, secure_radius(place, floor))
    towards, slack = (vector / np.sqrt(vector @ vector)).astype(np.float32), 1e-6 * (len(vector) + 10)
    while True:
        near = index.within(place > 0, radius)
        near = near[(unit[near] @ towards >= floor - slack) & (own[near] != query)]
        score = cosines(table[near], sizes[near], vector)
        best = np.lexsort((own[near], -score))
        best = best[np.sort(np.unique(own[near][best], return_index=True)[1])][:k]
        needed = secure_radius(place, max(floor, score[best[-1]]) if len(best) == k else floor)
        if radius >= needed:
            return own[near][best], score[best]
        radius = needed


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    bits: int = 64,
    substrings: int = 8,
    sample_rows: int = 4000,
    block_rows: int = 250_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): for each row of `queries` its `k` nearest rows of `vectors`
    by cosine, nearest first, ties to the smaller id; fewer if there aren't as many.

    Vectors that are null or zero, hold null or non-finite components or differ in length
    from most take no part, nor do rows with a null id; a row is never its own neighbour,
    and repeated rows count once. Codes and the first radius are learned on about `sample_rows` rows.

    Every row is indexed, in blocks of up to about `block_rows` that each fit into one task. A block is
    indexed once and all queries stream past it, so memory doesn't grow with their number. Every query's
    k-th cosine within the sample tells all blocks how near a row must be to matter.
    """
    spark = vectors.sparkSession
    usual = vectors.agg(F.mode(F.size(vector_col)).alias("n"), F.count(vector_col).alias("rows")).first()
    stored = {df.schema[vector_col].dataType.elementType.typeName() for df in (vectors, queries)}
    number = "float" if stored == {"float"} else "double"

    def valid(rows: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        fit = (F.size(v) == F.lit(usual["n"])) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col(id_col).cast("long").alias("id"), v.cast(f"array<{number}>").alias("v")).where(F.col("id").isNotNull() & fit & F.exists(v, lambda x: x != 0))

    rows = valid(vectors)
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < min(1.0, sample_rows / max(usual["rows"], 1)) * 1_000_000
    drawn = {r["id"]: r["v"] for r in rows.where(chance).toLocalIterator()}
    if not drawn:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    sample_ids, sample = np.array(list(drawn)), np.array(list(drawn.values()))
    sample_sizes = lengths(sample)
    codes = BinaryCodes.learn(sample / sample_sizes[:, None], min(bits, sample.shape[1]))
    radius = usual_radius(codes, sample, k)

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries with their k-th best cosine in the sample, or -1 if it holds fewer rows."""
        for batch in batches:
            floors = []
            for query, vector in zip(batch["id"], batch["v"], strict=True):
                score = cosines(sample, sample_sizes, vector.astype(float))[sample_ids != query]
                floors.append(np.partition(score, -k)[-k] if len(score) >= k else -1.0)
            yield batch.assign(floor=np.array(floors, float))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Results of each block. Its vectors come first, then the queries."""
        current, held, block = None, [], None
        for batch in batches:
            for number, part in batch.groupby("block"):
                if number != current:
                    current, held, block = number, [], None
                own, wanted = part[part["floor"].isna()], part[part["floor"].notna()]
                if len(own):
                    table = np.stack(own["v"].to_numpy())
                    exact = table.astype(float)
                    size = lengths(exact)
                    held.append((own["id"].to_numpy(), table, size, (exact / size[:, None]).astype(np.float32), codes.encode(exact)))
                if not len(wanted) or not (held or block):
                    continue
                if block is None:
                    *columns, signs = (np.concatenate(c) for c in zip(*held, strict=True))
                    held, block = [], (CodeIndex(signs, substrings), *columns)
                asked, found = np.stack(wanted["v"].to_numpy()).astype(float), []
                for query, vector, place, floor in zip(wanted["id"], asked, codes.places(asked), wanted["floor"], strict=True):
                    near, score = search_block(*block, query, vector, place, k, radius, floor)
                    found.append((np.full(len(near), query), near, score))
                yield pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    blocks = max(-(-usual["rows"] // block_rows), spark.sparkContext.defaultParallelism)
    asked = valid(queries).dropDuplicates(["id"]).mapInPandas(with_floor, f"id long, v array<{number}>, floor double")
    everywhere = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = rows.select("id", "v", F.lit(None).cast("double").alias("floor"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    # nulls sort first, so a block's vectors come before the queries
    beside = spread.unionByName(everywhere).repartitionById(blocks, "block").sortWithinPartitions("block", F.col("floor").asc_nulls_first())
    parts = beside.mapInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = parts.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
