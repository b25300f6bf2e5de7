"""Ranked lexical search turned round: the queries are indexed, and the documents stream past.

An inverted index over the queries' terms goes to every task. Each document's term counts are
looked up in it and raise the scores of the queries that hold those terms; a task keeps only the best
documents of each query in a heap, and the tasks' heaps are merged. No index over the documents is
built, and nothing but small heaps is shuffled.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import read_table

#: For each byte what stands for it in a term: ASCII letters in lower case, a space for what ends terms.
_TERM_BYTES = b"".join(bytes([b]).lower() if b > 127 or chr(b).isalnum() else b" " for b in range(256))
PIECE_BYTES = 1 << 20
#: Scores that are worked out at a time.
SCORES_AT_ONCE = 1 << 20


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text. Terms are runs of letters, digits and characters
    outside ASCII; only A-Z are lower-cased."""
    counts: Counter[bytes] = Counter()
    data, start = (text or b"").translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


@dataclass
class QueryIndex:
    """For every term of the queries, the queries that hold it and how often they do.

    Postings of term t are those from starts[t] to starts[t + 1].
    """

    items: list
    terms: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray
    times: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, bytes | None]]) -> QueryIndex:
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            for term, times in term_counts(text).items():
                postings.setdefault(term, []).append((number, times))
        flat = np.array([p for found in postings.values() for p in found], np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *(len(found) for found in postings.values())])
        return cls([item for item, _ in items], {t: n for n, t in enumerate(postings)}, starts, flat[:, 0], flat[:, 1])

    def hits(self, counts: Counter[bytes]) -> tuple[list[int], list[int]]:
        """Numbers and counts of the terms that a document shares with the queries."""
        shared = counts.keys() & self.terms.keys()
        return [self.terms[t] for t in shared], [counts[t] for t in shared]


@dataclass
class CorpusCounts:
    """Documents with a term, their terms in all, and documents per term of the queries."""

    documents: int
    length: int
    holding: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Rare terms weigh more: floor(1000 ln((2N + 2) / (2 df + 1)))."""
        return np.array([floor(1000 * log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding.tolist()], np.int64)


def corpus_counts(texts: DataFrame, sent) -> CorpusCounts:
    """Counted over the column `text` (binary) of all rows, for the terms of a broadcast index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, documents, length = sent.value, 0, 0
        holding = np.zeros(len(index.terms), np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts = term_counts(text.as_py())
                documents, length = documents + bool(counts), length + counts.total()
                holding[index.hits(counts)[0]] += 1
        some = np.flatnonzero(holding)
        # the two totals come under numbers that no term has
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *some], pa.int64()), pa.array([documents, length, *holding[some]], pa.int64())], names=["term", "n"])

    found = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r["term"]: r["n"] for r in found.collect()}
    return CorpusCounts(totals.get(-1, 0), totals.get(-2, 0), np.array([totals.get(t, 0) for t in range(len(sent.value.terms))], np.int64))


class Heaps:
    """The `k` best documents of every query so far: highest score, then smallest id."""

    def __init__(self, index: QueryIndex, corpus: CorpusCounts, k: int):
        self.index, self.corpus, self.k, self.weights = index, corpus, k, corpus.weights
        self.best: list[list[tuple[int, int]]] = [[] for _ in index.items]
        self.least = np.ones(len(index.items), np.int64)  # what a document must score to enter
        self.clear()

    def clear(self) -> None:
        self.ids, self.terms, self.counts, self.sizes, self.lengths = [], [], [], [], []

    def add(self, doc_id: int, counts: Counter[bytes]) -> None:
        terms, times = self.index.hits(counts)
        if terms:
            self.ids.append(doc_id)
            self.terms += terms
            self.counts += times
            self.sizes.append(len(terms))
            self.lengths.append(counts.total())
            if len(self.ids) * len(self.best) >= SCORES_AT_ONCE:
                self.score()

    def score(self) -> None:
        """Score the documents added since the last call and let the best into the heaps."""
        if not self.ids:
            return
        index, corpus = self.index, self.corpus
        damping = [8 * (25 + 75 * n * corpus.documents // corpus.length) for n in self.lengths]
        terms, counts = np.array(self.terms), np.array(self.counts, np.int64)
        doc = np.repeat(np.arange(len(self.ids)), self.sizes)
        worth = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + np.array(damping, np.int64)[doc]))
        scores = np.zeros((len(self.ids), len(self.best)), np.int64)
        width = index.starts[terms + 1] - index.starts[terms]
        step = max(1, 4 * SCORES_AT_ONCE // int(width.max()))
        for a in range(0, len(terms), step):
            wide = width[a : a + step]
            first = np.repeat(index.starts[terms[a : a + step]] - np.cumsum(wide) + wide, wide)
            posting = first + np.arange(wide.sum())
            np.add.at(scores, (np.repeat(doc[a : a + step], wide), index.holders[posting]), np.repeat(worth[a : a + step], wide) * index.times[posting])
        for at, item in np.argwhere(scores >= self.least):
            heap, entry = self.best[item], (int(scores[at, item]), -self.ids[at])
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]
        self.clear()


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): for each query its `k` best documents, best first, equal
    scores by ascending id. Documents that share no term with it aren't listed.

    A query that comes in several equal rows is answered once; of queries that share an id each
    text gets its own ranks. Documents without an id count in the statistics but aren't ranked.
    Queries are broadcast in blocks of at most `block_bytes` of text, each of which takes two
    passes over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(queries.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("binary")).distinct(), block_bytes):
        ranked = ranked.unionByName(_rank_block(texts, QueryIndex.build(block), k))
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def _blocks(queries: DataFrame, size: int) -> Iterator[list[tuple[int, bytes | None]]]:
    block, total = [], 0
    for item, text in queries.toLocalIterator():
        if block and total + len(text or b"") > size:
            yield block
            block, total = [], 0
        block.append((item, None if text is None else bytes(text)))
        total += len(text or b"")
    if block:
        yield block


def _rank_block(texts: DataFrame, index: QueryIndex, k: int) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast(index)
    corpus = corpus_counts(texts, sent)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(sent.value, corpus, k)
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                if doc_id is not None:
                    heaps.add(doc_id, term_counts(text.as_py()))
        heaps.score()
        found = [(item, score, -doc) for item, heap in enumerate(heaps.best) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3, names=["item", "score", "doc_id"])

    best = texts.mapInArrow(search, "item long, score long, doc_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = texts.sparkSession.createDataFrame(list(enumerate(index.items)), "item long, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return rank_documents(docs.select("doc_id", "text"), items)
