"""Benchmark decontamination: test items that occur in documents, allowing for small edits.

A test item that occurs with at most k character edits keeps at least one of any k+1 pieces
unchanged. So each item is cut into k+1 pieces, all pieces are searched at once with an
Aho-Corasick automaton, and each hit is verified with Myers' bit-parallel edit distance
over the text around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table

_WORDS = re.compile(r"[^\W_]+")


def canonical(text: str | None) -> str:
    """Lower-case letters and digits with single spaces between words, so that case,
    punctuation and line breaks don't hide a copy."""
    return " ".join(_WORDS.findall((text or "").lower()))


def occurrence_distance(pattern: str, text: str, most: int) -> int | None:
    """The least edit distance between `pattern` and any substring of `text`, or None if it
    exceeds `most` (Myers' bit vectors, one machine-independent integer per column)."""
    m = len(pattern)
    if not m:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    ones, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best = ones, 0, m, m
    for c in text:
        eq = places.get(c, 0)
        vertical = eq | minus
        horizontal = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | (ones & ~(horizontal | plus)), plus & horizontal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & ones, (down << 1) & ones
        plus, minus = down | (ones & ~(vertical | up)), up & vertical
    return best if best <= most else None


class ItemIndex:
    """All pieces of a bounded block of test items in one automaton. Items shorter than `whole_chars`
    match only as whole words and without edits."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, whole_chars: int = 0):
        self.whole_chars = whole_chars
        self.items = [(item_id, text, int(len(text) * error_rate) if len(text) >= whole_chars else 0) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                places.setdefault(text[start:end], []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """Item number to least distance, for the items that occur in a canonical text."""
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, found) in self.automaton.iter(text):
            for n, offset in found:
                if best.get(n) == 0:
                    continue
                _, item, budget = self.items[n]
                start = end + 1 - length - offset
                if (n, start) in tried:
                    continue
                tried.add((n, start))
                if len(item) < self.whole_chars:
                    if f" {item} " in f" {text[max(0, start - 1) : end + 2]} ":
                        best[n] = 0
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[n] = 0
                    continue
                window = text[max(0, start - budget) : start + len(item) + budget]
                distance = occurrence_distance(item, window, budget)
                if distance is not None:
                    best[n] = min(distance, best.get(n, distance))
        return best


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        text = canonical(row["text"])
        if row["item"] is None or not text:
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row["item"], text))
        size += len(text)
    if block:
        yield block


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.05,
    whole_chars: int = 20,
    block_chars: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, item_id, distance) for every test item that occurs anywhere in a document with at
    most `error_rate` edits per character, both in canonical form.

    Items shorter than `whole_chars` have to occur as whole words and without edits. Null ids and null
    or empty texts match nothing. The items are sent to the tasks in blocks of at most
    `block_chars`, each a pass over the documents, so a benchmark of any size fits. Documents
    aren't shuffled. Repeated documents are reported as often as given, repeated items once.
    """
    wanted = items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = f"`{id_col}` long, item_id long, distance int"
    spark, out = docs.sparkSession, None
    for block in _blocks(wanted, block_chars):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            index = ItemIndex(sent.value, error_rate, whole_chars)
            for batch in batches:
                found = []
                for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                    for n, distance in index.matches(canonical(text)).items():
                        found.append((doc_id, index.items[n][0], distance))
                yield pd.DataFrame(found, columns=[id_col, "item_id", "distance"])

        part = texts.mapInPandas(search, schema)
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and its edit distance."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no test item; rows with a null id stay unjudged."""
    leaks = contaminated(docs, items, id_col=id_col, text_col=text_col).select(F.col(id_col).alias("leaked_id"))
    return docs.join(leaks, docs[id_col] == leaks["leaked_id"], "left_anti")
