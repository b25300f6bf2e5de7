"""Token ids of a text collection, stored as ORC files in the order of the documents.

A file's columns hold integers run by run, so counts and ids take few bytes. Its stripes are read
by separate tasks. Stripe and row-group statistics and a Bloom filter on the document id let a
reader that asks for some documents skip the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import read_table, spans_by_size
from strata.llm.token_counts import _LATIN, Counter, counter
from strata.sources.workspace import new_workspace

#: White space after another character: byte-level tokenizers never join the two.
_BREAK = re.compile(r"\S(?=[ \n])")
PIECE_CHARS = 1_000_000


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of a text of about `size` characters that are tokenized alike apart and together."""
    start = 0
    while len(text) - start > size and (found := _BREAK.search(text, start + size)):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def encode(own: Counter, text: str) -> np.ndarray:
    """Ids of a whole text as its tokenizer gives them, without added special tokens."""
    if own.ranked and _LATIN.fullmatch(text):
        return own.ranked.encode_to_numpy(text, allowed_special="all")
    parts = pieces(text) if own.splits else [text]
    return np.concatenate([np.array(own.tokenizer.encode(part, add_special_tokens=False).ids, np.uint32) for part in parts])


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    stripe_bytes: int = 64 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append `end_id`, and write the ids under `path` in ascending order of
    the document ids, null first. A null text counts as empty. Of rows that share an id all are kept.

    Texts are put in order before they are encoded, so each is encoded once. A row also tells the
    part it is in and the number of ids before it there, from which read_tokens works out
    its place in the whole collection.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, before = counter(tokenizer, 32_768, 256), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last in spans_by_size(_lengths(batch["text"]), 8_000_000):
                texts = batch["text"][first:last].to_pylist()
                ids = [np.append(encode(own, text or ""), np.uint32(end_id)) for text in texts]
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = np.cumsum(sizes)
                column = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends - sizes), pa.array(sizes), column],
                    names=["doc_id", "part", "before", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(encoded, "doc_id long, part int, before long, n_tokens long, ids array<int>")
    options = {"orc.bloom.filter.columns": "doc_id", "orc.stripe.size": stripe_bytes, "orc.compress": "ZSTD"}
    rows.write.options(**options).orc(path)


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts).fill_null(0))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): the stored documents, with the number of ids before each
    in the whole collection. A filter on doc_id reaches the files."""
    rows = spark.read.schema("doc_id long, part int, before long, n_tokens long, ids array<int>").orc(path)
    # one row per written file
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = rows.join(F.broadcast(bases), "part")
    return placed.select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """`tokens` of read_tokens with the CRC-32 of each document's ids, as little-endian unsigned
    32-bit integers, in place of the ids."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, ends = np.asarray(ids.values).astype("<u4", copy=False), np.asarray(ids.offsets)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return tokens.mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents to files, read these back and tell what they hold."""
    path = f"{new_workspace(spark, 'tokens')}/orc"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id)
    return with_checksums(read_tokens(spark, path))
