"""Token counts of whole texts, with huge texts encoded chunk by chunk.

Encoding takes memory for every token at once, so a huge text is cut into overlapping chunks.
A tokenizer first splits text into words and never merges across their borders, and where it
starts a word it depends only on what follows. So once two neighbouring chunks have a word border at the
same place, and enough text follows it in the first chunk to have decided the words before,
both agree from there on: the counts are spliced at that border. If an overlap holds no such
border, it is widened.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.batches import read_table
from strata.llm.sentencepiece_codec import codec

#: How byte-level tokenizers split text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of Latin script, whose characters have the same classes in every version of Unicode.
_LATIN = re.compile(r"[\t-\r -~\xa1-\u017f\u2010-\u2027]*")


def _byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Counter:
    """Counts tokens with one tokenizer file: .json of tokenizers or .model of sentencepiece."""

    def __init__(self, file: str, chunk_chars: int = 32_768, overlap_chars: int = 256):
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.pieces = codec(file).processor if file.endswith(".model") else None
        if self.pieces:
            return
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        with open(file, encoding="utf-8") as f:
            parts = json.load(f)
        split, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        #: Whether a word's start depends on the text after it alone, as splicing needs.
        self.splits = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts["normalizer"]
            and not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in added)
        )
        #: What has to follow a border in a chunk: a whole special token, or what ends a word.
        self.margin = max([4, *(len(x["content"]) for x in added)])
        self.ranked = self._ranked(parts) if self.splits else None

    @staticmethod
    def _ranked(parts: dict) -> tiktoken.Encoding | None:
        """The same tokenizer for the faster tiktoken library, if ids are in order of merging."""
        model, special = parts["model"], {x["content"]: x["id"] for x in parts["added_tokens"]}
        vocabulary = {k: v for k, v in model["vocab"].items() if k not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = [vocabulary.get(m) for m in merged]
        if model["type"] != "BPE" or model.get("ignore_merges") or len(vocabulary) != 256 + len(ids) or ids != sorted(set(ids) - {None}):
            return None
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def borders(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Offsets at which words of a chunk start, and the tokens before each; the last is
        the chunk's end."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        # a special token belongs to no word; it is one by itself
        marks = [n if word is None else -1 - word for n, word in enumerate(found.word_ids)]
        offsets = found.offsets
        first = [n for n in range(1, len(marks)) if marks[n] != marks[n - 1]]
        return np.array([0, *(offsets[n - 1][1] for n in first), len(text)]), np.array([0, *first, len(marks)])

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, without begin, end or added special tokens; special strings
        in the text count as the library's default has it. A null text has none."""
        if not text:
            return 0
        if self.pieces:
            return len(self.pieces.encode(text))
        if self.splits and len(text) > self.chunk_chars:
            return self._spliced(text)
        if self.ranked and _LATIN.fullmatch(text):
            return len(self.ranked.encode(text, allowed_special="all"))
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def _spliced(self, text: str) -> int:
        total, start = 0, 0
        size = self.chunk_chars
        places, before = self.borders(text[:size])
        done = 0  # tokens of the current chunk that lie before its splice
        while start + size < len(text):
            overlap = self.overlap_chars
            while True:
                begin = max(start + size - overlap, start + 1)
                length = self.chunk_chars + overlap
                next_places, next_before = self.borders(text[begin : begin + length])
                decided = places[places <= size - self.margin] + start
                common = np.intersect1d(decided[decided > begin], next_places[1:] + begin)
                if len(common) or begin == start + 1:
                    break
                overlap *= 2
            if not len(common):  # one word fills the whole chunk: take a larger one
                size *= 2
                places, before = self.borders(text[start : start + size])
                continue
            at = common[-1]
            total += int(before[np.searchsorted(places, at - start)]) - done
            done = int(next_before[np.searchsorted(next_places, at - begin)])
            start, size, places, before = begin, length, next_places, next_before
        return total + int(before[-1]) - done


_counters: dict[tuple, Counter] = {}


def counter(file: str, chunk_chars: int, overlap_chars: int) -> Counter:
    """A counter loaded once per process."""
    key = file, chunk_chars, overlap_chars
    if key not in _counters:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        _counters[key] = Counter(*key)
    return _counters[key]


def count_tokens(
    docs: DataFrame,
    file: str,
    limit: int = 512,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) per row: the text's UTF-8 size, its tokens, and
    whether these exceed `limit`. A null text counts as empty."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(file, chunk_chars, overlap_chars)
        for texts in batches:
            yield pd.Series([own.count(t) for t in texts], dtype="int64")

    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    counted = docs.select(F.col(id_col), size.alias("n_bytes"), tokens(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Tokens of every document."""
    file = file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), file)
