"""SentencePiece encoding that keeps every piece's place in the original text, and decoding.

A text is first normalised by the rules compiled into the model file: at each position the
longest rule that matches is applied, and every byte written remembers the byte it came from.
The normalised text is then split into pieces, and each piece is projected back over that
alignment to a span of bytes of the text as given.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from strata.llm.batches import read_table, spans_by_size

SPACE = "▁"


class CharacterMap:
    """The compiled normalisation rules of a model: a double-array trie over UTF-8 bytes whose
    leaves point at null-terminated replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest rule that matches at `start`."""
        units, found = self.units, None
        node = self._child(0, units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            unit = units[node]
            if unit & 0x800000FF != text[at]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = at + 1 - start, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, where = found
        return length, self.replacements[where : self.replacements.index(b"\0", where)]

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 1 << 9) >> 6))


class Codec:
    """Encodes and decodes with one SentencePiece model file."""

    def __init__(self, model_file: str):
        self.model_file = model_file
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(model.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        if model.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces:
            raise ValueError("models that mark spaces at word ends or not at all are not supported")
        kinds = model.SentencePiece
        self.symbols = [p.piece.encode() for p in model.pieces if p.type == kinds.USER_DEFINED]
        self.digits = [str(i) for i in range(len(model.pieces))]
        #: Normalised bytes under each piece; 0 if these depend on the text.
        self.widths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.UNKNOWN else len(p.piece.encode()) for p in model.pieces])
        self.is_byte = np.array([p.type == kinds.BYTE for p in model.pieces])
        for rule in ("precompiled_charsmap", "normalization_rule_tsv"):
            model.normalizer_spec.ClearField(rule)
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

    def __reduce__(self):
        return Codec, (self.model_file,)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the place in the
        original bytes."""
        if self.map is None and not self.rules.remove_extra_whitespaces and not self.symbols:
            return self._escaped(text)
        source, out, origin = text.encode(), bytearray(), []
        trim = self.rules.remove_extra_whitespaces
        at, space = 0, SPACE.encode()
        after_space = trim
        while at < len(source):
            length, new = self._step(source, at)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not origin and self.rules.add_dummy_prefix:
                    out += space
                    origin += [at] * len(space)
                written = new.replace(b" ", space)
                out += written
                origin += [at] * len(written)
                after_space = new.endswith(b" ")
            after_space = after_space and trim
            at += length
        end = at
        while trim and out.endswith(space):
            del out[-len(space) :]
            end = origin[len(out)]
            del origin[len(out) :]
        return out.decode(), np.array([*origin, end], np.int64)

    def _step(self, source: bytes, at: int) -> tuple[int, bytes]:
        symbol = max((s for s in self.symbols if source.startswith(s, at)), key=len, default=None)
        if symbol:
            return len(symbol), symbol
        if self.map and (rule := self.map.longest(source, at)):
            return rule
        length = _character_bytes(source[at])
        return length, source[at : at + length]

    def _escaped(self, text: str) -> tuple[str, np.ndarray]:
        """Normalisation by a model without rules: only spaces are rewritten."""
        if not text:
            return "", np.zeros(1, np.int64)
        source = np.frombuffer(text.encode(), np.uint8)
        copies = np.where(source == ord(" "), len(SPACE.encode()), 1)
        origin = np.repeat(np.arange(len(source)), copies)
        prefix = SPACE if self.rules.add_dummy_prefix else ""
        return prefix + text.replace(" ", SPACE), np.concatenate([np.zeros(len(prefix.encode()), np.int64), origin, [len(source)]])

    def encode(self, text: str | None) -> Encoding:
        """The pieces' ids as the sentencepiece library gives them, without begin or end ids,
        and the span of original UTF-8 bytes under each. A null text is an empty one.

        A character that is spelled out in byte pieces belongs to the last of them; the others
        are empty spans at its start.
        """
        normal, origin = self.normalise(text or "")
        ids = self.splitter.encode(normal)
        pieces = np.array(ids, np.int64)
        widths = self.widths[pieces]
        if not widths.all():
            found = self.splitter.encode(normal, return_type="proto").pieces
            widths = np.array([p.end - p.begin for p in found], np.int64)
        ends = np.cumsum(widths)
        begins = ends - widths
        spelled = np.flatnonzero(self.is_byte[pieces])
        if len(spelled) and widths.all():
            raw = np.frombuffer(normal.encode() + b" ", np.uint8)
            starts = np.flatnonzero(raw & 0xC0 != 0x80)
            at = np.searchsorted(starts, begins[spelled], "right")
            last = starts[at] == ends[spelled]
            begins[spelled] = starts[at - 1]
            ends[spelled] = np.where(last, starts[at], starts[at - 1])
        return Encoding(ids, origin[begins], origin[ends])

    def joined(self, ids: list[int]) -> str:
        """The ids in decimal, joined by commas."""
        return ",".join([self.digits[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@dataclass
class Encoding:
    """Ids of a text's pieces, and where each begins and ends in the text's UTF-8 bytes."""

    ids: list[int]
    begins: np.ndarray
    ends: np.ndarray


def _character_bytes(first: int) -> int:
    """Bytes of the UTF-8 character that starts with the byte `first`."""
    return 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


_codecs: dict[str, Codec] = {}


def codec(model_file: str) -> Codec:
    """The codec of a model file, loaded once per process."""
    if model_file not in _codecs:
        _codecs[model_file] = Codec(model_file)
    return _codecs[model_file]


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "pieces") -> DataFrame:
    """`docs` with a new column `into`: an array of (id, begin, end) with byte offsets into the
    text's UTF-8 form. Null and empty texts have no pieces. An older column of that name is replaced; `into` can
    name another one."""

    @F.pandas_udf("array<struct<id: int, begin: long, end: long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = map(codec(model_file).encode, texts)
            yield pd.Series([[{"id": i, "begin": b, "end": e} for i, b, e in zip(x.ids, x.begins.tolist(), x.ends.tolist(), strict=True)] for x in found])

    return docs.withColumn(into, pieces(F.col(text_col)))


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "pieces.id", into: str = "decoded") -> DataFrame:
    """`docs` with a new column `into`: the text that an array of piece ids stands for. An
    older column of that name is replaced; `into` can name another one."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield pd.Series([codec(model_file).decode([int(i) for i in a]) if a is not None else None for a in arrays], dtype=object)

    return docs.withColumn(into, decoded(F.col(ids)))


def round_trip(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text where it is read, without shuffling or returning it.

    Per row: the id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text), spans_sha256 (of each piece's end in the original
    bytes, as little-endian 64-bit integers) and n_bytes, the bytes that the spans cover.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model_file)
        for batch in batches:
            out = []
            for key, text in zip(batch["id"].astype("Int64"), batch["text"], strict=True):
                found = own.encode(text)
                parts = own.joined(found.ids).encode(), own.decode(found.ids).encode(), found.ends.astype("<i8").tobytes()
                covered = int((found.ends - found.begins).sum())
                out.append((key, len(found.ids), *(hashlib.sha256(x).hexdigest() for x in parts), covered))
            result = pd.DataFrame(out, columns=[id_col, "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256", "n_bytes"])
            yield result.astype({id_col: "Int64"})

    schema = f"`{id_col}` long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string, n_bytes long"
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(digests, schema)


def token_ids(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training input: per row the id, n_tokens, ids (the pieces' ids) and lossless, whether
    decoding them gives the text back."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model_file)
        for batch in batches:
            for start, end in spans_by_size([len(t or "") for t in batch["text"]], 4_000_000):
                part = batch.iloc[start:end]
                found = [own.encode(t).ids for t in part["text"]]
                same = [own.decode(ids) == (t or "") for ids, t in zip(found, part["text"], strict=True)]
                columns = {id_col: part["id"].to_numpy(), "n_tokens": [len(x) for x in found], "ids": [np.array(x, np.int32) for x in found], "lossless": same}
                yield pd.DataFrame(columns).astype({id_col: "Int64"})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encoded, f"`{id_col}` long, n_tokens long, ids array<int>, lossless boolean")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip(read_table(spark, tables_dir, "documents"), model_file)
