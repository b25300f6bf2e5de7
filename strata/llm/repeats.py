"""Removal of long repeated byte strings, within and across documents.

Every string of `length` bytes that starts at two or more places is found exactly:

1. Each text is cut by content: the smallest hash of a 64-byte core within each window of
   `length` bytes marks an anchor. Equal strings have their anchor at the same offset, so only
   texts that share a core need comparing, and cores are counted in one pre-aggregated shuffle.
2. Anchors whose whole surroundings occur again are repeats as they are.
3. The surroundings of the others, where a repeat begins or ends, are sorted as suffixes. Their
   letters are columns of bytes rather than bytes, which makes the text to sort about 40 times
   shorter; suffixes that share four letters share most of a string.
4. Within such suffixes the bytes beyond the shared letters decide which strings are equal.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table, saved, spans_by_size, spread_join

#: Bytes that two texts have to share before their surroundings are compared.
CORE = 64
#: Columns of bytes on either side of a core; four neighbouring ones are in each string.
SIDE = 4
#: Surroundings sorted together in one task.
SHARD = 20_000
_CHUNK = 1 << 18
_STEP, _BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    return np.array([1] + [base] * 2 * _CHUNK, np.uint64).cumprod(dtype=np.uint64)


_UP, _DOWN = _powers(_STEP), _powers(_BACK)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return sums


def _hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that don't depend on where the ranges lie."""
    return _mixed((sums[end] - sums[start]) * _DOWN[start])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their places, and hashes of the core at each and of its surroundings,
    which are all strings of `length` bytes that have this anchor."""
    side, data = length - CORE, np.frombuffer(text, np.uint8)
    windows, found = len(data) - length + 1, []
    for first in range(0, windows, _CHUNK):
        low, high = max(0, first - side), min(len(data), first + _CHUNK + 2 * length)
        sums = _prefix_sums(data[low:high])
        places = np.arange(first - low, min(windows, first + _CHUNK) - low + side)
        cores = _hash(sums, places, places + CORE)
        # the lowest hash wins, and of equal ones the first
        lowest, width = cores & ~np.uint64((1 << 20) - 1) | places.astype(np.uint64), 1
        while width <= side:
            step = min(width, side + 1 - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        at = (lowest & np.uint64((1 << 20) - 1)).astype(np.int64)
        at = at[np.diff(at, prepend=-1) != 0]
        start, end = np.maximum(at - side, 0), np.minimum(at + length, high - low)
        around = _hash(sums, start, end) ^ _mixed((at - start).astype(np.uint64))
        found.append((at + low, cores[at - places[0]], around))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    places, cores, around = (np.concatenate(x) for x in zip(*found, strict=True))
    first = np.diff(places, prepend=-1) > 0  # neighbouring chunks may share an anchor
    return places[first], cores[first].view(np.int64), around[first].view(np.int64)


def suffix_array(text: list[int]) -> list[int]:
    """Suffix array of a sequence of positive integers by linear grouping.

    Suffixes are first grouped by letter. Groups are taken in descending order; each moves the
    nearest suffix to the left that lies in a lower group just above its old group, the higher
    the more suffixes of the group point to it. Afterwards a group holds the suffixes with one
    longest Lyndon prefix, and a pass over the array itself places every group's suffixes in
    order over the same pointers.
    """
    text = [*text, 0]
    n = len(text)
    letters: dict[int, list[int]] = {}
    for i, letter in enumerate(text):
        letters.setdefault(letter, []).append(i)
    starts = sorted(letters)
    members = [set(letters[x]) for x in starts]
    group = [0] * n
    for g, x in enumerate(starts):
        for i in letters[x]:
            group[i] = g
    # a last, empty group stands above all others
    members.append(set())
    lower, upper = list(range(-1, len(starts))), list(range(1, len(starts) + 2))
    before, descending, current = [-2] * n, [], len(starts) - 1
    while current >= 0:
        own = members[current]
        if own:
            descending.append(current)
        for i in own if len(own) == 1 else sorted(own):
            j = i - 1
            while j >= 0 and before[j] != -2:
                j = before[j]
            before[i] = j
        if len(own) == 1:
            moves = [(-1, group[j], [j])] if j >= 0 and len(members[group[j]]) > 1 else []
        else:
            found: dict[tuple[int, int], list[int]] = {}
            for j, times in Counter([before[i] for i in own]).items():
                if j >= 0:
                    found.setdefault((-times, group[j]), []).append(j)
            moves = [(*key, found[key]) for key in sorted(found)]
        for _, origin, moved in moves:
            if len(moved) == len(members[origin]):
                continue  # what is left of the group moves as a whole, below what went before
            new, above = len(members), upper[origin]
            members[origin].difference_update(moved)
            members.append(set(moved))
            for j in moved:
                group[j] = new
            lower.append(origin)
            upper.append(above)
            upper[origin] = lower[above] = new
        current = lower[current]
    place, total = {}, 0
    for g in reversed(descending):
        place[g] = total
        total += len(members[g])
    out, placed = [n - 1] * n, [False] * n
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[place[g]] = j
            place[g] += 1
            placed[j] = True
            j = before[j]
    return out[1:]


def shared_strings(around: list[bytes], left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers, starts, ends) of the given surroundings that hold strings of `length` bytes
    which another one has at the same distance from its core, and the byte range that these
    strings cover. `left` holds the bytes before each core. All strings of one surroundings
    overlap in the core, so their range is unbroken."""
    side = length - CORE
    column = side // SIDE
    size, width = np.array([len(x) for x in around]), side + length
    table = np.zeros((len(around), width), np.uint8)
    for n, (x, before) in enumerate(zip(around, left, strict=True)):
        table[n, side - before : side - before + len(x)] = np.frombuffer(x, np.uint8)
    low, high = side - left, side - left + size
    edges = [*(column * k for k in range(SIDE + 1)), *(length + column * k for k in range(SIDE + 1))]
    sums = np.zeros((len(table), width + 1), np.uint64)
    np.cumsum((table.astype(np.uint64) + np.uint64(1)) * _UP[:width], axis=1, out=sums[:, 1:])
    letters = np.stack([_mixed((sums[:, b] - sums[:, a]) * _DOWN[a]) for a, b in zip(edges, edges[1:], strict=False)], axis=1)
    _, names, times = np.unique(letters, return_inverse=True, return_counts=True)
    shared = times[names].reshape(letters.shape) > 1
    # a string has four letters, so only rows with four shared ones in a row are sorted
    some = np.lib.stride_tricks.sliding_window_view(shared[:, 1:-1], SIDE, axis=1).all(axis=2).any(axis=1)
    rows = np.flatnonzero(some)
    earliest, latest = np.full(len(around), width), np.full(len(around), -1)
    if not len(rows):
        return (rows,) * 3
    text = np.where(shared, names.reshape(letters.shape) + 2, 1)[rows]
    text = np.concatenate([text, np.ones((len(rows), 1), np.int64)], axis=1)
    step = text.shape[1]
    order = np.array(suffix_array(text.ravel().tolist()), np.int64)
    member, start = order // step, order % step
    for first in range(1, SIDE + 1):
        own = member[start == first]
        own = own[(text[own, first : first + SIDE] > 1).all(axis=1)]
        if not len(own):
            continue
        same = (text[own[1:], first : first + SIDE] == text[own[:-1], first : first + SIDE]).all(axis=1)
        run = np.concatenate([[0], np.cumsum(~same)])
        again = np.bincount(run)[run] > 1
        own, run = rows[own[again]], run[again].astype(np.uint64)
        for begin in range(edges[first - 1], edges[first] + 1):
            inside = (low[own] <= begin) & (begin + length <= high[own])
            some = own[inside]
            ends = [(sums[some, b] - sums[some, a]) * _DOWN[a] for a, b in ((begin, edges[first]), (edges[first + SIDE], begin + length))]
            keys = _mixed(_mixed(ends[0]) + np.uint64(3) * ends[1]) ^ _mixed(run[inside] + np.uint64(1))
            _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
            equal = some[times[which] > 1]
            earliest[equal] = np.minimum(earliest[equal], begin)
            latest[equal] = np.maximum(latest[equal], begin)
    held = np.flatnonzero(latest >= 0)
    return held, earliest[held] - low[held], latest[held] - low[held] + length


def repeated_spans(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """(text_key, start, end): byte ranges of every text that strings of `length` bytes cover
    which also start anywhere else, in the same text or another. text_key is the xxhash64 of
    the text; ranges of a text may overlap. Null and short texts have none."""
    side = length - CORE
    if side < SIDE or side % SIDE:
        raise ValueError(f"length must be {CORE} plus a multiple of {SIDE}")
    texts = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")).where("text is not null")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(text.encode(), length) for text in batch["text"]]
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[]] * 3
            key = np.repeat(batch["key"].to_numpy(), [len(x[0]) for x in found])
            yield pd.DataFrame({"key": key, "place": columns[0], "core": columns[1], "around": columns[2]})

    found = texts.mapInPandas(cut, "key long, place long, core long, around long")
    cores = saved(found.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    hits = spread_join(found, cores, ["core"], ["key", "place"], most=SHARD)
    hits = saved(hits.groupBy("key", "place", "core", "around", "shard").agg(F.count(F.lit(1)).alias("times")).drop("shard"))
    # of equal surroundings one stands for all
    kinds = saved(hits.groupBy("core", "around").agg(F.sum("times").alias("n"), F.min(F.struct("key", "place")).alias("first")))
    whole = spread_join(hits, kinds.where("n > 1").select("core", "around", "n"), ["core", "around"], ["key", "place"], most=SHARD)
    whole = whole.select("key", F.greatest(F.col("place") - side, F.lit(0)).alias("start"), (F.col("place") + length).alias("end"))
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    asked = spread_join(kinds, saved(mixed.select("core", F.col("kinds").alias("n"))), ["core"], ["around"], most=SHARD)
    asked = asked.select("first.key", "first.place", "core", (F.col("n") == 1).alias("open"))
    edges = _edges(texts, asked, length)
    return whole.unionByName(edges)


def _edges(texts: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """Spans around anchors whose whole surroundings occur once while their core occurs again."""
    side = length - CORE
    wanted = asked.groupBy("key").agg(F.collect_list(F.struct("place", "core", "open")).alias("asked"))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, last in spans_by_size([len(x) for x in batch["asked"]], 20_000):
                rows = []
                for key, text, places in batch.iloc[first:last].itertuples(index=False):
                    text = text.encode()
                    rows += [(key, p["place"], p["core"], p["open"], text[max(0, p["place"] - side) : p["place"] + length]) for p in places]
                yield pd.DataFrame(rows, columns=["key", "place", "core", "open", "around"])

    # surroundings that stand for others may come once for every copy of their text, which
    # changes nothing: they are repeats already
    schema = "key long, place long, core long, open boolean, around binary"
    cut = saved(texts.join(wanted, "key").select("key", "text", "asked").mapInPandas(surroundings, schema))
    sizes = saved(cut.groupBy("core").agg(F.count(F.lit(1)).alias("n")))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = total // SHARD + 1

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        left = np.minimum(shard["place"].to_numpy(), side)
        held, start, end = shared_strings(list(shard["around"]), left, length)
        base = (shard["place"].to_numpy() - left)[held]
        found = pd.DataFrame({"key": shard["key"].to_numpy()[held], "start": start + base, "end": end + base})
        return found[shard["open"].to_numpy(bool)[held]]

    common = sizes.where(F.col("n") > SHARD).select("core")
    usual = cut if common.isEmpty() else cut.join(common, "core", "left_anti")
    spans = usual.withColumn("shard", F.pmod("core", F.lit(shards))).groupBy("shard").applyInPandas(compare, "key long, start long, end long")
    return spans.unionByName(_common_edges(cut.join(common, "core"), length))


def _common_edges(cut: DataFrame, length: int) -> DataFrame:
    """The same for cores in more surroundings than one task should sort: every string is
    counted by its hash, which spreads them over all tasks."""
    side = length - CORE

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, last in spans_by_size([side] * len(batch), 2_000_000):
                found = []
                for key, place, core, is_open, around in batch.iloc[first:last].itertuples(index=False):
                    start = np.arange(max(0, len(around) - length + 1))
                    hashes = _hash(_prefix_sums(np.frombuffer(around, np.uint8)), start, start + length).view(np.int64)
                    found.append((np.full(len(start), key), start + place - min(place, side), np.full(len(start), is_open), hashes, np.full(len(start), core)))
                columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                yield pd.DataFrame(dict(zip(["key", "start", "open", "hash", "core"], columns, strict=True)))

    rows = cut.select("key", "place", "core", "open", "around").mapInPandas(strings, "key long, start long, open boolean, hash long, core long")
    same = ["core", "hash"]
    # one place may lie in the surroundings of two anchors; it takes two places to repeat
    place = F.struct("key", "start")
    again = rows.groupBy(*same).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select(*same)
    return rows.where("open").join(again, same).select("key", "start", (F.col("start") + length).alias("end"))


def with_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """(doc, repeats): every row of `docs` as a struct, and the spans of its text that repeated
    strings cover, null if there are none."""
    spans = repeated_spans(docs, length, text_col).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("key"))
    return keyed.join(spans, "key", "left").select("doc", "repeats")


def cut_spans(text: str | None, spans) -> tuple[bytes, int, int]:
    """The bytes of a text outside the given spans, the bytes removed and their unbroken runs."""
    data = (text or "").encode()
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
        if start > at or not runs:
            runs += 1
            kept.append(data[at:start])
        at = max(at, min(end, len(data)))
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data) - len(left), runs


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """`docs` with repeated strings taken out of the texts. Bytes of a character that was cut
    in two go as well. A text without repeats, and a null one, stays as it is."""

    @F.pandas_udf("string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_spans(t, s)[0].decode("utf-8", "ignore") for t, s in zip(texts, spans, strict=True)], dtype=object)

    text = F.col("doc")[text_col]
    text = F.when(F.col("repeats").isNull(), text).otherwise(kept(text, F.col("repeats")))
    return with_repeats(docs, length, text_col).select(*[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document what is left when repeated strings of 200 bytes are removed."""
    docs = with_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc.*", "repeats")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["repeats"], strict=True):
                kept, removed, runs = cut_spans(text, spans)
                rows.append((doc_id, len(kept) + removed, removed, runs, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype({"doc_id": "Int64"})

    return docs.mapInPandas(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
