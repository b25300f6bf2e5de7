"""SimHash near-duplicate groups by covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint whose bits are majority votes over the hashes of its
word shingles. To find all fingerprints within `radius` differing bits, each is masked with
2^(radius+1) - 1 structured bit masks. Bit i carries a nonzero code of radius+1 bits; the mask
of v keeps the bits whose code has an odd inner product with v. The codes of any `radius` bits
leave some v orthogonal to all of them, so two fingerprints that differ in these bits agree
under that mask: no pair is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table, saved
from strata.llm.components import connected_components

BITS = 64
#: Fingerprints that one task compares with each other; fuller buckets are masked again.
BUCKET_LIMIT = 4096


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text: bit i is set when more than half of the XXH64 values of its
    word shingles (repeats included) have it set.

    Only A-Z are lower-cased and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(part, axis=1, bitorder="little")
        full = len(bits) // 255 * 255
        if full:  # sums of 255 rows fit in a byte, which adds eight times as many at once
            votes += np.add.reduce(bits[:full].reshape(-1, 255, BITS), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        votes += bits[full:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(bits: int, radius: int) -> list[int]:
    """Masks over the set bits of `bits` such that any two values differing in at most
    `radius` of them are equal under one mask."""
    codes = (1 << (radius + 1)) - 1
    places = [i for i in range(BITS) if bits >> i & 1]
    return [sum(1 << i for n, i in enumerate(places) if ((1 + n % codes) & v).bit_count() % 2) for v in range(1, codes + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                left = np.sort(np.asarray(members, np.int64))
                while len(left) > 1:
                    seed, reached = left[0], [left[0]]
                    left = left[1:]
                    while reached and len(left):
                        near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= radius
                        reached.extend(left[near])
                        found.extend((seed, x) for x in left[near])
                        left = left[~near]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return link


def near_links(prints: DataFrame, radius: int = 3, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that join all values of `prints` (one column, distinct longs) which
    differ in at most `radius` bits, directly or over other values.

    A bucket gives one link per member to the smallest value it reaches inside the bucket,
    never all pairs. A bucket with more than `bucket_limit` values is split by covering masks
    over the bits that its own mask left out, which again miss no pair, until all are small.
    """
    spark = prints.sparkSession
    value = F.col(prints.columns[0])
    top = F.array(*[F.lit(_signed(m)) for m in covering_masks((1 << BITS) - 1, radius)])
    keyed = prints.select(value.alias("value"), F.explode(top).alias("mask"))
    masks, links = covering_masks((1 << BITS) - 1, radius), None
    while True:
        keyed = keyed.withColumn("kept", F.col("value").bitwiseAND(F.col("mask")))
        sizes = saved(keyed.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        small = keyed.join(sizes.where(F.col("n") <= bucket_limit).drop("n"), ["mask", "kept"])
        buckets = small.groupBy("mask", "kept").agg(F.collect_list("value").alias("members")).select("members")
        found = buckets.mapInPandas(_links(radius), "a long, b long")
        links = found if links is None else links.unionByName(found)
        large = sizes.where(F.col("n") > bucket_limit).drop("n")
        if large.isEmpty():
            return links.distinct()
        finer = {m: [m | f for f in covering_masks(~m & ((1 << BITS) - 1), radius)] for m in masks}
        table = spark.createDataFrame([(_signed(m), _signed(f)) for m, fs in finer.items() for f in fs], "mask long, finer long")
        keyed = saved(keyed.join(large, ["mask", "kept"]).join(table, "mask").select("value", F.col("finer").alias("mask")))
        masks = sorted({f for fs in finer.values() for f in fs})


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) per row of `docs`: texts whose fingerprints differ in at
    most `radius` bits are linked, and component_id is the smallest id reachable over links.

    Equal fingerprints, however many rows hold them, enter the search once. Rows with a null
    id keep a null id and take part in linking; repeated rows are returned as often as given.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [_signed(fingerprint(t, shingle_words)) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "value": np.array(values, np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = saved(rows.mapInPandas(hashed, "id long, value long"))
    prints = saved(rows.groupBy("value").agg(F.min("id").alias("first_id")))
    roots = connected_components(near_links(prints.select("value"), radius))
    rooted = prints.join(roots, prints["value"] == roots["node"], "left").select(
        "value", "first_id", F.coalesce("root", "value").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("value", "component_id")
    return rows.join(named, "value").select(F.col("id").alias(id_col), hex_digits(F.col("value")).alias("fingerprint"), "component_id")


def hex_digits(value: Column) -> Column:
    """16 lower-case hex digits of a long."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Of rows that
    repeat an id one stays. Rows with a null id can't be told apart and stay unjudged."""
    groups = simhash_groups(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    kept = saved(groups.where(F.col(id_col) == F.col("component_id")).groupBy(id_col).agg(F.count(F.lit(1)).alias("times")))
    once, again = (kept.where(x).select(F.col(id_col).alias("kept_id")) for x in ("times = 1", "times > 1"))
    repeated = docs.join(again, docs[id_col] == again["kept_id"], "left_semi").dropDuplicates([id_col])
    return docs.join(once, docs[id_col] == once["kept_id"], "left_semi").unionByName(repeated).unionByName(docs.where(F.col(id_col).isNull()))
