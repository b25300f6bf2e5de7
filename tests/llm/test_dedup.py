"""Near-duplicate groups, repeated passages and benchmark leaks against brute force."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import repeats
from strata.llm.batches import spread_join
from strata.llm.components import connected_components
from strata.llm.decontamination import canonical, contaminated, occurrence_distance, without_contaminated
from strata.llm.repeats import document_repeats, remove_repeats, repeated_spans, suffix_array
from strata.llm.simhash import covering_masks, fingerprint, near_links, simhash_groups, without_near_duplicates

DOCS = "doc_id long, text string, kept_id int, repeats string"


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) + str(rng.randint(0, 50)) for _ in range(n))


def brute_components(values, near):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 151)}, 501: 500}


def test_covering_masks_miss_no_pair():
    rng, masks = random.Random(0), covering_masks((1 << 64) - 1, 3)
    assert len(masks) == 15
    for _ in range(500):
        difference = sum(1 << i for i in rng.sample(range(64), 3))
        assert any(not difference & m for m in masks)


@pytest.mark.parametrize("limit", [4096, 10])
def test_near_links_join_what_brute_force_joins(spark, limit):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(12)]
    values = sorted({b ^ sum(1 << i for i in rng.sample(range(63), rng.randint(0, 4))) for b in base for _ in range(12)})
    links = near_links(spark.createDataFrame([(v,) for v in values], "v long"), 3, limit)
    found = {r.node: r.root for r in connected_components(links).collect()}
    want = brute_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {v: found.get(v, v) for v in values} == want


def test_simhash_of_odd_rows(spark):
    text = words(random.Random(2), 60)
    rows = [(5, text), (3, text.upper()), (9, None), (8, "  \t"), (None, text), (5, text), (1, "One"), (2, "one two")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS)
    found = defaultdict(list)
    for r in simhash_groups(docs).collect():
        found[r.component_id].append(r.doc_id)
    assert {k: sorted(v, key=lambda x: (x is None, x)) for k, v in found.items()} == {3: [3, 5, 5, None], 8: [8, 9], 1: [1], 2: [2]}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 1), (False, 2), (False, 3), (False, 8), (True, None)]
    assert simhash_groups(docs.limit(0)).count() == 0
    assert fingerprint("ÄB c") == fingerprint("Äb C") != fingerprint("äb c")


def test_suffix_array():
    rng = random.Random(3)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def covered(texts, length):
    places = defaultdict(set)
    for n, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places[text[i : i + length]].add((n, i))
    out = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for n, i in found:
                out[n].update(range(i, i + length))
    return out


@pytest.mark.parametrize("shard", [20_000, 3])
def test_repeats_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    rng = random.Random(4)
    shared = [words(rng, 80) for _ in range(4)]
    texts = [words(rng, rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 90) :] + "é" + words(rng, 30) for _ in range(40)]
    texts += [texts[0], texts[1][:199], "ab" * 400, "", "x" * 200, "x" * 201]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, None, 1, "x")], DOCS)
    data = [t.encode() for t in texts]
    keys = {r.key: r.text.encode() for r in docs.selectExpr("xxhash64(text) key", "text").where("text is not null").collect()}
    got = defaultdict(set)
    for r in repeated_spans(docs).collect():
        got[keys[r.key]].update(range(r.start, min(r.end, len(keys[r.key]))))
    for text, want in zip(data, covered(data, 200), strict=True):
        assert got[text] == want
    kept = remove_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert remove_repeats(docs.limit(0)).count() == 0


def test_document_repeats_of_a_table(spark, tmp_path):
    text = words(random.Random(5), 100)
    spark.createDataFrame([(1, text), (2, text), (3, "short"), (4, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in document_repeats(spark, str(tmp_path)).collect()}
    assert found == {1: (len(text), len(text), 1), 2: (len(text), len(text), 1), 3: (5, 0, 0), 4: (0, 0, 0)}


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != c), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(6)
    for _ in range(400):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(a, 90))) for a in (1, 0))
        assert occurrence_distance(pattern, text, 90) == plain_distance(pattern, text)


def test_leaks_within_the_budget_are_found(spark):
    rng = random.Random(7)
    item = words(rng, 40)
    edited = list(canonical(item))
    for i in rng.sample(range(len(edited)), int(len(edited) * 0.05)):
        edited[i] = "z"
    rows = [(1, words(rng, 50) + " " + item.upper() + ", " + words(rng, 9)), (2, "x " + "".join(edited)), (3, words(rng, 200)), (4, None), (None, item), (5, ""), (1, "other")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS)
    items = spark.createDataFrame([(10, item), (10, item), (11, "short"), (12, None), (None, item)], "item_id long, text string")
    for block in (4_000_000, 1):
        found = contaminated(docs, items, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id, r.distance > 0) for r in found) == [(1, 10, False), (2, 10, True)]
    assert contaminated(docs, items.limit(0)).count() == 0
    assert sorted(str(r.doc_id) for r in without_contaminated(docs, items).collect()) == ["3", "4", "5", "None"]


def test_all_leaks_equal_those_of_a_plain_search(spark):
    rng = random.Random(8)
    items = {n: " ".join(rng.choices(["ab", "ba", "c", "cab"], k=k)) for n, k in enumerate([1, 1, 2, 5, 12, 14, 16, 20])}
    docs = {n: " ".join(rng.choices(["ab", "ba", "c", "cab", "abc"], k=k)) for n, k in enumerate(rng.choices(range(80), k=120))}
    for n in range(0, 120, 3):  # texts with an item in them, edited here and there
        found = list(items[rng.randrange(3, 8)])
        for i in rng.sample(range(len(found)), rng.randrange(4)):
            found[i] = rng.choice("abc")
        docs[n] += " " + "".join(found) + " c"
    want = set()
    for d, text in docs.items():
        for i, item in items.items():
            distance = plain_distance(item, text)
            if distance <= int(len(item) * 0.1) if len(item) >= 20 else f" {item} " in f" {text} ":
                want.add((d, i, distance))
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], DOCS)
    found = contaminated(frame, spark.createDataFrame(list(items.items()), "item_id long, text string"), error_rate=0.1)
    assert {tuple(r) for r in found.collect()} == want and any(distance for *_, distance in want)


def test_common_keys_are_split(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("k"), "id", F.lit("x").alias("n"))
    counts = rows.groupBy("k").agg(F.count("*").alias("n")).where("k % 2 = 0").withColumn("extra", F.col("k") + 1)
    found = spread_join(rows, counts, ["k"], ["id"], carry=["extra"], most=100)
    assert found.count() == 2500 and found.where("extra != k + 1 or n != 'x'").count() == 0
    assert found.groupBy("k", "shard").count().agg(F.max("count")).first()[0] < 200
