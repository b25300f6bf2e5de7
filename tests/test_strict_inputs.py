"""Text that only begins like JSON, tables reopened under other settings, hidden near copies."""

import itertools
import random

from pyspark.sql import functions as F

from strata.functions.json import is_json, line_fields
from strata.plans.near_duplicates import near_duplicate_groups
from strata.schemas import SILVER_SCHEMA
from strata.sources.http import fetch_json
from strata.sources.tables import SnapshotTable


def test_lines_are_one_object(spark):
    lines = ['{"id":1}', '{"id":1} x', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "{'id':1}", "  ", "[1]"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string").orderBy("n")
    assert [r.id for r in rows.select(line_fields("line")["id"].alias("id")).collect()] == [1, None, None, None, None, None, None]
    assert [r[0] for r in rows.select(is_json("line")).collect()] == [True, False, False, False, False, False, True]


def test_bucket_count_stays_with_the_table(spark, workspace):
    rows = spark.range(500).select(F.lit(1).alias("user_id"), F.col("id").cast("int"), F.lit("t").alias("title"), F.lit("b").alias("body"), F.lit("s").alias("_ingestion_time"), F.current_timestamp().alias("updated_at"))
    first = SnapshotTable(spark, f"{workspace}/silver", SILVER_SCHEMA, bucket_by="id", buckets=4)
    first.write(rows, 1, None)
    spark.sql(f"DROP TABLE {first._catalog_name(1)}")
    again = SnapshotTable(spark, f"{workspace}/silver", SILVER_SCHEMA, bucket_by="id", buckets=16)
    assert again.buckets == 4
    assert again.current().join(rows.select("id").hint("merge"), "id").count() == 500


def test_near_copies(spark):
    rng = random.Random(0)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    base, chain = text(200), [text(120)]
    for _ in range(110):
        chain.append([*chain[-1][2:], *text(2)])
    rows = [(1, ["front", *base]), (2, base), (3, text(200)), *((100 + i, words) for i, words in enumerate(chain))]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "id long, text string")
    found = {r.id: r.group_id for r in near_duplicate_groups(docs, "id", "text", words=3).collect()}
    assert found == {1: 1, 2: 1, **{100 + i: 100 for i in range(111)}}


def test_near_copies_of_a_copy(spark):
    """Made-up posts: in each family the last text resembles only the one before it, which resembles all others."""
    rng, rows = random.Random(1), []
    for family in range(6):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(60)]
        edits = [*([3 * i + 5, 3 * i + 30] for i in range(8)), [], [1, 57]]
        rows += [(100 * family + n, " ".join(f"new{n}" if i in places else w for i, w in enumerate(words))) for n, places in enumerate(edits)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "id long, text string"), "id", "text", words=3)
    assert {r.id: r.group_id for r in found.collect()} == {i: i // 100 * 100 for i, _ in rows}


def test_groups_equal_those_of_all_pairs(spark):
    """Made-up posts of all lengths: families of variants, some on both sides of the threshold, and copies."""
    rng, texts = random.Random(2), {}
    for family in range(25):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([1, 4, 5, 6, 20, 60, 200]))]
        for _ in range(rng.randint(1, 12)):
            edited = [f"e{rng.randint(0, 50)}" if rng.random() < rng.choice([0, 0.01, 0.02]) else w for w in words]
            texts[rng.randint(0, 10**6)] = " ".join(edited[: len(edited) - rng.choice([0, 0, 1, 9]) or 1])
    texts[-1], texts[-2] = "", None
    grams = {i: {tuple(w[n : n + 5]) for n in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := (t or "").split())}
    group = {i: {i} for i in grams}
    for a, b in itertools.combinations(grams, 2):
        if group[a] is not group[b] and 5 * len(grams[a] & grams[b]) >= 4 * len(grams[a] | grams[b]):
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    want = {i: (min(g), len(g)) for i, g in group.items() if len(g) > 1}
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "id long, text string"), "id", "text")
    assert {r.id: (r.group_id, r.group_size) for r in found.collect()} == want and len(want) > 50


def test_a_text_in_every_post_costs_no_more_jobs(spark):
    """Made-up posts that all quote the same thirty words beside ten of their own."""
    quoted, jobs = " ".join(f"same{i}" for i in range(30)), []
    for posts in (10, 10_000):
        own = F.transform(F.sequence(F.lit(1), F.lit(10)), lambda n: F.concat_ws("x", F.lit("w"), "id", n))
        docs = spark.range(posts).select("id", F.concat_ws(" ", F.array_join(own, " "), F.lit(quoted)).alias("text"))
        spark.sparkContext.setJobGroup(f"posts-{posts}", "near duplicates")
        assert near_duplicate_groups(docs.union(docs.where("id = 3").withColumn("id", F.lit(-1))), "id", "text").count() == 2
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"posts-{posts}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 10  # adaptive execution starts a few more for larger shuffles


def test_urls_are_fetched_by_several_tasks(spark):
    urls = spark.createDataFrame([(f"memory:{i}",) for i in range(40)], "url string")
    bodies = fetch_json(urls, fetcher=lambda url: (200, url.upper().encode()), partitions=4)
    assert {r.url: r.body for r in bodies.collect()} == {f"memory:{i}": f"MEMORY:{i}" for i in range(40)}
    assert bodies.select(F.spark_partition_id()).distinct().count() > 1
