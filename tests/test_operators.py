"""Merge, dedup and guard semantics on small rows built here, including NULL keys,
repeated rows and changed owners."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from strata.functions.stamps import utc_text
from strata.operators import collapse_runs, guard_non_empty, upsert
from strata.operators.quality import EmptyInputError
from strata.plans.stages import gold_counts, silver_batch, upsert_gold, upsert_silver
from strata.schemas import GOLD_SCHEMA, SILVER_SCHEMA, SILVER_KEYS, SILVER_UPDATE_COLUMNS

T1 = datetime(2024, 3, 1, tzinfo=timezone.utc)
T2 = datetime(2024, 3, 2, tzinfo=timezone.utc)

BRONZE = StructType(
    [
        StructField("userId", IntegerType()),
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField("_ingestion_time", StringType()),
    ]
)


def bronze(spark, rows, stamp):
    return spark.createDataFrame([(u, i, t, None, stamp) for u, i, t in rows], BRONZE)


def none_first(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def silver_rows(df):
    return sorted(
        ((r.user_id, r.id, r.title, r._ingestion_time, r.updated_at.astimezone(timezone.utc).day) for r in df.collect()),
        key=none_first,
    )


def test_two_runs_keep_first_owner_and_stamp_and_null_keys_repeat(spark):
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    run1 = bronze(spark, [(1, 1, "a"), (1, 2, "b"), (2, 3, "c"), (3, None, "n"), (None, 4, "d")], "2024-03-01T00:00:00")
    s1 = upsert_silver(empty, silver_batch(run1, T1))
    run2 = bronze(spark, [(9, 1, "a2"), (1, 2, None), (2, 5, "e")], "2024-03-02T00:00:00")
    s2 = upsert_silver(s1, silver_batch(run2, T2))
    assert silver_rows(s2) == sorted(
        [
            (1, 1, "a2", "2024-03-01T00:00:00", 2),  # owner and first stamp kept
            (1, 2, None, "2024-03-01T00:00:00", 2),  # a NULL title overwrites
            (2, 3, "c", "2024-03-01T00:00:00", 1),  # not redelivered in run 2
            (None, 4, "d", "2024-03-01T00:00:00", 1),  # a NULL owner is allowed
            (2, 5, "e", "2024-03-02T00:00:00", 2),  # insert
            (3, None, "n", "2024-03-01T00:00:00", 1),  # a NULL key never matches
        ],
        key=none_first,
    )
    run3 = bronze(spark, [(3, None, "n")], "2024-03-01T00:00:00")
    s3 = upsert_silver(s2, silver_batch(run3, T2))
    assert [r for r in silver_rows(s3) if r[1] is None] == [
        (3, None, "n", "2024-03-01T00:00:00", 1),
        (3, None, "n", "2024-03-01T00:00:00", 2),
    ]


def test_gold_replaces_counts_and_null_owner_never_matches(spark):
    silver = spark.createDataFrame(
        [(1, 1, "a", None, "x", T2), (1, 2, None, None, "x", T2), (2, 3, "c", None, "x", T2),
         (2, 5, "e", None, "x", T2), (3, None, "n", None, "x", T1), (None, 4, "d", None, "x", T2)],
        SILVER_SCHEMA,
    )
    gold_before = spark.createDataFrame([(1, 10, T1), (7, 3, T1), (None, 1, T1)], GOLD_SCHEMA)
    gold = upsert_gold(gold_before, gold_counts(silver, T2))
    got = sorted(
        ((r.user_id, r.post_count, r.calculated_at.astimezone(timezone.utc).day) for r in gold.collect()), key=none_first
    )
    assert got == sorted([(1, 2, 2), (2, 2, 2), (3, 0, 2), (7, 3, 1), (None, 1, 1), (None, 1, 2)], key=none_first)


def test_two_source_rows_for_one_target_row_fail(spark):
    target = spark.createDataFrame([(1, 1, "a", None, "x", T1)], SILVER_SCHEMA)
    source = spark.createDataFrame([(1, 1, "b", None, "y", T2), (2, 1, "c", None, "z", T2)], SILVER_SCHEMA)
    with pytest.raises(Exception, match="several source rows"):
        upsert(target, source, SILVER_KEYS, SILVER_UPDATE_COLUMNS).collect()


def test_drop_null_keys_is_rerunnable(spark):
    target = spark.createDataFrame([(1, 1, "a", None, "x", T1), (5, None, "n", None, "x", T1)], SILVER_SCHEMA)
    source = spark.createDataFrame([(1, 1, "b", None, "y", T2), (2, None, "m", None, "y", T2)], SILVER_SCHEMA)
    once = upsert(target, source, SILVER_KEYS, SILVER_UPDATE_COLUMNS, null_keys="drop")
    twice = upsert(once, source, SILVER_KEYS, SILVER_UPDATE_COLUMNS, null_keys="drop")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == 2


def test_collapse_runs_equals_run_by_run_upserts(spark):
    rows = [
        (1, 1, 10, "a", "s1"), (1, 2, 20, "b", "s1"), (1, None, 30, "n1", "s1"),
        (2, 1, 11, "a2", "s2"), (2, 3, 31, "c", "s2"),
        (3, 1, 12, "a3", "s3"), (3, None, 32, "n3", "s3"), (3, 2, 21, None, "s3"),
    ]
    per_run = spark.createDataFrame(
        [(u, i, t, None, s, datetime(2024, 3, r, tzinfo=timezone.utc), r) for r, i, u, t, s in rows],
        "user_id int, id long, title string, body string, _ingestion_time string, updated_at timestamp, run_id long",
    )
    target = spark.createDataFrame([(99, 2, "old", None, "s0", T1), (98, None, "old", None, "s0", T1)], SILVER_SCHEMA)
    step = target
    for r in (1, 2, 3):
        step = upsert(step, per_run.where(F.col("run_id") == r).drop("run_id"), SILVER_KEYS, SILVER_UPDATE_COLUMNS)
    folded = upsert(target, collapse_runs(per_run, SILVER_KEYS, "run_id", SILVER_UPDATE_COLUMNS), SILVER_KEYS, SILVER_UPDATE_COLUMNS)
    assert sorted(map(tuple, step.collect()), key=str) == sorted(map(tuple, folded.collect()), key=str)


def test_guard_non_empty(spark):
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    assert guard_non_empty(empty) is False
    with pytest.raises(EmptyInputError):
        guard_non_empty(empty, "fail")
    assert guard_non_empty(spark.range(3)) is True


def test_utc_text_is_independent_of_the_session_zone(spark):
    # 02:30 UTC on the day New York skips 02:00-03:00
    ts = datetime(2024, 3, 10, 2, 30, 0, 5, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(utc_text("t")).first()[0] == "2024-03-10T02:30:00.000005"


def test_cleaning_is_idempotent_and_keeps_letters(spark):
    from strata.operators.transforms import clean_body, clean_title

    # made-up post text with a carriage return, a control character, trailing blanks and tabs
    texts = ["  Héllo \r\nwörld\t \n\x07x\ty  ", "plain", "", None, "a\r\rb", "\n\n  \n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_body(F.col("t")).alias("b"), clean_title(F.col("t")).alias("h"))
    twice = once.select(clean_body(F.col("b")).alias("b"), clean_title(F.col("h")).alias("h"))
    assert once.collect() == twice.collect()
    got = [r.b for r in once.collect()]
    assert got[0] == "Héllo\nwörld\nx\ty"
    assert got[1] == "plain" and got[2] == "" and got[3] is None and got[4] == "a\n\nb" and got[5] == ""
    assert [r.h for r in once.collect()][0] == "Héllo wörld x y"


def test_near_duplicates_match_brute_force_pairs(spark):
    import itertools

    from strata.plans.near_duplicates import near_duplicate_groups

    # made-up posts: a base text, a one-word edit, an exact copy, a chain edit, unrelated texts
    words = [f"word{i}" for i in range(60)]

    def edit(**changes):
        return " ".join(changes.get(w, w) for w in words)

    base = " ".join(words)
    texts = {
        1: base,
        2: edit(word30="changed"),
        3: base,
        4: edit(word30="changed", word5="other"),
        5: " ".join(f"else{i}" for i in range(60)),
        6: "short text only",
        7: "",
    }
    df = spark.createDataFrame(list(texts.items()), "id long, text string")
    got = {r.id: r.group_id for r in near_duplicate_groups(df, "id", "text", 0.8, words=3).collect()}

    def grams(t):
        w = t.lower().split()
        return {" ".join(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()

    for x, y in itertools.combinations(texts, 2):
        gx, gy = grams(texts[x]), grams(texts[y])
        if gx and gy and len(gx & gy) / len(gx | gy) >= 0.8:
            assert got.get(x) is not None and got.get(x) == got.get(y)
    assert got[1] == got[2] == got[3] == got[4] == 1
    assert 5 not in got and 6 not in got


def test_salted_null_keys_give_the_same_table(spark):
    target = spark.createDataFrame(
        [(1, 1, "a", None, "x", T1)] + [(9, None, f"n{i}", None, "x", T1) for i in range(20)], SILVER_SCHEMA
    )
    source = spark.createDataFrame([(2, 1, "b", None, "y", T2), (3, 2, "c", None, "y", T2), (4, None, "m", None, "y", T2)], SILVER_SCHEMA)
    plain = upsert(target, source, SILVER_KEYS, SILVER_UPDATE_COLUMNS)
    salted = upsert(target, source, SILVER_KEYS, SILVER_UPDATE_COLUMNS, salt_null_keys=16)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)
    assert plain.count() == 23
