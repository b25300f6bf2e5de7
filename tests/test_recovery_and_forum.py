"""Recovery, landing and forum jobs against plain-Python versions, on whole tables."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from strata.plans import forum, loads


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def utc(t):
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def stamp(text):
    try:
        return utc(datetime.fromisoformat(text))
    except (TypeError, ValueError):
        return None


def test_author_retention(spark, folder):
    weeks = defaultdict(set)
    for r in load(folder, "forum_posts"):
        when = stamp(r["_ingestion_time"])
        if r["userId"] is not None and when:
            weeks[r["userId"]].add(when.date() - timedelta(days=when.weekday()))
    last = max(max(w) for w in weeks.values())
    size = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), x) for w in weeks.values() for x in w)
    want = set()
    for cohort, authors in size.items():
        for n in range((last - cohort).days // 7 + 1):
            found = active[cohort, cohort + timedelta(weeks=n)]
            want.add((cohort, n, authors, found, found / authors))
    assert {tuple(r) for r in forum.author_retention_by_week(spark, folder).collect()} == want


def test_forum_counts_add_up(spark, folder):
    want = Counter(r["userId"] for r in load(folder, "forum_posts"))
    got = forum.forum_feed_to_gold(spark, folder).collect()
    assert {r.user_id: r.post_count for r in got} == want and len(got) == len(want)
    assert all(r.post_count == r.original_count + r.repost_count for r in got)
    assert sum(r.repost_count for r in got) > 0 or "odd" in folder


def test_rebuild_takes_the_latest_record_and_repeats_itself(spark, workspace):
    day = os.path.join(workspace, "bronze", "year=2024", "month=03", "day=05")
    os.makedirs(day)
    # made-up landed lines: an older version, a tie on the stamp, trailing text and an empty line
    old = {"userId": 1, "id": 1, "title": "old", "_ingestion_time": "2024-03-05T01:00:00"}
    new = {**old, "title": "new", "_ingestion_time": "2024-03-05T02:00:00.000001"}
    tie = {"userId": 2, "id": 2, "title": "a", "_ingestion_time": "2024-03-05T01:00:00"}
    for n, lines in enumerate([[new, tie], [old, {**tie, "title": "b"}]]):
        with open(os.path.join(day, f"posts_{n}.json"), "w", encoding="utf-8") as f:
            f.write("\n".join(map(json.dumps, lines)) + '\n\n{"id":3} x\n')
    runs = [sorted(map(tuple, loads.rebuild_from_files(spark, f"{workspace}/bronze", workspace=workspace).where("id is not null").collect())) for _ in range(2)]
    assert [(r[0], r[1], r[2]) for r in runs[0]] == [(1, 1, "new"), (2, 2, "b")]
    assert runs[0] == runs[1]
    gold = spark.read.parquet(f"{workspace}/gold/run_id=1").collect()
    assert sorted((r.user_id, r.post_count) for r in gold) == [(1, 1), (2, 1)]
