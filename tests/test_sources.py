"""Landing, reading, fetching and snapshot tables on small inputs built here."""

import json
import os

import pytest
from pyspark.sql import functions as F
from strata.schemas import BRONZE_READ_SCHEMA, SILVER_SCHEMA
from strata.sources import fs
from strata.sources.bronze import compact, parse_bronze_lines, read_bronze, read_lines, write_bronze
from strata.sources.http import fetch_json
from strata.sources.tables import SnapshotTable

# made-up dirty lines for the test, one per parsing rule
DIRTY_LINES = [
    ('{"userId":1,"id":1,"title":"a","body":"x\\ny","extra":1}', (1, 1, "a", "x\ny")),
    ("{not json", (None, None, None, None)),
    ('{"userId":"abc","id":2,"title":"b"}', (None, 2, "b", None)),
    ('{"userId":2,"id":3000000000,"title":"big"}', (2, None, "big", None)),
    ('{"userId":"7","id":4,"title":12,"body":{"a":1}}', (None, 4, "12", '{"a":1}')),
    ('{"userid":9,"id":5}', (None, 5, None, None)),
    ('{"userId":3,"title":"noid"}', (3, None, "noid", None)),
    ('{"userId":1.5,"id":6}', (None, 6, None, None)),
]


def test_dirty_lines_parse_like_the_file_reader(spark, workspace):
    lines = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(DIRTY_LINES)] + [(99, "")], "n int, line string")
    parsed = {r.n: (r.userId, r.id, r.title, r.body) for r in parse_bronze_lines(lines).collect()}
    assert 99 not in parsed
    for i, (_, expected) in enumerate(DIRTY_LINES):
        assert parsed[i] == expected
    path = os.path.join(workspace, "raw", "year=2024", "month=03", "day=05")
    os.makedirs(path)
    with open(os.path.join(path, "posts.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(l for l, _ in DIRTY_LINES) + "\n\n")
    from_files = read_bronze(spark, os.path.join(workspace, "raw"), BRONZE_READ_SCHEMA).collect()
    assert len(from_files) == len(DIRTY_LINES)
    assert {(r.userId, r.id, r.title, r.body) for r in from_files} == {e for _, e in DIRTY_LINES}
    assert {(r.year, r.month, r.day) for r in from_files} == {(2024, 3, 5)}


def test_landing_is_lossless(spark, workspace):
    # made-up text with newlines, tabs, quotes and non-ASCII letters
    texts = ['line one\nline "two"\twith tab', "ünïcödé 漢字 ñ", "  stray  ", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, body string")
    records = df.select(
        F.to_json(F.struct("id", "body"), {"ignoreNullFields": "false"}).alias("record"),
        F.lit("2024").alias("year"), F.lit("03").alias("month"), F.lit("07").alias("day"),
    )
    write_bronze(records, f"{workspace}/b")
    write_bronze(records, f"{workspace}/b")
    back = spark.read.schema("id long, body string, year string, month string, day string").json(f"{workspace}/b")
    rows = back.collect()
    assert len(rows) == 2 * len(texts)
    expected = sorted([(i, t) for i, t in enumerate(texts)] * 2, key=lambda r: (r[0], r[1] or ""))
    assert sorted(((r.id, r.body) for r in rows), key=lambda r: (r[0], r[1] or "")) == expected
    assert {(r.month, r.day) for r in rows} == {("03", "07")}


def test_fetch_fails_the_job_on_a_bad_reply(spark, workspace):
    path = os.path.join(workspace, "1.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[{"a": "é"}]\n')
    urls = spark.createDataFrame([(1, "file://" + path), (2, "file://" + path)], "fetch_id long, url string")
    got = fetch_json(urls).collect()
    assert [r.body for r in got] == ['[{"a": "é"}]\n'] * 2

    def failing(url):
        return 500, b"oops"

    with pytest.raises(Exception, match="answered 500"):
        fetch_json(urls, fetcher=failing).collect()


def test_snapshot_retry_and_partial_write(spark, workspace):
    store = SnapshotTable(spark, f"{workspace}/silver", SILVER_SCHEMA)
    assert store.ensure() is True and store.ensure() is False
    rows = spark.createDataFrame([(1, 1, "a", None, "s", None)], SILVER_SCHEMA)
    store.write(rows, 5, "2024-03-01T05:00:00")
    # a partial attempt of run 6: data written but never committed
    store.write(rows.union(rows), 6, "2024-03-01T06:00:00")
    fs.delete(spark, f"{store.run_path(6)}/_SUCCESS")
    assert store.complete_runs() == [0, 5]
    assert store.current().count() == 1
    store.write(rows, 6, "2024-03-01T06:00:00")  # the retry replaces its own folder
    assert store.complete_runs() == [0, 5, 6] and store.current().count() == 1
    assert store.as_of(ts="2024-03-01T05:30:00").select("run_id").distinct().first()[0] == 5
    assert store.expire(1) == [0, 5] and store.complete_runs() == [6]


def test_compaction_keeps_every_line_once(spark, workspace):
    root = f"{workspace}/bronze"
    # made-up lines, including a repeat, a carriage return inside a line and an empty line
    for i, chunk in enumerate([["a", "b"], ["b", "c\rd"], ["", "e"]]):
        day = os.path.join(root, "year=2024", "month=03", f"day={5 + (i == 2):02d}")
        os.makedirs(day, exist_ok=True)
        with open(os.path.join(day, f"posts_{i}.json"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(chunk) + "\n")
    before = sorted((r.day, r.value) for r in read_lines(spark, root).where("value <> ''").collect())
    assert compact(spark, root) == ["year=2024/month=03/day=05", "year=2024/month=03/day=06"]
    after = sorted((r.day, r.value) for r in read_lines(spark, root).collect())
    assert after == before == [(5, "a"), (5, "b"), (5, "b"), (5, "c\rd"), (6, "e")]
    for d in ("day=05", "day=06"):
        files = fs.list_files(spark, os.path.join(root, "year=2024", "month=03", d))
        assert len(files) == 1 and "/compacted-" in files[0][0]
    assert not [n for n in os.listdir(root) if n.startswith("_compact")]


def test_compaction_stopped_at_any_step(spark, workspace, monkeypatch):
    class Stopped(Exception):
        pass

    def lines():
        return sorted((r.day, r.value) for r in read_lines(spark, root).collect())

    done = {name: getattr(fs, name) for name in ("rename", "write_text")}
    for last_step in range(100):
        root = f"{workspace}/{last_step}/bronze"
        for day, name, text in ((5, "a b", "1\n2\n"), (5, "c", "2\n"), (6, "d", "3\n")):  # made-up landed files
            folder = os.path.join(root, "year=2024", "month=03", f"day={day:02d}")
            os.makedirs(folder, exist_ok=True)
            with open(os.path.join(folder, f"{name}.json"), "w") as f:
                f.write(text)
        want, steps = [(5, "1"), (5, "2"), (5, "2"), (6, "3")], 0

        def step(name):
            def call(*args):
                nonlocal steps
                assert lines() == want  # what a reader finds just before this step
                if steps == last_step:
                    raise Stopped
                steps += 1
                return done[name](*args)

            return call

        for name in done:
            monkeypatch.setattr(fs, name, step(name))
        try:
            compact(spark, root)
            finished = True
        except Stopped:
            finished = False
        monkeypatch.undo()
        assert lines() == want
        compact(spark, root)
        assert lines() == want
        assert all("/compacted-" in f[0] for day in ("05", "06") for f in fs.list_files(spark, f"{root}/year=2024/month=03/day={day}"))
        if finished:
            break
    assert finished and last_step == 9


def test_bucketed_snapshots_merge_without_shuffling_the_table(spark, workspace):
    from strata.plans.stages import silver_batch, upsert_silver

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = SnapshotTable(spark, f"{workspace}/plain", SILVER_SCHEMA)
    bucketed = SnapshotTable(spark, f"{workspace}/bucketed", SILVER_SCHEMA, bucket_by="id", buckets=n)
    base = spark.createDataFrame([(i % 7, i, f"t{i}", None, "s", None) for i in range(200)] + [(1, None, "n", None, "s", None)], SILVER_SCHEMA)
    batch_rows = spark.createDataFrame(
        [(i % 5, i, f"new{i}", None, "2024-03-01T00:00:00") for i in range(150, 260)] + [(2, None, "m", None, None)],
        "userId int, id long, title string, body string, _ingestion_time string",
    )
    results = []
    for store in (plain, bucketed):
        store.write(base, 1, None)
        store.write(base, 1, None)  # a retry replaces the snapshot
        merged = upsert_silver(store.current(), silver_batch(batch_rows, "2024-03-02T00:00:00"))
        results.append(sorted(map(tuple, store.write(merged, 2, None).collect()), key=str))
    assert results[0] == results[1] and len(results[0]) == 262
    merged = upsert_silver(bucketed.current(before=2), silver_batch(batch_rows, "2024-03-02T00:00:00"))
    text = merged._jdf.queryExecution().executedPlan().toString()
    target_side = text.split("SortMergeJoin")[1].split("Exchange")[0]
    assert "Bucketed: true" in target_side
    assert bucketed.expire(1) == [1] and bucketed.complete_runs() == [2] and bucketed.current().count() == 262
