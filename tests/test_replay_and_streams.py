"""One-pass replays and streams against the literal run-by-run loads, on small rows
built here with NULL ids, repeats, late stamps and changing owners."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.plans.loads import replay_full_reload, replay_runs_sequentially
from strata.plans.stages import load_runs_in_order, silver_batch, upsert_silver
from strata.plans.versions import SilverVersions, start_versioned_load
from strata.schemas import SILVER_SCHEMA
from strata.sources import fs
from strata.sources.bronze import read_lines
from strata.sources.tables import SnapshotTable
from strata.streaming.incremental import start_incremental_load
from strata.streaming.landing import start_landing

FEED = "userId int, id long, title string, body string, _ingestion_time string, year int, month int, day int, run_id long"

# made-up feed rows: (run, owner, id, title, stamp)
ROWS = [
    (1, 1, 1, "a", "2024-03-01T01:00:00"),
    (1, 1, 1, "a", "2024-03-01T01:00:00"),
    (1, 2, 2, "b", "2024-03-01T01:00:00.500000"),
    (1, 3, None, "n1", "2024-03-01T01:00:00"),
    (2, 9, 1, "a2", "2024-03-01T02:00:00"),
    (2, 2, 3, None, None),
    (3, 1, 1, "late", "2024-02-28T00:00:00"),
    (3, 4, None, "n3", "2024-02-28T00:00:00"),
    (3, 5, 4, "d", "2024-03-01T03:00:00"),
    (4, 5, 2, "b4", "2024-03-01T04:00:00"),
    (4, None, 5, "e", "2024-03-01T04:00:00"),
]


def feed(spark):
    return spark.createDataFrame(
        [(u, i, t, "body " + str(t), s, 2024, 3, 1, r) for r, u, i, t, s in ROWS], FEED
    )


def times(spark):
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(r, base + timedelta(hours=r)) for r in range(1, 5)], "run_id long, updated_at timestamp")


def target(spark):
    t0 = datetime(2024, 2, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(7, 2, "old", "ob", "s0", t0), (8, None, "x", None, "s0", t0)], SILVER_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_one_pass_replay_equals_run_by_run_replay(spark, workspace):
    store = SnapshotTable(spark, f"{workspace}/silver", SILVER_SCHEMA)
    literal = replay_runs_sequentially(target(spark), feed(spark), times(spark), store)
    assert rows(replay_full_reload(target(spark), feed(spark), times(spark))) == rows(literal)
    assert store.complete_runs() == [1, 2, 3, 4]


def test_folded_runs_equal_run_by_run_incremental_loads(spark):
    state = target(spark)
    tm = {r[0]: r[1] for r in times(spark).collect()}
    for run in range(1, 5):
        batch = silver_batch(feed(spark).where(F.col("run_id") == run), F.lit(tm[run]).cast("timestamp"))
        state = upsert_silver(state, batch)
    folded = load_runs_in_order(target(spark), feed(spark), "run_id", times(spark))
    assert rows(folded) == rows(state)


def test_stream_resumes_without_repeating(spark, workspace):
    src = f"{workspace}/feed"
    feed(spark).where("run_id <= 2").write.parquet(f"{src}/part=1")
    store = SnapshotTable(spark, f"{workspace}/silver", SILVER_SCHEMA)
    schema = feed(spark).schema

    def run_stream():
        stream = spark.readStream.schema(schema).parquet(f"{src}/*")
        q = start_incremental_load(stream, store, times(spark), f"{workspace}/ck", initial=target(spark))
        q.awaitTermination()

    run_stream()
    first = rows(store.current())
    run_stream()  # nothing new: no batch, nothing changes
    assert rows(store.current()) == first and store.complete_runs() == [1]
    feed(spark).where("run_id > 2").write.parquet(f"{src}/part=2")
    run_stream()
    assert store.complete_runs() == [1, 2]
    assert rows(store.current()) == rows(load_runs_in_order(target(spark), feed(spark), "run_id", times(spark)))


def test_silver_is_readable_as_of_every_run(spark, workspace):
    src = f"{workspace}/feed"
    start = target(spark).union(target(spark)).union(spark.createDataFrame([(6, 1, "twin", "tb", "s1", None)], SILVER_SCHEMA))

    def run_stream():
        stream = spark.readStream.schema(feed(spark).schema).parquet(f"{src}/*")
        start_versioned_load(stream, silver, times(spark), f"{workspace}/ck").awaitTermination()

    silver = SilverVersions(spark, f"{workspace}/versions")
    silver.start(start)
    for part, runs in enumerate(["run_id <= 2", "run_id > 2"]):
        feed(spark).where(runs).write.parquet(f"{src}/part={part}")
        run_stream()
        run_stream()  # nothing new
    # a batch that is loaded again after a stop replaces its own rows
    silver.append(feed(spark).where("run_id > 2"), times(spark), 2)
    state = start
    assert rows(silver.as_of(0)) == rows(state)
    for run, time in times(spark).collect():
        state = upsert_silver(state, silver_batch(feed(spark).where(F.col("run_id") == run), F.lit(time).cast("timestamp"))).checkpoint()
        assert rows(silver.as_of(run)) == rows(state)
    assert rows(silver.current()) == rows(state)
    assert silver.loads.history().count() == start.count() + 4 + 7 + 1
    with pytest.raises(ValueError, match="comes after"):
        silver.append(feed(spark).where("run_id = 1"), times(spark), 3)


def test_landing_stream_stopped_while_it_publishes(spark, workspace, monkeypatch):
    # made-up responses over three days, so that a batch has several files to move
    rows = [(i, "u", datetime(2024, 3, 1 + i % 3, tzinfo=timezone.utc), 200, json.dumps([{"id": i}, {"id": i}])) for i in range(9)]
    payloads = spark.createDataFrame(rows, "fetch_id long, url string, requested_at timestamp, status int, body string")
    payloads.coalesce(1).write.parquet(f"{workspace}/payloads")
    paths = [f"{workspace}/{part}" for part in ("responses", "bronze", "quarantine", "checkpoint")]
    move, moved = fs.rename, []

    def stopping(spark, source, target):
        if "/landed/" in source:
            moved.append(target)
            if len(moved) == 2:
                raise OSError("stopped")
        return move(spark, source, target)

    monkeypatch.setattr(fs, "rename", stopping)
    for _ in range(2):
        query = start_landing(spark.readStream.schema(payloads.schema).parquet(f"{workspace}/payloads"), *paths)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            assert len(moved) == 2
    assert sorted(json.loads(r.value)["id"] for r in read_lines(spark, paths[1]).collect()) == sorted([*range(9)] * 2)


def test_hourly_run_retry_and_failed_stage(spark, workspace):
    from strata.plans.loads import StageFailed, hourly_run

    # made-up responses: one accepted body with a repeated id, one rejected
    payloads = spark.createDataFrame(
        [
            (1, "u1", datetime(2024, 3, 5, 1, tzinfo=timezone.utc), 200, "[{\"userId\":1,\"id\":1,\"title\":\"a\"},{\"userId\":2,\"id\":1,\"title\":\"b\"},{\"userId\":3,\"id\":2}]"),
            (2, "u2", datetime(2024, 3, 5, 1, tzinfo=timezone.utc), 500, "oops"),
        ],
        "fetch_id long, url string, requested_at timestamp, status int, body string",
    )
    ws = f"{workspace}/lake"
    first = rows(hourly_run(spark, payloads, ws, 7, "2024-03-05T01:00:00"))
    bronze_files = sorted(p for p, _, fs_ in os.walk(f"{ws}/bronze") for f in fs_ if f.startswith("part-"))
    second = rows(hourly_run(spark, payloads, ws, 7, "2024-03-05T01:00:00"))
    assert first == second
    assert sorted(p for p, _, fs_ in os.walk(f"{ws}/bronze") for f in fs_ if f.startswith("part-")) == bronze_files
    assert [(r.user_id, r.post_count) for r in sorted(spark.read.parquet(f"{ws}/gold/run_id=7").collect(), key=lambda r: r.user_id)] == [(2, 1), (3, 1)]
    quarantined = spark.read.parquet(f"{ws}/quarantine").select("fetch_id", "reason").distinct().collect()
    assert [(r.fetch_id, r.reason) for r in quarantined] == [(2, "bad_status")]

    broken = spark.createDataFrame([(1,)], "unexpected int")
    ws2 = f"{workspace}/lake2"
    with pytest.raises(StageFailed, match="silver"):
        hourly_run(spark, payloads, ws2, 8, "2024-03-05T02:00:00", silver_target=broken)
    assert not os.path.exists(f"{ws2}/gold")
    log = {(r.layer, r.status) for r in spark.read.parquet(f"{ws2}/run_log").collect()}
    assert log == {("bronze", "succeeded"), ("silver", "failed"), ("gold", "not_run")}


def test_consecutive_hourly_runs_bucketed_or_not(spark, workspace):
    from strata.plans.loads import hourly_run

    def responses(hour, ids):
        # made-up responses of one run
        body = json.dumps([{"userId": i % 3, "id": i, "title": f"t{i}-{hour}"} for i in ids])
        return spark.createDataFrame(
            [(hour, "u", datetime(2024, 3, 5, hour, tzinfo=timezone.utc), 200, body)],
            "fetch_id long, url string, requested_at timestamp, status int, body string",
        )

    results = []
    for buckets in (0, 4):
        ws = f"{workspace}/lake{buckets}"
        hourly_run(spark, responses(1, range(10)), ws, 1, "2024-03-05T01:00:00", buckets=buckets)
        gold = hourly_run(spark, responses(2, range(5, 15)), ws, 2, "2024-03-05T02:00:00", buckets=buckets)
        silver = spark.read.parquet(f"{ws}/silver/run_id=2").drop("run_ts")
        results.append((rows(gold), rows(silver)))
    assert results[0] == results[1]
    assert len(results[0][1]) == 15
