"""Repaired landings, checked publishing of silver, and the orders feed."""

import json
import os
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strata.plans.landing import land_records
from strata.plans.orders import OrderTables, load_silver, refresh_gold
from strata.plans.publishing import publish_checked_silver
from strata.plans.repair import repair
from strata.schemas import SILVER_SCHEMA
from strata.sources.bronze import read_lines
from strata.sources.catalog import table
from strata.sources.tables import SnapshotTable

PAYLOADS = "fetch_id long, url string, requested_at timestamp, status int, content_type string, body string"
LANDINGS = "path string, fetch_id long, landed_at timestamp, records long"


def test_faulty_responses_land_in_one_file_each(spark, workspace):
    # made-up responses: 1 never landed, 2 is empty and never landed, 3 landed twice, 4 is invalid but landed, 5 is fine
    bodies = {1: '[{"id":1,"n":{"a":null}},{"id":2}]', 2: "[]", 3: '[{"id":3}]', 4: "oops", 5: '[{"id":5}]'}
    payloads = spark.createDataFrame([(k, "u", None, 200, None, b) for k, b in bodies.items()], PAYLOADS).selectExpr(
        "fetch_id", "url", "timestamp_micros(1710000000000000) AS requested_at", "status", "content_type", "body"
    )
    landings = spark.createDataFrame([("a", 3, None, 1), ("b", 3, None, 1), ("c", 4, None, 1), ("d", 5, None, 1), ("e", 9, None, None)], LANDINGS)
    found = {r.fetch_id: r for r in repair(payloads, landings, workspace).collect()}
    assert {k: (r.records, r.relanded) for k, r in found.items()} == {1: (2, True), 2: (0, True), 3: (1, True), 5: (1, False), 9: (None, False)}
    files = {}
    for k in (1, 2, 3):
        (file,) = Path(found[k].path.removeprefix("file:")).glob("part-*")
        files[k] = file.read_text()
    assert files[2] == ""
    stamp = {"_ingestion_time": "2024-03-09T16:00:00.000000"}
    assert sorted(map(json.loads, files[1].splitlines()), key=lambda r: r["id"]) == [{"id": 1, "n": {"a": None}} | stamp, {"id": 2} | stamp]
    assert read_lines(spark, f"{workspace}/bronze").count() == 3
    nothing = repair(payloads.limit(0), landings.limit(0), f"{workspace}/nothing")
    assert nothing.count() == 0


def plain_publishing(rows):
    """(report, newest published run) of snapshots offered in the order of their runs"""
    snapshots = defaultdict(lambda: defaultdict(list))
    for r in rows:
        snapshots[r["run_id"]][r["id"]].append((r["user_id"], r["_ingestion_time"]))
    report, current, newest = [], None, None
    for run in sorted(snapshots):
        ids = {k: v for k, v in snapshots[run].items() if k is not None}
        known = ids if current is None else current
        counts = (
            sum(len(v) > 1 for v in ids.values()),
            sum(k not in ids for k in known),
            sum(k in ids and set(ids[k]) != set(v) for k, v in known.items()),
        )
        report.append((run, *counts, not any(counts)))
        if not any(counts):
            current, newest = ids, run
    return report, newest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publishing_equals_plain_version(spark, workspace, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    report, newest = plain_publishing(pq.read_table(f"{source}/silver_history.parquet").to_pylist())
    assert [tuple(r) for r in publish_checked_silver(spark, source, workspace).collect()] == report
    assert SnapshotTable(spark, f"{workspace}/published", SILVER_SCHEMA).latest_run() == newest


def test_damaged_snapshots_are_compared_with_the_published_one(spark, workspace):
    # made-up snapshots: (run, owner, id, first stamp)
    rows = [
        (1, 1, 1, "a"), (1, None, 2, None), (1, 7, None, "x"),
        (2, 1, 1, "a"), (2, 5, 2, None),  # id 2 gets an owner
        (3, 1, 1, "a"), (3, None, 2, None), (3, 1, 3, "b"), (3, 1, 3, "b"),  # id 3 twice
        (4, None, 2, None),  # id 1 lost
        (5, 1, 1, "a"), (5, None, 2, None), (5, 9, None, "y"), (5, 9, None, "y"), (5, 2, 4, "c"),
    ]
    history = spark.createDataFrame(rows, "run_id long, user_id int, id long, _ingestion_time string")
    history.selectExpr("*", "'t' AS title", "'b' AS body", "timestamp_micros(run_id) AS run_ts", "timestamp_micros(run_id) AS updated_at").write.parquet(f"{workspace}/silver_history.parquet")
    report = [tuple(r) for r in publish_checked_silver(spark, workspace, f"{workspace}/out").collect()]
    assert report == [(1, 0, 0, 0, True), (2, 0, 0, 1, False), (3, 1, 0, 0, False), (4, 0, 1, 0, False), (5, 0, 0, 0, True)]
    store = SnapshotTable(spark, f"{workspace}/out/published", SILVER_SCHEMA)
    assert store.complete_runs() == [1, 5] and store.current().count() == 5
    assert [r.id for r in spark.read.parquet(f"{workspace}/out/damaged/run_id=3").collect()] == [3]


def test_redelivered_orders_replace_their_lines(spark, workspace):
    # made-up orders; order 3 has no customer and a price that isn't a number
    first = [
        {"o_orderkey": 1, "o_custkey": 7, "lines": [{"l_linenumber": 1, "l_extendedprice": 10.0, "l_discount": 0.5}]},
        {"o_orderkey": 2, "o_custkey": 7, "lines": []},
        {"o_orderkey": 3, "o_custkey": None, "lines": [{"l_linenumber": 1, "l_extendedprice": "NaN", "l_discount": 0.0}]},
    ]
    line = {"l_linenumber": 2, "l_extendedprice": 100.0, "l_discount": 0.1}
    second = [{"o_orderkey": 1, "o_custkey": 8, "lines": [line, line, {**line, "l_discount": None}]}]
    tables = OrderTables(spark, workspace)
    assert refresh_gold(tables, 0, "2024-01-01T00:00:00").count() == 0 and not tables.customers.exists()
    totals = []
    for run, records in enumerate((first, second), 1):
        when = f"2024-01-0{run}T00:00:00"
        land_records(spark.createDataFrame([(json.dumps(r),) for r in records], "record string"), f"{workspace}/bronze", when)
        load_silver(spark, f"{workspace}/bronze", tables, run, when)
        totals.append({r.customer_key: (r.order_count, r.line_count, r.revenue) for r in refresh_gold(tables, run, when).collect()})
    assert totals == [{7: (2, 1, 5.0), None: (1, 1, 0.0)}, {8: (1, 3, 180.0), 7: (1, 0, 0.0), None: (1, 1, 0.0)}]
    assert tables.lines.current().count() == 4 and tables.lines.read_run(1).count() == 2
