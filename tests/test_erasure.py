"""Erasure of a user against a plain-Python version, over whole tables."""

import json
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from strata.plans.erasure import erase_user

TABLES = ["post_feed", "silver_history", "gold_history", "bronze_lines"]


def number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    try:
        return Decimal(str(value).strip())
    except InvalidOperation:
        return None


def plain_erasure(tables, user):
    """(rows of the report, rows kept by table)"""
    posts = {r["id"] for r in tables["silver_history"] if r["user_id"] == user and r["id"] is not None}
    report, kept = {}, {}
    for name, rows in tables.items():
        kept[name] = []
        for row in rows:
            unreadable = False
            if name == "bronze_lines":
                try:
                    fields = json.loads(row["line"])
                except ValueError:
                    fields = None
                unreadable = not isinstance(fields, dict) and row["line"] != ""
                fields = fields if isinstance(fields, dict) else {}
                owners, post = [number(v) for k, v in fields.items() if k.lower() == "userid"], number(fields.get("id"))
            else:
                owners, post = [row.get("userId", row.get("user_id"))], row.get("id")
            erased = user in owners or (post is not None and post in posts)
            count = report.setdefault((name, row["path"] if name == "bronze_lines" else str(row["run_id"])), [0, 0, 0])
            for n, more in enumerate((True, erased, unreadable)):
                count[n] += more
            if not erased:
                kept[name].append(row)
    return report, kept


def counted(rows):
    """Rows as a multiset; times as text, without the zone that some files name."""
    return Counter(str(sorted((k, v.strftime("%F %H:%M:%S.%f") if isinstance(v, datetime) else v) for k, v in r.items())) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_equals_plain_version(spark, workspace, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = {name: pq.read_table(os.path.join(source, f"{name}.parquet")).to_pylist() for name in TABLES}
    report, kept = plain_erasure(tables, 1)
    found = erase_user(spark, source, f"{workspace}/once", 1).collect()
    assert {(r.table_name, r.unit): [r.rows_before, r.rows_erased, r.rows_unreadable] for r in found} == report
    assert len(found) == len(report) and sum(r.rows_erased for r in found) > 0
    for name in TABLES:
        assert counted(pq.read_table(f"{workspace}/once/{name}.parquet").to_pylist()) == counted(kept[name])
    again = erase_user(spark, f"{workspace}/once", f"{workspace}/twice", 1).collect()
    assert sum(r.rows_erased for r in again) == 0


def test_owners_of_lines_are_found_however_they_are_written(spark, workspace):
    # made-up lines: whether each is erased for user 1, who owns post 5
    lines = {
        '{"userId":1,"id":7}': True,
        '{"USERID":"1"}': True,
        '{"userId":2,"userid":1}': True,
        '{"userId":2,"id":"5"}': True,
        '{"userId":1,"userId":2}': False,
        '{"userId":1.5,"id":5.5}': False,
        '{"userId":11,"id":null,"n":{"userId":1}}': False,
        '{"userId":true}': False,
        '[{"userId":1}]': False,
        '{"userId":1': False,
        "": False,
    }
    rows = [("f", n, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "path string, line_no int, line string").write.parquet(f"{workspace}/bronze_lines.parquet")
    spark.createDataFrame([(1, 1, 5), (2, 9, 5), (2, None, None)], "run_id long, user_id int, id long").write.parquet(f"{workspace}/silver_history.parquet")
    spark.createDataFrame([(1, None, None)], "run_id long, userId int, id long").write.parquet(f"{workspace}/post_feed.parquet")
    spark.createDataFrame([(1, None)], "run_id long, user_id int").write.parquet(f"{workspace}/gold_history.parquet")
    report = {(r.table_name, r.unit): (r.rows_before, r.rows_erased, r.rows_unreadable) for r in erase_user(spark, workspace, f"{workspace}/out", 1).collect()}
    assert report == {("bronze_lines", "f"): (11, 4, 2), ("silver_history", "1"): (1, 1, 0), ("silver_history", "2"): (2, 1, 0), ("post_feed", "1"): (1, 0, 0), ("gold_history", "1"): (1, 0, 0)}
    assert {r.line for r in spark.read.parquet(f"{workspace}/out/bronze_lines.parquet").collect()} == {line for line, gone in lines.items() if not gone}
