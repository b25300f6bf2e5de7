"""Bronze-line audits and payload jobs against plain-Python versions built on the json
module, over the whole bronze_lines and api_payloads tables (regular and odd)."""

import json
import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from strata.plans import history, loads

KNOWN = ["userId", "id", "title", "body", "_ingestion_time"]
INT32 = (-(2**31), 2**31 - 1)


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def parse(line):
    try:
        return json.loads(line)
    except ValueError:
        return None


def is_int32(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1]


def utc(dt):
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_quarantine(spark, folder, workspace):
    want, clean = {}, set()
    for l in load(folder, "bronze_lines"):
        if l["line"].strip() == "":
            continue
        v = parse(l["line"])
        if not isinstance(v, dict):
            reason = "malformed"
        elif v.get("id") is None:
            reason = "no_id"
        elif any(f in v and v[f] is not None and not is_int32(v[f]) for f in ("userId", "id")) or any(
            f in v and v[f] is not None and not isinstance(v[f], str) for f in ("title", "body", "_ingestion_time")
        ):
            reason = "bad_type"
        else:
            clean.add(v["id"])
            continue
        want[(l["path"], l["line_no"])] = (l["line"], reason)
    got = {(r.path, r.line_no): (r.line, r.reason) for r in loads.quarantine_bad_bronze_lines(spark, folder, workspace=workspace).collect()}
    assert got == want
    before = [r.id for r in history.read_current_table(spark, folder).select("id").collect()]
    after = [r.id for r in loads.silver_store(spark, workspace).current().select("id").collect()]
    assert set(after) == set(before) | clean and after.count(None) == before.count(None)


def accepted_records(folder):
    out = []
    for p in load(folder, "api_payloads"):
        if p["status"] != 200 or p["body"] is None:
            continue
        v = parse(p["body"])
        if isinstance(v, list) and all(isinstance(e, dict) for e in v):
            out += [(p["fetch_id"], i, e, p["requested_at"]) for i, e in enumerate(v)]
    return out
