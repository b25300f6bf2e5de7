"""End-to-end jobs and approximate monitors against plain-Python versions over the
whole tables (regular and odd)."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from strata.plans import feed as feed_jobs
from strata.plans import loads

T = datetime(2024, 4, 1, tzinfo=timezone.utc)
T_TEXT = "2024-04-01T00:00:00.000000"
INT32 = (-(2**31), 2**31 - 1)


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def utc(dt):
    return None if dt is None else (dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def parse(line):
    try:
        return json.loads(line)
    except ValueError:
        return None


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1] else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def typed(obj):
    obj = obj if isinstance(obj, dict) else {}
    return {
        "userId": as_int(obj.get("userId")),
        "id": as_int(obj.get("id")),
        "title": as_text(obj.get("title")),
        "body": as_text(obj.get("body")),
        "_ingestion_time": as_text(obj.get("_ingestion_time")),
    }


def stamp_key(s):
    try:
        return (1, utc(datetime.fromisoformat(s)))
    except (TypeError, ValueError):
        return (0, datetime.min.replace(tzinfo=timezone.utc))


def desc_nulls_low(v):
    return (v is not None, v if v is not None else "")


def current_silver(folder):
    ok = {r["run_id"] for r in load(folder, "load_runs") if r["layer"] == "silver" and r["status"] == "succeeded"}
    hist = load(folder, "silver_history")
    run = max(r["run_id"] for r in hist if r["run_id"] in ok)
    return [{k: r[k] for k in ("user_id", "id", "title", "body", "_ingestion_time", "updated_at")} for r in hist if r["run_id"] == run]


def merge(target, source, key, update):
    out, matched = [], set()
    src = {r[key]: r for r in source if r[key] is not None}
    for t in target:
        s = src.get(t[key]) if t[key] is not None else None
        if s is None:
            out.append(dict(t))
        else:
            matched.add(t[key])
            out.append({**t, **{c: s[c] for c in update}})
    out += [dict(s) for k, s in src.items() if k not in matched]
    out += [dict(s) for s in source if s[key] is None]
    return out


def silver_source(rows, extra_key=None):
    best = {}
    for r in rows:
        k = (stamp_key(r["_ingestion_time"]), extra_key(r) if extra_key else 0,
             desc_nulls_low(r["title"]), desc_nulls_low(r["body"]), desc_nulls_low(r["userId"]))
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, r)
    return [
        {"user_id": r["userId"], "id": r["id"], "title": r["title"], "body": r["body"],
         "_ingestion_time": r["_ingestion_time"], "updated_at": T}
        for _, r in best.values()
    ]


def norm(rows, cols):
    def v(x):
        return utc(x).isoformat() if isinstance(x, datetime) else x

    return sorted((tuple(v(r[c]) for c in cols) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def accepted(folder):
    out = []
    for p in load(folder, "api_payloads"):
        v = parse(p["body"]) if p["status"] == 200 and p["body"] is not None else None
        if isinstance(v, list) and all(isinstance(e, dict) for e in v):
            out.append((p, v))
    return out


def test_hourly_end_to_end_run(spark, folder, workspace):
    records = [{**e, "_ingestion_time": T_TEXT} for _, v in accepted(folder) for e in v]
    silver = merge(current_silver(folder), silver_source([typed(e) for e in records]), "id", ["title", "body", "updated_at"])
    counts = defaultdict(int)
    for r in silver:
        counts[r["user_id"]] += r["id"] is not None
    gold_hist = load(folder, "gold_history")
    last = max(r["run_id"] for r in gold_hist)
    gold = [{k: r[k] for k in ("user_id", "post_count", "calculated_at")} for r in gold_hist if r["run_id"] == last]
    source = [{"user_id": u, "post_count": n, "calculated_at": T} for u, n in counts.items()]
    want = merge(gold, source, "user_id", ["post_count", "calculated_at"])
    got = [r.asDict() for r in loads.hourly_end_to_end_run(spark, folder, workspace=workspace).collect()]
    cols = ["user_id", "post_count", "calculated_at"]
    assert norm(got, cols) == norm(want, cols)


def test_bronze_lines_to_silver(spark, folder, workspace):
    rows = []
    for l in load(folder, "bronze_lines"):
        if l["line"].strip() != "":
            rows.append({**typed(parse(l["line"])), "landed_at": l["landed_at"]})
    source = silver_source(rows, extra_key=lambda r: r["landed_at"])
    want = merge(current_silver(folder), source, "id", ["title", "body", "updated_at"])
    got = [r.asDict() for r in loads.bronze_lines_to_silver(spark, folder, workspace=workspace).collect()]
    cols = ["user_id", "id", "title", "body", "_ingestion_time", "updated_at"]
    assert norm(got, cols) == norm(want, cols)


def test_approximate_monitors_stay_within_bounds(spark, folder):
    feed = load(folder, "post_feed")
    ids = defaultdict(set)
    rows = Counter()
    owners = defaultdict(set)
    lengths = defaultdict(list)
    for r in feed:
        rows[r["run_id"]] += 1
        if r["id"] is not None:
            ids[r["run_id"]].add(r["id"])
            owners[r["userId"]].add(r["id"])
        if r["body"] is not None:
            lengths[r["run_id"]].append(len(r["body"]))
    for r in feed_jobs.approx_distinct_ids_per_run(spark, folder).collect():
        exact = len(ids[r.run_id])
        assert r.rows == rows[r.run_id]
        assert abs(r.approx_ids - exact) <= (0.05 * exact if exact >= 1000 else 50)
    got = {r.userId: r.approx_posts for r in feed_jobs.approx_distinct_posts_per_user(spark, folder).collect()}
    assert set(got) == {r["userId"] for r in feed}
    errs = [abs(got[u] - len(owners[u])) for u in got]
    assert all(e <= max(0.25 * len(owners[u]), 5) for e, u in zip(errs, got))
    within = sum(1 for e, u in zip(errs, got) if e <= max(0.10 * len(owners[u]), 2))
    assert within >= 0.95 * len(got)
    for r in feed_jobs.approx_body_length_quantiles(spark, folder).collect():
        xs = sorted(lengths[r.run_id])
        n = len(xs)
        assert r.bodies == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (r.run_id, q, v)


def test_owner_sketches_merge_across_runs(spark, folder):
    from pyspark.sql import functions as F

    from strata.plans.feed import id_sketches
    from strata.sources.catalog import table

    feed = table(spark, folder, "post_feed")
    halves = [id_sketches(feed.where(cond), ["userId"]) for cond in (F.col("run_id") < 400, F.col("run_id") >= 400)]
    merged = halves[0].unionByName(halves[1]).groupBy("userId").agg(F.hll_union_agg("ids_sketch").alias("s"))
    got = {r.userId: r.est for r in merged.select("userId", F.hll_sketch_estimate("s").alias("est")).collect()}
    exact = defaultdict(set)
    for r in load(folder, "post_feed"):
        if r["id"] is not None:
            exact[r["userId"]].add(r["id"])
    for user, est in got.items():
        assert abs(est - len(exact[user])) <= max(0.25 * len(exact[user]), 5), user
