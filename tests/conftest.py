import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TABLES = ["post_feed", "bronze_lines", "api_payloads", "silver_history", "gold_history", "load_runs", "events", "documents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        # a zone with daylight saving shows the jobs do not depend on the session zone
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workspace() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        d = v - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    rows = [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]
    return df.columns, rows


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    return names, rows


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]]) -> None:
    lcols, lrows = left
    rcols, rrows = right
    assert lcols == rcols, f"columns differ: {lcols} vs {rcols}"
    assert len(lrows) == len(rrows), f"row counts differ: {len(lrows)} vs {len(rrows)}"
    ls, rs = sorted(lrows, key=_key), sorted(rrows, key=_key)
    for a, b in zip(ls, rs):
        assert a == b, f"first differing row:\n{a}\n{b}"
