"""Table maintenance: creating, restoring, expiring snapshots and compacting bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.schemas import RUN_ID, SILVER_COLUMNS, SILVER_SCHEMA
from strata.sources.catalog import table
from strata.sources.tables import SnapshotTable, complete_snapshots, snapshot_rows
from strata.sources.workspace import new_workspace


def ensure_table(store: SnapshotTable) -> DataFrame:
    """Create the table empty on first use; never alter an existing one. Returns the
    table's current rows."""
    store.ensure()
    return store.current()


def rollback(store: SnapshotTable, state: DataFrame, new_run_id: int, run_ts: datetime | str | None = None) -> DataFrame:
    """Make an earlier state current by writing it, values unchanged, as a new complete
    snapshot; every existing snapshot stays readable as of its run."""
    store.write(state, new_run_id, run_ts)
    return store.current()


def rollback_to_run(store: SnapshotTable, run_id: int, new_run_id: int | None = None) -> DataFrame:
    """Restore a store to its complete snapshot of run_id (failing when that snapshot is
    not complete), written as the snapshot after the newest stored run."""
    if run_id not in store.complete_runs():
        raise ValueError(f"snapshot {run_id} is not complete")
    new_run = new_run_id if new_run_id is not None else max(store.stored_runs()) + 1
    return rollback(store, store.read_run(run_id), new_run)


def rollback_silver_to_run(
    spark: SparkSession, tables_dir: str, run_id: int = 48, workspace: str | None = None
) -> DataFrame:
    """Restore silver to its state after a complete earlier run (failing when that run's
    silver stage did not succeed) as the new current snapshot."""
    history = table(spark, tables_dir, "silver_history")
    runs = table(spark, tables_dir, "load_runs")
    ok = complete_snapshots(history.where(F.col(RUN_ID) == run_id), runs, "silver").limit(1).count()
    if not ok:
        raise ValueError(f"silver snapshot {run_id} is not complete")
    new_run = int(runs.agg(F.max(RUN_ID)).first()[0]) + 1
    store = SnapshotTable(spark, f"{workspace or new_workspace(spark, 'rollback')}/silver", SILVER_SCHEMA)
    return rollback(store, snapshot_rows(history, run_id).select(*SILVER_COLUMNS), new_run).select(*SILVER_COLUMNS)


def expire_snapshots(store: SnapshotTable, keep: int) -> DataFrame:
    """Apply retention to a store: delete the folders of expired snapshots and return the
    plan that was applied (run_id, complete, action), one row per snapshot folder."""
    plan = store.expiry_plan(keep)
    store.expire(keep)
    return store.spark.createDataFrame(plan, "run_id long, complete boolean, action string")


def read_evolved(
    spark: SparkSession,
    snapshots: list[tuple[int, str]],
    schema: StructType,
    renames: dict[str, str],
    number_col: str = "snapshot",
) -> DataFrame:
    """Present snapshots written under successive schemas as one table under `schema`.

    Each snapshot is read with its own stored schema (never merged, which would lose
    renames), renamed columns are mapped to their new names, added columns read as
    NULL where absent and dropped ones fall away. Files are not rewritten.
    """
    parts = []
    for number, path in snapshots:
        df = spark.read.parquet(path)
        df = df.withColumnsRenamed({old: new for old, new in renames.items() if old in df.columns})
        cols = [
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        parts.append(df.select(F.lit(number).cast("int").alias(number_col), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
