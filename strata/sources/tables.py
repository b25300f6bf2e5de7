"""Tables kept as one Parquet snapshot per run.

Layout: <table>/run_id=N/ holds the whole table after run N, plus a constant run_ts
column. A run reads the newest complete snapshot below its own run id and overwrites
only its own folder, so a retried run never reads its own partial output and never
overwrites a folder it is reading. A snapshot is complete when Spark's commit marker
_SUCCESS is present; readers pass only complete folders, with basePath, so a partial
write is never seen.

Histories exported as one table (all snapshots with run_id and run_ts columns) are
read with the same rules, completeness then coming from the run log.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from strata.functions.stamps import timestamp_literal
from strata.operators.transforms import align_to_schema
from strata.schemas import RUN_ID, RUN_TS
from strata.sources import fs
from strata.sources.runlog import succeeded_runs

SUCCESS_MARKER = "_SUCCESS"


# ---------------------------------------------------------------- exported histories


def complete_snapshots(history: DataFrame, load_runs: DataFrame, layer: str) -> DataFrame:
    """Rows of the snapshots whose stage for layer succeeded in the run log.

    The run log holds one row per run and layer, a size bounded by the schedule (not
    by the data), so it is broadcast and the history is never shuffled.
    """
    return history.join(F.broadcast(succeeded_runs(load_runs, layer)), RUN_ID, "left_semi")


def latest_run(
    snapshots: DataFrame,
    up_to_run: int | None = None,
    as_of: datetime | str | None = None,
) -> int | None:
    """Highest run_id among snapshots, optionally at or below a run or a time.

    Reads only the run_id (and run_ts) columns; returns one number to the driver.
    """
    df = snapshots
    if up_to_run is not None:
        df = df.where(F.col(RUN_ID) <= F.lit(up_to_run))
    if as_of is not None:
        df = df.where(F.col(RUN_TS) <= timestamp_literal(as_of))
    return df.agg(F.max(RUN_ID)).first()[0]


def snapshot_rows(history: DataFrame, run_id: int | None, keep_run_id: bool = False) -> DataFrame:
    """Rows of one snapshot, without bookkeeping columns unless keep_run_id.

    A missing run (None) gives no rows with the same columns.
    """
    cond = F.lit(False) if run_id is None else (F.col(RUN_ID) == F.lit(run_id))
    df = history.where(cond)
    drop = [RUN_TS] if keep_run_id else [RUN_ID, RUN_TS]
    return df.drop(*[c for c in drop if c in df.columns])


def current_state(history: DataFrame, load_runs: DataFrame, layer: str) -> tuple[int | None, DataFrame]:
    """(run_id, rows) of the newest complete snapshot of an exported history."""
    run = latest_run(complete_snapshots(history, load_runs, layer))
    return run, snapshot_rows(history, run)


def as_of_read(
    history: DataFrame,
    load_runs: DataFrame,
    layer: str,
    up_to_run: int | None = None,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """The table as it stood at a run or a time, from complete snapshots only.

    With neither bound, every complete snapshot is returned with its run_id.
    """
    complete = complete_snapshots(history, load_runs, layer)
    if up_to_run is None and as_of is None:
        return complete.drop(RUN_TS)
    run = latest_run(complete, up_to_run, as_of)
    return snapshot_rows(history, run, keep_run_id=True)


# ---------------------------------------------------------------- snapshot store


class SnapshotTable:
    """A table stored as one complete Parquet snapshot per run under one path.

    With bucket_by and buckets, every snapshot is written as a bucketed Parquet table
    (hash of the key into that many files, sorted by the key) and read back through the
    session catalog, so a merge on the key reads the current snapshot already
    partitioned and sorted: only the incoming batch is shuffled, never the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_by: str | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket_by = bucket_by if buckets > 0 else None
        self.buckets = self._settled_buckets(buckets) if self.bucket_by else 0

    def _settled_buckets(self, wanted: int) -> int:
        """The bucket count the table was created with; `wanted` settles it for a new table.
        Snapshots are read by their bucket files, so the count can't change afterwards."""
        settled = fs.glob(self.spark, f"{self.path}/_buckets=*")
        if settled:
            return int(settled[0].rsplit("=", 1)[1])
        fs.make_dir(self.spark, f"{self.path}/_buckets={wanted}")
        return wanted

    def _catalog_name(self, run_id: int) -> str:
        digest = hashlib.sha1(self.path.encode("utf-8")).hexdigest()[:16]
        return f"strata_{digest}_run_{run_id}"

    def _register(self, run_id: int) -> str:
        """Declare a bucketed snapshot's folder as a catalog table (no data is moved)."""
        name = self._catalog_name(run_id)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._stored_schema().fields)
        location = self.run_path(run_id).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{self.bucket_by}`) SORTED BY (`{self.bucket_by}`) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return name

    # layout
    def run_path(self, run_id: int) -> str:
        return f"{self.path}/{RUN_ID}={run_id}"

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField(RUN_TS, TimestampType())])

    def complete_runs(self) -> list[int]:
        """Run ids whose snapshot folder holds the commit marker, ascending; one glob
        listing finds every marker."""
        markers = fs.glob(self.spark, f"{self.path}/{RUN_ID}=*/{SUCCESS_MARKER}")
        return sorted(int(m.rsplit("/", 2)[1].split("=", 1)[1]) for m in markers)

    def exists(self) -> bool:
        return bool(self.complete_runs())

    # writing
    def ensure(self) -> bool:
        """Create the table empty (as snapshot 0) on first use; True when it was created."""
        if self.exists():
            return False
        empty = self.spark.createDataFrame([], self.schema)
        self.write(empty, 0, None)
        return True

    def write(self, df: DataFrame, run_id: int, run_ts: datetime | str | None) -> DataFrame:
        """Write df as the complete snapshot of run_id, replacing only that run's folder.

        Returns the snapshot read back from storage, which also cuts the lineage of
        everything that produced it.
        """
        ts = timestamp_literal(run_ts) if run_ts is not None else F.lit(None).cast("timestamp")
        out = align_to_schema(df, self.schema).withColumn(RUN_TS, ts)
        if self.bucket_by:
            name = self._catalog_name(run_id)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            (
                out.write.bucketBy(self.buckets, self.bucket_by)
                .sortBy(self.bucket_by)
                .mode("overwrite")
                .option("path", self.run_path(run_id))
                .saveAsTable(name)
            )
        else:
            out.write.mode("overwrite").parquet(self.run_path(run_id))
        return self.read_run(run_id)

    # reading
    def read_run(self, run_id: int, keep_bookkeeping: bool = False) -> DataFrame:
        if self.bucket_by:
            df = self.spark.table(self._register(run_id))
        else:
            df = self.spark.read.schema(self._stored_schema()).parquet(self.run_path(run_id))
        if keep_bookkeeping:
            return df.withColumn(RUN_ID, F.lit(run_id).cast(LongType()))
        return df.drop(RUN_TS)

    def latest_run(self, before: int | None = None) -> int | None:
        runs = [r for r in self.complete_runs() if before is None or r < before]
        return runs[-1] if runs else None

    def current(self, before: int | None = None) -> DataFrame:
        """The newest complete snapshot (below run `before`), without bookkeeping columns."""
        run = self.latest_run(before)
        if run is None:
            return self.spark.createDataFrame([], self.schema)
        return self.read_run(run)

    def history(self) -> DataFrame:
        """Every complete snapshot, with run_id and run_ts columns."""
        runs = self.complete_runs()
        schema = StructType(list(self._stored_schema().fields) + [StructField(RUN_ID, LongType())])
        if not runs:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*[self.run_path(r) for r in runs])
        )

    def as_of(self, run_id: int | None = None, ts: datetime | str | None = None) -> DataFrame:
        """The table at a run or time (complete snapshots only); with neither, all of them."""
        hist = self.history()
        if run_id is None and ts is None:
            return hist.drop(RUN_TS)
        run = latest_run(hist, run_id, ts)
        return snapshot_rows(hist, run, keep_run_id=True)

    # retention
    def stored_runs(self) -> list[int]:
        """Run ids of every snapshot folder, complete or not, ascending."""
        names = fs.list_dirs(self.spark, self.path)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{RUN_ID}="))

    def expiry_plan(self, keep: int) -> list[tuple[int, bool, str]]:
        """(run_id, complete, 'keep' or 'expire') per stored snapshot folder.

        The `keep` newest complete snapshots stay, and so does any incomplete folder
        newer than the newest complete one (it may be a write in progress); all other
        folders expire. The newest complete snapshot always stays.
        """
        if keep < 1:
            raise ValueError("keep at least one snapshot")
        complete = self.complete_runs()
        kept = set(complete[-keep:])
        newest = complete[-1] if complete else None
        plan = []
        for run in self.stored_runs():
            done = run in set(complete)
            stays = run in kept or (not done and (newest is None or run > newest))
            plan.append((run, done, "keep" if stays else "expire"))
        return plan

    def expire(self, keep: int) -> list[int]:
        """Delete the folders that expiry_plan(keep) expires; returns their run ids.

        Readers always find the newest complete snapshot, which is never removed.
        """
        removed = []
        for run, _, action in self.expiry_plan(keep):
            if action != "expire":
                continue
            if self.bucket_by:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(run)}")
            # without its marker a half-deleted snapshot can't pass for a complete one
            fs.delete(self.spark, f"{self.run_path(run)}/{SUCCESS_MARKER}")
            fs.delete(self.spark, self.run_path(run))
            removed.append(run)
        return removed
