"""Silver snapshots are checked before anyone reads them.

A load keeps one row per id, removes no id and never changes an id's owner or first stamp. A
snapshot that breaks this is damaged: it isn't published, and its offending ids are kept
for inspection. Readers use the store of published snapshots alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import utc_text
from strata.schemas import RUN_ID, RUN_TS, SILVER_SCHEMA
from strata.sources.catalog import table
from strata.sources.tables import SnapshotTable, snapshot_rows
from strata.sources.workspace import new_workspace

FAULTS = ["repeated", "lost", "changed"]


def offending_ids(candidate: DataFrame, published: DataFrame | None) -> DataFrame:
    """(id, repeated, lost, changed) for the ids that make a snapshot unsound next to the published
    one; without one only repeated ids do. Rows without an id aren't checked."""
    origin = ["id", "user_id", "_ingestion_time"]
    rows = candidate.select(*origin, F.lit(1).alias("new"), F.lit(0).alias("old"))
    if published is not None:
        rows = rows.unionByName(published.select(*origin, F.lit(0).alias("new"), F.lit(1).alias("old")))
    # equal origins are counted together first, so an id on very many rows fills no task
    origins = rows.where(F.col("id").isNotNull()).groupBy(*origin).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    one_sided = (F.col("new") == 0) | (F.col("old") == 0)
    ids = origins.groupBy("id").agg(F.sum("new").alias("new"), F.sum("old").alias("old"), F.max(one_sided).alias("differs"))
    faults = ids.select(
        "id",
        (F.col("new") > 1).alias("repeated"),
        (F.col("new") == 0).alias("lost"),
        ((F.col("new") > 0) & (F.col("old") > 0) & F.col("differs")).alias("changed"),
    )
    return faults.where("repeated or lost or changed")


def publish_if_sound(candidate: DataFrame, store: SnapshotTable, damaged: str, run_id: int, run_ts: str | None) -> dict[str, int]:
    """Make a snapshot the newest of `store` if it is sound, else store its offending ids under
    `damaged`. Returns the number of ids per fault. A repeated call for a run gives the same result."""
    before = store.latest_run(run_id)
    found = f"{damaged}/{RUN_ID}={run_id}"
    offending_ids(candidate, None if before is None else store.read_run(before)).write.mode("overwrite").parquet(found)
    counts = store.spark.read.parquet(found).agg(*[F.count_if(fault).alias(fault) for fault in FAULTS]).first().asDict()
    if not any(counts.values()):
        store.write(candidate, run_id, run_ts)
    return counts


def publish_checked_silver(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Offer every stored snapshot for publishing, oldest first, and report what became of it."""
    ws = workspace or new_workspace(spark, "publish")
    history = table(spark, tables_dir, "silver_history")
    store = SnapshotTable(spark, f"{ws}/published", SILVER_SCHEMA)
    runs = history.groupBy(RUN_ID).agg(utc_text(F.min(RUN_TS)).alias("ts")).orderBy(RUN_ID).collect()
    report = []
    for run_id, run_ts in runs:
        counts = publish_if_sound(snapshot_rows(history, run_id), store, f"{ws}/damaged", run_id, run_ts)
        report.append((run_id, *[counts[fault] for fault in FAULTS], not any(counts.values())))
    return spark.createDataFrame(report, "run_id long, repeated_ids long, lost_ids long, changed_ids long, published boolean")
