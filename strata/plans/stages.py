"""The silver and gold stages as DataFrame functions.

Silver: one row per post id from a bronze batch, owner renamed, stamped, upserted so a
known id keeps its first owner and first stamp and takes the new text. Gold: posts per
user counted from silver and upserted so counts are replaced, never added.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.stamps import stamp_micros
from strata.operators import (
    align_to_schema,
    count_by_key,
    dedup_by_key,
    latest_first,
    rename_columns,
    stamp_audit,
    upsert,
)
from strata.schemas import (
    GOLD_KEYS,
    GOLD_SCHEMA,
    GOLD_UPDATE_COLUMNS,
    SILVER_COLUMNS,
    SILVER_KEYS,
    SILVER_SCHEMA,
    SILVER_UPDATE_COLUMNS,
)

# Tie-breaks after the stamp when several deliveries of an id compete: greater title,
# then body, then owner, then the stamp as written, NULL lowest.
TEXT_TIEBREAKS = ("title", "body", "userId", "_ingestion_time")
OWNER_RENAME = {"userId": "user_id"}


def latest_delivery(bronze: DataFrame, prefer: Sequence[str] = (), keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row per key: the latest stamped delivery, then the greatest `prefer` columns
    (for example run_id), then the text tie-breaks. NULL ids form one group."""
    order = latest_first("_ingestion_time", *prefer, *TEXT_TIEBREAKS)
    return dedup_by_key(bronze, list(keys), order)


def silver_rows(bronze_rows: DataFrame, updated_at: datetime | str | Column | None) -> DataFrame:
    """Bronze-shaped rows as silver rows: owner renamed, updated_at set, silver columns only."""
    df = rename_columns(bronze_rows, OWNER_RENAME)
    if isinstance(updated_at, Column):
        df = df.withColumn("updated_at", updated_at)
    else:
        df = stamp_audit(df, "updated_at", updated_at)
    return align_to_schema(df, SILVER_SCHEMA)


def silver_batch(
    bronze: DataFrame,
    updated_at: datetime | str | Column | None,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """The source of one silver upsert: latest delivery per id, as silver rows."""
    return silver_rows(latest_delivery(bronze, prefer), updated_at)


def upsert_silver(target: DataFrame, batch: DataFrame, null_keys: str = "keep") -> DataFrame:
    """Merge a silver batch: text and updated_at of known ids change, new ids are inserted."""
    return upsert(
        align_to_schema(target, SILVER_SCHEMA), batch, SILVER_KEYS, SILVER_UPDATE_COLUMNS, null_keys=null_keys
    )


def load_runs_in_order(
    target: DataFrame,
    bronze: DataFrame,
    run_col: str,
    run_times: DataFrame,
    null_keys: str = "keep",
) -> DataFrame:
    """Silver after upserting each run's batch in run order, computed in one pass.

    Run by run, a batch keeps per id its latest delivery (then greater title, body,
    owner); an id keeps the owner and stamp of its first run's pick and takes the text
    and time of its last run's pick (see collapse_runs). Both picks come from one
    aggregation per id: Spark orders structs field by field with NULL lowest, so
    max_by keyed on (run negated, stamp, title, body, owner) is the first run's pick
    and keyed on (run, stamp, title, body, owner) the last run's. NULL ids never match:
    each run holding them adds its own pick. Times come from run_times (run_col,
    updated_at; one row per run, a size set by the schedule and so broadcast; a run
    missing there keeps its rows, with a NULL time). The folded batch is upserted once,
    which equals upserting the runs one after another.
    """
    run = F.col(run_col)
    rows = bronze.withColumn("__us", stamp_micros("_ingestion_time"))
    rank = [F.col("__us"), *[F.col(c) for c in TEXT_TIEBREAKS]]
    picks = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("userId", "_ingestion_time"), F.struct((-run).alias("r"), *rank)).alias("f"),
        F.max_by(F.struct("title", "body", run.alias("run")), F.struct(run.alias("r"), *rank)).alias("l"),
    )
    keyed = picks.select(
        "id", "f.userId", "f._ingestion_time", "l.title", "l.body", F.col("l.run").alias(run_col)
    )
    loose = (
        rows.where(F.col("id").isNull())
        .groupBy(run_col)
        .agg(F.max_by(F.struct("userId", "title", "body", "_ingestion_time"), F.struct(*rank)).alias("p"))
        .select(F.lit(None).cast("long").alias("id"), "p.*", run_col)
    )
    folded = keyed.unionByName(loose).join(F.broadcast(run_times), run_col, "left")
    return upsert_silver(target, silver_rows(folded, F.col("updated_at")), null_keys)


def gold_counts(silver: DataFrame, calculated_at: datetime | str | None) -> DataFrame:
    """Posts per user (non-NULL ids; NULL owner is a group), stamped as gold rows."""
    counts = count_by_key(silver, ["user_id"], "id", "post_count")
    return align_to_schema(stamp_audit(counts, "calculated_at", calculated_at), GOLD_SCHEMA)


def upsert_gold(target: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge counts into gold: counts of known users are replaced, new users inserted,
    vanished users kept; a NULL owner never matches."""
    return upsert(align_to_schema(target, GOLD_SCHEMA), counts, GOLD_KEYS, GOLD_UPDATE_COLUMNS)
