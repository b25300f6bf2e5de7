"""Silver and gold runs that write new snapshots, and the whole hourly run.

Each stage reads the newest complete snapshot below its own run, merges, and writes
its run's snapshot; the result handed back is the snapshot read from storage. Jobs
over the exported histories take their starting state from silver_history or
gold_history (valid snapshots per load_runs) and write into a table store under the
session's checkpoint folder unless given one.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import keep_last_of_repeated_names, line_fields, parse_variant
from strata.functions.stamps import stamp_micros, timestamp_literal
from strata.operators import align_to_schema, guard_non_empty, stamp_audit
from strata.plans.bronze_audit import QUARANTINE_SCHEMA, readable_keys, route_lines, split_lines
from strata.plans.payloads import ingest_payloads
from strata.plans.stages import (
    gold_counts,
    latest_delivery,
    silver_batch,
    silver_rows,
    upsert_gold,
    upsert_silver,
)
from strata.schemas import (
    BRONZE_READ_SCHEMA,
    GOLD_SCHEMA,
    RUN_ID,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
)
from strata.sources.bronze import parse_bronze_lines, read_bronze
from strata.sources.catalog import table
from strata.sources.runlog import LAYERS, run_times, stage_record
from strata.sources.tables import SnapshotTable, current_state, snapshot_rows
from strata.sources.workspace import checkpoint_root, new_workspace

DEFAULT_RUN_TS = "2024-04-01T00:00:00"


# ------------------------------------------------------------------ stages


def silver_stage(
    bronze: DataFrame,
    store: SnapshotTable,
    run_id: int,
    run_ts: datetime | str,
    target: DataFrame | None = None,
    prefer: tuple[str, ...] = (),
    null_keys: str = "keep",
) -> DataFrame:
    """One silver run: create the table empty on first use, merge the latest delivery
    per id into the newest complete snapshot below run_id (or the given target), and
    write the result as run_id's snapshot. A retry of the same run overwrites only its
    own snapshot and reads the same starting state."""
    store.ensure()
    base = target if target is not None else store.current(before=run_id)
    merged = upsert_silver(base, silver_batch(bronze, run_ts, prefer), null_keys)
    return store.write(merged, run_id, run_ts)


def gold_stage(
    silver: DataFrame,
    store: SnapshotTable,
    run_id: int,
    run_ts: datetime | str,
    target: DataFrame | None = None,
) -> DataFrame | None:
    """One gold run: stop (gold untouched) when silver is empty; otherwise create gold
    empty on first use, upsert the per-user counts and write run_id's snapshot.
    Returns the new gold, or the unchanged one (None when gold does not exist)."""
    if not guard_non_empty(silver, "skip"):
        if target is not None:
            return target
        return store.current() if store.exists() else None
    store.ensure()
    base = target if target is not None else store.current(before=run_id)
    merged = upsert_gold(base, gold_counts(silver, run_ts))
    return store.write(merged, run_id, run_ts)


def silver_store(spark: SparkSession, workspace: str, buckets: int = 0) -> SnapshotTable:
    """The silver table under a workspace; buckets > 0 stores it bucketed by id."""
    return SnapshotTable(spark, f"{workspace}/silver", SILVER_SCHEMA, bucket_by="id" if buckets else None, buckets=buckets)


def gold_store(spark: SparkSession, workspace: str, buckets: int = 0) -> SnapshotTable:
    """The gold table under a workspace; buckets > 0 stores it bucketed by user_id."""
    return SnapshotTable(spark, f"{workspace}/gold", GOLD_SCHEMA, bucket_by="user_id" if buckets else None, buckets=buckets)


def next_run_id(load_runs: DataFrame) -> int:
    """The run after the newest logged run."""
    return int(load_runs.agg(F.max(RUN_ID)).first()[0]) + 1


# ------------------------------------------------------------------ jobs over the exported tables


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        table(spark, tables_dir, "post_feed"),
        table(spark, tables_dir, "silver_history"),
        table(spark, tables_dir, "load_runs"),
    )


def _current_silver(history: DataFrame, runs: DataFrame) -> DataFrame:
    return current_state(history, runs, "silver")[1].select(*SILVER_COLUMNS)


def _latest_gold(gold_history: DataFrame) -> DataFrame:
    return snapshot_rows(gold_history, gold_history.agg(F.max(RUN_ID)).first()[0])


def bronze_to_silver_load(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Full-reload silver run: all of bronze (as read with the fixed schema), one row per
    id (latest stamp, then higher run, then greater text and owner), merged into current
    silver with first owner and first stamp kept, written as a new snapshot."""
    feed, history, runs = _inputs(spark, tables_dir)
    store = silver_store(spark, workspace or new_workspace(spark, "silver-load"))
    return silver_stage(
        feed, store, next_run_id(runs), run_ts, target=_current_silver(history, runs), prefer=("run_id",)
    )


def silver_load_from_files(
    spark: SparkSession,
    bronze_path: str,
    store: SnapshotTable,
    run_id: int,
    run_ts: datetime | str,
) -> DataFrame:
    """Full-reload silver run straight from landed bronze files: every file read with the
    fixed five-field schema plus its date folders, merged into the store's current state."""
    bronze = read_bronze(spark, bronze_path, BRONZE_READ_SCHEMA)
    return silver_stage(bronze, store, run_id, run_ts)


def bronze_lines_to_silver(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Full silver load from the raw landed lines: each non-blank line parsed with the fixed
    schema (malformed lines all NULL), one row per id (latest stamp, then later landed
    file, then greater text and owner), merged into current silver as a new snapshot."""
    lines = table(spark, tables_dir, "bronze_lines")
    history = table(spark, tables_dir, "silver_history")
    runs = table(spark, tables_dir, "load_runs")
    bronze = parse_bronze_lines(lines.select("line", "landed_at"))
    store = silver_store(spark, workspace or new_workspace(spark, "silver-lines"))
    return silver_stage(
        bronze, store, next_run_id(runs), run_ts, target=_current_silver(history, runs), prefer=("landed_at",)
    )


def quarantine_bad_bronze_lines(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Set aside landed lines that are malformed, lack an id or are mistyped, and load silver from the
    clean ones alone. Returns the quarantine as stored."""
    ws = workspace or new_workspace(spark, "quarantine")
    clean, quarantined = route_lines(table(spark, tables_dir, "bronze_lines"), f"{ws}/clean", f"{ws}/quarantine")
    runs = table(spark, tables_dir, "load_runs")
    current = _current_silver(table(spark, tables_dir, "silver_history"), runs)
    bronze = parse_bronze_lines(clean.select("line", "landed_at"))
    silver_stage(bronze, silver_store(spark, ws), next_run_id(runs), run_ts, target=current, prefer=("landed_at",))
    return quarantined.select("path", "line_no", "line", "reason")


def _run_batch(feed: DataFrame, run_id: int) -> DataFrame:
    return feed.where(F.col(RUN_ID) == F.lit(run_id))


def upsert_silver_scd1(
    spark: SparkSession,
    tables_dir: str,
    run_id: int = 500,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    null_keys: str = "keep",
    workspace: str | None = None,
) -> DataFrame:
    """Upsert one run's deduplicated posts into current silver: known ids take the new text
    and time, new ids are inserted, the rest is kept; written as the run's snapshot."""
    feed, history, runs = _inputs(spark, tables_dir)
    store = silver_store(spark, workspace or new_workspace(spark, "silver-upsert"))
    return silver_stage(
        _run_batch(feed, run_id), store, run_id, run_ts, target=_current_silver(history, runs), null_keys=null_keys
    )


def upsert_silver_drop_null_keys(
    spark: SparkSession, tables_dir: str, run_id: int = 500, run_ts: datetime | str = DEFAULT_RUN_TS
) -> DataFrame:
    """The silver upsert that discards batch rows without a post id instead of inserting
    them again on every run."""
    return upsert_silver_scd1(spark, tables_dir, run_id, run_ts, null_keys="drop")


def rerun_same_run_idempotent(
    spark: SparkSession,
    tables_dir: str,
    run_id: int = 500,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the same silver upsert twice under one run id (a retry after a failure or a
    duplicate trigger) and return current silver, which equals one clean run: the retry
    starts again from the snapshot before the run and replaces the run's own folder."""
    feed, history, runs = _inputs(spark, tables_dir)
    store = silver_store(spark, workspace or new_workspace(spark, "silver-rerun"))
    base_run, base = current_state(history, runs, "silver")
    store.write(base.select(*SILVER_COLUMNS), base_run, None)
    batch = _run_batch(feed, run_id)
    silver_stage(batch, store, run_id, run_ts)
    silver_stage(batch, store, run_id, run_ts)
    return store.current()


def silver_merge_metrics(
    spark: SparkSession,
    tables_dir: str,
    run_id: int = 500,
    workspace: str | None = None,
) -> DataFrame:
    """Counts of one silver upsert (source rows, deduplicated rows, inserts, updates, kept
    target rows, NULL-key inserts, rows after), recorded with the run."""
    feed, history, runs = _inputs(spark, tables_dir)
    target = _current_silver(history, runs)
    source = _run_batch(feed, run_id)
    deduped = latest_delivery(source)
    t_keys = target.where(F.col("id").isNotNull()).select("id", F.lit(True).alias("t"))
    s_keys = deduped.where(F.col("id").isNotNull()).select("id", F.lit(True).alias("s"))
    keyed = t_keys.join(s_keys, "id", "full_outer").agg(
        F.count(F.when(F.col("s") & F.col("t").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("s") & F.col("t"), 1)).alias("updated"),
        F.count(F.when(F.col("t") & F.col("s").isNull(), 1)).alias("kept_keyed"),
    )
    counts = (
        source.agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.max(F.col("id").isNull().cast("int")).cast("long").alias("null_key_inserted"),
        )
        .crossJoin(deduped.agg(F.count(F.lit(1)).alias("deduped_rows")))
        .crossJoin(keyed)
        .crossJoin(target.agg(F.count(F.when(F.col("id").isNull(), 1)).alias("kept_null")))
    )
    metrics = counts.select(
        "source_rows",
        "deduped_rows",
        "inserted",
        "updated",
        (F.col("kept_keyed") + F.col("kept_null")).alias("kept"),
        F.coalesce("null_key_inserted", F.lit(0)).cast("long").alias("null_key_inserted"),
    ).withColumn("output_rows", F.col("kept") + F.col("updated") + F.col("inserted") + F.col("null_key_inserted"))
    ws = workspace or new_workspace(spark, "merge-metrics")
    path = f"{ws}/merge_metrics/{RUN_ID}={run_id}"
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def silver_to_gold_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Gold run: stop when current silver is empty, otherwise count posts per user and
    upsert the counts into the newest gold, written as a new snapshot."""
    history = table(spark, tables_dir, "silver_history")
    runs = table(spark, tables_dir, "load_runs")
    gold_history = table(spark, tables_dir, "gold_history")
    silver = _current_silver(history, runs)
    store = gold_store(spark, workspace or new_workspace(spark, "gold-refresh"))
    result = gold_stage(silver, store, next_run_id(runs), run_ts, target=_latest_gold(gold_history))
    return result if result is not None else spark.createDataFrame([], GOLD_SCHEMA)


def upsert_gold_counts(
    spark: SparkSession,
    tables_dir: str,
    target_run: int = 48,
    run_ts: datetime | str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Upsert per-user counts of current silver into a stored gold snapshot: counts
    replaced, new users inserted, vanished users kept."""
    history = table(spark, tables_dir, "silver_history")
    runs = table(spark, tables_dir, "load_runs")
    gold = snapshot_rows(table(spark, tables_dir, "gold_history"), target_run)
    return upsert_gold(gold, gold_counts(_current_silver(history, runs), run_ts))


def refresh_gold_for_batch(gold: DataFrame, silver: DataFrame, batch: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Gold after one silver batch, given silver before it. Only owners of posts that the batch inserts
    can have other counts (updates never change an owner): theirs are what silver held plus what
    the batch adds. Silver is neither merged nor shuffled: of its narrow id and owner
    columns the ids are matched with the batch, and the owners' posts are counted in place.
    """
    checkpoint_root(silver.sparkSession)
    known = silver.where(F.col("id").isNotNull()).select("user_id", "id")
    posts = batch.where(F.col("id").isNotNull()).select("user_id", "id").checkpoint()
    delivered_again = known.select("id").join(posts.select("id"), "id", "left_semi").distinct()
    inserted = posts.join(delivered_again, "id", "left_anti").where(F.col("user_id").isNotNull())
    added = inserted.groupBy("user_id").agg(F.count(F.lit(1)).alias("added")).checkpoint()
    held = known.join(added.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("held"))
    counts = added.join(held, "user_id", "left").select("user_id", (F.col("added") + F.coalesce("held", F.lit(0))).alias("post_count"))
    return upsert_gold(gold, align_to_schema(stamp_audit(counts, "calculated_at", run_ts), GOLD_SCHEMA))


def incremental_gold_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_id: int = 500,
    run_ts: datetime | str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Refresh the newest gold for the owners of posts that one run inserts into current silver; all
    other gold rows stay as they were."""
    feed, history, runs = _inputs(spark, tables_dir)
    batch = silver_batch(_run_batch(feed, run_id), run_ts)
    gold = _latest_gold(table(spark, tables_dir, "gold_history"))
    return refresh_gold_for_batch(gold, _current_silver(history, runs), batch, run_ts)


def replay_full_reload(target: DataFrame, feed: DataFrame, run_times: DataFrame) -> DataFrame:
    """Silver after replaying every feed run in order from target, each run rereading all
    bronze landed up to it (the hourly full-reload job), computed in one pass.

    For an id, run r's source row is its top row over runs <= r. The first run holding
    the id inserts it (owner and stamp of its top row in that run); every later run
    overwrites the text with the top over all rows so far, so the last run leaves the
    top over all rows, and the last run's time. A NULL id never matches: every run
    from the first one holding a NULL id adds one row, the top NULL-id row so far.
    run_times holds (run_id, updated_at) per run.
    """
    feed_runs = feed.select(RUN_ID).distinct()
    last_run = feed_runs.agg(F.max(RUN_ID).alias(RUN_ID))
    last_time = last_run.join(F.broadcast(run_times), RUN_ID, "left").select("updated_at")

    # One aggregation per id picks both rows (partial before the shuffle, so a hot id
    # costs one row per input partition). Spark orders structs field by field with NULL
    # lowest, so max_by with these keys is the ranking: the first run's top row (run
    # negated, then latest stamp, greater text and owner) and the top row overall
    # (latest stamp, then higher run, greater text and owner).
    keyed = feed.where(F.col("id").isNotNull()).withColumn("__us", stamp_micros("_ingestion_time"))
    picks = keyed.groupBy("id").agg(
        F.max_by(
            F.struct("userId", "_ingestion_time"),
            F.struct((-F.col(RUN_ID)).alias("r"), "__us", "title", "body", "userId"),
        ).alias("f"),
        F.max_by(F.struct("title", "body"), F.struct("__us", RUN_ID, "title", "body", "userId")).alias("t"),
    )
    source = picks.select("id", "f.userId", "f._ingestion_time", "t.title", "t.body").crossJoin(
        F.broadcast(last_time)
    )

    # NULL ids: every replayed run adds the top NULL-id row over the runs up to it. The
    # per-run tops are folded with a running max over the runs in order (the struct
    # order is the ranking: stamp, then higher run, then greater text and owner); that
    # window holds one row per run, a size set by the schedule.
    tops = latest_delivery(feed.where(F.col("id").isNull()), keys=(RUN_ID,))
    ranked = tops.select(
        RUN_ID,
        F.struct(
            stamp_micros("_ingestion_time").alias("us"),
            F.col(RUN_ID).alias("r"),
            "title",
            "body",
            "userId",
            "_ingestion_time",
        ).alias("t"),
    )
    replayed = feed_runs.join(F.broadcast(run_times), RUN_ID, "left").join(ranked, RUN_ID, "left")
    so_far = Window.orderBy(RUN_ID).rowsBetween(Window.unboundedPreceding, 0)
    best = replayed.withColumn("best", F.max("t").over(so_far)).where(F.col("best").isNotNull())
    null_rows = best.select(
        F.col("best.userId").alias("user_id"),
        F.lit(None).cast("long").alias("id"),
        F.col("best.title").alias("title"),
        F.col("best.body").alias("body"),
        F.col("best._ingestion_time").alias("_ingestion_time"),
        "updated_at",
    )
    batch = silver_rows(source, F.col("updated_at")).unionByName(null_rows)
    return upsert_silver(target, batch)


def replay_runs_sequentially(target: DataFrame, feed: DataFrame, run_times: DataFrame, store: SnapshotTable) -> DataFrame:
    """The same replay done literally: one silver run per feed run, in order, each
    reading all bronze up to it and writing its own snapshot. Costs one job per run;
    kept for backfills that must leave every intermediate snapshot."""
    runs = [r[0] for r in feed.select(RUN_ID).distinct().orderBy(RUN_ID).collect()]
    times = {r[0]: r[1] for r in run_times.collect()}
    state = target
    for run in runs:
        batch = silver_batch(feed.where(F.col(RUN_ID) <= run), F.lit(times[run]).cast("timestamp"), prefer=(RUN_ID,))
        state = store.write(upsert_silver(state, batch), run, None)
    return state


def replay_runs_full_reload(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Silver after replaying every feed run in order from current silver, each run
    rereading all bronze landed up to it; computed in one pass (replay_full_reload)
    and written as one new snapshot."""
    feed, history, runs = _inputs(spark, tables_dir)
    target = _current_silver(history, runs)
    times = run_times(runs).withColumnRenamed("scheduled_at", "updated_at")
    merged = replay_full_reload(target, feed, times)
    store = silver_store(spark, workspace or new_workspace(spark, "silver-replay"))
    return store.write(merged, next_run_id(runs), None)


# ------------------------------------------------------------------ the whole hourly run


class StageFailed(RuntimeError):
    """A stage of the hourly run failed; later stages did not run."""


def hourly_run(
    spark: SparkSession,
    payloads: DataFrame,
    workspace: str,
    run_id: int,
    run_ts: datetime | str,
    silver_target: DataFrame | None = None,
    gold_target: DataFrame | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Land accepted payloads to bronze, load them into silver, then refresh gold.

    With buckets > 0 the silver and gold snapshots are stored bucketed by their keys,
    so each later run merges into its previous snapshot without shuffling it.

    Each stage's outcome is kept in the workspace's run log, with the rows it read and
    wrote; a failing stage stops the later ones (gold untouched) and the run raises.
    Rerunning the same run id replaces that run's snapshots and log rows and reads the same
    starting state, so a retry gives the same tables; bronze files of a failed attempt are
    replaced by the retry's.
    """
    silver = silver_store(spark, workspace, buckets)
    gold = gold_store(spark, workspace, buckets)
    log: list[DataFrame] = []

    def now() -> datetime:
        return datetime.now(timezone.utc)

    def record(layer: str, status: str, started: datetime | None, error: str | None = None, read: int | None = None, written: int | None = None) -> None:
        log.append(stage_record(spark, run_id, layer, run_ts, started, now(), status, error, read, written).drop(RUN_ID))
        reduce(DataFrame.unionByName, log).coalesce(1).write.mode("overwrite").parquet(f"{workspace}/run_log/{RUN_ID}={run_id}")

    done: list[str] = []
    try:
        started = now()
        own = [f"{workspace}/{part}/{RUN_ID}={run_id}" for part in ("responses", "bronze", "quarantine")]
        responses = ingest_payloads(payloads, *own, timestamp_literal(run_ts), mode="overwrite")
        accepted = responses.agg(F.coalesce(F.sum("record_count"), F.lit(0))).first()[0]
        bronze = read_bronze(spark, own[1], BRONZE_READ_SCHEMA)
        landed = bronze.count()
        record("bronze", "succeeded", started, read=accepted, written=landed)
        done.append("bronze")

        started = now()
        new_silver = silver_stage(bronze, silver, run_id, run_ts, target=silver_target)
        posts = new_silver.count()
        record("silver", "succeeded", started, read=landed, written=posts)
        done.append("silver")

        started = now()
        new_gold = gold_stage(new_silver, gold, run_id, run_ts, target=gold_target)
        record("gold", "succeeded", started, read=posts, written=new_gold.count() if posts else 0)
        return new_gold if new_gold is not None else spark.createDataFrame([], GOLD_SCHEMA)
    except Exception as exc:
        failed = next(layer for layer in LAYERS if layer not in done)
        record(failed, "failed", None, str(exc))
        for later in LAYERS[len(done) + 1 :]:
            record(later, "not_run", None)
        raise StageFailed(f"{failed} stage of run {run_id} failed") from exc


def hourly_end_to_end_run(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """One scheduled run over the fetched responses: land accepted records stamped with
    the run time, merge them into current silver, refresh the newest gold. Returns gold."""
    payloads = table(spark, tables_dir, "api_payloads")
    history = table(spark, tables_dir, "silver_history")
    runs = table(spark, tables_dir, "load_runs")
    gold_history = table(spark, tables_dir, "gold_history")
    ws = workspace or new_workspace(spark, "hourly")
    return hourly_run(
        spark,
        payloads,
        ws,
        next_run_id(runs),
        run_ts,
        silver_target=_current_silver(history, runs),
        gold_target=_latest_gold(gold_history),
    )


def hourly_run_log(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """The same run, reported from its log: per stage the status and the rows it read and
    wrote. A failed run is reported too."""
    ws = workspace or new_workspace(spark, "hourly-log")
    run_id = next_run_id(table(spark, tables_dir, "load_runs"))
    try:
        hourly_end_to_end_run(spark, tables_dir, run_ts, ws)
    except StageFailed:
        pass  # the log tells which stage failed, and why
    log = spark.read.parquet(f"{ws}/run_log").where(F.col(RUN_ID) == run_id)
    return log.select("layer", F.col("scheduled_at").alias("run_at"), "status", "rows_read", "rows_written")


# ------------------------------------------------------------------ recovery


def rebuild_from_files(
    spark: SparkSession,
    bronze_path: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Rebuild silver and gold after their loss from every landed bronze file, and return
    silver: per id the latest stamped record. Running it again changes no row that has an id."""
    ws = workspace or new_workspace(spark, "rebuild")
    silver = silver_store(spark, ws)
    run_id = (silver.latest_run() or 0) + 1
    rebuilt = silver_load_from_files(spark, bronze_path, silver, run_id, run_ts)
    gold_stage(rebuilt.where("id is not null"), gold_store(spark, ws), run_id, run_ts)
    return rebuilt


def replay_quarantine(
    quarantine: SnapshotTable,
    silver: SnapshotTable,
    run_id: int,
    run_ts: datetime | str,
    target: DataFrame | None = None,
) -> DataFrame:
    """Load the quarantined lines whose post id and owner can be read after all into silver.

    Returns every line that was in quarantine with replayed, id and user_id. Lines that can't
    be read stay in quarantine, as its snapshot of this run; replayed ones are gone from it, so
    a later replay doesn't load them again. A retry of the same run starts from the same state.
    """
    checkpoint_root(silver.spark)
    keep_last_of_repeated_names(silver.spark)
    lines = quarantine.current(before=run_id)
    # parsed once for silver, the quarantine and the report
    read = lines.withColumn("__value", parse_variant("line")).withColumns(readable_keys(F.col("__value"))).drop("__value").checkpoint()
    batch = read.where("replayed").withColumn("__fields", line_fields("line"))
    posts = batch.select(F.col("user_id").alias("userId"), "id", "__fields.title", "__fields.body", "__fields._ingestion_time", "landed_at")
    silver_stage(posts, silver, run_id, run_ts, target=target, prefer=("landed_at",))
    quarantine.write(read.where("not replayed").select(*lines.columns), run_id, run_ts)
    return read.select("path", "line_no", "replayed", "id", "user_id")


def replay_quarantined_lines(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    workspace: str | None = None,
) -> DataFrame:
    """Quarantine the bad landed lines, then replay into current silver those whose post id and
    owner are only written in an unusual way or whose other fields are at fault."""
    ws = workspace or new_workspace(spark, "replay-quarantine")
    runs = table(spark, tables_dir, "load_runs")
    run_id = next_run_id(runs)
    quarantine = SnapshotTable(spark, f"{ws}/quarantine", QUARANTINE_SCHEMA)
    quarantine.write(split_lines(table(spark, tables_dir, "bronze_lines"))[1], run_id - 1, run_ts)
    current = _current_silver(table(spark, tables_dir, "silver_history"), runs)
    return replay_quarantine(quarantine, silver_store(spark, ws), run_id, run_ts, target=current)
