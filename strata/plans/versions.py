"""Silver kept readable as of every run, for the price of the rows that each run delivers.

Instead of a full copy per run, the versions of rows are stored: a load appends one version
per post and run that delivered it, with the run it holds from. Nothing is rewritten. A version
holds until the next one of its row, which is worked out when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from strata.functions.stamps import stamp_micros
from strata.operators import align_to_schema
from strata.plans.stages import TEXT_TIEBREAKS
from strata.schemas import RUN_ID, SILVER_COLUMNS, SILVER_SCHEMA
from strata.sources.tables import SnapshotTable

#: A silver row with its number among rows of the same id (only a starting snapshot can hold several),
#: the run that wrote it, and whether it is the row's first version.
VERSION_SCHEMA = StructType(
    [*SILVER_SCHEMA.fields, StructField("copy", IntegerType()), StructField("from_run", LongType()), StructField("is_first", BooleanType())]
)


class SilverVersions:
    """A history of silver under one path, one folder per load. A load that is repeated after a
    stop replaces its own folder and starts from the same state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.loads = SnapshotTable(spark, path, VERSION_SCHEMA)

    def start(self, silver: DataFrame) -> None:
        """Begin the history with the rows of a snapshot."""
        same_id = Window.partitionBy("id").orderBy(*SILVER_COLUMNS)
        keyed = silver.where(F.col("id").isNotNull()).withColumn("copy", F.row_number().over(same_id))
        rows = keyed.unionByName(silver.where(F.col("id").isNull()).withColumn("copy", F.lit(1)))
        self.loads.write(rows.withColumns({"from_run": F.lit(None).cast("long"), "is_first": F.lit(True)}), 0, None)

    def append(self, bronze: DataFrame, run_times: DataFrame, load: int) -> None:
        """Add what the runs of `bronze` (column run_id) deliver, as load number `load`.

        Each run is reduced to its latest delivery per id. A known row keeps its owner and first
        stamp, a new one those of its first delivery; the text and the time are the run's.
        Every run with deliveries that lack an id adds one row of its own. run_times holds (run_id,
        updated_at). Runs have to come in ascending order from load to load.
        """
        before = self._stored().where(F.col("load") < load)
        first, last = bronze.agg(F.min(RUN_ID)).first()[0], before.agg(F.max("from_run")).first()[0]
        if first is not None and last is not None and first < last:
            raise ValueError(f"run {first} comes after run {last}, which is loaded already")
        rank = F.struct(stamp_micros("_ingestion_time").alias("us"), *TEXT_TIEBREAKS)
        picks = bronze.groupBy(RUN_ID, "id").agg(F.max_by(F.struct("userId", "title", "body", "_ingestion_time"), rank).alias("p"))
        picks = picks.join(F.broadcast(run_times), RUN_ID, "left").select("id", "p.*", "updated_at", F.col(RUN_ID).alias("from_run"))
        known = before.where(F.col("is_first") & F.col("id").isNotNull())
        known = known.select("id", "copy", F.struct("user_id", "_ingestion_time").alias("origin"))
        by_run = Window.partitionBy("id").orderBy("from_run")
        posts = (
            picks.where(F.col("id").isNotNull())
            .withColumn("first", F.first(F.struct(F.col("userId").alias("user_id"), "_ingestion_time")).over(by_run))
            .withColumn("turn", F.row_number().over(by_run))
            .drop("userId", "_ingestion_time")
            .join(known, "id", "left")
            .withColumns({"is_first": F.col("origin").isNull() & (F.col("turn") == 1), "origin": F.coalesce("origin", "first"), "copy": F.coalesce("copy", F.lit(1))})
            .select("origin.*", "id", "title", "body", "updated_at", "copy", "from_run", "is_first")
        )
        loose = picks.where(F.col("id").isNull()).withColumnRenamed("userId", "user_id").withColumns({"copy": F.lit(1), "is_first": F.lit(True)})
        self.loads.write(posts.unionByName(loose), load, None)

    def _stored(self) -> DataFrame:
        return self.loads.history().drop("run_ts").withColumnRenamed(RUN_ID, "load")

    def versions(self) -> DataFrame:
        """Every version with from_run, NULL in the starting snapshot, and to_run, the run that replaced
        it, NULL if it still stands."""
        stored = self._stored()
        next_run = F.lead("from_run").over(Window.partitionBy("id", "copy").orderBy(F.asc_nulls_first("from_run"), "load"))
        keyed = stored.where(F.col("id").isNotNull()).withColumn("to_run", next_run)
        loose = stored.where(F.col("id").isNull()).withColumn("to_run", F.lit(None).cast("long"))
        return keyed.unionByName(loose).select(*SILVER_COLUMNS, "from_run", "to_run")

    def as_of(self, run: int) -> DataFrame:
        """Silver as it stood after all runs up to `run`."""
        holds = (F.col("from_run").isNull() | (F.col("from_run") <= run)) & (F.col("to_run").isNull() | (F.col("to_run") > run))
        return align_to_schema(self.versions().where(holds), SILVER_SCHEMA)

    def current(self) -> DataFrame:
        """Silver after the last run."""
        return align_to_schema(self.versions().where(F.col("to_run").isNull()), SILVER_SCHEMA)


def start_versioned_load(bronze_stream: DataFrame, silver: SilverVersions, run_times: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load bronze that hasn't been seen before into the history, one load per micro-batch. The
    stream's checkpoint keeps the progress, so a restart loads only what is new."""
    writer = bronze_stream.writeStream.foreachBatch(lambda batch, number: silver.append(batch, run_times, number + 1))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
