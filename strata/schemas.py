"""Fixed schemas of the three layers."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five fields every bronze record is read with; unknown fields are ignored and
# mistyped values read as NULL.
BRONZE_FIELDS = ["userId", "id", "title", "body", "_ingestion_time"]

BRONZE_READ_SCHEMA = StructType(
    [
        StructField("userId", IntegerType()),
        StructField("id", IntegerType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField("_ingestion_time", StringType()),
    ]
)

# The same fields with a 64-bit post id, as the stored feed carries them.
FEED_SCHEMA = StructType(
    [
        StructField("userId", IntegerType()),
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField("_ingestion_time", StringType()),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField("_ingestion_time", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

GOLD_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("post_count", LongType()),
        StructField("calculated_at", TimestampType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Merge settings of the two upserts: key and the columns a match overwrites.
SILVER_KEYS = ["id"]
SILVER_UPDATE_COLUMNS = ["title", "body", "updated_at"]
GOLD_KEYS = ["user_id"]
GOLD_UPDATE_COLUMNS = ["post_count", "calculated_at"]

# Bookkeeping columns of a stored snapshot.
RUN_ID = "run_id"
RUN_TS = "run_ts"
