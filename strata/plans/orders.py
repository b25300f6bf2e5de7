"""The three layers for another feed: orders that carry their order lines with them.

Bronze holds the records as delivered. Silver has two tables, orders and order lines, since
an order that is delivered again replaces the earlier one together with its lines. Gold
totals orders, lines and revenue per customer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from strata.functions.stamps import timestamp_literal
from strata.operators import dedup_by_key, guard_non_empty, stamp_audit
from strata.operators.dedup import latest_first
from strata.sources.bronze import read_bronze
from strata.sources.tables import SnapshotTable
from strata.sources.workspace import stored

LINE_FIELDS = [StructField("l_linenumber", IntegerType()), StructField("l_extendedprice", DoubleType()), StructField("l_discount", DoubleType())]
ORDER_FIELDS = [StructField("o_orderkey", LongType()), StructField("o_custkey", LongType())]
STAMP = StructField("_ingestion_time", StringType())
UPDATED_AT = StructField("updated_at", TimestampType())

ORDER_FEED = StructType([*ORDER_FIELDS, StructField("lines", ArrayType(StructType(LINE_FIELDS))), STAMP])
ORDERS = StructType([*ORDER_FIELDS, STAMP, UPDATED_AT])
ORDER_LINES = StructType([ORDER_FIELDS[0], *LINE_FIELDS, UPDATED_AT])
CUSTOMERS = StructType(
    [
        StructField("customer_key", LongType()),
        StructField("order_count", LongType()),
        StructField("line_count", LongType()),
        StructField("revenue", DoubleType()),
        StructField("calculated_at", TimestampType()),
    ]
)


class OrderTables:
    """Silver and gold of the orders feed under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.orders = SnapshotTable(spark, f"{path}/silver/orders", ORDERS)
        self.lines = SnapshotTable(spark, f"{path}/silver/order_lines", ORDER_LINES)
        self.customers = SnapshotTable(spark, f"{path}/gold/customers", CUSTOMERS)


def load_silver(spark: SparkSession, bronze: str, tables: OrderTables, run_id: int, run_ts: datetime | str) -> None:
    """Write both silver tables from all that has landed: per order key its latest delivery, and the
    lines of that delivery, repeated ones included. Records without a key are left out."""
    landed = read_bronze(spark, bronze, ORDER_FEED).where(F.col("o_orderkey").isNotNull())
    latest = dedup_by_key(landed, ["o_orderkey"], latest_first("_ingestion_time", "o_custkey", "lines"))
    latest = stored(stamp_audit(latest, "updated_at", run_ts))
    tables.orders.write(latest, run_id, run_ts)
    tables.lines.write(latest.select("o_orderkey", "updated_at", F.inline("lines")), run_id, run_ts)


def refresh_gold(tables: OrderTables, run_id: int, run_ts: datetime | str) -> DataFrame:
    """Total the newest stored silver per customer, orders without one together. Lines without a
    finite value count, but add nothing to the revenue. Gold stays as it is if silver is empty."""
    orders = tables.orders.current()
    if not guard_non_empty(orders, "skip"):
        return tables.customers.current()
    value = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    finite = F.when(F.abs(value) < float("inf"), value).otherwise(0.0)
    per_order = tables.lines.current().groupBy("o_orderkey").agg(F.count(F.lit(1)).alias("n"), F.sum(finite).alias("value"))
    totals = orders.join(per_order, "o_orderkey", "left").groupBy(F.col("o_custkey").alias("customer_key")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("line_count"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
    )
    return tables.customers.write(totals.withColumn("calculated_at", timestamp_literal(run_ts)), run_id, run_ts)
