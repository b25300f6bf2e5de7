"""Repair of bronze after landings that failed, came twice or should not have happened.

The landing log is compared with the responses. Files of a faulty landing are withdrawn, and
responses that should have landed are landed anew, one file each. Everything is written
to a folder of this repair, so a stopped repair changes nothing and can simply be started again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import timestamp_literal
from strata.plans.payloads import DEFAULT_RUN_TS, audit_landings, landing_rows, stamped_responses
from strata.sources.bronze import PARTITIONS
from strata.sources.catalog import table
from strata.sources.workspace import new_workspace

LAND_ANEW = ["missing", "repeated", "wrong_count"]
WITHDRAW_ONLY = ["unexpected"]


def land_one_file_each(responses: DataFrame, root: str) -> DataFrame:
    """Write the records of every stamped response into a file of its own; a response without records
    gives an empty file. Returns (fetch_id, path), the path being the folder of that one file:
    <root>/year=YYYY/month=MM/day=DD/fetch_id=N."""
    folders = [*PARTITIONS, "fetch_id"]
    # a response is one row until here, so all its records are written by one task
    records = landing_rows(responses).select(F.col("record").alias("value"), *folders)
    records.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(*folders).text(root)
    # a row of nothing but a null leaves no line in a CSV file
    empty = responses.where(F.size("records") == 0).select(F.lit(None).cast("string").alias("value"), *folders)
    empty.write.mode("append").partitionBy(*folders).csv(root)
    levels = [F.concat(F.lit(f"{name}="), F.col(name)) for name in folders]
    return responses.select("fetch_id", F.concat_ws("/", F.lit(root), *levels).alias("path"))


def repair(payloads: DataFrame, landings: DataFrame, target: str, run_ts: datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Write under `target` the bronze files of responses that are landed anew (bronze), the
    withdrawn files with the reason (withdrawn) and the log of all files that stand after the
    repair (landings), which is returned. Files of complete, late and unknown landings stay.
    """
    spark = payloads.sparkSession
    audit = audit_landings(payloads, landings).where(F.col("status").isin(LAND_ANEW + WITHDRAW_ONLY))
    audit.select("fetch_id", "expected", F.col("status").alias("reason")).write.parquet(f"{target}/faults")
    faults = spark.read.parquet(f"{target}/faults")
    landings.join(faults.select("fetch_id", "reason"), "fetch_id").write.parquet(f"{target}/withdrawn")

    due = faults.where(F.col("reason").isin(LAND_ANEW)).select("fetch_id", F.col("expected").alias("records"))
    # only the few faulty responses are parsed a second time, for their records
    stamped_responses(payloads.join(due.select("fetch_id"), "fetch_id", "left_semi")).write.parquet(f"{target}/responses")
    relanded = land_one_file_each(spark.read.parquet(f"{target}/responses"), f"{target}/bronze").join(due, "fetch_id")

    columns = ["fetch_id", "path", "landed_at", "records"]
    standing = landings.join(faults, "fetch_id", "left_anti").select(*columns, F.lit(False).alias("relanded"))
    new = relanded.withColumn("landed_at", timestamp_literal(run_ts)).select(*columns, F.lit(True).alias("relanded"))
    standing.unionByName(new).write.parquet(f"{target}/landings")
    return spark.read.parquet(f"{target}/landings")


def repair_landings(spark: SparkSession, tables_dir: str, run_ts: datetime | str = DEFAULT_RUN_TS, workspace: str | None = None) -> DataFrame:
    """Land faulty responses anew, withdraw their wrong files and correct the landing log."""
    target = workspace or new_workspace(spark, "repair")
    return repair(table(spark, tables_dir, "api_payloads"), table(spark, tables_dir, "landings"), target, run_ts)
