"""Erasing one user's posts from every layer, raw lines and old snapshots included.

A row goes when its owner is the user, or when its post belongs to the user in any silver snapshot,
whoever a delivery names as its owner. Each layer is stored anew without these rows, under the
table's own name, and the report tells what was removed where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import json_fields, keep_last_of_repeated_names
from strata.sources.bronze import is_blank
from strata.sources.catalog import table
from strata.sources.workspace import new_workspace


def _number(value: Column) -> Column:
    """A JSON number, also one given as text; NULL for anything else."""
    return F.try_variant_get(value, "$", "string").try_cast("decimal(38,18)")


def line_keys(line: Column | str) -> dict[str, Column]:
    """owners (the fields called userId in any letter case) and id of a landed line, as numbers, and
    whether the line can be read as a JSON object at all."""
    fields = F.col("__fields")
    owner_names = F.filter(F.map_keys(fields), lambda name: F.lower(name) == "userid")
    return {
        "__fields": json_fields(line),
        "__owners": F.transform(owner_names, lambda name: _number(F.element_at(fields, name))),
        "__id": _number(F.try_element_at(fields, F.lit("id"))),
    }


def mark_erased(rows: DataFrame, is_owner: Column, post: Column | None, posts: DataFrame) -> DataFrame:
    """`rows` with __erased: whether the user owns the row or `posts` (column __post) holds its post."""
    if post is None:
        return rows.withColumn("__erased", F.coalesce(is_owner, F.lit(False)))
    found = rows.withColumn("__key", post).join(posts.withColumn("__found", F.lit(True)), F.col("__key") == F.col("__post"), "left")
    return found.withColumn("__erased", F.coalesce(is_owner, F.lit(False)) | F.col("__found").isNotNull()).drop("__key", "__post", "__found")


def erase_user(spark: SparkSession, tables_dir: str, target_dir: str, user_id: int) -> DataFrame:
    """Store the layers of tables_dir without the user's posts under target_dir, all other rows
    unchanged. Returns for every file of landed lines and every run of the other tables the rows it
    held, those erased, and the lines that can't be read and therefore stay.

    Nothing of the user is written anywhere, not even for a while. The layers in tables_dir are
    left as they are: they are the caller's to delete once the new ones are in use.
    """
    keep_last_of_repeated_names(spark)
    silver = table(spark, tables_dir, "silver_history")
    posts = silver.where((F.col("user_id") == user_id) & F.col("id").isNotNull()).select(F.col("id").alias("__post")).distinct()
    read = F.lit(False)
    marked = {
        "post_feed": (mark_erased(table(spark, tables_dir, "post_feed"), F.col("userId") == user_id, F.col("id"), posts), "run_id", read),
        "silver_history": (mark_erased(silver, F.col("user_id") == user_id, F.col("id"), posts), "run_id", read),
        "gold_history": (mark_erased(table(spark, tables_dir, "gold_history"), F.col("user_id") == user_id, None, posts), "run_id", read),
    }
    lines = table(spark, tables_dir, "bronze_lines")
    for name, column in line_keys("line").items():
        lines = lines.withColumn(name, column)
    unreadable = F.col("__fields").isNull() & ~is_blank("line")
    lines = mark_erased(lines, F.exists("__owners", lambda owner: owner == user_id), F.col("__id"), posts)
    marked["bronze_lines"] = (lines, "path", unreadable)

    reports = []
    for name, (rows, unit, unread) in marked.items():
        kept = rows.where(~F.col("__erased")).select(*[c for c in rows.columns if not c.startswith("__")])
        kept.write.parquet(f"{target_dir}/{name}.parquet")
        counts = rows.groupBy(F.col(unit).cast("string").alias("unit")).agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if("__erased").alias("rows_erased"), F.count_if(unread).alias("rows_unreadable")
        )
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def erase_user_everywhere(spark: SparkSession, tables_dir: str, user_id: int = 1, workspace: str | None = None) -> DataFrame:
    """Erase one user's posts from bronze, silver and gold, and report what was removed where."""
    return erase_user(spark, tables_dir, workspace or new_workspace(spark, "erasure"), user_id)
