"""Projections: renaming, audit stamps and alignment to a table schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.stamps import timestamp_literal


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns (for example userId to user_id), keeping order, rows and values."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(mapping)


def stamp_audit(df: DataFrame, column: str, run_ts: datetime | str | None = None) -> DataFrame:
    """Add one processing time stamp, the same on every row.

    With run_ts the stamp is that instant (naive values are UTC), so every stage and
    every retry of a run agrees; without it, the query's start time is used, which
    Spark evaluates once per query.
    """
    value = F.current_timestamp() if run_ts is None else timestamp_literal(run_ts)
    return df.withColumn(column, value)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project onto a table's columns by name and type, in the table's order.

    Extra columns such as date partitions fall away; a missing column is an error.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks target columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Control characters removed from text: C0 controls except tab (\x09) and newline
# (\x0A), plus DEL (\x7F).
CONTROL_CHARS = r"[\x00-\x08\x0B-\x1F\x7F]"


def clean_body(c: Column) -> Column:
    """Post body with line endings normalised to \\n, control characters (other than tab
    and newline) removed, trailing blanks cut from every line and the whole text
    trimmed of surrounding white space. Letters, case, quotes and tabs inside lines
    are kept; cleaning twice gives the same text."""
    text = F.regexp_replace(c, r"\r\n?", "\n")
    text = F.regexp_replace(text, CONTROL_CHARS, "")
    text = F.regexp_replace(text, r"[ \t]+(?=\n)", "")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def clean_title(c: Column) -> Column:
    """Title with control characters removed, runs of white space collapsed to one space
    and surrounding white space trimmed; case is kept."""
    text = F.regexp_replace(c, CONTROL_CHARS, " ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))
