"""Data-quality checks run before a stage changes a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyInputError(RuntimeError):
    """Raised by guard_non_empty in 'fail' mode."""


def guard_non_empty(df: DataFrame, on_empty: str = "skip") -> bool:
    """True when df has rows. Empty input returns False ('skip') or raises ('fail').

    isEmpty() stops at the first row found instead of counting the whole table.
    """
    if on_empty not in ("skip", "fail"):
        raise ValueError("on_empty must be 'skip' or 'fail'")
    if df.isEmpty():
        if on_empty == "fail":
            raise EmptyInputError("input table is empty")
        return False
    return True


def row_count(df: DataFrame) -> int:
    """Total rows, as each stage logs them."""
    return df.agg(F.count(F.lit(1))).first()[0]
