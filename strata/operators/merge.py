"""Upsert (MERGE without a table format) as a full outer join on the key.

Semantics, for a target table and a source batch with the same columns:

* a key in both: the update columns take the source values (NULL included); every
  other column keeps the target value;
* a key only in the source: the source row is inserted;
* a key only in the target: kept unchanged;
* keys compare with '=', so a row with a NULL key never matches: target rows with a
  NULL key are kept, and source rows with a NULL key are inserted again each time
  (or dropped with null_keys='drop');
* several source rows matching one target row fail the job, as SQL MERGE does.

NULL-key rows go through the same join, where '=' never matches them; optionally a
content-hash salt in the join key keeps many of them from hashing to one partition.
The whole merge is one shuffle of each side on the key and one sort-merge join; a
source already partitioned by the key (as deduplication leaves it) is not shuffled
again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IN_TARGET = "__in_target"
_IN_SOURCE = "__in_source"
_SOURCE_ROWS = "__source_rows"
_SALT = "__salt"

DUPLICATE_SOURCE_KEY = "upsert: several source rows match one target row"


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    *,
    null_keys: str = "keep",
    check_unique: bool = True,
    salt_null_keys: int = 0,
) -> DataFrame:
    """Merge source into target by key and return the table afterwards (target's columns).

    salt_null_keys > 0 spreads rows with a NULL key over that many join partitions, for
    inputs where such rows are many; it adds the salt to the join key, so a source
    already partitioned by the key is shuffled again. The silver and gold stages leave
    it off: deduplication keeps one NULL-key row per run, so those rows stay few.
    """
    if null_keys not in ("keep", "drop"):
        raise ValueError("null_keys must be 'keep' or 'drop'")
    keys = list(keys)
    columns = target.columns
    unknown = [c for c in list(update_columns) + keys if c not in columns]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the target")
    source = source.select(*[F.col(c) for c in columns])
    if null_keys == "drop":
        source = source.where(~_any_null(keys))

    def side(df: DataFrame, tag: str, marker: str) -> DataFrame:
        cols = [F.col(c).alias(f"__{tag}_{c}") for c in columns] + [F.lit(True).alias(marker)]
        if salt_null_keys > 0:
            # rows with a NULL key never match; a deterministic content hash spreads
            # them over the join's partitions instead of hashing them all to one
            salt = F.when(_any_null(keys), F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(salt_null_keys)))
            cols.append(salt.otherwise(F.lit(0).cast("long")).alias(f"__{tag}{_SALT}"))
        return df.select(*cols)

    t = side(target, "t", _IN_TARGET)
    s = side(source, "s", _IN_SOURCE)
    s_keys = [f"__s_{k}" for k in keys] + ([f"__s{_SALT}"] if salt_null_keys > 0 else [])
    if check_unique:
        s = s.withColumn(_SOURCE_ROWS, F.count(F.lit(1)).over(Window.partitionBy(*s_keys)))

    cond = [F.col(f"__t_{k}") == F.col(f"__s_{k}") for k in keys]
    if salt_null_keys > 0:
        cond.append(F.col(f"__t{_SALT}") == F.col(f"__s{_SALT}"))
    joined = t.join(s, on=reduce(lambda a, b: a & b, cond), how="full_outer")
    in_t = F.col(_IN_TARGET).isNotNull()
    in_s = F.col(_IN_SOURCE).isNotNull()
    if check_unique:
        joined = joined.where(
            F.when(in_t & in_s & (F.col(_SOURCE_ROWS) > 1), F.raise_error(F.lit(DUPLICATE_SOURCE_KEY)))
            .otherwise(F.lit(True))
        )
    update = set(update_columns)
    out = []
    for c in columns:
        tc, sc = F.col(f"__t_{c}"), F.col(f"__s_{c}")
        if c in update:
            out.append(F.when(in_s, sc).otherwise(tc).alias(c))
        else:
            out.append(F.when(in_t, tc).otherwise(sc).alias(c))
    return joined.select(*out)


def collapse_runs(
    per_run: DataFrame,
    keys: Sequence[str],
    run_col: str,
    update_columns: Sequence[str],
) -> DataFrame:
    """Fold several runs' batches into the one source that upserting them in run order leaves.

    per_run holds at most one row per (run, key). Upserting run after run keeps, for a
    key, the non-update columns of its first run (they are only ever inserted) and the
    update columns of its last run. So one row per key carrying exactly those values,
    upserted once, gives the same table as the sequence. NULL keys never match, so
    their rows (one per run) pass through unchanged. The run column is dropped.

    Each key holds at most one row per run, so the grouping below stays bounded by the
    number of runs even for a hot key.
    """
    keys = list(keys)
    columns = [c for c in per_run.columns if c != run_col]
    update = [c for c in columns if c in set(update_columns)]
    first = [c for c in columns if c not in keys and c not in set(update_columns)]
    # a NULL key is grouped with its run, so every run keeps its own NULL-key row
    own_run = F.when(_any_null(keys), F.col(run_col)).alias("__own_run")
    folded = per_run.groupBy(*keys, own_run).agg(
        F.min_by(F.struct(*[F.col(c) for c in first]), F.col(run_col)).alias("__first"),
        F.max_by(F.struct(*[F.col(c) for c in update]), F.col(run_col)).alias("__last"),
    )
    picked = {k: F.col(k) for k in keys}
    picked.update({c: F.col(f"__first.{c}") for c in first})
    picked.update({c: F.col(f"__last.{c}") for c in update})
    return folded.select(*[picked[c].alias(c) for c in columns])
