"""Bronze: landed line-delimited JSON under year=YYYY/month=MM/day=DD folders.

Compaction replaces a day's files while others read them. A marker in the day's folder, created in one
step, tells which files count: before it appears readers take the old ones, from then on
the new ones. Names tell the rest:

* `compacted-<id>-...`: a file of compaction <id>, which counts once its marker is there;
* `_swap-<id>`: the marker, naming the files that <id> has replaced and that may still lie there;
* `_compacted-<id>`: the same marker when they have been put aside.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.json import line_fields
from strata.schemas import BRONZE_FIELDS, BRONZE_READ_SCHEMA
from strata.sources import fs

PARTITIONS = ["year", "month", "day"]


def write_bronze(records: DataFrame, path: str, record_col: str = "record", mode: str = "append") -> None:
    """Append JSON object records as one line each under their date folders.

    records holds record (JSON object text, one line) and year, month, day as text
    ('2024', '03', '07'). Files of earlier writes are never touched; Spark names new
    files uniquely and commits them only when the whole job succeeds. mode='overwrite'
    replaces path, for a folder owned by one run that a retry must replace.
    """
    (
        records.select(F.col(record_col).alias("value"), *PARTITIONS)
        .write.mode(mode)
        .partitionBy(*PARTITIONS)
        .text(path)
    )


def feed_records(feed: DataFrame, fields: list[str] = BRONZE_FIELDS) -> Column:
    """A JSON object text per row holding the given fields; explicit nulls are kept."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def publish(spark: SparkSession, staged: str, root: str) -> None:
    """Move the files of a finished write from its own folder into the day folders under root. What a
    stopped call has left behind is moved by the next one, so every file arrives once."""
    for day in _days(spark, staged):
        for path, _, _ in fs.list_files(spark, f"{staged}/{day}"):
            _move(spark, path, f"{root}/{day}/{path.rsplit('/', 1)[1]}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    if not fs.rename(spark, source, target):
        raise OSError(f"could not move {source} to {target}")


def _days(spark: SparkSession, root: str) -> list[str]:
    """Day folders under root, as year=YYYY/month=MM/day=DD."""
    return sorted("/".join(p.split("/")[-3:]) for p in fs.glob(spark, f"{root}/year=*/month=*/day=*"))


def _marks(spark: SparkSession, root: str) -> list[str]:
    """Markers and files of compactions in the day folders, as paths below root."""
    found = fs.glob(spark, f"{root}/year=*/month=*/day=*/{{_swap,_compacted,compacted}}-*")
    return sorted("/".join(p.split("/")[-4:]) for p in found if not p.endswith(".tmp"))


def _leftovers(spark: SparkSession, root: str, marks: list[str]) -> tuple[dict[str, list[str]], list[str]]:
    """(replaced files by the marker that names them, files of compactions without a marker), as
    paths below root. Both are empty unless a compaction is under way or was stopped."""
    swaps, done, compacted = {}, set(), []
    for path in marks:
        day, name = path.rsplit("/", 1)
        kind, number = name.split("-")[:2]
        if kind == "compacted":
            compacted.append((day, number, path))
            continue
        done.add((day, number))
        if kind == "_swap":
            swaps[path] = [f"{day}/{old}" for old in fs.read_text(spark, f"{root}/{path}").splitlines()]
    return swaps, [path for day, number, path in compacted if (day, number) not in done]


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line under root (value) with its folder values; each once, also while the files are
    compacted. A reader whose files are put aside while it reads them fails and can start again."""
    marks = _marks(spark, root)
    while True:
        lines = spark.read.option("lineSep", "\n").text(root)
        before, marks = marks, _marks(spark, root)
        if marks == before:  # no day changed while its files were listed
            break
    swaps, unfinished = _leftovers(spark, root, marks)
    ignored = [quote(file, safe="/=,;:$&+@!~*'()") for file in [*unfinished, *(f for replaced in swaps.values() for f in replaced)]]
    return lines.where(~F.substring_index("_metadata.file_path", "/", -4).isin(ignored)) if ignored else lines


def compact(spark: SparkSession, root: str) -> list[str]:
    """Rewrite each day's many small files into few larger ones, keeping every non-empty line exactly
    once. Returns the compacted day folders.

    All days are rewritten in one job; adaptive execution splits a large day into several files of its
    advisory partition size. Then each day's new files are moved in, its marker is
    created, and its old files are put aside under <root>/_replaced-<id>, which readers skip and
    whose owner may delete it. A stopped compaction is finished or undone by the next one.
    Files that land meanwhile are left for that one too. Compact a folder from one job at a time.
    """
    root = root.rstrip("/")
    _settle(spark, root)
    days = _days(spark, root)
    if not days:
        return []
    number = uuid.uuid4().hex[:12]
    lines = spark.read.option("lineSep", "\n").text([f"{root}/{day}" for day in days])
    old = defaultdict(list)
    for path in lines.inputFiles():
        *_, year, month, day, name = unquote(path).split("/")
        old[f"{year}/{month}/{day}"].append(name)
    path = F.col("_metadata.file_path")
    folders = [F.regexp_extract(path, rf"/{p}=([^/]+)/", 1).alias(p) for p in PARTITIONS]
    staged = f"{root}/_compact-{number}"
    rows = lines.where(~is_blank("value")).select("value", *folders).hint("rebalance", *PARTITIONS)
    rows.write.option("lineSep", "\n").partitionBy(*PARTITIONS).text(staged)
    for day, replaced in sorted(old.items()):
        for path, _, _ in fs.list_files(spark, f"{staged}/{day}"):
            _move(spark, path, f"{root}/{day}/compacted-{number}-{path.rsplit('/', 1)[1]}")
        fs.write_text(spark, f"{root}/{day}/_swap-{number}", "\n".join(replaced))
        _put_aside(spark, root, f"{day}/_swap-{number}", [f"{day}/{name}" for name in replaced])
    fs.delete(spark, staged)
    return sorted(old)


def _put_aside(spark: SparkSession, root: str, marker: str, files: list[str]) -> None:
    """Move replaced files out of the readers' sight, and let their marker say so."""
    number = marker.rsplit("-", 1)[1]
    for file in files:
        if fs.exists(spark, f"{root}/{file}"):
            _move(spark, f"{root}/{file}", f"{root}/_replaced-{number}/{file}")
    _move(spark, f"{root}/{marker}", f"{root}/{marker.replace('_swap-', '_compacted-')}")


def _settle(spark: SparkSession, root: str) -> None:
    """Finish what a stopped compaction has committed, and put aside what it hasn't."""
    swaps, unfinished = _leftovers(spark, root, _marks(spark, root))
    for marker, replaced in swaps.items():
        _put_aside(spark, root, marker, replaced)
    for file in unfinished:
        _move(spark, f"{root}/{file}", f"{root}/_replaced-{file.rsplit('/', 1)[1].split('-')[1]}/{file}")


def read_bronze(
    spark: SparkSession,
    path: str,
    schema: StructType = BRONZE_READ_SCHEMA,
    partitions_as_text: bool = False,
    with_file: bool = False,
) -> DataFrame:
    """Read every landed file with a fixed schema (no inference) plus the date folders.

    Unknown fields are dropped; a missing, null or mistyped field is NULL; a line that as a
    whole is not one JSON object gives a row of NULLs; empty lines give no row. Filters on
    year, month and day prune folders before any file is opened. With with_file, the file
    path and its modification time are added from the scan's metadata.
    """
    lines = read_lines(spark, path)

    def folder(name: str) -> Column:
        value = (F.col(name) if name in lines.columns else F.lit(None)).cast("int")
        return (F.lpad(value.cast("string"), 4 if name == "year" else 2, "0") if partitions_as_text else value).alias(name)

    found = [F.col("_metadata.file_path"), F.col("_metadata.file_modification_time").alias("file_modified_at")] if with_file else []
    # filters on the fields stay behind inline; moved before it, they would parse each line again
    return lines.where(~is_blank("value")).select(F.inline(F.array(line_fields("value", schema))), *map(folder, PARTITIONS), *found)


def is_blank(line: Column | str) -> Column:
    """An empty line. One of white space is not empty, but no JSON either."""
    c = F.col(line) if isinstance(line, str) else line
    return c == F.lit("")


def parse_bronze_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse landed lines held as rows with the fixed five-field schema.

    Same rules as read_bronze: non-blank lines only, fields by exact name, NULL for a
    malformed line or a mistyped field. Other columns of lines are kept in front.
    """
    others = [c for c in lines.columns if c != line_col]
    parsed = lines.where(~is_blank(line_col)).withColumn("__fields", line_fields(line_col))
    return parsed.select(*others, *[F.col(f"__fields.{f}").alias(f) for f in BRONZE_FIELDS])
