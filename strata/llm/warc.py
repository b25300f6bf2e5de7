"""WARC archives with an index: written once per payload, read back by byte ranges.

Every record is a gzip member of its own. The index holds each record's file, offset, length,
URL and digest and is all that readers consult: a task that is run again writes a new file, and
the file of the attempt that failed is never looked at.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table, saved
from strata.sources.workspace import new_workspace

#: Payloads from this size on are stored once; revisit records point at them.
REVISIT_BYTES = 1000
#: Reads of one file that lie closer than this are joined.
GAP_BYTES = 64 * 1024
#: Bytes that one joined read brings in at most.
READ_BYTES = 8 * 1024 * 1024


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record, response or revisit, as a gzip member."""
    kind = "response" if refers_to is None else "revisit"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if refers_to is not None:
        fields.insert(3, ("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        fields.insert(4, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 1, mtime=0)


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and payload of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    return fields, body.partition(b"\r\n\r\n")[2]


def _stored(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there. Spark's names for S3 are known too."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def payload_sources(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) for pages whose payload another page's response holds: of pages with
    equal payloads of at least REVISIT_BYTES, that with the largest id is the response."""
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= REVISIT_BYTES)
    known = saved(known)
    held = known.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return known.join(held, ["digest", "size"]).where("page_id != refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) to archives under `folder`, one
    per task, and return their index, which is stored beside them: page_id, url, digest, kind,
    file, start and length. A null html is an empty payload."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    rows = rows.join(payload_sources(rows), "page_id", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _stored(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                entries = []
                refers = batch["refers_to"].astype("Int64")
                for page_id, url, html, refers_to in zip(batch["page_id"].astype("Int64"), batch["url"], batch["html"], refers, strict=True):
                    payload = (html or "").encode()
                    digest = hashlib.sha1(payload).hexdigest()
                    refers_to = None if refers_to is pd.NA else refers_to
                    member = record(page_id, url, payload, digest, refers_to)
                    out.write(member)
                    entries.append((page_id, url, digest, "response" if refers_to is None else "revisit", name, at, len(member)))
                    at += len(member)
                yield pd.DataFrame(entries, columns=["page_id", "url", "digest", "kind", "file", "start", "length"]).astype({"page_id": "Int64"})

    index = rows.mapInPandas(write, "page_id long, url string, digest string, kind string, file string, start long, length long")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str, digests_only: bool = False) -> DataFrame:
    """The records that rows of an index name: page_id, url, record_type, refers_to,
    payload_digest and payload (the bytes stored with the record; none for a revisit).

    Ranges are sorted by file and offset, and neighbouring ones are read at once, up to
    READ_BYTES. An archive's ranges are split by place, so several tasks can share a large one. There are
    as many tasks as the records' size asks for, although the ranges themselves are small.
    """
    part = F.floor(F.col("start") / (16 * READ_BYTES))
    size = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = 1 + max(size // (16 * READ_BYTES), min(size // READ_BYTES, selected.sparkSession.sparkContext.defaultParallelism))
    ranges = selected.select("file", "start", "length", part.alias("part")).repartition(tasks, "file", "part").sortWithinPartitions("file", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _stored(folder)
        for batch in batches:
            for name, entries in batch.groupby("file", sort=False):
                with store.open_input_file(f"{root}/{name}") as source:
                    for run in joined_ranges(list(zip(entries["start"], entries["length"], strict=True))):
                        first, end = run[0][0], run[-1][0] + run[-1][1]
                        data = source.read_at(end - first, first)
                        yield pd.DataFrame([_row(data[a - first : a - first + n], digests_only) for a, n in run], columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    return ranges.mapInPandas(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (start, length) ranges, grouped into runs worth one read each."""
    run: list[tuple[int, int]] = []
    for start, length in ranges:
        if run and (start - sum(run[-1]) > GAP_BYTES or start + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((start, length))
    if run:
        yield run


def _row(member: bytes, digests_only: bool) -> tuple:
    fields, payload = parse(member)
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields and "<NA>" not in fields[name] else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = len(payload) if fields["WARC-Type"] == "response" else None
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), digest, size, None if digests_only else payload


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read every record back, and tell how each was stored."""
    folder = new_workspace(spark, "warc")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = saved(read_records(index, folder, digests_only=True).drop("payload", "url"))
    sizes = records.where("record_type = 'response'").select(F.col("page_id").alias("source"), F.col("payload_bytes").alias("size")).distinct()
    full = records.join(sizes, records["refers_to"] == sizes["source"], "left")
    return full.select("page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
