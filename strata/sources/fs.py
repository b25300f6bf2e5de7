"""Small file-system helpers over Hadoop's FileSystem, so the same code works on local
disk, HDFS or an object store configured for the cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of path; empty when path does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(full path, size, modification time in ms) of the data files directly under path."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str) -> bool:
    """Recursively delete path (only paths this library created)."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a glob pattern, in one listing call."""
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    return [st.getPath().toString() for st in found] if found is not None else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; it appears under its name only once it is complete."""
    fs, p = _fs_and_path(spark, path)
    draft = p.suffix(".tmp")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, p):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
