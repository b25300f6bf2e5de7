"""Whitening of embeddings with components found by spectral divide and conquer.

The covariance matrix is small whatever the number of vectors: Spark sums it up, and the driver
splits its space. The polar factor of the covariance, shifted by the mean of its eigenvalues, has
eigenvalues 1 and -1 and so tells the directions above the mean from those below. Each half is
split again in its own coordinates until single components remain. They are broadcast, and every
vector is projected on them where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table, saved

EPS = np.finfo(float).eps


# ------------------------------------------------------------------ the small matrix


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix by dynamically weighted Halley iteration.

    All singular values, scaled to at most 1, are driven to 1. `low` is a bound on the smallest,
    from which the weights of each step follow; seven steps do from 1e-16.
    """
    x = matrix / np.linalg.norm(matrix)
    low, eye = EPS, np.eye(len(x))
    while abs(1 - low) > 4 * EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        # the inverse that the step needs, taken through QR: it stays accurate for large weights
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, eye]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[: len(x)] @ q[len(x) :].T
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
    return x


def halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the two spaces that a symmetric matrix keeps apart: directions with
    eigenvalues above their mean, and the others."""
    size = len(matrix)
    shift = np.trace(matrix) / size
    while True:
        factor = polar_factor(matrix - shift * np.eye(size))
        above = (factor + factor.T) / 4 + np.eye(size) / 2
        rank = round(np.trace(above))
        if np.linalg.norm(above @ above - above) < 1e-8 and 0 < rank < size:
            break
        # an eigenvalue lies on the shift itself: move it a little, towards the middle of the range
        shift += np.linalg.norm(matrix - shift * np.eye(size)) * 1e-3 / size
    start = np.random.default_rng(0).normal(size=(size, size))
    for _ in range(2):
        start = np.linalg.qr(np.concatenate([above @ start[:, :rank], start[:, rank:] - above @ start[:, rank:]], axis=1))[0]
    return start[:, :rank], start[:, rank:]


def components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors
    as columns. Only spaces that can hold one of them are split."""
    floor = EPS * np.linalg.norm(matrix)
    # spaces still to split, that with the largest eigenvalues last
    waiting, values, vectors = [np.eye(len(matrix))], [], []
    while waiting and len(values) < most:
        basis = waiting.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        mean = np.trace(inner) / len(inner)
        if np.linalg.norm(inner - mean * np.eye(len(inner))) <= len(matrix) * floor:
            # one direction, or several that share an eigenvalue, so that any basis will do
            values += list(np.diag(inner))
            vectors += list(basis.T)
        else:
            upper, lower = halves(inner)
            waiting += [basis @ lower, basis @ upper]
    order = np.argsort(-np.array(values), kind="stable")[:most]
    return np.array(values)[order], np.array(vectors)[order].T


# ------------------------------------------------------------------ sums over all vectors


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """The rows of an array column whose rows are equally long."""
    values = np.asarray(column.flatten())
    return values.reshape(len(column), -1).astype(dtype, copy=False)


def sums(vectors: DataFrame, kind: str) -> tuple[int, np.ndarray]:
    """Number of rows and sum per dimension of the column x, in type `kind`: long is exact."""
    dtype = np.int64 if kind == "long" else np.float64

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            if len(batch):
                part = _matrix(batch["x"], dtype).sum(axis=0)
                total, n = part if total is None else total + part, n + len(batch)
        if n:
            places = pa.array(np.arange(len(total), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([places, pa.array(total), pa.array(np.full(len(total), n))], names=["place", "s", "n"])

    parts = vectors.select("x").mapInArrow(add, f"place int, s {kind}, n long")
    found = parts.groupBy("place").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).orderBy("place").collect()
    return (found[0]["n"] if found else 0), np.array([r["s"] for r in found], dtype)


def covariance(vectors: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of the column x, whose rows are centred before they are multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(total), len(total)))
        for batch in batches:
            if len(batch):
                centred = (_matrix(batch["x"], total.dtype) * n - total) / n
                products += centred.T @ centred
        rows = pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * len(total), products.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), rows], names=["place", "products"])

    def add(parts: pa.Table) -> pa.Table:
        row = _matrix(parts["products"].combine_chunks(), np.float64).sum(axis=0)
        return pa.table({"place": parts["place"][:1], "products": pa.array([row])})

    schema = "place int, products array<double>"
    found = vectors.select("x").mapInArrow(multiply, schema).groupBy("place").applyInArrow(add, schema).orderBy("place").collect()
    return np.array([r["products"] for r in found]) / n


# ------------------------------------------------------------------ whitening


@dataclass
class Whitening:
    """What whitening needs: fitted rows, their sum, and components with their eigenvalues."""

    n: int
    total: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, most: int) -> Whitening | None:
        """Learned on the column x (array<long>) of all rows; None if there are none. Components
        in which the rows don't vary are left out."""
        n, total = sums(vectors, "long")
        if not n:
            return None
        spread = covariance(vectors, n, total)
        values, directions = components(spread, most)
        kept = values > len(total) * EPS * np.trace(spread)
        return cls(n, total, values[kept], directions[:, kept], values[kept] / max(np.trace(spread), EPS))

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.total) / self.n @ self.directions / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squared distance of each row from the mean, times n squared, exact; null beyond 64 bits."""
        apart = x * self.n - self.total
        if np.abs(apart).max(initial=0) < 2**31 / np.sqrt(len(self.total)):
            return pa.array((apart * apart).sum(axis=1))
        exact = (apart.astype(object) ** 2).sum(axis=1)
        return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def scaled(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x): vectors with every entry as a whole number, floor(scale * entry) + offset.

    Rows are left out whose vector is null or empty, holds null or non-finite entries or ones too
    large for 32 bits, or differs in length from most.
    """
    usual = vectors.where(F.size(vector_col) > 0).agg(F.mode(F.size(vector_col), True)).first()[0]
    v = F.col(vector_col)
    fits = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < 2**31 - 1 - offset))
    whole = F.transform(v, lambda c: (F.floor(c.cast("double") * scale) + offset).cast("int"))
    return vectors.where((F.size(v) == F.lit(usual)) & fits).select(F.col(id_col).alias("vec_id"), whole.alias("x"))


def whiten(rows: DataFrame, most: int = 16) -> DataFrame:
    """Whitened coordinates of the column x of `rows`, learned on each distinct x once: a row per
    vec_id and component, with n (distinct vectors), deviation, whitened, explained (the component's
    share of the variance) and identity_error (how far the whitened vectors' covariance is from
    the identity). Repeated rows each get theirs; no rows give none."""
    spark = rows.sparkSession
    fitted = saved(rows.select("x").distinct())
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = Whitening.fit(fitted, most)
    if found is None or not len(found.values):
        return spark.createDataFrame([], schema)
    sent = spark.sparkContext.broadcast(found)
    count = len(found.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = sent.value.apply(_matrix(batch["x"], np.int64))
            ends = np.arange(len(white) + 1, dtype=np.int32) * count
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, white.ravel())], names=["x"])

    white = fitted.mapInArrow(project, "x array<double>")
    error = float(np.abs(covariance(white, *sums(white, "double")) - np.eye(count)).max())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            x = _matrix(batch["x"], np.int64)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            columns = [
                pc.take(batch["vec_id"], each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), own.n)),
                pc.take(own.deviation(x), each),
                pa.array(own.apply(x).ravel()),
                pa.array(np.tile(own.explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [part.split()[0] for part in schema.split(", ")]
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(describe, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen leading whitened coordinates of every embedding."""
    return whiten(scaled(read_table(spark, tables_dir, "embeddings")))
