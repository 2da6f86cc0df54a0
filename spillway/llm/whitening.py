"""Whiten vectors with eigenvectors refined from single to higher precision.

Vectors become whole numbers on a fixed grid, so that equal ones can be told and sums are exact.
The covariance of the distinct vectors is added up over the cluster.  Its eigenvectors are first
found in float32, and then corrected by matrix products in higher precision: each step
measures how far they are from orthogonal and from diagonalising the covariance, and doubles the
number of right digits.  Where eigenvalues lie too close for that, the vectors of the cluster of
eigenvalues are turned by the solution of a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import materialize, read_table_parquet

GRID = 256
#: Vectors with grid values beyond this are left out, so that sums of them stay exact.
LARGEST = 2 ** 31
#: Eigenvalues that differ by less, relative to the largest, are one cluster.
CLOSE = 1e-7


def refine(matrix: np.ndarray, vectors: np.ndarray, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix from approximate ones."""
    a, x = matrix.astype(np.float64), vectors.astype(np.float64)
    one, scale = np.eye(len(a)), np.linalg.norm(a, 2) or 1.0
    for _ in range(steps):
        skew, turned = one - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm(turned - np.diag(values), 2) + scale * np.linalg.norm(skew, 2))
        if error <= 8 * len(a) * np.finfo(float).eps * scale:
            break
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= max(error, CLOSE * scale)
        x = x + x @ np.where(close, skew / 2, (turned + values[None, :] * skew) / np.where(close, 1, gaps))
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        starts = np.flatnonzero(np.append(True, values[:-1] - values[1:] > max(error, CLOSE * scale)))
        for first, end in zip(starts, np.append(starts[1:], len(values))):
            if end - first > 1:  # too close to each other for the correction above
                own = x[:, first:end]
                # without their common value, the small differences between them count in full
                rest = own.T @ (a @ own - own * values[first:end].mean())
                x[:, first:end] = own @ np.linalg.eigh((rest + rest.T) / 2)[1][:, ::-1]
    x = x + x @ (one - x.T @ x) / 2
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix to double precision."""
    scale = np.abs(matrix).max() or 1.0
    _, rough = np.linalg.eigh((matrix / scale).astype(np.float32))
    return refine(matrix, rough)


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors: how many, their sums, and directions."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def project(self, grid: np.ndarray, components: int) -> np.ndarray:
        """Whitened coordinates of grid vectors; NaN for directions without variance."""
        values = self.values[:components]
        spread = values > 10 * len(self.values) * np.finfo(float).eps * max(self.values[0], 0)
        scales = np.where(spread, np.sqrt(np.where(spread, values, 1)), np.nan)
        return (grid - self.sums / self.n) @ self.vectors[:, :components] / scales

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Exact sums of (n x - S)^2, or None where they exceed a long."""
        apart = self.n * grid - self.sums
        rough = (apart.astype(float) ** 2).sum(axis=1)
        exact = (apart ** 2).sum(axis=1).tolist()
        for row in np.flatnonzero(rough > 2.0 ** 62):
            total = sum(int(v) ** 2 for v in apart[row])
            exact[row] = total if total < 2 ** 63 else None
        return exact


def _grid(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors on the grid, and which rows of the column they are."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    with np.errstate(invalid="ignore", over="ignore"):
        grid = np.floor(flat * GRID)
        rows = np.flatnonzero((np.abs(grid) < LARGEST).all(axis=1))  # neither NULL, NaN nor infinite
    return grid[rows].astype(np.int64), rows


def _vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vectors have the usual length, and that length."""
    sizes = table.filter(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = usual["size"] if usual else 1
    return table.select("vec_id", "embedding").filter(F.size("embedding") == dimensions), dimensions


def _added_up(fit: DataFrame, part, dimensions: int, kind: str) -> np.ndarray:
    """Sum ``part`` of the grid vectors over the table: within tasks first, then number by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            grid = np.frombuffer(b"".join(batch.column("grid").to_pylist()), dtype="<i8").reshape(-1, dimensions)
            total = part(grid) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    rows = fit.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return rows.sort_by("at")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, dimensions: int, components: int) -> tuple[Whitening, float] | None:
    """Learn from the distinct vectors; also return how far their whitened covariance is from the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid, _ = _grid(batch.column("embedding"), dimensions)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in grid], pa.binary())], names=["grid"])

    fit, _ = materialize(vectors.select("embedding").mapInArrow(run, "grid binary").distinct(), "distinct_vectors")
    n = fit.count()
    if n == 0:
        return None
    sums = _added_up(fit, lambda grid: grid.sum(axis=0), dimensions, "long")

    def scatter(grid: np.ndarray) -> np.ndarray:
        centred = grid - sums / n
        return centred.T @ centred

    covariance = _added_up(fit, scatter, dimensions, "double").reshape(dimensions, dimensions) / n
    model = Whitening(n, sums, *eigenvectors((covariance + covariance.T) / 2))

    def whitened_scatter(grid: np.ndarray) -> np.ndarray:
        white = model.project(grid, components)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    white = _added_up(fit, whitened_scatter, dimensions, "double").reshape(-1, min(components, dimensions)) / n
    error = np.abs(white[:-1] - np.outer(white[-1], white[-1]) - np.eye(len(white) - 1))
    return model, float(np.nanmax(error)) if np.isfinite(error).any() else 0.0


def whiten(table: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of vectors along the directions in which they vary most.

    ``table`` needs ``vec_id`` and ``embedding``; other columns are ignored, whatever their names.
    Returns for each row ``vec_id``, ``n`` (distinct vectors), ``deviation`` (exact sum of
    (n x - S)^2 over the grid vector x and the sums S of all distinct ones; NULL beyond a long),
    ``whitened`` and ``explained`` (a value per component, the latter the share of the variance)
    and ``identity_error``.  Vectors that are NULL, empty, hold a NULL or non-finite entry, or
    have another length than most are left out.  Repeated rows each have a result but count once
    in the statistics.  A direction without variance has NULL coordinates.  An empty table
    gives an empty result.  The covariance is added up entry by entry, which suits up to about
    a thousand dimensions.
    """
    vectors, dimensions = _vectors(table)
    fitted = fit_whitening(vectors, dimensions, components)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)
    model, error = fitted
    total = model.values.sum()
    explained = (model.values[:components] / total if total > 0 else np.zeros(min(components, dimensions))).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid, rows = _grid(batch.column("embedding"), dimensions)
            white = model.project(grid, components)
            flat = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
            ends = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(model.deviations(grid), pa.int64()),
                 pa.ListArray.from_arrays(ends, flat)], names=["vec_id", "deviation", "whitened"])

    return (vectors.withColumn("vec_id", F.col("vec_id").cast("long"))
            .mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
            .select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")))


def embeddings_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First four whitened coordinates of every usable row of ``embeddings``, one row for each."""
    white = whiten(read_table_parquet(spark, tables_dir, "embeddings"))
    return (white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
                    "identity_error"))
