"""Nearest neighbours by several shifted Hilbert curves.

A Hilbert curve visits the cells of a grid so that neighbours on the curve are neighbours in
space.  The vectors are projected to a few random axes, shifted, and ordered along the curve;
several such orderings, each with its own axes and shift, make up for neighbours that one
curve tears apart.  Spark range-partitions every ordering into cells, and a query is compared
with the cells around its own place on each curve.  What the curves find is merged and ranked
by the exact cosine.

Equal vectors take one place on the curves, however many rows share them.  The search runs
between distinct vectors, and its results are handed to all rows of a vector afterwards.

How wide that window must be depends on the data: little for vectors in clusters, much for
vectors spread evenly over many dimensions.  It is measured on a bounded sample, whose
neighbours are known from brute force, and set as a share of the curve for the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.session import materialize, read_table_parquet

AXES, GRID_BITS, TIE_BITS = 4, 12, 12
SAMPLE_ROWS, SAMPLE_QUERIES = 4096, 512
CELL_ROWS, QUERIES_AT_ONCE = 4096, 4096


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of grid points (rows of ``bits``-bit coordinates)."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and flips of each level
        low = (1 << level) - 1
        for axis in x:
            flip = (axis >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= parity
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> bit & 1
    return index


@dataclass
class Curves:
    """Projections and shifts of the orderings, and the half width of a query's window."""

    axes: np.ndarray  # curve, dimension, axis
    levels: np.ndarray  # curve, axis, quantile: spreads each axis evenly over the grid
    shifts: np.ndarray
    reach: float = 0.0

    def keys(self, unit: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Sort keys of unit vectors on every curve; ``ties`` separates equal places."""
        keys = []
        for axes, levels, shift in zip(self.axes, self.levels, self.shifts):
            along = unit @ axes
            even = np.stack([np.interp(along[:, a], levels[a], np.linspace(0, 1, levels.shape[1]))
                             for a in range(AXES)], axis=1)
            grid = ((even + shift) / 2 * ((1 << GRID_BITS) - 1)).astype(np.int64)
            keys.append(hilbert_index(grid, GRID_BITS) << TIE_BITS | ties & (1 << TIE_BITS) - 1)
        return np.array(keys)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_curves(sample: np.ndarray, curves: int, neighbours: int, recall: float, seed: int) -> Curves:
    """Draw the curves and measure the window that finds ``recall`` of the sample's neighbours."""
    random = np.random.default_rng(seed)
    unit, dimension = _unit(sample), sample.shape[1]
    axes = random.normal(size=(curves, dimension, AXES))
    levels = np.quantile(np.einsum("nd,cda->can", unit, axes), np.linspace(0, 1, 257), axis=2).transpose(1, 2, 0)
    fitted = Curves(axes, levels, random.random((curves, AXES)))
    n = len(unit)
    queries = random.permutation(n)[:SAMPLE_QUERIES]
    near = unit[queries] @ unit.T
    near[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argsort(-near, axis=1)[:, :min(neighbours, n - 1)]
    places = np.argsort(np.argsort(fitted.keys(unit, random.integers(1 << TIE_BITS, size=n)), axis=1), axis=1) / n
    apart = np.abs(places[:, queries, None] - places[:, nearest])
    apart = np.minimum(apart, 1 - apart).min(axis=0)
    fitted.reach = float(np.quantile(apart, recall)) if apart.size else 0.5
    return fitted


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (double) where every component is finite and one isn't zero.

    If lengths differ, the most frequent one counts, since a cosine needs equal lengths.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull())
            .filter(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .filter(F.exists("vector", lambda x: x != 0)))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (length["n"] if length else 0))


def nearest(vectors: DataFrame, is_query, neighbours: int = 5, curves: int = 4, recall: float = 0.96,
            seed: int = 42) -> DataFrame:
    """The nearest rows by cosine for every row where ``is_query`` (a column on ``vec_id``) holds.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored, whatever their
    names.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties going to the
    smaller id.  Vectors that are NULL, zero or hold a NULL or non-finite component take no
    part; of repeated ids the smallest vector counts; an empty table gives an empty result.
    """
    digest = F.unhex(F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256))
    stored, _ = materialize(usable_vectors(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                            .withColumn("digest", digest), "vectors")
    # a distinct vector goes by the smallest id that has it
    rows, _ = materialize(stored.groupBy("digest").agg(F.min(F.struct("vec_id", "vector")).alias("first"),
                                                       F.bool_or(is_query).alias("asked"))
                          .select("digest", "first.vec_id", "first.vector", "asked"), "distinct_vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    result = "query_id long, vec_id long, score double"
    if not sample.num_rows:
        return (rows.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                                     F.lit(0.0).alias("score")))
    fitted = fit_curves(_matrix(sample["vector"], sample.num_rows), curves, neighbours, recall, seed)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("vec_id").to_numpy()
            keys = fitted.keys(_unit(_matrix(batch.column("vector"), len(ids))), ids * 2654435761 >> 7)
            for curve, key in enumerate(keys):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), curve, np.int32)), pa.array(key), *batch.columns],
                                                 names=["curve", "key", *batch.schema.names])

    total = rows.count()
    ordered, _ = materialize(
        rows.drop("digest").mapInArrow(order, "curve int, key long, vec_id long, vector array<double>, asked boolean")
        .repartitionByRange(curves * -(-total // CELL_ROWS), "curve", "key")
        .withColumn("cell", F.spark_partition_id()), "curve_cells")
    # where each cell lies on its curve, as a number and as a share of the rows
    along = Window.partitionBy("curve").orderBy("cell")
    cells, _ = materialize(
        ordered.groupBy("curve", "cell").agg(F.count("*").alias("n"))
        .select("curve", "cell", "n", (F.row_number().over(along) - 1).alias("place"),
                F.count("*").over(Window.partitionBy("curve")).cast("int").alias("places")), "cell_places")
    placed = ordered.join(cells, ["curve", "cell"])
    wide = F.ceil(F.lit(fitted.reach) * F.col("places")).cast("int")
    window = F.when(2 * wide + 1 >= F.col("places"), F.sequence(F.lit(0), F.col("places") - 1)).otherwise(
        F.transform(F.sequence(F.col("place") - wide, F.col("place") + wide), lambda p: F.pmod(p, F.col("places"))))
    query_blocks = total // QUERIES_AT_ONCE // 16 + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("in_block")
    queries = placed.filter("asked").select(F.col("curve").alias("on_curve"), F.explode(window).alias("at_place"), block,
                                             F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    candidates = placed.select(F.col("curve").alias("curve"), F.col("place").alias("place"),
                               F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"),
                               F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"))

    most = neighbours + 1  # a query finds itself, too

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and held.num_rows:
            ids, query_ids = held["vec_id"].to_numpy(), asked["query_id"].to_numpy()
            here, wanted = _matrix(held["vector"], len(ids)), _matrix(asked["query"], len(query_ids))
            size, wanted_size = np.linalg.norm(here, axis=1), np.linalg.norm(wanted, axis=1)
            unit = (here / size[:, None]).T
            for query, vector, length in zip(query_ids, wanted, wanted_size):
                rough = vector / length @ unit
                least = np.partition(rough, -most)[-most] if len(ids) > most else -2.0
                near = np.flatnonzero(rough >= least - 1e-9)
                # summed in the same order for every pair, so that equal vectors tie exactly
                score = (here[near] * vector).sum(axis=1) / (size[near] * length)
                best = np.lexsort((ids[near], -score))[:most]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    found = (queries.groupBy("on_curve", "at_place", "in_block").cogroup(candidates.groupBy("curve", "place", "block"))
             .applyInArrow(compare, result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most))
    # the nearest rows are among the first few ids of the nearest vectors
    copy = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    copies = (stored.select("digest", "vec_id").withColumn("copy", copy).filter(F.col("copy") <= most)
              .groupBy("digest").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
              .select(F.col("ids")[0].alias("vec_id"), "ids"))
    each = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("vec_id")))
    lists = (near.join(copies, "vec_id").groupBy(F.col("query_id").alias("first_id"))
             .agg(F.slice(F.sort_array(F.flatten(F.collect_list(each))), 1, most).alias("near")))
    asking = (stored.filter(is_query).select("digest", F.col("vec_id").alias("query_id"))
              .join(rows.select("digest", F.col("vec_id").alias("first_id")), "digest"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, neighbours)
    return (asking.join(lists, "first_id").select("query_id", F.posexplode(others).alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score")))


def embeddings_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` for every fiftieth id."""
    return nearest(read_table_parquet(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
