"""Generic DataFrame transforms: padding, unions, counts, shares, ranking and profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.functions.columns import rounded_percent


def pad_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Add typed all-NULL columns for names the frame lacks (for a later union by name)."""
    missing = {name: F.lit(None).cast(t) for name, t in types.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates and the first frame's order."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per key; NULL is a group.  Planned as a partial and a final hash aggregate."""
    return df.groupBy(*keys).count()


def distribution(df: DataFrame, key: str | Column, by: Sequence[str] = (), scale: int = 2,
                 pct_name: str = "pct") -> DataFrame:
    """Count per ``key`` (within each ``by`` group) and its share of the group's rows.

    The share is ``100 / total * count`` rounded half-up.  Totals are summed from the
    grouped counts (the shuffle of the counts is reused): joined back on ``by`` when given,
    otherwise a scalar subquery evaluated once.  No step gathers all groups in one task,
    whatever the number of key values.  Empty input gives no rows.
    """
    counts = df.groupBy(*by, key).count()
    if by:
        totals = counts.groupBy(*[F.col(b).alias(f"_{b}") for b in by]).agg(F.sum("count").alias("_total"))
        same_group = reduce(and_, [F.col(b).eqNullSafe(F.col(f"_{b}")) for b in by])
        joined = counts.join(totals, same_group).drop(*[f"_{b}" for b in by])
    else:
        joined = counts.withColumn("_total", counts.select(F.sum("count")).scalar())
    return joined.withColumn(pct_name, rounded_percent(F.col("count"), F.col("_total"), scale)).drop("_total")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 25) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Append the 1-based row position in ``order``.

    The window has no partition, so use it on small results (grouped rows, a top-k).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_with_position(df: DataFrame, order: Sequence[Column], k: int,
                        name: str = "position") -> DataFrame:
    """Top ``k`` rows with their position; ranking runs on the ``k`` survivors only."""
    return with_position(top_k(df, order, k), order, name)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as it stands, to size a write or find skew."""
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))
