"""Running totals and places inside groups that may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.session import materialize


def with_row_keys(df: DataFrame) -> DataFrame:
    """Store the rows as one column ``doc``, whatever their names, beside a unique number ``row``.

    Decisions about rows are joined back by that number, as ids may be NULL or repeat.
    """
    return materialize(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed_rows")[0]


def running_total(df: DataFrame, keys: list[str], order: list[str], value, name: str,
                  rows_per_task: int = 2_000, ties: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``keys``.

    With ``value`` 1 this is a row number from 0.  The order inside a group is pseudorandom
    but fixed by the ``order`` columns; rows that are equal in them follow by ``ties``.  A group
    is dealt out to as many buckets of about ``rows_per_task`` rows as it needs; each bucket is
    summed on its own and then shifted by the total of the buckets before it, so a group with a
    third of all rows never meets in one task.
    ``keys`` must not be NULL.  ``df`` is read twice: pass a stored table.
    """
    groups = df.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_task).alias("_buckets"))
    dealt = (df.join(groups, keys).withColumn("_bucket", F.pmod(F.xxhash64(*order), F.col("_buckets")))
             .withColumn("_value", value).drop("_buckets"))
    before = Window.partitionBy(*keys, "_bucket").orderBy(*order, *([ties] if ties else [])).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_total"))
              .withColumn("_shift", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total"))
    inside = dealt.withColumn(name, F.coalesce(F.sum("_value").over(before), F.lit(0)))
    return (inside.join(shifts, [*keys, "_bucket"])
            .withColumn(name, F.col(name) + F.col("_shift")).drop("_bucket", "_value", "_shift"))


def ordered_places(df: DataFrame, group: str, order: list[str], name: str, size: str) -> DataFrame:
    """Add ``name``, a row's place from 0 in its ``group`` by ``order``, and ``size`` of the group.

    The table is sorted over the cluster by value ranges.  A group may span many ranges: each
    counts its own rows, and places are shifted by the counts of the ranges before.  ``group``
    must not be NULL; NULL comes first in ``order``.
    """
    ordered, _ = materialize(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                             .withColumn("_at", F.monotonically_increasing_id())
                             .withColumn("_range", F.spark_partition_id()), "ordered_rows")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ordered.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .withColumn(size, F.sum("_rows").over(Window.partitionBy(group))))
    return (ordered.join(ranges, [group, "_range"])
            .withColumn(name, F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_range", "_first", "_rows", "_before"))
