"""Detection identity across overlapping deliveries.

Feeds are delivered as daily files whose windows overlap, so one detection can arrive in
several files.  A detection is identified by its key columns (NULLs equal); its earliest
delivery is the one with the smallest ``(received_at, source_file)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(df: DataFrame, keys: Sequence[str], carry: Sequence[str],
                   received: str = "received_at", file: str = "source_file") -> DataFrame:
    """One row per detection with the values of its earliest delivered copy.

    Output: the keys, ``first_file``, ``first_received``, ``copies`` (raw rows), ``files``
    (distinct delivery files) and every ``carry`` column.  When several rows share the
    earliest delivery but differ, each carried column takes its largest value.

    Plan: copies are first combined per (detection, delivery) on the map side, so even a
    detection repeated in a third of all rows reaches the second shuffle as one row per
    delivery file; the second level then picks the earliest delivery per detection.  Files are
    collected rather than counted as distinct, which would take a third shuffle.
    """
    keys = list(keys)
    per_delivery = (df.groupBy(*keys, received, file)
                    .agg(F.count(F.lit(1)).alias("_copies"),
                         *[F.max(c).alias(c) for c in carry]))
    first = F.min(F.struct(F.col(received), F.col(file), *[F.col(c) for c in carry]))
    out = (per_delivery.groupBy(*keys)
           .agg(first.alias("_first"),
                F.sum("_copies").alias("copies"),
                F.size(F.collect_set(F.col(file))).cast("long").alias("files")))
    return out.select(*keys,
                      F.col(f"_first.{file}").alias("first_file"),
                      F.col(f"_first.{received}").alias("first_received"),
                      "copies", "files",
                      *[F.col(f"_first.{c}").alias(c) for c in carry])
