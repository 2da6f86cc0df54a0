"""Compare a copy of a table with its source, row by row and with repeats, and repair it.

Whole groups of rows, such as those of one delivery file, are first compared by a checksum that is
added up where the rows lie, so only groups that differ are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checksums(rows: DataFrame, group: str, side: str) -> DataFrame:
    """Rows per group and two sums of their hashes; which columns are NULL is hashed with them."""
    columns = sorted(rows.columns)
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(F.col(group).alias("group")).agg(F.struct(F.count("*").alias("n"), *sums).alias(side))


def differing_groups(source: DataFrame, copy: DataFrame, group: str) -> DataFrame:
    """Values of ``group`` whose rows are not the same on both sides, as column ``group``."""
    a, b = _checksums(source, group, "a"), _checksums(copy, group, "b").withColumnRenamed("group", "_group")
    return (a.join(b, F.col("group").eqNullSafe(F.col("_group")), "full_outer").filter(~F.col("a").eqNullSafe(F.col("b")))
            .select(F.when(F.col("a").isNull(), F.col("_group")).otherwise(F.col("group")).alias("group")))


def row_differences(source: DataFrame, copy: DataFrame, group: str) -> DataFrame:
    """Missing and extra rows of the copy for every ``group`` that has any.

    A row that occurs m times in the source and k times in the copy has m - k missing rows or
    k - m extra ones.  Rows are equal when all columns are, NULLs included.  Returns the group,
    ``source_rows``, ``copy_rows``, ``missing`` and ``extra``.
    """
    groups = differing_groups(source, copy, group)
    sides = [df.select(*source.columns).join(groups, df[group].eqNullSafe(groups["group"]), "left_semi")
             .withColumn("_m", F.lit(m)).withColumn("_k", F.lit(1 - m)) for df, m in ((source, 1), (copy, 0))]
    counts = sides[0].unionByName(sides[1]).groupBy(*source.columns).agg(F.sum("_m").alias("_m"), F.sum("_k").alias("_k"))
    lack = F.col("_m") - F.col("_k")
    return (counts.groupBy(group)
            .agg(F.sum("_m").alias("source_rows"), F.sum("_k").alias("copy_rows"),
                 F.sum(F.greatest(lack, F.lit(0))).alias("missing"), F.sum(F.greatest(-lack, F.lit(0))).alias("extra"))
            .filter("missing > 0 OR extra > 0"))


def repaired(source: DataFrame, copy: DataFrame, group: str) -> DataFrame:
    """The copy with the rows of every group that differs taken from the source anew."""
    groups = differing_groups(source, copy, group)
    sound = copy.join(groups, copy[group].eqNullSafe(groups["group"]), "left_anti")
    return sound.unionByName(source.join(groups, source[group].eqNullSafe(groups["group"]), "left_semi"))
