"""Fixity audit of replicated web archives with Merkle trees over offset ranges.

A leaf of an archive's tree is the hash of one record with its offset and length.  The leaves
that start in the same range of ``span`` bytes are hashed, in order of offset, into one node,
and each further level hashes ``fan_out`` neighbouring ranges, up to a root per archive.  The
audit compares the roots of two replicas and then only descends into ranges that differ, so
an intact archive costs one comparison once its tree is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.session import materialize

SIDES = ("primary", "replica")


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``length`` and ``digest`` of every record; repeats count once."""
    content = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select(F.coalesce("archive", F.lit("")).alias("archive"),
                          F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"),
                          F.octet_length(content).cast("long").alias("length"),
                          F.sha2(content, 256).alias("digest")).distinct()


def _ordered_hash(position: str, *parts: str) -> Column:
    """One hash over a node's children in order of their position."""
    child = F.concat_ws(":", F.lpad(F.hex(position), 16, "0"), *parts)
    return F.sha2(F.array_join(F.sort_array(F.collect_list(child)), "\n"), 256)


def _differing(nodes: DataFrame, position: str, value: Column) -> DataFrame:
    """Positions where the two sides don't hold the same, with what each holds."""
    held = [F.sort_array(F.collect_list(F.when(F.col("side") == s, value))).alias(s) for s in SIDES]
    return nodes.groupBy("archive", position).agg(*held).filter(F.col(SIDES[0]) != F.col(SIDES[1]))


def audit(primary: DataFrame, replica: DataFrame, span: int = 1 << 20, fan_out: int = 64) -> DataFrame:
    """Locate the records in which two replicas differ.

    Both need ``archive`` (file name), ``offset`` and ``record`` (bytes); other columns are
    ignored, whatever their names.  Returns ``archive``, ``offset``, ``damage`` (``changed``,
    ``missing`` from the replica, or ``extra`` in it), and the ``length`` and ``sha256`` that
    each side holds.  A NULL archive is the archive without a name, a NULL offset counts as
    -1 and a NULL record as empty.  Repeated rows count once; of different records at one
    offset the smallest is shown.  Empty tables have no differences between each other.
    """
    sides = [record_hashes(r).withColumn("side", F.lit(s)) for s, r in zip(SIDES, (primary, replica))]
    leaves, _ = materialize(sides[0].unionByName(sides[1]), "record_hashes")
    level = (leaves.withColumn("node", F.floor(F.col("offset") / span))
             .groupBy("side", "archive", "node").agg(_ordered_hash("offset", "length", "digest").alias("digest")))
    levels = []
    ranges = (leaves.agg(F.max("offset")).first()[0] or 0) // span + 1
    while True:
        levels.append(materialize(level, "merkle_level")[0])
        if ranges == 1:
            break
        ranges = -(-ranges // fan_out)
        level = (levels[-1].withColumn("parent", F.floor(F.col("node") / fan_out)).groupBy("side", "archive", "parent")
                 .agg(_ordered_hash("node", "digest").alias("digest")).withColumnRenamed("parent", "node"))
    damaged = _differing(levels.pop(), "node", F.col("digest"))
    while levels:
        below = levels.pop().withColumn("parent", F.floor(F.col("node") / fan_out))
        parents = damaged.select("archive", F.col("node").alias("parent"))
        damaged = _differing(below.join(parents, ["archive", "parent"], "left_semi"), "node", F.col("digest"))
    suspects = (leaves.withColumn("node", F.floor(F.col("offset") / span))
                .join(damaged.select("archive", "node"), ["archive", "node"], "left_semi"))
    found = _differing(suspects, "offset", F.struct("length", "digest"))
    first = {s: F.try_element_at(F.col(s), F.lit(1)) for s in SIDES}
    return found.select(
        "archive", "offset",
        F.when(F.size("replica") == 0, "missing").when(F.size("primary") == 0, "extra").otherwise("changed").alias("damage"),
        *[first[s][part].alias(f"{s}_{name}") for s in SIDES for part, name in (("length", "length"), ("digest", "sha256"))])
