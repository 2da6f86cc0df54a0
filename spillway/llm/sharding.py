"""Deal documents to shards of nearly equal bytes without parting equal texts.

Equal texts are one atomic group.  Groups stand in order of a hash of their text, and each
shard is a stretch of that order, so the shard of any text follows from its hash and a short
list of cuts.  A binary search finds the smallest capacity for which filling shard after shard
gets by with the wanted number of shards, and the cuts are where that filling ends each shard.
Groups too large for an even share get a shard of their own first.

The search runs on a summary: neighbouring groups are joined into stretches with their bytes,
of which a bounded number goes to the driver.  A cut may have to fall inside a stretch, so two
capacities are searched: one with which shards can be filled although they end at borders of
stretches, and one that is needed even if a shard could take the stretch at its end for free.
Where a cut may fall between the two, the summary is made finer until they agree.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.running import running_total
from spillway.session import fresh_dir, materialize, read_table_parquet

SUMMARY_BITS = 16
PLACE_BITS = 62


def text_place(text: str = "text") -> Column:
    """Place of a text in the order of groups, from 0 to 2^62 - 1; NULL counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 64 - PLACE_BITS)


class Stretches:
    """Neighbouring stretches of the order: place of the first and last group, and bytes."""

    def __init__(self, first: np.ndarray, last: np.ndarray, size: np.ndarray):
        self.first, self.last, self.size = first, last, size
        self.ends = np.concatenate([[0], np.cumsum(size)])
        self.divisible = first != last

    def after(self, start: int, capacity: int) -> int:
        """Number of the first stretch that doesn't fit into a shard from ``start`` on."""
        return int(np.searchsorted(self.ends, self.ends[start] + capacity, side="right")) - 1

    def fill(self, capacity: int, shards: int, generous: bool) -> list[int] | None:
        """First stretch of each shard but the first, or None if the shards don't suffice.

        If ``generous``, a shard takes the divisible stretch that it ends in whole.
        """
        cuts, at = [], 0
        for _ in range(shards):
            at = self.after(at, capacity)
            at += generous and at < len(self.size) and bool(self.divisible[at])
            if at == len(self.size):
                return cuts
            cuts.append(at)
        return None

    def least_capacity(self, shards: int, generous: bool) -> int:
        low, high = 0, int(self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, generous) is None:
                low = middle + 1
            else:
                high = middle
        return low

    def uncertain(self, needed: int, enough: int, shards: int) -> list[tuple[int, int]]:
        """Ranges of stretches in which a cut may fall for a capacity between the two."""
        ranges: list[tuple[int, int]] = []
        early = late = 0
        for _ in range(shards):
            early, late = self.after(early, needed), min(self.after(late, enough) + 1, len(self.size))
            if ranges and early <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], late)
            elif early < late:
                ranges.append((early, late))
        return ranges


def _summary(groups: DataFrame, bits: int) -> list[np.ndarray]:
    """Groups joined into stretches of 2^``bits`` places."""
    rows = (groups.groupBy(F.shiftright("place", bits).alias("stretch"))
            .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.sum("size").alias("size"))
            .toArrow().sort_by("first"))
    return [rows[c].to_numpy().astype(np.int64) for c in ("first", "last", "size")]


def minimax_cuts(groups: DataFrame, shards: int, summary_bits: int = SUMMARY_BITS) -> list[int]:
    """Places at which the shards after the first begin, with the largest shard as small as can be.

    ``groups`` is a stored table with ``place`` and ``size`` of every group.  The driver holds
    about ``2 ** summary_bits`` stretches at a time, enough for a few hundred shards.
    """
    bits = PLACE_BITS - summary_bits
    known = Stretches(*_summary(groups, bits))
    while True:
        needed, enough = (known.least_capacity(shards, generous) for generous in (True, False))
        if needed == enough:
            return [int(known.first[at]) for at in known.fill(enough, shards, False)]
        ranges = known.uncertain(needed, enough, shards)
        bits = max(0, bits - max(1, summary_bits - sum(end - start for start, end in ranges).bit_length()))
        inside = reduce(or_, [F.col("place").between(int(known.first[a]), int(known.last[b - 1])) for a, b in ranges])
        kept = np.ones(len(known.size), dtype=bool)
        for start, end in ranges:
            kept[start:end] = False
        parts = [np.concatenate([old[kept], new]) for old, new in
                 zip((known.first, known.last, known.size), _summary(groups.filter(inside), bits))]
        order = np.argsort(parts[0])
        known = Stretches(*[p[order] for p in parts])


def plan_shards(groups: DataFrame, shards: int, summary_bits: int = SUMMARY_BITS) -> tuple[list[int], list[int]]:
    """Places of the groups that fill a shard each, and of the cuts between the other shards."""
    largest = groups.orderBy(F.desc("size"), "place").limit(shards - 1).collect()
    left = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for group in largest:
        if group["size"] * (shards - len(alone)) < left:
            break
        alone.append(group["place"])
        left -= group["size"]
    return alone, minimax_cuts(groups.filter(~F.col("place").isin(alone)), shards - len(alone), summary_bits)


def _shard(place: Column, alone: list[int], cuts: list[int]) -> Column:
    own = F.array_position(F.array(*map(F.lit, alone)).cast("array<long>"), place)
    before = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut <= place))
    return F.when(own > 0, own - 1).otherwise(len(alone) + before).cast("int")


def _plan_of(rows: DataFrame, shards: int, summary_bits: int) -> tuple[list[int], list[int]]:
    groups, _ = materialize(rows.groupBy("place").agg(F.sum("size").alias("size")), "text_groups")
    return plan_shards(groups, shards, summary_bits)


def _document_size(overhead: int) -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead


def shard_documents(docs: DataFrame, shards: int = 24, overhead: int = 8, summary_bits: int = SUMMARY_BITS) -> DataFrame:
    """Shard of every document, with sizes as equal as groups of equal texts allow.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text and
    ``overhead``), ``text_crc32``, ``shard`` from 0 and ``slot``, its place in the shard without
    gaps from 0.  NULL and empty texts are one group, repeated rows and ids take a slot each,
    and an empty table gives an empty result.  With fewer groups than shards some stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows, _ = materialize(docs.select(
        F.col("doc_id").cast("long"), _document_size(overhead).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        text_place().alias("place"), F.monotonically_increasing_id().alias("row")), "document_places")
    placed = rows.withColumn("shard", _shard(F.col("place"), *_plan_of(rows, shards, summary_bits)))
    return (running_total(placed, ["shard"], ["place", "doc_id", "row"], F.lit(1).cast("long"), "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, path: str | None = None, shards: int = 24, files_per_shard: int = 1,
                 overhead: int = 8) -> str:
    """Write documents, all columns, as Parquet with a folder ``_shard=N`` for each shard."""
    path = path or fresh_dir(docs.sparkSession, "shards")
    plan = _plan_of(docs.select(_document_size(overhead).alias("size"), text_place().alias("place")), shards, SUMMARY_BITS)
    # a shard's rows are dealt to its files by row, as its texts may all be equal
    deal = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard))
    (docs.withColumn("_shard", _shard(text_place(), *plan)).withColumn("_file", deal)
     .repartition(shards * files_per_shard, "_shard", "_file").drop("_file").write.partitionBy("_shard").parquet(path))
    return path


def documents_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` dealt to 24 shards by bytes; growing by a shard would deal them anew."""
    return (shard_documents(read_table_parquet(spark, tables_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
