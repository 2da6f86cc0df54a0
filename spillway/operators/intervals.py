"""Overlaps between time intervals of one group, found without listing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.session import materialize

#: Intervals that a task compares at a time, and most time slots that a group is cut into.
ROWS_PER_SLOT, MOST_SLOTS = 4_000, 1_024


def overlaps_in_slot(start: np.ndarray, end: np.ndarray, held: np.ndarray, since: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare intervals in order of their start; pairs that first meet before ``since`` are left out.

    Returns for each interval the ``held`` rows of those that it overlaps, the longest time that
    it shares with one of them, and the place of that one (the first of equals), or -1.
    """
    met, longest = np.zeros(len(start), dtype=np.int64), np.zeros(len(start), dtype=np.int64)
    partner = np.full(len(start), -1)
    earlier, step = np.arange(len(start)), 0
    while len(earlier):
        step += 1
        earlier = earlier[earlier + step < len(start)]
        earlier = earlier[start[earlier + step] < end[earlier]]  # if not, no later one overlaps it either
        a = earlier[start[earlier + step] >= since]
        b = a + step
        shared = np.minimum(end[a], end[b]) - start[b]
        for own, other in ((a, b), (b, a)):
            met[own] += held[other]
            better = (shared > longest[own]) | (shared == longest[own]) & (other < partner[own])
            longest[own[better]], partner[own[better]] = shared[better], other[better]
    return met, longest, partner


def _slotted(times: DataFrame, rows_per_slot: int) -> DataFrame:
    """Cut busy groups into time ``slot``s of about equal numbers; a row is in every slot that it touches."""
    busy = times.groupBy("group").agg(F.count("*").alias("_n")).filter(F.col("_n") > rows_per_slot)
    shares = [i / MOST_SLOTS for i in range(1, MOST_SLOTS)]
    step = F.greatest(F.lit(1), F.floor(F.lit(MOST_SLOTS) * rows_per_slot / F.col("_n")))
    edges = (times.join(busy, "group").groupBy("group", "_n").agg(F.percentile_approx("start", shares).alias("_edges"))
             .select("group", F.array_distinct(F.filter("_edges", lambda _, i: i % step == 0)).alias("_edges")))

    def slot(time: Column) -> Column:
        return F.coalesce(F.size(F.filter("_edges", lambda edge: edge <= time)), F.lit(0))

    return (times.join(edges, "group", "left")
            .withColumn("slot", F.explode(F.sequence(slot(F.col("start")), slot(F.col("end") - 1))))
            .withColumn("since", F.coalesce(F.get("_edges", F.col("slot") - 1), F.lit(-2**63))).drop("_edges"))


def longest_overlaps(intervals: DataFrame, rows_per_slot: int = ROWS_PER_SLOT) -> DataFrame:
    """How many others of its group each interval overlaps, and the one that it shares most time with.

    ``intervals`` has ``group``, a unique ``id`` and the whole numbers ``start`` and ``end``, the
    end being later.  Intervals that only touch don't overlap.  Returns, for those with an overlap,
    ``group``, ``id``, ``clashes``, ``longest_id`` (equal times go to the earlier start, then the
    smaller id) and ``shared``.  Rows without a group are left out.

    Rows with the same times are compared once.  The others are compared in time slots, so the
    work grows with the rows and with how many different intervals of a group run at one moment.
    """
    keys = ["group", "start", "end"]
    rows, _ = materialize(intervals.select(*keys, "id").filter(F.col("group").isNotNull()), "intervals")
    first = rows.groupBy(*keys).agg(F.count("*").alias("held"), F.min("id").alias("first"))
    second = rows.join(first, keys).filter(F.col("id") != F.col("first")).groupBy(*keys).agg(F.min("id").alias("second"))
    times, _ = materialize(first.join(second, keys, "left"), "distinct_intervals")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("start", "ascending"), ("first", "ascending")])
        start, end, held = (table[c].to_numpy() for c in ("start", "end", "held"))
        met, longest, partner = overlaps_in_slot(start, end, held, table["since"][0].as_py())
        found = pa.array(np.flatnonzero(met))
        other = table.take(pa.array(partner[met > 0]))
        return pa.table([*table.select(keys).take(found).columns, pa.array(met[met > 0]), pa.array(longest[met > 0]),
                         other["start"], other["first"]], names=[*keys, "met", "shared", "other_start", "other_id"])

    types = dict(rows.dtypes)
    slotted = _slotted(times.select(*keys, "held", "first"), rows_per_slot)
    best = F.struct((-F.col("shared")).alias("less"), F.col("other_start").alias("start"), F.col("other_id").alias("id"))
    others = (slotted.groupBy("group", "slot")
              .applyInArrow(compare, f"group {types['group']}, start long, end long, met long, shared long, "
                                     f"other_start long, other_id {types['id']}")
              .groupBy(*keys).agg(F.sum("met").alias("met"), F.min(best).alias("best")))
    # rows with the same times share all of it
    twin = F.when(F.col("held") > 1, F.struct(
        (F.col("start") - F.col("end")).alias("less"), F.col("start").alias("start"),
        F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("id")))
    return (rows.join(times.join(others, keys, "left"), keys)
            .select("group", "id", (F.col("held") - 1 + F.coalesce("met", F.lit(0))).alias("clashes"), F.least("best", twin).alias("best"))
            .filter(F.col("clashes") > 0)
            .select("group", "id", "clashes", F.col("best.id").alias("longest_id"), (-F.col("best.less")).alias("shared")))
