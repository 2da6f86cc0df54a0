"""Overlaps of intervals, compared with a search of all pairs."""

from __future__ import annotations

import random

import pytest

from spillway.operators.intervals import longest_overlaps

SCHEMA = "group string, id string, start long, end long"


def all_pairs(rows):
    expected = {}
    for group, i, start, end in rows:
        others = [(max(start, s) - min(end, e), s, j) for g, j, s, e in rows
                  if g == group is not None and i != j and s < end and start < e]
        if others:
            less, _, best = min(others)
            expected[i] = (group, len(others), best, -less)
    return expected


@pytest.mark.parametrize("rows_per_slot", [4_000, 5])
def test_overlaps_equal_a_search_of_all_pairs(spark, rows_per_slot):
    draw = random.Random(rows_per_slot)
    rows = [("busy", f"b{i}", start := draw.randrange(60), start + draw.randint(1, 9)) for i in range(150)]
    rows += [("busy", "always", -5, 10_000), ("busy", "late", 9_999, 10**12)]
    rows += [("copies", f"c{i:02}", 10, 20) for i in range(30)] + [("copies", "x", 5, 25), ("copies", "touches", 25, 30)]
    rows += [(f"g{i % 7}", f"g{i}", 10 * i, 10 * i + draw.randint(1, 80)) for i in range(60)]
    rows += [(None, "n1", 0, 9), (None, "n2", 0, 9), ("alone", "a", 0, 9)]
    found = longest_overlaps(spark.createDataFrame(rows, SCHEMA), rows_per_slot).collect()
    assert {r.id: (r.group, r.clashes, r.longest_id, r.shared) for r in found} == all_pairs(rows)
    assert len(found) == len({r.id for r in found})


def test_no_intervals_have_no_overlaps(spark):
    assert longest_overlaps(spark.createDataFrame([], SCHEMA)).collect() == []
