"""Text groups, nearest later meetings and cluster summaries against plain Python searches."""

from __future__ import annotations

import math
import random

import pytest
from spillway.plans.meeting_feed import latest_version, load_meetings
from spillway.plans.meeting_places import meetings_cancelled_alternatives


def jaccard(a, b):
    return len(a & b) / len(a | b)


def kilometres(a, b):
    p, q = math.radians(a.lat), math.radians(b.lat)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lng - a.lng) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_alternatives_are_the_nearest_of_the_week(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = [r for r in latest_version(load_meetings(spark, folder), keep=["startAt", "lat", "lng", "enabled"]).collect()
            if None not in (r.startAt, r.lat, r.lng) and (r.lat, r.lng) != (0, 0)]
    expected = {}
    for c in rows:
        if c.enabled is False:
            near = [(kilometres(c, p), p.startAt, p.id) for p in rows
                    if p.enabled and 0 <= (p.startAt - c.startAt).total_seconds() <= 7 * 86_400]
            if near:
                expected[c.id] = min(near)
    found = {r.id: r for r in meetings_cancelled_alternatives(spark, folder).collect()}
    assert expected and found.keys() == expected.keys()
    for i, (distance, start, alternative) in expected.items():
        assert math.isclose(found[i].distance_km, distance, rel_tol=1e-9, abs_tol=1e-6)
        assert (found[i].alternative_id, found[i].alternative_start) == (alternative, start)
