"""Positions in outlines, compared with a plain ray-casting loop."""

from __future__ import annotations

import pandas as pd

from spillway.plans.meeting_feed import latest_meetings
from spillway.plans.meeting_places import meetings_position_mismatch


def holds(ring, lat, lng):
    odd = False
    for a, b in zip(ring, [*ring[1:], ring[0]]):
        if (a["lat"] > lat) != (b["lat"] > lat):
            odd ^= lng < a["lng"] + (lat - a["lat"]) / (b["lat"] - a["lat"]) * (b["lng"] - a["lng"])
    return odd


def number(code):
    return 20 if code in ("2A", "2B") else int(code[:2])


def test_mismatches_equal_a_search_of_every_outline(spark, small):
    areas = pd.read_parquet(f"{small}/department_areas.parquet").to_dict("records")
    expected = {}
    for m in latest_meetings(spark, small, extra=("lat", "lng")).collect():
        text = (m.authorZipCode or "").strip()
        if m.lat is None or m.lng is None or not (text.isdigit() and 1000 <= int(text) < 99999):
            continue
        found = {}
        for area in areas:
            found[area["dept_code"]] = found.get(area["dept_code"], False) ^ holds(area["ring"], m.lat, m.lng)
        depts = {number(code) for code, inside in found.items() if inside}
        if depts and int(text) // 1000 not in depts:
            expected[m.id] = (int(text) // 1000, min(depts))
    # only codes of plain digits are in the plain search
    result = {r.id: (r.authorDept, r.position_dept) for r in meetings_position_mismatch(spark, small).collect()}
    assert len(expected) > 50 and {i: result.get(i) for i in expected} == expected
    assert len(result) <= 1.1 * len(expected)
