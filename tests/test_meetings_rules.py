"""Version rules of the meetings jobs on a few made-up export rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from spillway.plans import meetings
from spillway.sources.files import MEETINGS_SCHEMA

FIELDS = MEETINGS_SCHEMA.fieldNames()


def write_meetings(folder, rows):
    """Made-up meetings export rows; fields not given are NULL (enabled is a boolean)."""
    os.makedirs(folder, exist_ok=True)
    cols = {f: [r.get(f) for r in rows] for f in FIELDS}
    types = {f: (pa.bool_() if f == "enabled" else pa.float64() if f in ("lat", "lng") else pa.string())
             for f in FIELDS}
    pq.write_table(pa.table({f: pa.array(cols[f], type=types[f]) for f in FIELDS}),
                   os.path.join(folder, "meetings.parquet"))


def row(mid, updated, enabled, zip_code="75001", title="t"):
    return {"id": mid, "authorId": "a", "createdAt": "2026-01-10 00:00:00", "startAt": "2026-02-01 10:00:00",
            "updatedAt": updated, "enabled": enabled, "authorZipCode": zip_code, "title": title}


def test_cancellations_need_an_earlier_enabled_version(spark, tmp_dir):
    write_meetings(tmp_dir, [
        row("m1", "2026-01-11 10:00:00", True), row("m1", "2026-01-12 10:00:00", False),   # cancelled
        row("m2", "2026-01-11 10:00:00", False), row("m2", "2026-01-12 10:00:00", False),  # never enabled
        row("m3", "2026-01-12 10:00:00", False),                                           # one row
        row("m4", None, True), row("m4", "2026-01-12 10:00:00", False),                    # NULL is not earlier
        row("m5", "2026-01-12 10:00:00", True, zip_code="999"),                            # still enabled
        row("m6", "2026-01-11 10:00:00", True, zip_code="13001"),
        row("m6", "2026-01-13 10:00:00", False, zip_code="13001"),                         # cancelled, dept 13
    ])
    got = {r.authorDept: (r.meetings, r.cancelled) for r in meetings.meetings_cancellations(spark, tmp_dir).collect()}
    assert got == {75: (4, 1), None: (1, 0), 13: (1, 1)}


def test_latest_version_tie_break_and_versions(spark, tmp_dir):
    write_meetings(tmp_dir, [
        row("m1", "2026-01-12 10:00:00", False, title="b"), row("m1", "2026-01-12 10:00:00", True, title="b"),
        row("m1", "2026-01-12 10:00:00", True, title="a"), row("m1", None, True, title="z"),
        row("m2", None, True, title="x"), row("m2", None, None, title="x"),
    ])
    got = {r.id: (r.title, r.enabled, r.versions) for r in meetings.meetings_latest_version(spark, tmp_dir).collect()}
    assert got == {"m1": ("b", True, 2), "m2": ("x", True, 1)}
