"""The version history and the search index follow the export, whatever the order of its rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from spillway.operators.search_sync import apply_changes, document_changes
from spillway.plans import meetings
from spillway.plans.meeting_feed import load_meetings
from spillway.plans.meeting_history import history_as_of, merge_history, update_history
from spillway.session import materialize
from tests.test_meetings_rules import row, write_meetings


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_late_versions_split_periods_and_repeats_change_nothing(spark, small, tmp_dir):
    export = load_meetings(spark, small)
    part = F.pmod(F.xxhash64("title", "updatedAt"), F.lit(3))
    whole, _ = materialize(merge_history(None, export), "history")
    stored = None
    for turn, k in enumerate((2, 0, 0, 1, 2)):
        target = f"{tmp_dir}/history{turn}"
        update_history(spark, stored, export.filter(part == k), target)
        stored = target
    assert rows(spark.read.parquet(stored)) == rows(whole)
    versions = export.filter("updatedAt IS NOT NULL").select("id", "updatedAt").distinct()
    assert whole.count() == versions.count()
    assert whole.filter("valid_to IS NULL").count() == versions.select("id").distinct().count()


def test_rows_without_an_id_have_no_history(spark, tmp_dir):
    write_meetings(tmp_dir, [row("m1", "2026-01-11 10:00:00", True), row(None, "2026-01-11 10:00:00", True)])
    export, stored = load_meetings(spark, tmp_dir), None
    for turn in range(2):
        assert update_history(spark, stored, export, f"{tmp_dir}/history{turn}") == 1
        stored = f"{tmp_dir}/history{turn}"


def test_history_shows_what_was_known_at_a_moment(spark, tmp_dir):
    write_meetings(tmp_dir, [row("m1", "2026-01-11 10:00:00", True, title="a"), row("m1", "2026-01-11 10:00:00", True, title="b"),
                             row("m1", "2026-01-13 10:00:00", False, title="c"), row("m1", None, True, title="z")])
    history = merge_history(None, load_meetings(spark, tmp_dir))
    shown = [[r.title for r in history_as_of(history, F.lit(dt.datetime(2026, 1, day, 10))).collect()] for day in (10, 11, 12, 13)]
    assert shown == [[], ["b"], ["b"], ["c"]]


def test_sync_sends_only_changes_and_then_nothing(spark, tmp_dir):
    old = [row("kept", "2026-01-11 10:00:00", True), row("moved", "2026-01-11 10:00:00", True, title="a"),
           row("cancelled", "2026-01-11 10:00:00", True), row("never", "2026-01-11 10:00:00", False)]
    new = [row("moved", "2026-01-12 10:00:00", True, title='b "quoted"\nline'), row("cancelled", "2026-01-12 10:00:00", False),
           row("added", "2026-01-12 10:00:00", None)]
    write_meetings(f"{tmp_dir}/old", old)
    write_meetings(f"{tmp_dir}/all", old + new)
    indexed = meetings.planned_documents(load_meetings(spark, f"{tmp_dir}/old"))
    export = load_meetings(spark, f"{tmp_dir}/all")
    changes = meetings.sync_search_index(indexed, export, f"{tmp_dir}/bulk")
    assert {r.doc_id: r.action for r in changes.collect()} == {"moved": "update", "cancelled": "delete", "added": "create"}
    lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_dir}/bulk").collect()]
    assert len(lines) == 5 and {"delete": {"_index": "meetings", "_id": "cancelled"}} in lines
    after = apply_changes(indexed, changes)
    assert rows(after) == rows(meetings.planned_documents(export))
    assert meetings.sync_search_index(after, export, f"{tmp_dir}/bulk2").isEmpty()


def test_documents_are_compared_by_their_fields(spark):
    held = spark.createDataFrame([("a", '{"x":1,"y":"é"}'), ("b", '{"x":1}'), (None, '{"x":1}')], "doc_id string, document string")
    wanted = spark.createDataFrame([("a", '{ "y": "é", "x": 1 }'), ("b", '{"x":1,"y":2}'), (None, '{"x":1}')], "doc_id string, document string")
    assert [(r.doc_id, r.action) for r in document_changes(held, wanted).collect()] == [("b", "update")]
