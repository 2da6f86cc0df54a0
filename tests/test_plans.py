"""Laws the jobs promise, checked on the test tables against exact or brute-force answers."""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from spillway.plans import fire_feeds, fire_models, fires, meetings, scores
from spillway.plans.fire_feeds import grid_cell


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_is_one_narrow_projection(spark, tables):
    for df in (fires.viirs_normalize(spark, tables), fires.modis_normalize(spark, tables)):
        plan = physical_plan(df)
        assert "Exchange" not in plan and "Python" not in plan


def test_confidence_report_reads_only_the_confidence_column(spark, tables):
    plan = physical_plan(fires.fire_confidence_report(spark, tables))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|\n|$)", plan)
    assert set(schemas) == {"struct<confidence:int>", "struct<confidence:string>"}


def test_frp_quantiles_are_within_rank_error(spark, tables):
    got = fires.fire_frp_quantiles_approx(spark, tables).collect()
    det = fire_feeds.detections(spark, tables).filter(F.col("frp").isNotNull())
    for r in got:
        values = sorted(x[0] for x in det.filter((F.col("feed") == r.feed) & (F.col("satellite") == r.satellite))
                        .select("frp").collect())
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * r.n


def test_distinct_cells_within_five_percent(spark, tables):
    got = {(r.feed, r.acq_day): (r.cells, r.rows) for r in fires.fire_distinct_cells_approx(spark, tables).collect()}
    row, col = grid_cell(10)
    exact = (fire_feeds.raw_rows(spark, tables).withColumn("acq_day", fire_feeds.acq_day())
             .filter(F.col("acq_day").isNotNull())
             .groupBy("feed", "acq_day").agg(F.count_distinct(row, col).alias("c"), F.count(F.lit(1)).alias("n")))
    want = {(r.feed, r.acq_day): (r.c, r.n) for r in exact.collect()}
    assert set(got) == set(want)
    for k, (c, n) in want.items():
        assert got[k][1] == n and abs(got[k][0] - c) <= 0.05 * c


def test_distinct_organizers_within_five_percent(spark, tables):
    got = meetings.meetings_distinct_organizers_approx(spark, tables).collect()
    df = meetings.load_meetings(spark, tables).filter(F.col("createdAt").isNotNull())
    from spillway.functions import monday_of, utc_date
    exact = {r.w: (r.o, r.n) for r in df.groupBy(monday_of(utc_date("createdAt")).alias("w"))
             .agg(F.count_distinct("authorId").alias("o"), F.count(F.lit(1)).alias("n")).collect()}
    assert {r.week_start for r in got} == set(exact)
    for r in got:
        o, n = exact[r.week_start]
        assert r.rows == n and abs(r.organizers - o) <= 0.05 * o


def test_score_deciles_within_rank_error(spark, tables):
    got = scores.scores_quantiles_approx(spark, tables).collect()
    values = sorted(r[0] for r in scores.final_table(spark, tables).select("score").collect())
    n = len(values)
    assert [r.q for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        ranks = [i + 1 for i, x in enumerate(values) if x == r.value]
        assert r.n == n and min(abs(k - math.ceil(r.q * n)) for k in ranks) <= 0.005 * n


def test_word_counts_match_python(spark, tables):
    got = [(r.word, r.occurrences, r.meetings, r.position) for r in meetings.meetings_word_counts(spark, tables).collect()]
    latest = meetings.latest_meetings(spark, tables, extra=("body",)).select("id", "title", "body").collect()
    occ, ids = {}, {}
    for r in latest:
        for text in (r.title, r.body):
            if text is None:
                continue
            for w in re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text).lower()):
                if len(w) >= 3:
                    occ[w] = occ.get(w, 0) + 1
                    ids.setdefault(w, set()).add(r.id)
    want = sorted(occ, key=lambda w: (-occ[w], w.encode("utf-8")))[:100]
    assert got == [(w, occ[w], len(ids[w]), i + 1) for i, w in enumerate(want)]


def test_word_counts_with_missing_ids_texts_and_repeats(spark, small, tmp_dir):
    # made-up meetings: (id, title, body, updatedAt)
    rows = [("a", "Repas repas", "un REPAS partag\u00e9, partage\u0301", "2026-01-02 00:00:00"),
            ("a", "Ancien titre", "ancien texte", "2026-01-01 00:00:00"),  # an older version
            ("b", "Repas", None, None), ("b", "Repas", None, None),  # exported twice
            (None, None, "repas sans id", None), (None, "Zoo", "repas sans id", None),  # no id: uses count, meetings don't
            ("c", None, None, None), ("d", "", "- ? -", None)]
    schema = spark.read.parquet(os.path.join(small, "meetings.parquet")).schema
    given = [{"id": i, "title": t, "body": b, "updatedAt": u} for i, t, b, u in rows]
    table = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in given], schema)
    table.write.parquet(os.path.join(tmp_dir, "meetings.parquet"))
    got = [tuple(r) for r in meetings.meetings_word_counts(spark, tmp_dir).collect()]
    assert got == [("repas", 5, 2, 1), ("partag\u00e9", 2, 1, 2), ("sans", 1, 0, 3), ("zoo", 1, 0, 4)]


def test_word_counts_never_shuffle_pairs_of_word_and_meeting(spark, small):
    plan = physical_plan(meetings.meetings_word_counts(spark, small))
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert [re.sub(r"#\d+", "", k) for k in keys] == ["word", "id"]


def test_classifier_beats_majority_and_keeps_hot_pixels_high(spark, tables):
    predicted = fire_models.fire_confidence_classifier(spark, tables).collect()
    data = fire_models.labelled_viirs(spark, tables)
    train = data.filter(F.col("acq_date") < "2026-08-25")
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    acc = sum(r.label == r.predicted for r in predicted) / len(predicted)
    base = sum(r.label == majority for r in predicted) / len(predicted)
    assert acc >= base
    hot = {(r.satellite, r.latitude, r.longitude, r.acq_date, r.acq_time)
           for r in data.filter((F.col("bright_ti4") >= 367) & (F.col("label") == "high")).collect()}
    hits = [r.predicted == "high" for r in predicted
            if (r.satellite, r.latitude, r.longitude, r.acq_date, r.acq_time) in hot]
    assert not hits or sum(hits) >= 0.9 * len(hits)


def test_exports_read_back_as_returned(spark, tables):
    unified = fire_feeds.unified(spark, tables)
    exported = fires.fire_export(spark, tables)
    assert exported.count() == unified.count()
    assert exported.exceptAll(unified).count() == 0 and unified.exceptAll(exported).count() == 0
    high = fires.high_confidence_fires(spark, tables)
    want = unified.filter(F.col("confidence_level") == "high")
    assert high.exceptAll(want).count() == 0 and want.exceptAll(high).count() == 0
    csv = meetings.meetings_csv_export(spark, tables)
    latest = meetings.latest_meetings(spark, tables, extra=("body", "url")).drop("versions")
    assert csv.exceptAll(latest).count() == 0 and latest.exceptAll(csv).count() == 0


def test_documents_parse_back_to_rows(spark, small):
    docs = fires.fire_search_export(spark, small).collect()
    rows = fire_feeds.unified(spark, small).collect()
    assert len(docs) == len(rows) and all(d["index"] == "wildfires" and d["doc_id"] is None for d in docs)
    parsed = sorted(json.dumps(json.loads(d["document"]), sort_keys=True) for d in docs)

    def as_doc(r):
        out = {}
        for k, v in r.asDict().items():
            if v is not None:
                out[k] = v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else v
        return json.dumps(out, sort_keys=True)
    assert parsed == sorted(as_doc(r) for r in rows)


def test_group_counts_add_up(spark, tables):
    n_fire = fire_feeds.unified(spark, tables).count()
    cube = fires.fire_confidence_cube(spark, tables).collect()
    for level in range(4):
        assert sum(r.rows for r in cube if r.level == level) == n_fire
    validation = fires.fire_feed_validation(spark, tables).collect()
    assert sum(r.rows for r in validation) == n_fire
    pivot = {(r.feed, r.satellite, r.acq_day): r.day + r.night + r.other
             for r in fires.fire_daynight_pivot(spark, tables).collect()}
    daily = {(r.feed, r.satellite, r.acq_day): r.detections for r in fires.fire_daily_counts(spark, tables).collect()}
    assert pivot == daily
    overlap = fires.fire_delivery_overlap(spark, tables).collect()
    assert all(r.new + r.seen_before == r.detections for r in overlap)
    assert sum(r.new for r in overlap) == fires.fire_detection_dedup(spark, tables).count()
    activity = meetings.meetings_organizer_activity(spark, tables).agg(F.sum("meetings")).first()[0]
    assert activity == meetings.meetings_latest_version(spark, tables).count()


def test_lineage_agrees_with_dedup(spark, tables):
    lineage = fires.fire_detection_lineage(spark, tables)
    key = list(fire_feeds.DETECTION_KEY)
    per_det = lineage.groupBy(*key).agg(
        F.sum("rows").alias("copies"), F.count(F.lit(1)).alias("files"),
        F.max_by("source_file", F.when(F.col("delivery_rank") == 1, 1).otherwise(0)).alias("first_file"))
    dedup = fires.fire_detection_dedup(spark, tables).select(*key, "copies", "files", "first_file")
    assert per_det.exceptAll(dedup).count() == 0 and dedup.exceptAll(per_det).count() == 0
    assert lineage.filter((F.col("delivery_rank") == 1) & (F.col("hours_after_first") != 0)).count() == 0


def test_revision_diff_matches_python(spark, small):
    from spillway.plans.meeting_feed import load_meetings
    from spillway.sources.files import MEETINGS_SCHEMA

    got = sorted((r.id, r.version, r.updatedAt, r.previous_updatedAt, r.changed)
                 for r in meetings.meetings_revision_diff(spark, small).collect())
    raw = [r.asDict() for r in load_meetings(spark, small).collect()]
    rest = [c for c in MEETINGS_SCHEMA.fieldNames() if c not in ("updatedAt", "title", "enabled", "id")]

    def nulls_low(v):
        return (v is not None, v)

    def rank(r):
        enabled = 2 if r["enabled"] is True else 1 if r["enabled"] is False else 0
        return (nulls_low(r["title"]), enabled, *[nulls_low(r[c]) for c in rest])

    by_id = {}
    for r in raw:
        by_id.setdefault(r["id"], {}).setdefault(r["updatedAt"], []).append(r)
    fields = list(meetings.REVISION_FIELDS)
    want = []
    for mid, versions in by_id.items():
        order = sorted(versions, key=nulls_low)
        chosen = [max(versions[u], key=rank) for u in order]
        for i in range(1, len(chosen)):
            changed = [f for f in fields if chosen[i][f] != chosen[i - 1][f]]
            want.append((mid, i + 1, order[i], order[i - 1], ",".join(changed)))
    assert got == sorted(want)


def test_high_confidence_filter_reaches_the_viirs_scan(spark, tables):
    rows = fire_feeds.unified(spark, tables).filter(F.col("confidence_level") == "high")
    plan = physical_plan(rows)
    viirs_scan = [line for line in plan.split("\n") if "viirs_feed" in line][0]
    assert "EqualTo(confidence,high)" in viirs_scan


def test_validation_writes_clean_and_quarantine_tables(spark, tables, tmp_path):
    out = str(tmp_path / "validation")
    fires.fire_feed_validation(spark, tables, target=out)
    for feed in ("viirs", "modis"):
        raw = spark.read.parquet(os.path.join(tables, f"{feed}_feed.parquet"))
        clean = spark.read.parquet(f"{out}/{feed}/table=clean")
        quarantine = spark.read.parquet(f"{out}/{feed}/table=quarantine")
        assert clean.count() + quarantine.count() == raw.count()
        assert clean.filter(F.col("reason") != "ok").count() == 0
        assert quarantine.filter(F.col("reason") == "ok").count() == 0
        zero = quarantine.filter((F.col("latitude") == 0) & (F.col("longitude") == 0))
        assert zero.filter(F.col("reason") != "bad_position").count() == 0
        assert clean.filter((F.col("latitude") == 0) & (F.col("longitude") == 0)).count() == 0
