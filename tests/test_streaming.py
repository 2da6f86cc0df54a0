"""Streaming jobs on small made-up deliveries: reruns, new files, restarts, boundaries."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from spillway.streaming.fires import (
    ingest_fire_landing,
    stream_cell_sessions,
    stream_dedup,
    stream_hourly_counts,
    stream_sliding_frp,
)
from spillway.streaming.meetings import merge_landing, since_snapshot
from spillway.streaming.scores import start_keyed_table, stream_append

UTC = dt.timezone.utc
VIIRS_HEADER = "latitude,longitude,bright_ti4,scan,track,acq_date,acq_time,satellite,confidence,version,bright_ti5,frp,daynight"
MODIS_HEADER = "latitude,longitude,brightness,scan,track,acq_date,acq_time,satellite,confidence,version,bright_t31,frp,daynight"

_clock = [time.time() - 10_000]


def land(folder: str, name: str, content: bytes | str) -> None:
    """Write one delivery file with a modification time after every earlier one."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(content.encode("utf-8") if isinstance(content, str) else content)
    _clock[0] += 5
    os.utime(path, (_clock[0], _clock[0]))


def land_parquet(folder: str, name: str, table: pa.Table) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    _clock[0] += 5
    os.utime(path, (_clock[0], _clock[0]))


def viirs_csv(n: int, day: str = "2026-07-01") -> str:
    lines = [VIIRS_HEADER] + [f"{10 + i / 100},{20 + i / 100},330.5,0.4,0.5,{day},{100 + i},N,nominal,2.0NRT,300.1,{i}.5,D"
                              for i in range(n)]
    return "\n".join(lines) + "\n"


def test_fire_landing_ingests_each_file_once(spark, tmp_dir):
    viirs, modis = f"{tmp_dir}/viirs", f"{tmp_dir}/modis"
    target, ckpt = f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    land(viirs, "viirs_a.csv", viirs_csv(3))
    land(viirs, "viirs_b.csv", viirs_csv(4, "2026-07-02"))
    land(modis, "modis_a.csv", MODIS_HEADER + "\n1.5,2.5,320.0,1.0,1.0,2026-07-01,2400,T,100,6.1NRT,290.0,3.5,N\n")
    ingest_fire_landing(spark, viirs, modis, target, ckpt)
    first = spark.read.parquet(target)
    assert first.count() == 8
    ingest_fire_landing(spark, viirs, modis, target, ckpt)
    assert spark.read.parquet(target).count() == 8
    land(viirs, "viirs_c.csv", viirs_csv(5, "2026-07-03"))
    ingest_fire_landing(spark, viirs, modis, target, ckpt)
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 13
    by_file = {}
    for r in rows:
        by_file[r.source_file] = by_file.get(r.source_file, 0) + 1
    assert by_file == {"viirs_a.csv": 3, "viirs_b.csv": 4, "viirs_c.csv": 5, "modis_a.csv": 1}
    modis_row = [r for r in rows if r.source_file == "modis_a.csv"][0]
    assert modis_row.confidence_level == "high" and modis_row.acq_datetime == "2026-07-02 00:00:00"
    assert modis_row.bright_ti4 is None and modis_row.brightness == 320.0


def fire_table(rows):
    names = ["latitude", "longitude", "acq_date", "acq_time", "satellite", "confidence", "frp",
             "daynight", "source_file", "received_at", "bright_ti4", "bright_ti5", "scan", "track",
             "version"]
    cols = list(zip(*rows)) if rows else [[] for _ in names]
    types = [pa.float64(), pa.float64(), pa.string(), pa.int32(), pa.string(), pa.string(),
             pa.float64(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC"), pa.float64(),
             pa.float64(), pa.float64(), pa.float64(), pa.string()]
    return pa.table({n: pa.array(c, type=t) for n, c, t in zip(names, cols, types)})


def modis_table(rows):
    t = fire_table(rows)
    t = t.rename_columns(["brightness" if c == "bright_ti4" else "bright_t31" if c == "bright_ti5" else c
                          for c in t.column_names])
    return t.set_column(t.column_names.index("confidence"), "confidence",
                        pa.array([None] * t.num_rows, type=pa.int32()))


def row(lat, day, hhmm, file, received, frp=1.0):
    return (lat, 10.0, day, hhmm, "N", "nominal", frp, "D", file, received, 330.0, 300.0, 0.4, 0.4, "2")


def test_hourly_counts_drop_rows_delivered_too_late(spark, tmp_dir):
    viirs, modis = f"{tmp_dir}/viirs", f"{tmp_dir}/modis"
    base = dt.datetime(2026, 7, 1, tzinfo=UTC)
    # Window 10:00-11:00 on 2026-07-01 ends at 11:00; the limit is 48 hours after that.
    land_parquet(viirs, "a.parquet", fire_table([row(1.0, "2026-07-01", 1015, "a", base + dt.timedelta(hours=12)),
                                                 row(2.0, "2026-07-01", 1030, "a", base + dt.timedelta(hours=12))]))
    land_parquet(viirs, "b.parquet", fire_table([row(3.0, "2026-07-01", 1045, "b", base + dt.timedelta(hours=59)),
                                                 row(4.0, "2026-07-01", 1050, "b", base + dt.timedelta(hours=59, seconds=1))]))
    land_parquet(modis, "m.parquet", modis_table([]))
    schema_v = spark.read.parquet(viirs).schema
    schema_m = spark.read.parquet(modis).schema
    counts = stream_hourly_counts(spark, viirs, modis, schema_v, schema_m, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    got = [(r.feed, r.window_start, r.rows) for r in counts.collect()]
    assert got == [("viirs", dt.datetime(2026, 7, 1, 10, 0), 3)]


def test_a_date_far_ahead_makes_no_other_row_late(spark, tmp_dir):
    viirs, modis = f"{tmp_dir}/viirs", f"{tmp_dir}/modis"
    received = dt.datetime(2026, 7, 2, tzinfo=UTC)
    land_parquet(viirs, "a.parquet", fire_table([row(1.0, "2099-01-01", 100, "a", received)]))
    for day in (1, 2, 3):
        land_parquet(viirs, f"b{day}.parquet", fire_table([row(1.0, f"2026-07-0{day}", 1015, f"b{day}", received, frp=day)]))
    land_parquet(modis, "m.parquet", modis_table([]))
    schemas = spark.read.parquet(viirs).schema, spark.read.parquet(modis).schema
    sliding = stream_sliding_frp(spark, viirs, modis, *schemas, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    assert [sliding.agg({c: "sum"}).first()[0] for c in ("rows", "frp_sum")] == [6 * 4, 6 * 7.0]
    sessions = stream_cell_sessions(spark, viirs, schemas[0], f"{tmp_dir}/out2", f"{tmp_dir}/ck2")
    assert sorted(r.session_start.year for r in sessions.collect()) == [2026, 2026, 2026, 2099]


def test_sliding_windows_from_totals_counted_once_an_hour(spark, tmp_dir):
    viirs, modis = f"{tmp_dir}/viirs", f"{tmp_dir}/modis"
    received = dt.datetime(2026, 7, 2, tzinfo=UTC)
    land_parquet(viirs, "a.parquet", fire_table([
        row(1.0, "2026-07-01", 1015, "a", received, frp=2.0), row(1.0, "2026-07-01", 1015, "a", received, frp=2.0),
        row(2.0, "1969-12-31", 2359, "a", received, frp=None),
        row(3.0, "soon", 1015, "a", received), row(3.0, None, None, "a", received)]))  # no readable time
    land_parquet(modis, "m.parquet", modis_table([]))
    schemas = spark.read.parquet(viirs).schema, spark.read.parquet(modis).schema
    stream_sliding_frp(spark, viirs, modis, *schemas, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    assert spark.read.parquet(f"{tmp_dir}/out").filter("window_start IS NOT NULL").count() == 2
    land_parquet(viirs, "b.parquet", fire_table([row(4.0, "2026-07-01", 1059, "b", received, frp=1.0),
                                                 row(4.0, "2026-07-01", 1500, "b", received, frp=7.0)]))
    sliding = stream_sliding_frp(spark, viirs, modis, *schemas, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    got = {r.window_start: tuple(r) for r in sliding.collect()}
    hour, six = dt.timedelta(hours=1), dt.timedelta(hours=6)
    starts = [dt.datetime(2026, 7, 1, 5) + i * hour for i in range(11)]
    totals = [(3, 5.0, 2.0)] * 5 + [(4, 12.0, 7.0)] + [(1, 7.0, 7.0)] * 5
    starts += [dt.datetime(1969, 12, 31, 18) + i * hour for i in range(6)]
    totals += [(1, None, None)] * 6
    assert got == {t: ("viirs", t, t + six, *v) for t, v in zip(starts, totals, strict=True)}


def test_stream_dedup_emits_first_arrival_once_across_restarts(spark, tmp_dir):
    viirs, modis = f"{tmp_dir}/viirs", f"{tmp_dir}/modis"
    t0 = dt.datetime(2026, 7, 2, 3, tzinfo=UTC)
    land_parquet(viirs, "d1.parquet", fire_table([row(1.0, "2026-07-01", 100, "d1", t0, frp=2.0),
                                                  row(1.0, "2026-07-01", 100, "d1", t0, frp=5.0),
                                                  row(2.0, "2026-07-01", 200, "d1", t0)]))
    land_parquet(modis, "m1.parquet", modis_table([]))
    schema_v, schema_m = spark.read.parquet(viirs).schema, spark.read.parquet(modis).schema
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    stream_dedup(spark, viirs, modis, schema_v, schema_m, out, ck)
    land_parquet(viirs, "d2.parquet", fire_table([row(1.0, "2026-07-01", 100, "d2", t0 + dt.timedelta(days=1), frp=9.0),
                                                  row(3.0, "2026-07-02", 300, "d2", t0 + dt.timedelta(days=1))]))
    result = stream_dedup(spark, viirs, modis, schema_v, schema_m, out, ck)
    got = sorted((r.latitude, r.first_file, r.frp) for r in result.collect())
    assert got == [(1.0, "d1", 5.0), (2.0, "d1", 1.0), (3.0, "d2", 1.0)]


def test_cell_sessions_split_on_a_twelve_hour_pause(spark, tmp_dir):
    folder = f"{tmp_dir}/det"
    names = ["feed", "latitude", "longitude", "acq_date", "acq_time", "frp"]
    data = [("viirs", 1.01, 2.01, "2026-07-01", 0, 1.0),     # session 1 starts
            ("viirs", 1.02, 2.02, "2026-07-01", 1159, 4.0),  # 11:59 later: same session
            ("viirs", 1.03, 2.03, "2026-07-01", 2359, 2.0),  # exactly 12:00 later: new session
            ("modis", 1.04, 2.04, None, 100, 3.0)]           # no acquisition time: ignored
    cols = list(zip(*data))
    types = [pa.string(), pa.float64(), pa.float64(), pa.string(), pa.int32(), pa.float64()]
    land_parquet(folder, "a.parquet", pa.table({n: pa.array(c, type=t) for n, c, t in zip(names, cols, types)}))
    schema = spark.read.parquet(folder).schema
    sessions = stream_cell_sessions(spark, folder, schema, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    got = sorted((r.cell_row, r.cell_col, r.session_start, r.session_end, r.detections, r.frp_max)
                 for r in sessions.collect())
    assert got == [(10, 20, dt.datetime(2026, 7, 1, 0, 0), dt.datetime(2026, 7, 1, 23, 59), 2, 4.0),
                   (10, 20, dt.datetime(2026, 7, 1, 23, 59), dt.datetime(2026, 7, 2, 11, 59), 1, 2.0)]


def test_score_stream_resumes_without_repeats(spark, tmp_dir):
    landing, target, ck = f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    existing = spark.createDataFrame([(1, "a", "b", 10)], "id long, fname string, lname string, score int")
    start_keyed_table(existing, target)
    schema = pa.schema([("batch_id", pa.int64()), ("fname", pa.string()), ("lname", pa.string()),
                        ("id", pa.int64()), ("score", pa.int32())])

    def batch(rows):
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    land_parquet(landing, "b1.parquet", batch([(1, "x", "y", 1, 5), (1, "x", "y", 2, 6), (1, "z", "y", 3, 7),
                                               (1, "z", "w", 3, 8)]))
    stream_append(spark, landing, "parquet", target, ck)
    stream_append(spark, landing, "parquet", target, ck)
    land_parquet(landing, "b2.parquet", batch([(2, "p", "q", 3, 9), (2, None, "q", 4, 1), (2, "p", "q", 2, 0)]))
    table = stream_append(spark, landing, "parquet", target, ck)
    assert sorted(map(tuple, table.collect())) == [(1, "a", "b", 10), (2, "x", "y", 6), (3, "p", "q", 9)]


def test_score_files_taken_together_are_applied_in_turn(spark, tmp_dir):
    schema = pa.schema([("batch_id", pa.int64()), ("fname", pa.string()), ("lname", pa.string()), ("id", pa.int64()), ("score", pa.int32())])
    for k in range(5):  # every file brings key 1 again, under the same batch number
        rows = [{"batch_id": 1, "fname": "f", "lname": "l", "id": i, "score": k} for i in (1, 10 + k)]
        land_parquet(f"{tmp_dir}/in", f"{9 - k}.parquet", pa.Table.from_pylist(rows, schema=schema))
    table = stream_append(spark, f"{tmp_dir}/in", "parquet", f"{tmp_dir}/table", f"{tmp_dir}/ck")
    assert sorted((r.id, r.score) for r in table.collect()) == [(1, 0), *((10 + k, k) for k in range(5))]
    assert [d for d in os.listdir(f"{tmp_dir}/table") if d.startswith("_batch=")] == ["_batch=0"]


def test_landing_merge_keeps_newest_version(spark, tmp_dir):
    landing, target, ck = f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/ck"

    def meeting(mid, updated, title, enabled=True):
        return json.dumps({"id": mid, "authorId": "a", "title": title, "enabled": enabled,
                           "createdAt": "2026-01-10 00:00:00", "startAt": "2026-02-01 10:00:00",
                           "updatedAt": updated})

    land(landing, "d1.json", "\n".join([meeting("m1", "2026-01-10 10:00:00", "v1"),
                                        meeting("m2", "2026-01-10 11:00:00", "only")]) + "\n")
    land(landing, "d2.json", "\n".join([meeting("m1", "2026-01-11 10:00:00", "v2", False),
                                        meeting("m1", "2026-01-11 10:00:00", "v0")]) + "\n")
    merge_landing(spark, landing, target, ck)
    table = merge_landing(spark, landing, target, ck)
    got = sorted((r.id, r.title, r.enabled) for r in table.collect())
    assert got == [("m1", "v2", False), ("m2", "only", True)]


def test_landing_merge_reads_no_batches_before_its_snapshot(spark, tmp_dir):
    landing, target, ck = f"{tmp_dir}/in", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    for day in range(1, 6):  # a meeting of its own each day, and a new version of a shared one
        rows = [{"id": i, "authorId": "a", "title": f"v{day}", "createdAt": "2026-01-01 00:00:00",
                 "startAt": "2026-02-01 10:00:00", "updatedAt": f"2026-01-0{day} 10:00:00"} for i in ("m0", f"m{day}")]
        land(landing, f"d{day}.json", "\n".join(map(json.dumps, rows)) + "\n")
        table = merge_landing(spark, landing, target, ck, snapshot_every=2)
    assert sorted((r.id, r.title) for r in table.collect()) == [("m0", "v5"), *((f"m{d}", f"v{d}") for d in range(1, 6))]
    assert {r._batch for r in since_snapshot(spark, target).collect()} == {3, 4}
