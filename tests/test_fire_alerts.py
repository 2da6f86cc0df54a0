"""Fire alerts from streamed deliveries against a plain pass over all detections."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa

from spillway.session import materialize
from spillway.streaming import alerts
from spillway.streaming.alerts import stream_alerts
from tests.test_streaming import land_parquet

START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("feed", pa.string()), ("satellite", pa.string()), ("latitude", pa.float64()), ("longitude", pa.float64()),
                    ("acq_date", pa.string()), ("acq_time", pa.int32()), ("frp", pa.float64()), ("source_file", pa.string()),
                    ("received_at", pa.timestamp("us", tz="UTC"))])


def made_up_deliveries(seed: int, n: int = 60):
    """Deliveries every few hours with repeats, late, misdated and undated rows in a handful of cells."""
    draw, earlier, deliveries, hour = random.Random(seed), [], [], 0
    for k in range(n):
        hour += draw.choice([0, 3, 6, 12, 30, 61])
        received, rows = START + dt.timedelta(hours=hour), []
        for _ in range(draw.randint(0, 5)):
            acquired = received - dt.timedelta(hours=draw.choice([-30, 0, 1, 5, 47, 48, 49, 90]))
            lat = draw.choice([0.0, 1.01, 1.02, 2.05, 3.0])
            date = draw.choice([f"{acquired:%Y-%m-%d}"] * 9 + [None])
            rows.append(("viirs", draw.choice("N1"), lat, lat, date, int(f"{acquired:%H%M}"), draw.choice([None, 1.0, 5.5])))
        again = draw.sample(earlier, min(len(earlier), draw.randint(0, 4)))
        earlier += rows
        deliveries.append([(*r, f"f{k:03}", received) for r in rows + again + rows[:1]])
    return deliveries


def expected(deliveries):
    """Alerts found from all detections at once."""
    first = {}
    for *key, frp, file, received in sorted((r for d in deliveries for r in d), key=lambda r: (r[8], r[7])):
        held = first.setdefault(tuple(key), (received, file, []))
        if held[:2] == (received, file):
            held[2].append(frp)
    arrivals = {}
    for (_, _, lat, lon, date, time), (received, _, frps) in first.items():
        if date and (lat, lon) != (0, 0):
            acquired = dt.datetime.fromisoformat(date).replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=time // 100, minutes=time % 100)
            if dt.timedelta(0) <= received - acquired <= dt.timedelta(hours=48):
                arrivals.setdefault((int(lat * 10), int(lon * 10)), []).append((received, max((f for f in frps if f), default=None)))
    alerts = []
    for cell, own in arrivals.items():
        own.sort(key=lambda a: a[0])
        starts = [t for k, (t, _) in enumerate(own) if k == 0 or t - own[k - 1][0] > dt.timedelta(hours=60)]
        for start in starts:
            soon = [t for t, _ in own if dt.timedelta(0) <= t - start < dt.timedelta(hours=12)]
            if len(soon) > 1:
                counted = [f for t, f in own if start <= t <= soon[1]]
                alerts.append((*cell, start, soon[1], len(counted), max((f for f in counted if f), default=None)))
    return sorted(alerts, key=repr)


def test_alerts_match_a_pass_over_all_detections_across_restarts(spark, tmp_dir):
    found = 0
    for seed, files in ((1, 7), (2, 3)):
        deliveries, folder = made_up_deliveries(seed), f"{tmp_dir}/in{seed}"
        for part in (deliveries[:25], deliveries[25:26], deliveries[26:]):
            for rows in part:
                k = deliveries.index(rows)
                land_parquet(folder, f"{k:03}.parquet", pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], schema=SCHEMA))
            schema = spark.read.parquet(folder).schema
            alerts = stream_alerts(spark, folder, schema, f"{tmp_dir}/out{seed}", f"{tmp_dir}/ck{seed}", files_per_trigger=files)
        got = [(*r[:2], r[2].replace(tzinfo=dt.timezone.utc), r[3].replace(tzinfo=dt.timezone.utc), *r[4:]) for r in alerts.collect()]
        assert sorted(got, key=repr) == expected(deliveries)
        found += len(got)
    assert found > 5


def test_no_deliveries_give_no_alerts(spark, tmp_dir):
    land_parquet(f"{tmp_dir}/in", "a.parquet", SCHEMA.empty_table())
    schema = spark.read.parquet(f"{tmp_dir}/in").schema
    assert stream_alerts(spark, f"{tmp_dir}/in", schema, f"{tmp_dir}/out", f"{tmp_dir}/ck").collect() == []


def test_cells_long_quiet_are_forgotten(spark, tmp_dir):
    for k, (day, lat) in enumerate(((0, 1.01), (10, 2.05), (20, 3.0), (21, 3.0))):
        received = START + dt.timedelta(days=day)
        row = ("viirs", "N", lat, lat, f"{received:%Y-%m-%d}", 0, 1.0, f"f{k}", received)  # made up
        land_parquet(f"{tmp_dir}/in", f"{k}.parquet", pa.Table.from_pylist([dict(zip(SCHEMA.names, row))], schema=SCHEMA))
    schema = spark.read.parquet(f"{tmp_dir}/in").schema
    stream_alerts(spark, f"{tmp_dir}/in", schema, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    for kept in ("state", "seen"):
        assert {r.cell_row for r in spark.read.parquet(f"{tmp_dir}/ck/cells/1/{kept}").collect()} == {30}


def test_cells_are_put_in_order_once_a_batch(spark, tmp_dir, monkeypatch):
    stored = []

    def record(df, name):
        stored.append(name)
        return materialize(df, name)

    monkeypatch.setattr(alerts, "materialize", record)
    row = ("viirs", "N", 1.01, 1.01, f"{START:%Y-%m-%d}", 0, 1.0, "f0", START)  # made up
    land_parquet(f"{tmp_dir}/in", "0.parquet", pa.Table.from_pylist([dict(zip(SCHEMA.names, row))], schema=SCHEMA))
    schema = spark.read.parquet(f"{tmp_dir}/in").schema
    stream_alerts(spark, f"{tmp_dir}/in", schema, f"{tmp_dir}/out", f"{tmp_dir}/ck")
    assert stored == ["alert_rows", "alert_arrivals"]
