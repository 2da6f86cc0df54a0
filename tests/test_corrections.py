"""Expected values written by hand for streaming, shares, merges and reports."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from spillway.operators.frames import distribution
from spillway.operators.sinks import write_csv
from spillway.plans import fires, meetings, population, scores
from spillway.plans.meeting_feed import latest_meetings
from spillway.session import materialize, path_exists, remove_intermediates
from spillway.sources.files import read_csv
from spillway.sources.landing import read_landing
from spillway.streaming import fires as fire_streams
from spillway.streaming import scores as score_streams
from spillway.streaming.sinks import run_available


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(df, folder, name, age_days=0):
    """Write ``df`` as one Parquet file in ``folder``, with an older modification time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    df.toPandas().to_parquet(path, coerce_timestamps="us")
    then = time.time() - age_days * 86400
    os.utime(path, (then, then))


def test_landed_file_with_an_old_modification_time_is_read(spark, tmp_dir):
    folder, target = f"{tmp_dir}/in", f"{tmp_dir}/out"
    for name, age in (("new.parquet", 0), ("old.parquet", 40)):
        land(spark.createDataFrame([(name,)], "v string"), folder, name, age)
        stream = read_landing(spark, folder, "parquet", spark.read.parquet(folder).schema)
        run_available(stream.writeStream.format("parquet").option("path", target)
                      .option("checkpointLocation", f"{tmp_dir}/ckpt"))
    assert rows(spark.read.parquet(target)) == [("new.parquet",), ("old.parquet",)]


def detection(date, hhmm, received):
    """One made-up delivery row that both feeds' readers accept."""
    return {"latitude": 1.0, "longitude": 2.0, "scan": 0.4, "track": 0.4, "acq_date": date, "acq_time": hhmm,
            "satellite": "N", "version": "2", "frp": 1.0, "daynight": "D", "source_file": received, "received_at": received}


def test_hourly_counts_keep_a_lagging_feed_and_survive_a_date_far_ahead(spark, small, tmp_dir):
    schemas = [spark.read.parquet(f"{small}/{t}.parquet").schema for t in ("viirs_feed", "modis_feed")]
    folders = [f"{tmp_dir}/viirs", f"{tmp_dir}/modis"]
    days = {folders[0]: range(1, 13), folders[1]: (1, 12)}
    for folder, schema in zip(folders, schemas):
        for day in days[folder]:
            received = dt.datetime(2026, 8, day, 20)
            one = [detection(f"2026-08-{day:02d}", 1200, received)]
            if folder == folders[0] and day == 2:
                one.append(detection("2027-08-02", 1200, received))
            land(spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in one], schema), folder, f"{day:02d}.parquet",
                 20 - day)
    counts = fire_streams.stream_hourly_counts(spark, *folders, *schemas, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    assert {r["feed"]: r["n"] for r in counts.groupBy("feed").agg(F.sum("rows").alias("n")).collect()} == {"viirs": 13, "modis": 2}


def test_distribution_keeps_a_null_group(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), (None, 2)], "g string, k int")
    assert rows(distribution(df, "k", by=["g"])) == [("a", 1, 1, 100.0), (None, 1, 1, 50.0), (None, 2, 1, 50.0)]


def test_timeline_does_not_read_descriptions(spark, small):
    plan = latest_meetings(spark, small).select("startAt")._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan[plan.index("ReadSchema"):]


def test_per_capita_is_zero_without_meetings(spark, medium):
    result = meetings.meetings_per_capita(spark, medium)
    assert result.filter("meetings = 0 AND pop_total > 0 AND per_100k IS NULL").count() == 0
    for r in result.filter("meetings > 0").limit(5).collect():
        assert r.per_100k == pytest.approx(r.meetings * 1e5 / r.pop_total)


def test_large_csv_is_read_in_several_tasks(spark, tmp_dir):
    write_csv(spark.range(200_000).selectExpr("id", "repeat('x', 40) AS v"), f"{tmp_dir}/csv", files=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        df = read_csv(spark, f"{tmp_dir}/csv", schema="id long, v string")
        assert df.rdd.getNumPartitions() > 4 and df.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_partitioned_export_reads_back_equal(spark, small):
    written = fires.fire_partitioned_export(spark, small)
    expected = fires.with_acq_day(fires.unified(spark, small))
    assert rows(written.select(*expected.columns)) == rows(expected)


def test_validation_rules_and_an_empty_feed(spark, small, tmp_dir):
    schema = spark.read.parquet(f"{small}/viirs_feed.parquet").schema
    good = detection("2026-08-01", 1200, dt.datetime(2026, 8, 2)) | {"confidence": "low"}
    cases = {"ok": {}, "bad_position": {"latitude": 91.0}, "bad_date": {"acq_date": "2026/08/01"},
             "bad_time": {"acq_time": 1275}, "bad_confidence": {"confidence": "l"}, "bad_frp": {"frp": None}}
    made = [tuple((good | change | {"source_file": name}).get(f.name) for f in schema) for name, change in cases.items()]
    spark.createDataFrame(made, schema).write.parquet(f"{tmp_dir}/viirs_feed.parquet")
    spark.read.parquet(f"{small}/modis_feed.parquet").limit(0).write.parquet(f"{tmp_dir}/modis_feed.parquet")
    assert rows(fires.fire_feed_validation(spark, tmp_dir)) == sorted(("viirs", name, name, 1) for name in cases)


def test_score_stream_starts_from_an_empty_table(spark, tmp_dir):
    score_streams.start_keyed_table(spark.createDataFrame([], score_streams.TABLE_SCHEMA), f"{tmp_dir}/table")
    land(spark.createDataFrame([(1, "Ann", "Lee", 7, 5)], score_streams.BATCHES_SCHEMA), f"{tmp_dir}/in", "1.parquet")
    done = score_streams.stream_append(spark, f"{tmp_dir}/in", "parquet", f"{tmp_dir}/table", f"{tmp_dir}/ckpt")
    assert rows(done) == [(7, "Ann", "Lee", 5)]


def test_second_upsert_changes_nothing(spark, small, tmp_dir):
    once = scores.scores_upsert(spark, small)
    scores.upsert_scores(spark, once, scores.load_batches(spark, small), f"{tmp_dir}/again")
    assert rows(once) == rows(spark.read.parquet(f"{tmp_dir}/again"))


def test_checked_append_refuses_a_bad_row(spark, tmp_dir):
    spark.createDataFrame([(1, "Ann", "Lee", 5)], score_streams.TABLE_SCHEMA).write.parquet(f"{tmp_dir}/t")
    with pytest.raises(ValueError, match="key_exists=1"):
        scores.append_checked(spark, spark.createDataFrame([(1, "Bo", "Ray", 6)], score_streams.TABLE_SCHEMA), f"{tmp_dir}/t")
    assert spark.read.parquet(f"{tmp_dir}/t").count() == 1


def test_population_ingest_cleans_codes_and_numbers(spark, tmp_dir):
    line = '84,Rhône,2A,Corse,3,,40,"1,234","1,300",\r\n'
    header = "region_code,region_name,dept_code,dept_name,districts,cantons,communes,pop_municipal,pop_total,\r\n"
    with open(f"{tmp_dir}/p.csv", "w", encoding="utf-8-sig", newline="") as f:
        f.write(header + line)
    population.ingest_population(spark, f"{tmp_dir}/p.csv", f"{tmp_dir}/table", "parquet")
    row = spark.read.parquet(f"{tmp_dir}/table").first()
    assert (row.dept_code, row.cantons, row.pop_municipal, row.pop_total) == (20, None, 1234, 1300)


def test_duplicate_ids_and_top_departments(spark, medium):
    raw = spark.read.parquet(f"{medium}/meetings.parquet")
    expected = {r.id for r in raw.groupBy("id").count().filter("count > 1").collect()}
    assert {r.id for r in meetings.meetings_duplicate_ids(spark, medium).collect()} == expected
    top = meetings.meetings_top_departments(spark, medium)
    assert top.count() <= 25


def test_intermediate_tables_can_be_removed(spark):
    _, path = materialize(spark.range(3), "leftover")
    assert path_exists(spark, path)
    remove_intermediates(spark)
    assert not path_exists(spark, path)
