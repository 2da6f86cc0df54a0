"""Round trips through every file sink, and the readers' handling of awkward input."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from unittest.mock import MagicMock

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.frames import pad_columns, partition_profile, union_feeds
from spillway.operators.sinks import bulk_text, export_index, to_documents, write_csv, write_parquet, write_table
from spillway.plans.scores import read_jdbc_by_key
from spillway.sources.files import MEETINGS_SCHEMA, read_csv, read_json, read_table

# Made-up text values that CSV handles badly: delimiters, quotes, line breaks, edge spaces.
AWKWARD = ["plain", "with, comma", 'with "quotes"', "line\nbreak", "tab\there", "  padded  ",
           "", None, "accents éàü", "emoji 🔥", "back\\slash", "crlf\r\nline"]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_dir):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType()),
                           T.StructField("ts", T.TimestampType()), T.StructField("x", T.DoubleType())])
    ts = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = [(i, s, ts if i % 2 else None, i / 3 if i % 3 else None) for i, s in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, tmp_dir, files=1)
    assert len(glob.glob(os.path.join(tmp_dir, "part-*.csv"))) == 1
    back = read_csv(spark, tmp_dir, schema=schema, multiLine="true")
    assert sorted(back.collect()) == sorted(df.collect())


def test_single_csv_of_empty_input_has_only_the_header(spark, tmp_dir):
    df = spark.createDataFrame([], "a int, b string")
    write_csv(df, tmp_dir, files=1)
    [part] = glob.glob(os.path.join(tmp_dir, "part-*.csv"))
    with open(part, encoding="utf-8") as f:
        assert f.read().strip() == "a,b"


def test_csv_with_bom_crlf_and_trailing_comma(spark, tmp_dir):
    path = os.path.join(tmp_dir, "population.csv")
    with open(path, "wb") as f:
        f.write("﻿Code région,Nom,Population totale,\r\n".encode("utf-8"))
        f.write('1,"Île-de-France","1,234,567",\r\n2,Corse,,\r\n3,"d\'Azur","12"'.encode("utf-8"))
    df = read_csv(spark, path)
    assert df.columns == ["Code région", "Nom", "Population totale", "_c3"]
    assert df.collect() == [(1, "Île-de-France", "1,234,567", None), (2, "Corse", None, None),
                            (3, "d'Azur", "12", None)]


def test_json_reader_tolerates_bad_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "feed.json")
    good = {"id": "m1", "authorId": "a", "createdAt": "2026-01-10 01:23:41", "extra": 1,
            "startAt": "2026-01-10T01:23:41Z", "lat": 42.5}
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps(good) + "\n{broken\n{}\n" + json.dumps({"title": "x"}) + "\n")
    rows = read_json(spark, path, MEETINGS_SCHEMA, "yyyy-MM-dd HH:mm:ss").collect()
    assert len(rows) == 4
    first = [r for r in rows if r["id"] == "m1"][0]
    assert first["createdAt"] is not None and first["startAt"] is None and first["lat"] == 42.5
    assert sum(1 for r in rows if all(v is None for v in r)) == 2
    assert [r["title"] for r in rows if r["title"]] == ["x"]


def test_write_table_reports_rows_and_overwrites(spark, tmp_dir):
    assert write_table(spark.range(10), tmp_dir, "parquet") == 10
    assert write_table(spark.range(3), tmp_dir, "parquet") == 3
    assert read_table(spark, tmp_dir, "parquet").count() == 3


def test_dynamic_partition_overwrite_keeps_other_days(spark, tmp_dir):
    d1, d2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    write_parquet(spark.createDataFrame([(1, d1), (2, d2)], "v int, day date"), tmp_dir,
                  partition_by=["day"], dynamic=True)
    write_parquet(spark.createDataFrame([(3, d2), (4, None)], "v int, day date"), tmp_dir,
                  partition_by=["day"], dynamic=True)
    back = sorted((r.v, r.day) for r in spark.read.parquet(tmp_dir).collect())
    assert back == [(1, d1), (3, d2), (4, None)]


def test_documents_parse_back_to_the_row(spark, tmp_dir):
    # Made-up row with a newline and quotes in text and NULL fields.
    df = spark.createDataFrame([("a\n\"b\"", None, 1.5, dt.datetime(2026, 1, 2, 3, 4, 5), "k1")],
                               "t string, n string, x double, ts timestamp, id string")
    docs = to_documents(df, "idx", id_col="id").collect()
    assert docs[0]["index"] == "idx" and docs[0]["doc_id"] == "k1"
    assert "\n" not in docs[0]["document"]
    assert json.loads(docs[0]["document"]) == {"t": "a\n\"b\"", "x": 1.5, "ts": "2026-01-02 03:04:05",
                                               "id": "k1"}
    bulk_text(to_documents(df, "idx")).write.text(tmp_dir + "/bulk")
    lines = [r["value"] for r in spark.read.text(tmp_dir + "/bulk").collect()]
    assert json.loads(lines[0]) == {"index": {"_index": "idx"}}


def test_union_by_name_pads_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = pad_columns(spark.createDataFrame([("y", 1)], "b string, k int"), {"a": "string"})
    out = union_feeds(a, a, b)
    assert out.columns == ["k", "a", "b"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "x", None), (1, "x", None), (1, None, "y")], key=str)


def test_partition_profile_laws(spark):
    df = spark.range(1000).repartition(7)
    prof = partition_profile(df).collect()
    assert sum(r["rows"] for r in prof) == 1000
    assert len({r["partition_id"] for r in prof}) == len(prof)
    assert all(r["rows"] >= 1 and r["partition_id"] >= 0 for r in prof)
    single = partition_profile(df.coalesce(1)).collect()
    assert [(r["partition_id"], r["rows"]) for r in single] == [(0, 1000)]
    assert partition_profile(spark.range(0)).count() == 0
    assert F is not None


def test_connector_gets_the_index_the_key_and_its_options():
    rows = MagicMock()
    writer = rows.write.format.return_value.mode.return_value
    export_index(rows, "meetings", id_col="id", format="search", options={"es.nodes": "node1"})
    rows.write.format.assert_called_once_with("search")
    rows.write.format.return_value.mode.assert_called_once_with("overwrite")
    writer.options.assert_called_once_with(**{"es.mapping.id": "id", "es.nodes": "node1"})
    writer.options.return_value.save.assert_called_once_with("meetings")


def test_database_table_is_read_in_ranges_of_its_ids():
    spark = MagicMock()
    spark.read.jdbc.return_value.first.return_value = Row(LOW=3, HIGH=90)  # names as some databases give them
    read_jdbc_by_key(spark, "jdbc:db", "scores", {"user": "u"}, connections=4)
    assert spark.read.jdbc.call_args.kwargs == {"column": "id", "lowerBound": 3, "upperBound": 91, "numPartitions": 4,
                                                "properties": {"user": "u"}}
