"""Property tests: column functions against plain-Python versions on random input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spillway.functions import assemble_datetime, lenient_int, readable_day
from spillway.operators.frames import distribution, union_feeds

_INT = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$", re.ASCII)


def py_lenient_int(s):
    if s is None:
        return None
    m = _INT.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def py_assemble(day_text, hhmm):
    if day_text is None or hhmm is None:
        return None
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})( .*)?$", day_text, re.ASCII)
    if not m:
        return None
    try:
        day = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    minutes = (hhmm // 100) * 60 + hhmm % 100
    return (day + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")


day_texts = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 31)).map(str),
    st.dates().map(lambda d: d.strftime("%Y/%m/%d")),
    st.dates(min_value=dt.date(2000, 1, 1)).map(lambda d: f"{d} 00:00:00"),
    st.from_regex(r"\A\d{4}-\d{2}-\d{2}\Z"),
    st.text(max_size=12),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(day_texts, st.one_of(st.none(), st.integers(0, 9999))), min_size=1, max_size=30))
def test_assemble_datetime_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "d string, t int")
    got = [r[0] for r in df.select(assemble_datetime("d", "t")).collect()]
    assert got == [py_assemble(d, t) for d, t in rows]


numberish = st.one_of(
    st.none(), st.integers(-10**12, 10**12).map(str),
    st.tuples(st.sampled_from(["", " ", "+", "-", "  -"]), st.integers(0, 10**6),
              st.sampled_from(["", ".", ".5", ".999", "e4", " 1", "x"]),
              st.sampled_from(["", " ", "\t"])).map(lambda t: f"{t[0]}{t[1]}{t[2]}{t[3]}"),
    st.text(alphabet="0123456789 .+-eE,", max_size=10))


@settings(max_examples=40, deadline=None)
@given(st.lists(numberish, min_size=1, max_size=30))
def test_lenient_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [py_lenient_int(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["low", "nominal", "high", None, "h"]), max_size=40),
       st.lists(st.sampled_from(["low", "high", None]), max_size=40))
def test_distribution_counts_add_up(spark, a, b):
    fa = spark.createDataFrame([(x,) for x in a], "c string").withColumn("feed", F.lit("a"))
    fb = spark.createDataFrame([(x,) for x in b], "c string").withColumn("feed", F.lit("b"))
    rows = distribution(union_feeds(fa, fb), "c", by=["feed"]).collect()
    assert sum(r["count"] for r in rows if r.feed == "a") == len(a)
    assert sum(r["count"] for r in rows if r.feed == "b") == len(b)
    for r in rows:
        total = len(a) if r.feed == "a" else len(b)
        assert abs(r.pct - 100.0 / total * r["count"]) <= 0.005 + 1e-9
    overall = distribution(union_feeds(fa, fb), "c").collect()
    assert sum(r["count"] for r in overall) == len(a) + len(b)


def test_readable_day_ignores_non_ascii_digits(spark):
    # Made-up text with Arabic-Indic digits, which are not a yyyy-MM-dd date.
    rows = [("٢٠٢٦-٠٧-٠١",), ("2026-07-01",)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(readable_day("d")).collect()]
    assert got == [None, dt.date(2026, 7, 1)]
