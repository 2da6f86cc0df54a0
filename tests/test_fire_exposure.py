"""Overlaps of outlines and cells against a count of fine grid points, and the exposure they give."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from spillway.plans.fire_exposure import population_exposure
from spillway.session import read_table_parquet

DAY = dt.date(2026, 7, 1)
RING = "array<struct<lat:double,lng:double>>"


def square(south, west, size, turned=False):
    corners = [(south, west), (south, west + size), (south + size, west + size), (south + size, west)]
    return [tuple(map(float, c)) for c in (corners[::-1] if turned else corners)]


def test_holes_islands_and_shares(spark):
    # a square of 1 degree with a hole of 0.2 (in it an island of 0.1), and an island of 0.4 elsewhere
    rings = [square(10, 20, 1), square(10.4, 20.4, 0.2, True), square(10.45, 20.45, 0.1), square(12, 20, 0.4)]
    areas = spark.createDataFrame([(i, "2A", r) for i, r in enumerate(rings)] + [(9, "x", square(10.4, 20.4, 0.2))],
                                  f"area_id long, dept_code string, ring {RING}")
    departments = spark.createDataFrame([("2A", "1,130"), ("2A", "1,130"), ("x", None)], "dept_code string, pop_total string")
    burning = [(DAY, 104, 204), (DAY, 100, 200), (DAY, 99, 200), (DAY + dt.timedelta(1), 120, 203)]
    burning += [(DAY + dt.timedelta(2), r, c) for r in range(95, 130) for c in range(195, 215)]
    df = spark.createDataFrame(burning, "acq_day date, cell_row int, cell_col int")
    found = {(r.acq_day, r.dept_code): (r.share, r.exposed) for r in population_exposure(df, departments, areas).collect()}
    assert found == {
        (DAY, "2A"): pytest.approx((0.0125 / 1.13, 12.5)), (DAY, "x"): (pytest.approx(0.25), None),
        (DAY + dt.timedelta(1), "2A"): pytest.approx((0.01 / 1.13, 10.0)),
        (DAY + dt.timedelta(2), "2A"): pytest.approx((1.0, 1130.0)), (DAY + dt.timedelta(2), "x"): (pytest.approx(1.0), None)}
    assert population_exposure(df.limit(0), departments, areas).collect() == []


def test_cells_over_everything_expose_everyone_once(spark, small):
    areas, departments = (read_table_parquet(spark, small, t) for t in ("department_areas", "departments"))
    points = areas.select(F.explode("ring").alias("p"))
    south, north, west, east = (math.floor(v * 10) for v in points.agg(
        F.min("p.lat"), F.max("p.lat"), F.min("p.lng"), F.max("p.lng")).first())
    cells = spark.range(south, north + 1).select(F.lit(DAY).alias("acq_day"), F.col("id").cast("int").alias("cell_row"),
                                                 F.explode(F.sequence(F.lit(west), F.lit(east))).alias("cell_col"))
    found = population_exposure(cells, departments, areas).collect()
    assert len(found) == areas.select("dept_code").distinct().count() and all(r.share == pytest.approx(1, abs=1e-9) for r in found)
