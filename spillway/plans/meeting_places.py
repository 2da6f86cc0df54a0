"""Where meetings take place: departments that disagree, and alternatives near cancelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.geo import nearest_ahead
from spillway.plans.meeting_feed import clean_zip, department, latest_version, load_meetings
from spillway.session import read_table_parquet

CELL_DEGREES = 0.5


def _cell(c: Column) -> Column:
    return F.floor(c / CELL_DEGREES)


def inside_ring(ring: Column, lat: Column, lng: Column) -> Column:
    """Whether a line from the position crosses an odd number of the closed ring's sides."""
    sides = F.transform(ring, lambda p, i: F.struct(p.alias("a"), F.get(ring, (i + 1) % F.size(ring)).alias("b")))

    def crossed(side: Column) -> Column:
        a, b = side["a"], side["b"]
        along = F.try_divide(lat - a["lat"], b["lat"] - a["lat"])
        return ((a["lat"] > lat) != (b["lat"] > lat)) & (lng < a["lng"] + along * (b["lng"] - a["lng"]))

    return F.size(F.filter(sides, crossed)) % 2 == 1


def meetings_position_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current meetings that lie in a department other than that of their postal code.

    Positions meet only the outlines whose bounding box shares their half-degree cell.
    """
    lat, lng = F.col("lat"), F.col("lng")
    placed = (latest_version(load_meetings(spark, tables_dir), keep=["authorZipCode", "lat", "lng"])
              .select("id", department(clean_zip("authorZipCode")).cast("int").alias("authorDept"), "lat", "lng",
                      _cell(lat).alias("row"), _cell(lng).alias("col"))
              .filter(F.col("authorDept").isNotNull() & lat.isNotNull() & lng.isNotNull()))
    code = F.col("dept_code")
    number = F.when(code.isin("2A", "2B"), 20).when(F.length(code) == 3, F.substring(code, 1, 2).try_cast("int")).otherwise(
        code.try_cast("int"))

    def cells(part: str) -> Column:
        values = F.col(f"ring.{part}")
        return F.explode(F.sequence(_cell(F.array_min(values)), _cell(F.array_max(values))))

    outlines = (read_table_parquet(spark, tables_dir, "department_areas").select("dept_code", number.alias("dept"), "ring")
                .withColumn("row", cells("lat")).withColumn("col", cells("lng")))
    return (placed.join(outlines, ["row", "col"]).filter(inside_ring(F.col("ring"), lat, lng))
            .groupBy("id", "authorDept", "lat", "lng", "dept_code", "dept").count().filter("count % 2 = 1")
            .groupBy("id", "authorDept", "lat", "lng")
            .agg(F.min("dept").alias("position_dept"), F.max(F.col("dept") == F.col("authorDept")).alias("_agrees"))
            .filter("NOT _agrees").select("id", "authorDept", "position_dept", "lat", "lng"))


def meetings_cancelled_alternatives(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """For each cancelled meeting the nearest planned one that starts within ``days`` after it.

    Returns ``id``, ``alternative_id``, ``alternative_start`` and ``distance_km``.  Equal distances
    go to the earlier start, then the smaller id.  Cancelled meetings without a planned one in
    that time are left out, and so are positions that are NULL or (0, 0).
    """
    placed = (latest_version(load_meetings(spark, tables_dir), keep=["startAt", "lat", "lng", "enabled"])
              .filter(F.col("startAt").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
                      & ~((F.col("lat") == 0) & (F.col("lng") == 0)))
              .withColumn("t", F.unix_seconds("startAt")))
    cancelled = placed.filter(~F.col("enabled")).select("id", "lat", "lng", "t")
    # of meetings at one place and time only the smallest id can be the answer
    planned = placed.filter("enabled").groupBy("lat", "lng", "t").agg(F.min("id").alias("id"))
    nearest = nearest_ahead(cancelled, planned, days * 86_400, "lat", "lng", "t", prefer=["t", "id"])
    return nearest.select("id", F.col("r_id").alias("alternative_id"),
                          F.timestamp_seconds("r_t").alias("alternative_start"), "distance_km")
