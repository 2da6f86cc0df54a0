"""How many inhabitants live where fires burn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.columns import grouped_int
from spillway.operators.geo import point_within, ring_overlap
from spillway.plans.fire_feeds import acq_day, detections, grid_cell
from spillway.plans.meeting_places import inside_ring
from spillway.session import materialize

#: Cells per degree.
SCALE = 10
#: Overlaps below this share of a department are rounding.
LEAST_SHARE = 1e-9


def burning_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cells of a tenth of a degree with a detection, by acquisition day."""
    row, col = grid_cell(SCALE)
    return (detections(spark, tables_dir, carry=()).select(acq_day().alias("acq_day"), row.alias("cell_row"), col.alias("cell_col"))
            .filter(F.col("acq_day").isNotNull()).distinct())


def signed_outlines(areas: DataFrame) -> DataFrame:
    """Outlines with ``sign`` -1 for holes: those inside an odd number of the department's others."""
    rings = areas.select("dept_code", "area_id", "ring", point_within(F.col("ring")).alias("within"))
    others = areas.select("dept_code", F.col("area_id").alias("_other"), F.col("ring").alias("_ring"))
    inside = (F.col("area_id") != F.col("_other")) & inside_ring(F.col("_ring"), F.col("within.lat"), F.col("within.lng"))
    depth = (rings.join(others, "dept_code").groupBy("area_id").agg(F.count_if(inside).alias("depth")))
    return (rings.join(depth, "area_id")
            .select("dept_code", "ring", F.when(F.col("depth") % 2 == 1, -1.0).otherwise(1.0).alias("sign")))


def population_exposure(burning: DataFrame, departments: DataFrame, areas: DataFrame) -> DataFrame:
    """Inhabitants of burning cells, taken as evenly spread over their department.

    ``burning`` has the distinct ``acq_day``, ``cell_row`` and ``cell_col``.  Returns for each day
    and department that burning cells overlap ``share``, the part of its area that they cover, and
    ``exposed``, that part of its inhabitants (NULL where their number is unknown).

    How much of a department lies in a cell doesn't depend on the day: it is measured once for
    each cell that ever burns, so the geometry costs the same however many days there are.
    """
    outlines, _ = materialize(signed_outlines(areas), "signed_outlines")

    def ends(part: str) -> list[F.Column]:
        values = F.transform("ring", lambda p: p[part])
        return [F.array_min(values), F.array_max(values)]

    box = [*ends("lat"), *ends("lng")]
    whole = (outlines.groupBy("dept_code").agg(F.sum(F.col("sign") * ring_overlap(F.col("ring"), *box)).alias("area")))
    south, north, west, east = (F.floor(edge * SCALE).cast("int") for edge in box)
    near = (outlines.withColumn("cell_row", F.explode(F.sequence(south, north)))
            .withColumn("cell_col", F.explode(F.sequence(west, east))))
    row, col = F.col("cell_row"), F.col("cell_col")
    cells = burning.select("cell_row", "cell_col").distinct()
    covered = (near.join(cells, ["cell_row", "cell_col"])
               .groupBy("dept_code", "cell_row", "cell_col")
               .agg(F.sum(F.col("sign") * ring_overlap(F.col("ring"), row / SCALE, (row + 1) / SCALE, col / SCALE, (col + 1) / SCALE))
                    .alias("covered")))
    people = departments.groupBy("dept_code").agg(F.max(grouped_int("pop_total")).alias("people"))
    share = F.least(F.lit(1.0), F.col("covered") / F.col("area"))
    return (burning.join(covered, ["cell_row", "cell_col"])
            .groupBy("acq_day", "dept_code").agg(F.sum("covered").alias("covered"))
            .join(whole, "dept_code").join(people, "dept_code", "left")
            .select("acq_day", "dept_code", share.alias("share"), (share * F.col("people")).alias("exposed"))
            .filter(F.col("share") >= LEAST_SHARE))
