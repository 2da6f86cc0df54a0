"""Double bookings: meetings of one organizer that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.intervals import longest_overlaps
from spillway.plans.meeting_feed import latest_version, load_meetings

MICROS_PER_MINUTE = 60e6


def meetings_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current meetings that clash with another one of the same organizer.

    Returns ``id``, ``authorId``, ``clashes`` (the number of other meetings), ``longest_id``, the one
    that shares the most time with it, and ``shared_minutes``.  Cancelled meetings and those without
    a start or a later end take no part.
    """
    planned = (latest_version(load_meetings(spark, tables_dir), keep=["authorId", "startAt", "endAt", "enabled"])
               .filter(F.coalesce("enabled", F.lit(True)) & (F.col("endAt") > F.col("startAt"))))
    return (longest_overlaps(planned.select(F.col("authorId").alias("group"), "id", F.unix_micros("startAt").alias("start"),
                                            F.unix_micros("endAt").alias("end")))
            .select("id", F.col("group").alias("authorId"), "clashes", "longest_id",
                    (F.col("shared") / MICROS_PER_MINUTE).alias("shared_minutes")))
