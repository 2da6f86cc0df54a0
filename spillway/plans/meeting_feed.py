"""Shared pieces of the meetings jobs: parsing, postal-code cleaning and version selection.

The meetings export has one row per exported version of a meeting.  Timestamps are text in
``yyyy-MM-dd HH:mm:ss`` UTC wall-clock time; other patterns are unreadable and become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.columns import (
    code_prefix,
    lenient_int,
    null_outside,
    parse_utc_timestamp,
)
from spillway.session import read_table_parquet
from spillway.sources.files import MEETINGS_SCHEMA, MEETINGS_TIMESTAMP_FORMAT

TIMESTAMP_FIELDS = ("createdAt", "startAt", "endAt", "updatedAt")

# Valid postal codes are 1000 up to and including 99998.
ZIP_LOWER, ZIP_UPPER = 1000, 99999

# Columns of the latest-version view, in output order.
LATEST_COLUMNS = ("id", "authorId", "authorType", "authorZipCode", "title", "enabled",
                  "startAt", "endAt", "updatedAt")


def load_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The meetings export as stored in ``tables_dir``, timestamps parsed as UTC."""
    return parse_timestamps(read_table_parquet(spark, tables_dir, "meetings"))


def parse_timestamps(df: DataFrame, fields: Sequence[str] = TIMESTAMP_FIELDS) -> DataFrame:
    """Parse text timestamp fields with the feed's pattern; typed fields pass through."""
    types = dict(df.dtypes)
    return df.withColumns({f: parse_utc_timestamp(F.col(f), MEETINGS_TIMESTAMP_FORMAT)
                           for f in fields if types.get(f) == "string"})


def clean_zip(c: Column | str = "authorZipCode") -> Column:
    """Postal code as an int: lenient conversion, then NULL outside 1000..99998."""
    return null_outside(lenient_int(c), ZIP_LOWER, ZIP_UPPER)


def department(zip_code: Column) -> Column:
    """Department number carried by a cleaned postal code (its thousands)."""
    return code_prefix(zip_code, 1000)


def clean_meetings(df: DataFrame) -> DataFrame:
    """The stored meetings table: postal code cleaned to an int and ``authorDept`` appended."""
    zip_code = clean_zip("authorZipCode")
    return (df.withColumn("authorZipCode", zip_code)
            .withColumn("authorDept", department(F.col("authorZipCode"))))


def stored_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ingest job stores, computed directly from the export rows."""
    raw = read_table_parquet(spark, tables_dir, "meetings")
    return clean_meetings(parse_timestamps(raw.select(*MEETINGS_SCHEMA.fieldNames())))


def newest_row(columns: Sequence[str]) -> Column:
    """Aggregate: the newest of an id's rows as a struct that holds ``columns``.

    Newest is the greatest updatedAt (NULL oldest), then title by code point (NULL lowest),
    then enabled true before false before NULL.  The other columns settle what still ties, those
    of the latest-version view first, so its rows are the same whatever else is kept.  Columns
    that nobody asks for are not part of it and never read.
    """
    enabled_rank = F.when(F.col("enabled"), 2).when(~F.col("enabled"), 1).otherwise(0)
    rest = [c for c in LATEST_COLUMNS if c in columns] + [c for c in columns if c not in LATEST_COLUMNS]
    return F.max(F.struct("updatedAt", "title", enabled_rank.alias("_enabled_rank"),
                          *[c for c in rest if c not in ("id", "updatedAt", "title")])).alias("_newest")


def latest_version(df: DataFrame, keep: Sequence[str] | None = None,
                   extra: Sequence[Column] = ()) -> DataFrame:
    """One row per meeting id: its newest exported version, plus ``versions``.

    ``keep`` names the columns to return (default: all).  ``versions`` counts distinct
    updatedAt values (NULL counts as one).  ``extra`` are more aggregate columns over all rows
    of the id.  Plan: a single aggregation by ``id`` whose partial step runs before the
    shuffle, so an id with very many rows still shuffles only one partial row per task.
    """
    cols = [c for c in (keep if keep is not None else df.columns) if c != "id"]
    versions = (F.count_distinct("updatedAt")
                + F.max(F.col("updatedAt").isNull().cast("int"))).cast("bigint").alias("versions")
    agg = df.groupBy("id").agg(newest_row(cols), versions, *extra)
    extra_names = [c for c in agg.columns if c not in ("id", "_newest", "versions")]
    return agg.select("id", *[F.col(f"_newest.{c}").alias(c) for c in cols], "versions", *extra_names)


def latest_meetings(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Latest version of each meeting with the standard columns (plus ``extra`` ones)."""
    df = load_meetings(spark, tables_dir)
    return latest_version(df, keep=[*LATEST_COLUMNS, *extra])
