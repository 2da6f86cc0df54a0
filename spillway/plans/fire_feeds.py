"""Shared pieces of the fire-feed jobs: loading, normalising and deduplicating detections.

Two satellite feeds (VIIRS, MODIS) arrive as daily delivery files with overlapping windows.
The unified layout keeps every pass-through column, assembles ``acq_datetime`` from the
acquisition date and HHMM time, turns confidence into a label, and pads the other feed's
brightness columns with typed NULLs so the two feeds union by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.columns import (
    acquisition_time,
    assemble_datetime,
    confidence_level,
    readable_day,
    utc_instant,
)
from spillway.operators.detections import first_delivery
from spillway.operators.frames import pad_columns, union_feeds
from spillway.session import read_table_parquet

FEEDS = ("viirs", "modis")

# Brightness columns that only one feed carries.
VIIRS_ONLY = ("bright_ti4", "bright_ti5")
MODIS_ONLY = ("brightness", "bright_t31")

# A detection: feed, satellite, position and acquisition date and time (NULLs equal).
DETECTION_KEY = ("feed", "satellite", "latitude", "longitude", "acq_date", "acq_time")

_REPLACED = ("acq_date", "acq_time", "confidence")


def load_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_table_parquet(spark, tables_dir, f"{feed}_feed")


def normalize_viirs(df: DataFrame) -> DataFrame:
    """VIIRS rows in the unified layout; the text confidence is kept as the label."""
    keep = [c for c in df.columns if c not in _REPLACED]
    out = df.select(*keep, F.col("confidence").alias("confidence_level"),
                    assemble_datetime("acq_date", "acq_time").alias("acq_datetime"))
    return pad_columns(out, {c: "double" for c in MODIS_ONLY})


def normalize_modis(df: DataFrame, low: int = 40, high: int = 100) -> DataFrame:
    """MODIS rows in the unified layout; the percentage confidence becomes a label."""
    keep = [c for c in df.columns if c not in _REPLACED]
    out = df.select(*keep, confidence_level("confidence", low, high).alias("confidence_level"),
                    assemble_datetime("acq_date", "acq_time").alias("acq_datetime"))
    return pad_columns(out, {c: "double" for c in VIIRS_ONLY})


def normalized(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    df = load_feed(spark, tables_dir, feed)
    return normalize_viirs(df) if feed == "viirs" else normalize_modis(df)


def unified(spark: SparkSession, tables_dir: str, with_feed: bool = False) -> DataFrame:
    """All normalised rows of both feeds, VIIRS first, aligned by name."""
    parts = []
    for feed in FEEDS:
        df = normalized(spark, tables_dir, feed)
        parts.append(df.withColumn("feed", F.lit(feed)) if with_feed else df)
    return union_feeds(*parts)


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of both feeds with a ``feed`` column; confidence as text, brightness padded."""
    parts = []
    for feed in FEEDS:
        df = load_feed(spark, tables_dir, feed)
        df = df.withColumn("confidence", F.col("confidence").cast("string"))
        parts.append(df.withColumn("feed", F.lit(feed)))
    return union_feeds(*parts)


def detections(spark: SparkSession, tables_dir: str,
               carry: tuple[str, ...] = ("frp", "confidence")) -> DataFrame:
    """One row per detection of both feeds with its earliest delivered values."""
    return first_delivery(raw_rows(spark, tables_dir), DETECTION_KEY, carry)


def is_high(feed: Column, confidence_text: Column) -> Column:
    """Whether a raw confidence gives the label 'high' (VIIRS 'high'; MODIS 100+ or NULL)."""
    modis_high = confidence_text.isNull() | (confidence_text.try_cast("int") >= 100)
    return F.when(feed == "viirs", F.coalesce(confidence_text == "high", F.lit(False))) \
        .otherwise(F.coalesce(modis_high, F.lit(False)))


def acq_day(acq_date: str | Column = "acq_date") -> Column:
    """Acquisition day: the yyyy-MM-dd date the text starts with, else NULL."""
    return readable_day(acq_date)


def acq_instant(acq_date: str = "acq_date", acq_time: str = "acq_time") -> Column:
    """Acquisition time as an instant, reading the assembled wall-clock time as UTC."""
    return utc_instant(acquisition_time(acq_date, acq_time))


def grid_cell(scale: int, lat: str = "latitude", lon: str = "longitude") -> tuple[Column, Column]:
    """(row, col) of a grid of ``1/scale`` degree cells: ``floor(lat * scale)`` in doubles."""
    return (F.floor(F.col(lat) * float(scale)).cast("int"),
            F.floor(F.col(lon) * float(scale)).cast("int"))
