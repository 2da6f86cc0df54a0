"""Batch readers for the feed formats.

Each reader is one ``spark.read`` call with its options spelled out, so a CSV written by
:func:`spillway.operators.sinks.write_csv` reads back exactly and a JSON feed is parsed the
same way in every session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the meetings JSON Lines feed: 16 fields in the feed's alphabetical order.
MEETINGS_SCHEMA = T.StructType([
    T.StructField("authorId", T.StringType(), False),
    T.StructField("authorType", T.StringType(), True),
    T.StructField("authorZipCode", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("createdAt", T.TimestampType(), False),
    T.StructField("enabled", T.BooleanType(), True),
    T.StructField("endAt", T.TimestampType(), True),
    T.StructField("fullAddress", T.StringType(), True),
    T.StructField("id", T.StringType(), False),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("link", T.StringType(), True),
    T.StructField("lng", T.DoubleType(), True),
    T.StructField("startAt", T.TimestampType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("updatedAt", T.TimestampType(), True),
    T.StructField("url", T.StringType(), True),
])

# Timestamp text pattern of the meetings feed; the text is UTC wall-clock time.
MEETINGS_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Columns of a VIIRS delivery file, in file order.
VIIRS_CSV_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bright_ti4", T.DoubleType()),
    T.StructField("scan", T.DoubleType()),
    T.StructField("track", T.DoubleType()),
    T.StructField("acq_date", T.StringType()),
    T.StructField("acq_time", T.IntegerType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("bright_ti5", T.DoubleType()),
    T.StructField("frp", T.DoubleType()),
    T.StructField("daynight", T.StringType()),
])

# Columns of a MODIS delivery file, in file order.
MODIS_CSV_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("brightness", T.DoubleType()),
    T.StructField("scan", T.DoubleType()),
    T.StructField("track", T.DoubleType()),
    T.StructField("acq_date", T.StringType()),
    T.StructField("acq_time", T.IntegerType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("version", T.StringType()),
    T.StructField("bright_t31", T.DoubleType()),
    T.StructField("frp", T.DoubleType()),
    T.StructField("daynight", T.StringType()),
])

# CSV options shared by reader and writer so that text survives a round trip unchanged:
# RFC 4180 quote doubling, no trimming, fixed timestamp text.
CSV_COMMON_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# Reading: an unquoted empty field is NULL and a quoted empty field is the empty string.
# The NUL character stands for "no null marker in the file"; it never occurs in real text.
# Large files are split into tasks at line ends; pass multiLine="true" where quoted fields hold
# line breaks, which reads each file in one task.
CSV_READ_OPTIONS = {**CSV_COMMON_OPTIONS, "nullValue": "\u0000",
                    "emptyValue": "", "mode": "PERMISSIVE"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """Read CSV files with a header.

    Without ``schema`` the types are inferred (one extra pass over the files).  A byte-order
    mark before the header is dropped from the first column name.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first is not None and first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


def read_json(spark: SparkSession, path: str, schema: T.StructType,
              timestamp_format: str | None = None, time_zone: str = "UTC") -> DataFrame:
    """Read JSON Lines with a declared schema.

    Timestamps are parsed with ``timestamp_format`` as wall-clock time in ``time_zone``; text
    in another pattern gives NULL.  Unknown keys are ignored, missing keys are NULL and a
    line that is not JSON gives an all-NULL row (PERMISSIVE mode).
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("timeZone", time_zone)
    if timestamp_format:
        reader = (reader.option("timestampFormat", timestamp_format)
                  .option("timestampNTZFormat", timestamp_format))
    return reader.json(path)


def read_table(spark: SparkSession, path: str, format: str) -> DataFrame:
    """Current contents of a stored table by path (``parquet``, ``delta``, ...)."""
    return spark.read.format(format).load(path)
