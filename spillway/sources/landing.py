"""Landing folders read as streams: each new file is processed exactly once.

The streaming file source records the files it has seen in the query's checkpoint, so a
rerun with no new file reads nothing and a restart resumes after the last committed batch.
Files are taken in modification-time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_landing(spark: SparkSession, folder: str, format: str, schema: T.StructType,
                 files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A streaming DataFrame over the files landing in ``folder`` (declared schema)."""
    # Spark skips files much older than the newest seen unless told otherwise; a delivery
    # copied in late keeps its old modification time and still counts
    reader = (spark.readStream.schema(schema).format(format).option("maxFileAge", "36500d")
              .options(**options))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder)


def file_name() -> Column:
    """Name (last path segment) of the file a streamed row came from."""
    return F.col("_metadata.file_name")
