"""History of meeting versions with their periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.operators.sinks import write_table
from spillway.sources.files import read_table

#: What the history keeps of a version, in the order that settles which of its rows counts.
VERSION_FIELDS = ("title", "enabled", "authorId", "authorType", "authorZipCode", "startAt", "endAt")
HISTORY_COLUMNS = ("id", "valid_from", "valid_to", "authorId", "authorType", "authorZipCode", "title", "enabled",
                   "startAt", "endAt")


def merge_history(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The history after a batch of export rows; ``stored`` is None for the first batch.

    A version is valid from its updatedAt until that of the id's next one.  Of several rows with the
    same id and updatedAt the greatest counts, NULLs lowest, so neither the order of batches nor
    a repeated one matters, and a late version splits the period it falls in.  Rows without an id
    or updatedAt belong to no history.  Only the ids in the
    batch are worked on; the rest of the history passes through.
    """
    arrived = batch.filter(F.col("id").isNotNull() & F.col("updatedAt").isNotNull()).select("id", F.col("updatedAt").alias("valid_from"), *VERSION_FIELDS)
    untouched = None
    if stored is not None:
        ids = arrived.select("id").distinct()
        untouched = stored.join(ids, "id", "left_anti").select(*HISTORY_COLUMNS)
        arrived = arrived.unionByName(stored.join(ids, "id", "left_semi").drop("valid_to"))
    versions = arrived.groupBy("id", "valid_from").agg(F.max(F.struct(*VERSION_FIELDS)).alias("_version"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    merged = versions.select("id", "valid_from", following.alias("valid_to"), "_version.*").select(*HISTORY_COLUMNS)
    return merged if untouched is None else untouched.unionByName(merged)


def update_history(spark: SparkSession, stored: str | None, batch: DataFrame, target: str, format: str = "parquet") -> int:
    """Merge ``batch`` into the history at ``stored`` and write the result at ``target``, a new path."""
    history = read_table(spark, stored, format) if stored else None
    return write_table(merge_history(history, batch), target, format)


def history_as_of(history: DataFrame, moment) -> DataFrame:
    """The versions that were valid at ``moment``, a timestamp column."""
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
