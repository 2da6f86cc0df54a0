"""Replay-safe micro-batch sinks.

``foreachBatch`` may run a batch again after a failure.  Each sink here writes a batch into
its own partition ``_batch=<id>`` with dynamic partition overwrite, so a replay replaces
exactly what the first attempt wrote and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.session import path_exists

BATCH_COLUMN = "_batch"


def write_batch(df: DataFrame, batch_id: int, target: str, within: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows into its own partition of ``target``, split by ``within``."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN, *within).parquet(target))


def batch_log(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to a partitioned log."""
    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, target)
    return run


def read_log(spark: SparkSession, target: str, before: int | None = None,
             schema: str | None = None) -> DataFrame | None:
    """All logged rows (optionally only batches before ``before``); None if nothing yet.

    Batches without rows leave no files to infer columns from; pass the rows' ``schema``
    where that can happen.
    """
    if not path_exists(spark, target):
        return None
    reader = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint") if schema else spark.read
    df = reader.parquet(target)
    return df.filter(F.col(BATCH_COLUMN) < before) if before is not None else df


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For an update-mode log: each key's row from the last batch that emitted it."""
    last = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    return log.withColumn("_last", last).filter(F.col(BATCH_COLUMN) == F.col("_last")) \
        .drop("_last", BATCH_COLUMN)


def run_available(query_builder, await_seconds: float | None = None):
    """Start a ``DataStreamWriter`` with the available-now trigger and wait for it to end."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination(await_seconds)
    return query
