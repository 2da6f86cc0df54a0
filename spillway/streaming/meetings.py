"""Meetings feed as a stream: running department counts, daily counts, landing merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.plans.meeting_feed import LATEST_COLUMNS, clean_meetings, latest_version, parse_timestamps
from spillway.session import path_exists
from spillway.sources.files import MEETINGS_SCHEMA, MEETINGS_TIMESTAMP_FORMAT
from spillway.sources.landing import read_landing
from spillway.streaming.sinks import BATCH_COLUMN, batch_log, latest_per_key, read_log, run_available, write_batch

SNAPSHOT_COLUMN = "_snapshot"


def stream_per_department(spark: SparkSession, folder: str, format: str, schema: T.StructType,
                          target: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Running meetings count per department; the full result replaces ``target`` after
    every micro-batch (complete mode, aggregation state in the checkpoint)."""
    rows = parse_timestamps(read_landing(spark, folder, format, schema, files_per_trigger))
    counts = clean_meetings(rows).groupBy("authorDept").agg(F.count(F.lit(1)).alias("count"))

    def replace_all(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace_all))
    run_available(writer)
    return spark.read.parquet(target) if path_exists(spark, target) else None


def stream_daily(spark: SparkSession, folder: str, format: str, schema: T.StructType,
                 target: str, checkpoint: str, lateness: str = "90 days",
                 files_per_trigger: int = 1) -> DataFrame:
    """Meetings per UTC creation day with an event-time watermark on ``createdAt``."""
    rows = parse_timestamps(read_landing(spark, folder, format, schema, files_per_trigger))
    daily = (rows.filter(F.col("createdAt").isNotNull())
             .withWatermark("createdAt", lateness)
             .groupBy(F.window("createdAt", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("meetings"))
             .select(F.col("w.start").alias("day_start"), "meetings"))
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_log(target)))
    run_available(writer)
    log = read_log(spark, target)
    return latest_per_key(log, ["day_start"]) if log is not None else None


def merge_landing(spark: SparkSession, folder: str, target: str, checkpoint: str,
                  files_per_trigger: int = 1, snapshot_every: int = 32) -> DataFrame:
    """Merge each landed JSON export file into the stored meetings by id, exactly once.

    Each micro-batch logs the newest version per id it carries; the stored table is the
    newest version per id over the log (merge on read), which equals replacing a stored
    row whenever a file brings a version at least as new.  Every ``snapshot_every`` batches
    the whole table is logged, so a read never needs more than that many batches.
    """
    columns = MEETINGS_SCHEMA.fieldNames()
    rows = read_landing(spark, folder, "json", MEETINGS_SCHEMA, files_per_trigger,
                        timestampFormat=MEETINGS_TIMESTAMP_FORMAT, timeZone="UTC")

    def log_newest(batch: DataFrame, batch_id: int) -> None:
        newest, whole = batch.select(*columns), batch_id % snapshot_every == snapshot_every - 1
        stored = since_snapshot(spark, target, before=batch_id) if whole else None
        if stored is not None:
            newest = newest.unionByName(stored.select(*columns))
        newest = latest_version(newest).drop("versions").withColumn(SNAPSHOT_COLUMN, F.lit(int(whole)))
        write_batch(newest, batch_id, target, [SNAPSHOT_COLUMN])

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(log_newest)
    run_available(writer)
    return stored_meetings_view(spark, target)


def since_snapshot(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """Logged rows from the last snapshot of the whole table on; None if nothing is logged."""
    log = read_log(spark, target, before)
    if log is None:
        return None
    last = log.filter(F.col(SNAPSHOT_COLUMN) == 1).agg(F.max(BATCH_COLUMN)).first()[0]
    return log if last is None else log.filter(F.col(BATCH_COLUMN) >= last)


def stored_meetings_view(spark: SparkSession, target: str) -> DataFrame:
    """The merged meetings table: newest version per id over the batches since the last snapshot."""
    log = since_snapshot(spark, target)
    return None if log is None else latest_version(log.select(*MEETINGS_SCHEMA.fieldNames())).select(*LATEST_COLUMNS)
