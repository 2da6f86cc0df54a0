"""Fire feeds as streams: landing ingest, windowed counts, dedup and fire episodes.

Deliveries land as one file per delivery; each streaming job keeps its progress in a
checkpoint folder, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.functions.columns import parse_utc_timestamp
from spillway.operators.detections import first_delivery
from spillway.plans.fire_feeds import DETECTION_KEY, grid_cell, normalize_modis, normalize_viirs
from spillway.session import path_exists
from spillway.sources.files import CSV_READ_OPTIONS, MODIS_CSV_SCHEMA, VIIRS_CSV_SCHEMA
from spillway.sources.landing import file_name, read_landing
from spillway.streaming.sinks import (
    BATCH_COLUMN,
    batch_log,
    latest_per_key,
    read_log,
    run_available,
    write_batch,
)

HOUR_US = 3600 * 1_000_000


def _normalize(df: DataFrame, feed: str) -> DataFrame:
    return normalize_viirs(df) if feed == "viirs" else normalize_modis(df)


def ingest_fire_landing(spark: SparkSession, viirs_folder: str, modis_folder: str, target: str,
                        checkpoint: str, files_per_trigger: int = 1) -> None:
    """Append each landed delivery CSV once, normalised, to the unified fire table.

    ``source_file`` is the delivery file's name.  Runs until the files present are done.
    """
    parts = []
    for feed, folder, schema in (("viirs", viirs_folder, VIIRS_CSV_SCHEMA),
                                 ("modis", modis_folder, MODIS_CSV_SCHEMA)):
        options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"}
        raw = read_landing(spark, folder, "csv", schema, files_per_trigger, **options)
        parts.append(_normalize(raw.withColumn("source_file", file_name()), feed))
    unified = parts[0].unionByName(parts[1])
    writer = (unified.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run_available(writer)


def _event_rows(spark: SparkSession, viirs_folder: str, modis_folder: str, schema_viirs: T.StructType,
                schema_modis: T.StructType, files_per_trigger: int) -> DataFrame:
    """Normalised delivery rows of both feeds with ``feed`` and UTC ``event_time`` (NULL if unreadable).

    Rows without a time are left to the jobs: a filter here would have every time parsed twice.
    """
    parts = []
    for feed, folder, schema in (("viirs", viirs_folder, schema_viirs),
                                 ("modis", modis_folder, schema_modis)):
        raw = read_landing(spark, folder, "parquet", schema, files_per_trigger)
        parts.append(_normalize(raw, feed).withColumn("feed", F.lit(feed)))
    rows = parts[0].unionByName(parts[1])
    return rows.withColumn("event_time", parse_utc_timestamp(F.col("acq_datetime")))


def stream_hourly_counts(spark: SparkSession, viirs_folder: str, modis_folder: str,
                         schema_viirs: T.StructType, schema_modis: T.StructType,
                         target: str, checkpoint: str, lateness_hours: int = 48,
                         files_per_trigger: int = 1) -> DataFrame:
    """Rows per feed and hourly acquisition window; rows delivered more than
    ``lateness_hours`` after their window's end are dropped.  Returns the current counts.

    Lateness depends on a row's own times only, so no watermark follows the newest event of
    both feeds: one feed may lag behind the other, and a wrong date far ahead drops nothing.
    The state is one number per feed and hour.
    """
    rows = _event_rows(spark, viirs_folder, modis_folder, schema_viirs, schema_modis,
                       files_per_trigger)
    window_end_us = (F.floor(F.unix_micros("event_time") / HOUR_US) + 1) * HOUR_US
    on_time = F.unix_micros("received_at") <= window_end_us + lateness_hours * HOUR_US
    counts = (rows.filter(on_time)
              .groupBy("feed", F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select("feed", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "rows"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_log(target)))
    run_available(writer)
    return current_windows(spark, target)


def stream_sliding_frp(spark: SparkSession, viirs_folder: str, modis_folder: str,
                       schema_viirs: T.StructType, schema_modis: T.StructType,
                       target: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Rows, power sum and maximum per feed in six-hour windows sliding every hour.

    No row is dropped as late: a watermark would follow the newest date, which may be wrong and
    far ahead.  The state and the log hold a few numbers per feed and hour, so a row is counted
    once; the windows are put together from their six hours when the log is read.
    """
    rows = _event_rows(spark, viirs_folder, modis_folder, schema_viirs, schema_modis,
                       files_per_trigger)
    event_us = F.unix_micros("event_time")
    hour_start = F.timestamp_micros(event_us - F.pmod(event_us, F.lit(HOUR_US)))
    hours = (rows.groupBy("feed", hour_start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("frp").alias("frp_sum"),
                  F.max("frp").alias("frp_max")))
    writer = (hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_log(target)))
    run_available(writer)
    # an hour lies in the windows that its start lies in; rows without a time lie in none
    return (current_windows(spark, target)
            .groupBy("feed", F.window("window_start", "6 hours", "1 hour").alias("w"))
            .agg(F.sum("rows").alias("rows"), F.sum("frp_sum").alias("frp_sum"),
                 F.max("frp_max").alias("frp_max"))
            .select("feed", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "rows", "frp_sum", "frp_max"))


def current_windows(spark: SparkSession, target: str) -> DataFrame:
    """Latest emitted value of every (feed, window) in an update-mode window log."""
    log = read_log(spark, target)
    if log is None:
        raise FileNotFoundError(f"no window results under {target}")
    return latest_per_key(log, ["feed", "window_start"])


def stream_dedup(spark: SparkSession, viirs_folder: str, modis_folder: str,
                 schema_viirs: T.StructType, schema_modis: T.StructType, target: str,
                 checkpoint: str, state_days: int = 7, files_per_trigger: int = 1) -> DataFrame:
    """Emit each detection once, on its first arrival, from deliveries read in order.

    Each micro-batch keeps its earliest copy per detection and drops detections already
    emitted.  The log of emissions is partitioned by the day of the first delivery, and only
    the ``state_days`` before the batch are read, so the lookup does not grow with the log.
    """
    parts = []
    for feed, folder, schema in (("viirs", viirs_folder, schema_viirs),
                                 ("modis", modis_folder, schema_modis)):
        raw = read_landing(spark, folder, "parquet", schema, files_per_trigger)
        parts.append(raw.select(F.lit(feed).alias("feed"), "satellite", "latitude", "longitude",
                                "acq_date", "acq_time", "frp", "source_file", "received_at"))
    rows = parts[0].unionByName(parts[1])
    keys = list(DETECTION_KEY)

    def emit_new(batch: DataFrame, batch_id: int) -> None:
        firsts = first_delivery(batch, keys, carry=("frp",))
        earliest = batch.agg(F.min("received_at")).first()[0]
        if earliest is None:
            return
        seen = read_log(spark, target, before=batch_id)
        if seen is not None:
            horizon = F.lit(earliest) - F.expr(f"INTERVAL {state_days} DAYS")
            recent = (seen.filter((F.col("received_day") >= F.to_date(horizon)) & (F.col("first_received") >= horizon))
                      .select(*keys))
            cond = [firsts[k].eqNullSafe(recent[k]) for k in keys]
            firsts = firsts.join(recent, cond, "left_anti")
        write_batch(firsts.select(*keys, "frp", "first_file", "first_received",
                                  F.to_date("first_received").alias("received_day")), batch_id, target, ["received_day"])

    writer = (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit_new))
    run_available(writer)
    log = read_log(spark, target)
    return log.drop(BATCH_COLUMN, "first_received", "received_day") if log is not None else None


def stream_cell_sessions(spark: SparkSession, folder: str, schema: T.StructType, target: str,
                         checkpoint: str, gap_hours: int = 12, files_per_trigger: int = 1) -> DataFrame:
    """Fire episodes per tenth-degree cell: detections whose successive acquisition times
    are less than ``gap_hours`` apart form one session.  No detection is dropped as late.

    No watermark is set, as one wrong date far ahead would make all others late.  The session
    window's gap is one microsecond short of ``gap_hours``, so an exact
    ``gap_hours`` pause starts a new episode; the reported end adds it back.
    """
    from spillway.plans.fire_feeds import acq_instant

    det = read_landing(spark, folder, "parquet", schema, files_per_trigger)
    row, col = grid_cell(10)
    events = (det.withColumn("event_time", acq_instant()).filter(F.col("event_time").isNotNull())
              .select(row.alias("cell_row"), col.alias("cell_col"), "event_time", "frp"))
    gap_us = gap_hours * HOUR_US - 1
    sessions = (events.groupBy("cell_row", "cell_col",
                         F.session_window("event_time", f"{gap_us} microseconds").alias("s"))
                .agg(F.count(F.lit(1)).alias("detections"), F.max("frp").alias("frp_max"))
                .select("cell_row", "cell_col", F.col("s.start").alias("session_start"),
                        F.timestamp_add("MICROSECOND", F.lit(1), F.col("s.end")).alias("session_end"),
                        "detections", "frp_max"))

    def replace_all(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (sessions.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace_all))
    run_available(writer)
    return spark.read.parquet(target) if path_exists(spark, target) else None
