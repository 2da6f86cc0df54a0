"""Alerts for fires that flare up in places that had been quiet, from deliveries as they land.

Two small tables are kept between batches: the state of each grid cell (when detections last
arrived, and the current flare-up) and the detections seen lately, as deliveries overlap.  A row
leaves them once it is so old that it can't matter any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.plans.fire_feeds import DETECTION_KEY, acq_instant, grid_cell
from spillway.session import materialize, path_exists, remove_created
from spillway.sources.landing import read_landing
from spillway.streaming.sinks import latest_per_key, read_log, run_available, write_batch

HOUR = 3600 * 1_000_000
#: Deliveries are expected in order of arrival; one may be this much behind another.
DISORDER = 24 * HOUR
#: A detection dated ahead of its arrival is remembered for at most this long.
MEMORY = 30 * 24 * HOUR

CELL = ["cell_row", "cell_col"]
ALERT = "cell_row int, cell_col int, started_us long, alerted_us long, detections long, frp_max double"
#: Times are microseconds.
CELLS = "cell_row int, cell_col int, last long, started long, alerted long, detections long, frp_max double, current boolean, changed boolean"
SEEN = "cell_row int, cell_col int, key long, until long"

#: One statement, as Spark would analyse a chain of DataFrame calls anew at each step of every batch.
FLARE_UPS = """
WITH events AS (
    SELECT cell_row, cell_col, false AS new, last AS moment, 0L AS n, CAST(NULL AS double) AS frp, started, alerted, detections, frp_max
    FROM {cells}
    UNION ALL
    SELECT cell_row, cell_col, true, moment, count(*), max(frp), NULL, NULL, NULL, NULL
    FROM {arrived} GROUP BY cell_row, cell_col, moment),
gaps AS (
    SELECT *, new AND coalesce(moment - lag(moment) OVER cell > {quiet}, true) AS fresh, lead(moment) OVER cell IS NULL AS newest_event
    FROM events WINDOW cell AS (PARTITION BY cell_row, cell_col ORDER BY new, moment)),
numbered AS (
    SELECT *, count_if(fresh) OVER (PARTITION BY cell_row, cell_col ORDER BY new, moment) AS flare FROM gaps),
flares AS (
    SELECT cell_row, cell_col, flare, new, moment, n, frp, detections, frp_max, newest_event,
           first(coalesce(started, moment)) OVER so_far AS started, first(alerted) OVER so_far AS before_alert,
           -n + sum(coalesce(detections, n)) OVER so_far AS earlier
    FROM numbered WINDOW so_far AS (PARTITION BY cell_row, cell_col, flare ORDER BY new, moment)),
marked AS (
    SELECT *, new AND coalesce((before_alert IS NULL AND moment - started < {within} AND earlier < 2) OR moment = before_alert, false) AS counted
    FROM flares),
summed AS (
    SELECT cell_row, cell_col, flare, max_by(moment, struct(new, moment)) AS last, min(started) AS started,
           max(before_alert) AS before_alert, max(CASE WHEN counted THEN moment END) AS newest,
           sum(CASE WHEN counted THEN n ELSE coalesce(detections, 0) END) AS detections,
           max(coalesce(frp_max, CASE WHEN counted THEN frp END)) AS frp_max, bool_or(newest_event) AS current
    FROM marked GROUP BY cell_row, cell_col, flare),
alerts AS (
    SELECT *, coalesce(before_alert, CASE WHEN detections > 1 THEN newest END) AS alerted FROM summed)
SELECT cell_row, cell_col, flare, last, started, alerted, detections, frp_max, current,
       newest IS NOT NULL AND alerted IS NOT NULL AS changed
FROM alerts
"""


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def first_copies(rows: DataFrame) -> DataFrame:
    """Each detection of a batch at its first arrival, with the largest power of that delivery."""
    frp = F.when(~F.isnan("frp"), F.col("frp"))
    first = F.min(F.struct("moment", "source_file", frp.isNull().alias("unknown"), (-frp).alias("minus"), "acquired")).alias("f")
    return (rows.groupBy(*CELL, "key").agg(first)
            .select(*CELL, "key", "f.moment", "f.acquired", (-F.col("f.minus")).alias("frp")))


def flare_ups(cells: DataFrame, arrived: DataFrame, quiet: int, within: int) -> DataFrame:
    """The flare-ups of each cell after new detections, numbered by ``flare``; 0 is the one known before.

    Detections of one moment count together, so a busy cell has few rows to put in order.
    ``changed`` tells whether there is a new alert, or one of this very moment changed, and ``current``
    whether the flare-up is the cell's newest.
    """
    return cells.sparkSession.sql(FLARE_UPS, cells=cells, arrived=arrived, quiet=quiet, within=within)


def stream_alerts(spark: SparkSession, folder: str, schema: T.StructType, target: str, checkpoint: str,
                  quiet_hours: int = 60, within_hours: int = 12, fresh_hours: int = 48,
                  files_per_trigger: int = 1) -> DataFrame:
    """Alert when a cell that was quiet for ``quiet_hours`` gets two detections ``within_hours``.

    ``folder`` receives the deliveries of both feeds in order of arrival, with the columns of
    ``plans.fire_feeds.raw_rows``.  A detection counts once, when it first arrives.  It is ignored
    without an acquisition time, at exactly (0, 0), and if it was acquired after it arrived or more
    than ``fresh_hours`` before.  An alert is logged as soon as the second detection arrives; if
    more of the same moment follow in another delivery, its later entry replaces it.  Returns all
    alerts so far: the cell, ``started_at``, ``alerted_at``, and the number and largest power of the
    detections up to then.

    The state lies in ``checkpoint``, in two places taken in turn: a batch that runs again after a
    failure still finds the state from before it.
    """
    quiet, within, fresh = (hours * HOUR for hours in (quiet_hours, within_hours, fresh_hours))
    row, col = grid_cell(10)
    rows = (read_landing(spark, folder, "parquet", schema, files_per_trigger)
            .filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
            .select(row.alias("cell_row"), col.alias("cell_col"), "source_file", F.col("frp").cast("double"),
                    F.xxhash64(*DETECTION_KEY).alias("key"), F.unix_micros("received_at").alias("moment"),
                    F.unix_micros(acq_instant()).alias("acquired"))
            # repeats of older detections change nothing either, so they need not be remembered
            .filter(F.col("moment") - F.col("acquired") <= fresh))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Spark plans a stream's own session without adaptive execution, so small batches would be
        # spread over all shuffle partitions; the rows are stored and read by the caller's session
        _, landed_path = materialize(batch, "alert_rows")
        landed = spark.read.parquet(landed_path)
        before, after = (f"{checkpoint}/cells/{turn % 2}" for turn in (batch_id - 1, batch_id))
        cells, seen = ((_stored(spark, f"{before}/{name}", schema) if batch_id else spark.createDataFrame([], schema))
                       for name, schema in (("state", CELLS), ("seen", SEEN)))
        cells = cells.filter("current")
        newest = cells.agg(F.max("last")).first()[0]
        horizon = 0 if newest is None else newest - DISORDER
        arrived, arrived_path = materialize(
            first_copies(landed.filter(F.col("moment") >= horizon)).join(seen, [*CELL, "key"], "left_anti")
            .withColumn("until", F.least(F.col("acquired") + fresh, F.col("moment") + MEMORY)), "alert_arrivals")
        # the state also holds this batch's alerts, so that the cells are put in order only once
        (flare_ups(cells, arrived.filter("acquired <= moment"), quiet, within)
         .filter(F.col("changed") | (F.col("current") & (F.col("last") + quiet >= horizon)))
         .select(*cells.columns).write.mode("overwrite").parquet(f"{after}/state"))
        write_batch(_stored(spark, f"{after}/state", CELLS).filter("changed")
                    .select(*CELL, F.col("started").alias("started_us"), F.col("alerted").alias("alerted_us"), "detections", "frp_max"),
                    batch_id, target)
        (seen.unionByName(arrived.select(*seen.columns)).filter(F.col("until") >= horizon)
         .write.mode("overwrite").parquet(f"{after}/seen"))
        for path in (landed_path, arrived_path):
            remove_created(spark, path)

    run_available(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))
    return current_alerts(spark, target)


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts in the log below ``target``, each in its latest form."""
    log = read_log(spark, target, schema=ALERT)
    if log is None:
        log = spark.createDataFrame([], f"{ALERT}, _batch long")
    return (latest_per_key(log, ["cell_row", "cell_col", "started_us"])
            .select("cell_row", "cell_col", F.timestamp_micros("started_us").alias("started_at"),
                    F.timestamp_micros("alerted_us").alias("alerted_at"), "detections", "frp_max"))
