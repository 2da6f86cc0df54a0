"""Fire-feed jobs: normalisation, export, reports, dedup and spatial analytics.

Every job reads ``viirs_feed`` and/or ``modis_feed`` from ``tables_dir``.  Reports over
detections use :func:`spillway.plans.fire_feeds.detections`, which removes the repeats that
overlapping delivery windows create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.operators.frames import distribution, partition_profile, top_k_with_position
from spillway.operators.sinks import export_index, to_documents, write_csv, write_parquet
from spillway.plans.fire_feeds import (
    DETECTION_KEY,
    acq_day,
    acq_instant,
    detections,
    grid_cell,
    is_high,
    normalized,
    raw_rows,
    unified,
)
from spillway.session import fresh_dir

# ---------------------------------------------------------------------------- normalise


def viirs_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VIIRS feed in the unified fire layout, one row per raw row."""
    return normalized(spark, tables_dir, "viirs")


def modis_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MODIS feed in the unified fire layout, one row per raw row."""
    return normalized(spark, tables_dir, "modis")


# ---------------------------------------------------------------------------- exports


def fire_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write every unified row of both feeds as Parquet; return the rows read back."""
    target = target or fresh_dir(spark, "fire_export")
    write_parquet(unified(spark, tables_dir), target)
    return spark.read.parquet(target)


def high_confidence_fires(spark: SparkSession, tables_dir: str,
                          target: str | None = None) -> DataFrame:
    """Write the unified rows labelled exactly 'high' as one CSV file; return it read back."""
    from spillway.sources.files import read_csv

    target = target or fresh_dir(spark, "high_confidence_fires")
    rows = unified(spark, tables_dir).filter(F.col("confidence_level") == "high")
    write_csv(rows, target, files=1)
    return read_csv(spark, target, schema=rows.schema)


def fire_search_export(spark: SparkSession, tables_dir: str, target: str | None = None,
                       format: str | None = None, options: dict[str, str] | None = None
                       ) -> DataFrame:
    """One JSON document per unified row for the 'wildfires' index.

    With a connector ``format`` the index is replaced; otherwise bulk-load text is written
    to ``target``.  Returns the documents.
    """
    rows = unified(spark, tables_dir)
    export_index(rows, "wildfires", format=format, options=options,
                 offline_path=None if format else (target or fresh_dir(spark, "wildfires_bulk")))
    return to_documents(rows, "wildfires")


def fire_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-empty partition of the unified rows as they would be written."""
    return partition_profile(unified(spark, tables_dir))


def with_acq_day(df: DataFrame) -> DataFrame:
    """Append ``acq_day``, the date part of ``acq_datetime``."""
    return df.withColumn("acq_day", F.to_date(F.substring("acq_datetime", 1, 10)))


def fire_partitioned_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write unified rows as Parquet partitioned by acquisition day; return them read back.

    Only the days present in the input are replaced (dynamic partition overwrite).  Rows are
    gathered by day, and a busy day is split over as many writers as its size asks for.
    """
    target = target or fresh_dir(spark, "fire_by_day")
    rows = with_acq_day(unified(spark, tables_dir))
    write_parquet(rows.hint("rebalance", F.col("acq_day")), target, partition_by=["acq_day"], dynamic=True)
    return spark.read.schema(rows.schema).parquet(target)


# ---------------------------------------------------------------------------- reports


def fire_confidence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each confidence level within each feed."""
    rows = unified(spark, tables_dir, with_feed=True)
    return distribution(rows, "confidence_level", by=["feed"]).select(
        "feed", "confidence_level", "count", "pct")


def fire_confidence_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence-level shares per feed and acquisition day, to watch label drift."""
    rows = with_acq_day(unified(spark, tables_dir, with_feed=True)).filter(
        F.col("acq_day").isNotNull())
    return distribution(rows, "confidence_level", by=["feed", "acq_day"]).select(
        "feed", "acq_day", "confidence_level", "count", "pct")


def fire_confidence_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts by feed, satellite and level with subtotals (rollup) and a grand total."""
    rows = unified(spark, tables_dir, with_feed=True)
    level = (F.grouping("feed") + F.grouping("satellite") + F.grouping("confidence_level"))
    return (rows.rollup("feed", "satellite", "confidence_level")
            .agg(level.cast("int").alias("level"), F.count(F.lit(1)).alias("rows"))
            .select("feed", "satellite", "confidence_level", "level", "rows"))


def fire_feed_validation(spark: SparkSession, tables_dir: str,
                         target: str | None = None) -> DataFrame:
    """Label raw rows with their first failing validity rule; write clean and quarantined rows.

    Each feed is scanned and written once, partitioned into ``<target>/<feed>/table=clean``
    (reason always 'ok') and ``<target>/<feed>/table=quarantine``; each folder reads as its
    own table.  Returns row counts per feed, file and reason, read from the written tables.
    """
    from spillway.plans.fire_feeds import load_feed

    target = target or fresh_dir(spark, "fire_validation")
    counts = []
    for feed in ("viirs", "modis"):
        raw = load_feed(spark, tables_dir, feed)
        reason = validation_reason(feed)
        labelled = raw.withColumn("reason", reason).withColumn(
            "table", F.when(F.col("reason") == "ok", "clean").otherwise("quarantine"))
        write_parquet(labelled, f"{target}/{feed}", partition_by=["table"])
        written = spark.read.schema(labelled.schema).parquet(f"{target}/{feed}")
        counts.append(written.groupBy("source_file", "reason")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(feed).alias("feed"), "source_file", "reason", "rows"))
    return counts[0].unionByName(counts[1])


def validation_reason(feed: str) -> F.Column:
    """First failing rule of a raw fire row, or 'ok'."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_position = (lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180)
                    | (lon > 180) | ((lat == 0) & (lon == 0)))
    date_text = F.col("acq_date")
    good_date = date_text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()
    t = F.col("acq_time")
    bad_time = t.isNull() | (t < 0) | (t > 2359) | (F.pmod(t, F.lit(100)) >= 60)
    conf = F.col("confidence")
    if feed == "viirs":
        bad_conf = ~F.coalesce(conf.isin("low", "nominal", "high"), F.lit(False))
    else:
        bad_conf = conf.isNull() | (conf < 0) | (conf > 100)
    frp = F.col("frp")
    bad_frp = frp.isNull() | (frp < 0)
    return (F.when(bad_position, "bad_position")
            .when(~F.coalesce(good_date, F.lit(False)), "bad_date")
            .when(bad_time, "bad_time")
            .when(bad_conf, "bad_confidence")
            .when(bad_frp, "bad_frp")
            .otherwise("ok"))


# ---------------------------------------------------------------------------- detections


def fire_detection_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per detection of both feeds, keeping its earliest delivered copy."""
    d = detections(spark, tables_dir)
    return d.select(*DETECTION_KEY, "frp", "confidence", "first_file", "first_received",
                    "copies", "files")


def daily_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (detections(spark, tables_dir)
            .withColumn("acq_day", acq_day()).filter(F.col("acq_day").isNotNull()))


def fire_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections, high-confidence detections and radiative power per feed, satellite, day."""
    return (daily_detections(spark, tables_dir)
            .groupBy("feed", "satellite", "acq_day")
            .agg(F.count(F.lit(1)).alias("detections"),
                 F.count_if(is_high(F.col("feed"), F.col("confidence"))).alias("high"),
                 F.sum("frp").alias("frp_sum")))


def fire_day_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of days by detections within each feed and satellite, and the day's share."""
    daily = fire_daily_counts(spark, tables_dir).select("feed", "satellite", "acq_day", "detections")
    sat = Window.partitionBy("feed", "satellite")
    return daily.select(
        "feed", "satellite", "acq_day", "detections",
        F.dense_rank().over(sat.orderBy(F.col("detections").desc())).cast("int").alias("day_rank"),
        (F.col("detections") / F.sum("detections").over(sat)).alias("share"))


def fire_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day: detections and the trailing seven-calendar-day total."""
    daily = (fire_daily_counts(spark, tables_dir).groupBy("feed", "acq_day")
             .agg(F.sum("detections").alias("detections")))
    week = (Window.partitionBy("feed").orderBy(F.unix_date("acq_day"))
            .rangeBetween(-6, Window.currentRow))
    return daily.select("feed", "acq_day", "detections",
                        F.sum("detections").over(week).alias("last_7_days"))


def fire_daynight_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per feed, satellite and day split into day-time, night-time and other."""
    d = (detections(spark, tables_dir, carry=("daynight",))
         .withColumn("acq_day", acq_day()).filter(F.col("acq_day").isNotNull()))
    dn = F.col("daynight")
    return (d.groupBy("feed", "satellite", "acq_day")
            .agg(F.count_if(dn == "D").alias("day"), F.count_if(dn == "N").alias("night"),
                 F.count_if(dn.isNull() | ~dn.isin("D", "N")).alias("other")))


def fire_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per feed by how long after acquisition they were first delivered."""
    d = detections(spark, tables_dir, carry=())
    delay = F.unix_micros("first_received") - F.unix_micros(acq_instant())
    hour = 3600 * 1_000_000
    bucket = (F.when(acq_instant().isNull(), "unknown")
              .when(delay <= 24 * hour, "on_time")
              .when(delay <= 48 * hour, "late_1d")
              .when(delay <= 96 * hour, "late_2d")
              .otherwise("late_4d"))
    return (d.groupBy("feed", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("detections")))


def fire_persistent_sources(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Exact positions with detections on at least ``min_days`` distinct acquisition dates."""
    d = detections(spark, tables_dir, carry=()).filter(
        ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return (d.groupBy("feed", "latitude", "longitude")
            .agg(F.count_distinct("acq_date").alias("days"),
                 F.count(F.lit(1)).alias("detections"),
                 F.min("acq_date").alias("first_day"), F.max("acq_date").alias("last_day"))
            .filter(F.col("days") >= min_days))


def fire_grid_hotspots(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` tenth-of-a-degree cells with the most detections."""
    row, col = grid_cell(10)
    cells = (detections(spark, tables_dir)
             .groupBy(row.alias("cell_row"), col.alias("cell_col"))
             .agg(F.count(F.lit(1)).alias("detections"),
                  F.count_distinct("acq_date").alias("days"),
                  F.sum("frp").alias("frp_sum"), F.max("frp").alias("max_frp")))
    order = [F.col("detections").desc(), F.col("cell_row").asc(), F.col("cell_col").asc()]
    return top_k_with_position(cells, order, k)


def fire_delivery_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: rows, detections, new ones, ones seen before and exact repeats."""
    raw = raw_rows(spark, tables_dir)
    # Distinct rows per file, with multiplicity; exact repeats collapse here.
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_detection = (distinct_rows
                     .groupBy("feed", "source_file", *DETECTION_KEY[1:])
                     .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                          F.min("received_at").alias("received_at")))
    first = F.min(F.struct("received_at", "source_file")).over(Window.partitionBy(*DETECTION_KEY))
    flagged = per_detection.withColumn("is_new", first["source_file"] == F.col("source_file"))
    return (flagged.groupBy("feed", "source_file")
            .agg(F.min("received_at").alias("received_at"),
                 F.sum("rows").alias("rows"),
                 F.count(F.lit(1)).alias("detections"),
                 F.count_if("is_new").alias("new"),
                 F.count_if(~F.col("is_new")).alias("seen_before"),
                 (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats")))


def fire_frp_quantiles_approx(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of radiative power per feed and satellite."""
    q = F.percentile_approx("frp", [0.5, 0.9, 0.99], accuracy)
    return (detections(spark, tables_dir).filter(F.col("frp").isNotNull())
            .groupBy("feed", "satellite")
            .agg(F.count("frp").alias("n"), q.alias("q"))
            .select("feed", "satellite", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def fire_distinct_cells_approx(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct active tenth-degree cells, and exact rows, per feed and day.

    Cells are counted with mergeable HLL sketches (``2**lg_k`` buckets, about 0.8%
    relative error at the default), which are exact while a group is small.
    """
    from spillway.plans.fire_spatial import cell_code

    row, col = grid_cell(10)
    rows = raw_rows(spark, tables_dir).withColumn("acq_day", acq_day()).filter(
        F.col("acq_day").isNotNull())
    return (rows.groupBy("feed", "acq_day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(cell_code(row, col), lg_k)).alias("cells"),
                 F.count(F.lit(1)).alias("rows")))


def fire_detection_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery file that carried each detection, in delivery order, to audit dedup.

    One row per detection and delivery file: rows of the detection in that file, the
    file's earliest ``received_at``, the delivery's rank (1 = the copy dedup keeps, ties on
    ``received_at`` broken by file name) and hours since the first delivery.  Plan: rows are
    first combined per (detection, file) on the map side; the window then holds one row per
    delivery of a detection.
    """
    raw = raw_rows(spark, tables_dir)
    per_file = (raw.groupBy(*DETECTION_KEY, "source_file")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("received_at")))
    by_detection = Window.partitionBy(*DETECTION_KEY)
    first = F.min("received_at").over(by_detection)
    rank = F.row_number().over(by_detection.orderBy("received_at", "source_file"))
    hours = (F.unix_micros("received_at") - F.unix_micros(first)) / 3_600_000_000.0
    return per_file.select(*DETECTION_KEY, "source_file", "received_at", "rows",
                           rank.cast("int").alias("delivery_rank"), hours.alias("hours_after_first"))
