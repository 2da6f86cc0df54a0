"""Meetings jobs: counts and shares, version handling, activity profiles, text reports.

Jobs named after the stored table (``*_share``, ``meetings_per_*``) take the stored
meetings table as a DataFrame; the ``(spark, tables_dir)`` variants compute that table from
the export rows with the same cleaning the ingest job applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.functions.columns import (
    fold_text,
    lenient_int,
    monday_of,
    utc_date,
)
from spillway.functions.text import words
from spillway.operators.frames import count_by, distribution, top_k_with_position, with_position
from spillway.operators.search_sync import document_changes, write_changes
from spillway.operators.sinks import export_index, to_documents, write_csv, write_table
from spillway.plans.meeting_feed import (
    LATEST_COLUMNS,
    ZIP_LOWER,
    ZIP_UPPER,
    clean_meetings,
    clean_zip,
    department,
    latest_meetings,
    latest_version,
    load_meetings,
    stored_meetings,
)
from spillway.session import fresh_dir, materialize, read_table_parquet
from spillway.sources.files import MEETINGS_SCHEMA, MEETINGS_TIMESTAMP_FORMAT, read_csv, read_json, read_table

# ---------------------------------------------------------------------------- ingest


def ingest_meetings(spark: SparkSession, source: str, target: str, format: str = "parquet") -> int:
    """Load the JSON Lines feed, clean the postal code, derive the department and replace
    the stored table.  Returns the number of rows written (observed during the write)."""
    feed = read_json(spark, source, MEETINGS_SCHEMA, MEETINGS_TIMESTAMP_FORMAT)
    return write_table(clean_meetings(feed), target, format)


# ---------------------------------------------------------------------------- stored table


def per_department(table: DataFrame) -> DataFrame:
    """Rows per department, largest first; ties by department with NULL first."""
    counts = count_by(table, "authorDept")
    order = [F.col("count").desc(), F.col("authorDept").asc_nulls_first()]
    return with_position(counts, order)


def per_organizer_type(table: DataFrame) -> DataFrame:
    """Rows per organizer type as given, in type order with the missing type last."""
    counts = count_by(table, "authorType")
    return with_position(counts, [F.col("authorType").asc_nulls_last()])


def top_departments(table: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` departments with the most rows (same order and positions as above)."""
    counts = count_by(table, "authorDept")
    order = [F.col("count").desc(), F.col("authorDept").asc_nulls_first()]
    return top_k_with_position(counts, order, k)


def type_share(table: DataFrame) -> DataFrame:
    return distribution(table, "authorType").select("authorType", "count", "pct")


def department_share(table: DataFrame) -> DataFrame:
    return distribution(table, "authorDept").select("authorDept", "count", "pct")


def meetings_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored meetings per department, largest first, with positions."""
    return per_department(stored_meetings(spark, tables_dir))


def meetings_per_organizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored meetings per organizer type, type order, missing type last."""
    return per_organizer_type(stored_meetings(spark, tables_dir))


def meetings_top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 departments with the most stored meetings."""
    return top_departments(stored_meetings(spark, tables_dir))


def meetings_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of stored rows per organizer type."""
    return type_share(stored_meetings(spark, tables_dir))


def meetings_department_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of stored rows per organizer department."""
    return department_share(stored_meetings(spark, tables_dir))


def meetings_zip_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per postal-code outcome: missing, unreadable, out of range or valid."""
    raw = read_table_parquet(spark, tables_dir, "meetings")
    as_int = lenient_int("authorZipCode")
    outcome = (F.when(F.col("authorZipCode").isNull(), "missing")
               .when(as_int.isNull(), "unreadable")
               .when((as_int < ZIP_LOWER) | (as_int >= ZIP_UPPER), "out_of_range")
               .otherwise("valid"))
    return (distribution(raw.select(outcome.alias("outcome")), "outcome")
            .select("outcome", F.col("count").alias("rows"), "pct"))


# ---------------------------------------------------------------------------- versions


def meetings_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest exported version of each meeting, with its number of versions."""
    return latest_meetings(spark, tables_dir)


def meetings_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on several rows: rows, distinct rows, distinct updatedAt texts and their range."""
    raw = read_table_parquet(spark, tables_dir, "meetings").select(*MEETINGS_SCHEMA.fieldNames())
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy("id")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 (F.count_distinct("updatedAt")
                  + F.max(F.col("updatedAt").isNull().cast("int"))).alias("versions"),
                 F.min("updatedAt").alias("first_updated"),
                 F.max("updatedAt").alias("last_updated"))
            .filter(F.col("rows") >= 2))


def meetings_search_documents(spark: SparkSession, tables_dir: str, target: str | None = None,
                              format: str | None = None,
                              options: dict[str, str] | None = None) -> DataFrame:
    """Latest version of each meeting as a search document keyed by id ('meetings' index)."""
    latest = latest_meetings(spark, tables_dir).drop("versions")
    docs = to_documents(latest, "meetings", id_col="id")
    export_index(latest, "meetings", id_col="id", format=format, options=options,
                 offline_path=None if format else (target or fresh_dir(spark, "meetings_bulk")))
    return docs


def planned_documents(rows: DataFrame) -> DataFrame:
    """Search documents of the latest version in ``rows`` of each meeting that isn't cancelled."""
    latest = latest_version(rows, keep=LATEST_COLUMNS).drop("versions")
    return to_documents(latest.filter(F.coalesce("enabled", F.lit(True))), "meetings", id_col="id").select("doc_id", "document")


def sync_search_index(indexed: DataFrame, rows: DataFrame, bulk_path: str) -> DataFrame:
    """Write what must change in the 'meetings' index as bulk-load text, and return it.

    ``indexed`` holds the documents sent so far (``doc_id``, ``document``), ``rows`` the export's
    rows.  Cancelled meetings leave the index.
    """
    changes, _ = materialize(document_changes(indexed, planned_documents(rows)), "meetings_changes")
    write_changes(changes, "meetings", bulk_path)
    return changes


def meetings_csv_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current meetings with body and url as one CSV file; returns the file read back."""
    target = target or fresh_dir(spark, "meetings_csv")
    rows = latest_meetings(spark, tables_dir, extra=("body", "url")).drop("versions")
    write_csv(rows, target, files=1)
    return read_csv(spark, target, schema=rows.schema, multiLine="true")  # descriptions hold line breaks


def meetings_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: meetings, and those announced enabled then cancelled."""
    df = load_meetings(spark, tables_dir)
    first_enabled = F.min(F.when(F.col("enabled"), F.col("updatedAt"))).alias("_first_enabled")
    latest = latest_version(df, keep=LATEST_COLUMNS, extra=[first_enabled])
    cancelled = ((F.col("enabled") == F.lit(False))
                 & (F.col("_first_enabled") < F.col("updatedAt")))
    return (latest.withColumn("authorDept", department(clean_zip("authorZipCode")))
            .groupBy("authorDept")
            .agg(F.count(F.lit(1)).alias("meetings"),
                 F.count_if(F.coalesce(cancelled, F.lit(False))).alias("cancelled")))


# ---------------------------------------------------------------------------- calendars


def meetings_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled and cancelled meetings per start day, with a running total."""
    latest = latest_meetings(spark, tables_dir).filter(F.col("startAt").isNotNull())
    daily = (latest.groupBy(utc_date("startAt").alias("day"))
             .agg(F.count(F.lit(1)).alias("scheduled"),
                  F.count_if(F.col("enabled") == F.lit(False)).alias("cancelled")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total", F.sum("scheduled").over(running))


# Organizer types reported as their own column, keyed by folded spelling.
TYPE_COLUMNS = (("citoyen", "citoyen"), ("association", "association"), ("elu", "élu"),
                ("entreprise", "entreprise"), ("collectif", "collectif"))


def meetings_weekly_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings per start week, one column per folded organizer type plus ``other``."""
    latest = latest_meetings(spark, tables_dir).filter(F.col("startAt").isNotNull())
    folded = fold_text("authorType")
    known = [spelling for _, spelling in TYPE_COLUMNS]
    return (latest.groupBy(monday_of(utc_date("startAt")).alias("week_start"))
            .agg(*[F.count_if(folded == spelling).alias(name) for name, spelling in TYPE_COLUMNS],
                 F.count_if(folded.isNull() | ~folded.isin(*known)).alias("other")))


def meetings_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folded organizer type: meetings, negative durations, mean and max minutes."""
    latest = latest_meetings(spark, tables_dir).filter(
        F.col("startAt").isNotNull() & F.col("endAt").isNotNull())
    minutes = (F.unix_micros("endAt") - F.unix_micros("startAt")) / 60_000_000.0
    valid = F.when(minutes >= 0, minutes)
    return (latest.groupBy(F.coalesce(fold_text("authorType"), F.lit("unknown")).alias("author_type"))
            .agg(F.count(F.lit(1)).alias("meetings"), F.count_if(minutes < 0).alias("negative"),
                 F.avg(valid).alias("avg_minutes"), F.max(valid).alias("max_minutes")))


def meetings_distinct_organizers_approx(spark: SparkSession, tables_dir: str,
                                        lg_k: int = 14) -> DataFrame:
    """Approximate distinct organizers (mergeable HLL sketch) and exact rows per creation week."""
    df = load_meetings(spark, tables_dir).filter(F.col("createdAt").isNotNull())
    return (df.groupBy(monday_of(utc_date("createdAt")).alias("week_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("authorId", lg_k)).alias("organizers"),
                 F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------- organizers


def meetings_top_organizers(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` organizers with the most distinct meetings, with cancellations."""
    latest = latest_meetings(spark, tables_dir)
    per_author = (latest.groupBy("authorId")
                  .agg(F.count(F.lit(1)).alias("meetings"),
                       F.count_if(F.col("enabled") == F.lit(False)).alias("cancelled")))
    return top_k_with_position(per_author, [F.col("meetings").desc(), F.col("authorId").asc()], k)


def meetings_organizer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organizer: meetings, departments reached, active period and organizer types."""
    latest = latest_meetings(spark, tables_dir)
    return (latest.groupBy("authorId")
            .agg(F.count(F.lit(1)).alias("meetings"),
                 F.count_distinct(department(clean_zip("authorZipCode"))).alias("departments"),
                 F.min("startAt").alias("first_start"), F.max("startAt").alias("last_start"),
                 F.count_distinct("authorType").alias("types")))


# ---------------------------------------------------------------------------- words


def meetings_word_counts(spark: SparkSession, tables_dir: str, k: int = 100,
                         min_length: int = 3) -> DataFrame:
    """The ``k`` most frequent words of titles and descriptions, with meetings using them.

    Each meeting is one row, so its distinct words are found within that row.  Only counts per
    word are shuffled, never pairs of word and meeting.
    """
    latest = latest_meetings(spark, tables_dir, extra=("body",))
    texts = latest.select(
        "id", F.concat(F.coalesce(words(F.col("title"), min_length), F.array()),
                       F.coalesce(words(F.col("body"), min_length), F.array())).alias("all_words"))
    # list 0 has every word of a meeting, list 1 each of them once
    lists = texts.select("id", F.posexplode(F.array("all_words", F.array_distinct("all_words"))).alias("list", "words"))
    tokens = lists.select("id", "list", F.explode("words").alias("word"))
    counts = (tokens.groupBy("word")
              .agg(F.count_if(F.col("list") == 0).alias("occurrences"),
                   F.count_if((F.col("list") == 1) & F.col("id").isNotNull()).alias("meetings")))
    return top_k_with_position(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)


# ---------------------------------------------------------------------------- population


def meetings_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct meetings per 100,000 inhabitants for each department number."""
    from spillway.plans.population import postal_prefix_population

    meetings = (stored_meetings(spark, tables_dir).filter(F.col("authorDept").isNotNull())
                .groupBy(F.col("authorDept").alias("prefix"))
                .agg(F.count_distinct("id").alias("meetings")))
    population = postal_prefix_population(spark, tables_dir).select("prefix", "pop_total")
    joined = population.join(meetings, "prefix", "left")
    held = F.coalesce("meetings", F.lit(0))
    per_100k = F.when(F.col("pop_total") != 0, held * 100000.0 / F.col("pop_total"))
    return joined.select("prefix", held.alias("meetings"), "pop_total", per_100k.alias("per_100k"))


# ---------------------------------------------------------------------------- merges


def merge_meetings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of export rows into the stored table (one row per id) by id.

    The batch's newest version of an id (same choice as :func:`latest_version`) is
    inserted when the id is new and replaces the stored row when its updatedAt is later
    than or equal to the stored one (NULL is oldest).  Applying a batch twice is a no-op.
    Plan: one full outer join on ``id``.
    """
    chosen = latest_version(batch, keep=LATEST_COLUMNS).select(*LATEST_COLUMNS)
    s, c = stored.select(*LATEST_COLUMNS).alias("s"), chosen.alias("c")
    joined = s.join(c, F.col("s.id") == F.col("c.id"), "full_outer")
    s_upd, c_upd = F.col("s.updatedAt"), F.col("c.updatedAt")
    take_batch = (F.col("c.id").isNotNull()
                  & (F.col("s.id").isNull() | s_upd.isNull() | (c_upd >= s_upd)))
    return joined.select(*[F.when(take_batch, F.col(f"c.{n}")).otherwise(F.col(f"s.{n}")).alias(n)
                           for n in LATEST_COLUMNS])


def upsert_meetings(spark: SparkSession, stored: str, batch: DataFrame, target: str,
                    format: str = "parquet") -> int:
    """Write the merge of ``batch`` into the table at ``stored`` as the table at ``target``.

    File tables cannot be rewritten while they are read, so the merged snapshot goes to a
    new path; with a table format that supports MERGE, run the merge in place instead.
    """
    return write_table(merge_meetings(read_table(spark, stored, format), batch), target, format)


# Fields compared between consecutive versions of a meeting.
REVISION_FIELDS = ("authorId", "authorType", "authorZipCode", "body", "createdAt", "enabled", "endAt",
                   "fullAddress", "lat", "link", "lng", "startAt", "title", "url")


def meetings_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each revision of a meeting, which fields changed since the previous version.

    Versions are the distinct updatedAt values of an id (NULL oldest); the row standing for
    a version is chosen as in :func:`latest_version`.  One row per id and version after the
    first: ``version`` (2, 3, ...), its ``updatedAt``, the previous one, and the changed
    field names in schema order (NULL-safe comparison).  Plan: one partial/final
    aggregation per (id, updatedAt), then a window per id over its versions only.
    """
    df = load_meetings(spark, tables_dir)
    per_version = _version_rows(df)
    w = Window.partitionBy("id").orderBy(F.col("updatedAt").asc_nulls_first())
    prev = {c: F.lag(c).over(w) for c in REVISION_FIELDS if c != "updatedAt"}
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in prev]),
                       lambda x: x.isNotNull())
    out = per_version.select("id", "updatedAt",
                             F.lag("updatedAt").over(w).alias("previous_updatedAt"),
                             F.row_number().over(w).cast("int").alias("version"),
                             changed.alias("changed"))
    return out.filter(F.col("version") > 1).select(
        "id", "version", "updatedAt", "previous_updatedAt", F.array_join("changed", ",").alias("changed"))


def _version_rows(df: DataFrame) -> DataFrame:
    """One row per (id, updatedAt): the row the latest-version rule picks among them."""
    from spillway.plans.meeting_feed import newest_row

    cols = [c for c in REVISION_FIELDS if c != "updatedAt"]
    agg = df.groupBy("id", "updatedAt").agg(newest_row(cols))
    return agg.select("id", "updatedAt", *[F.col(f"_newest.{c}").alias(c) for c in cols])
