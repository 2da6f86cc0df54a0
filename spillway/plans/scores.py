"""Score-table jobs: keyed appends that never break constraints, merges and reports.

The target is a keyed table (primary key ``id``; ``fname``, ``lname``, ``score`` NOT NULL).
Incoming rows arrive in numbered batches applied in increasing ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.operators.frames import distribution
from spillway.operators.keyed import (
    audit_constraints,
    last_valid_per_key,
    merge_by_key,
    ok_rows,
    rank_desc,
)
from spillway.operators.sinks import append_jdbc, write_table
from spillway.session import fresh_dir, read_table_parquet, shared_dir

KEY = "id"
SCORE_COLUMNS = ("id", "fname", "lname", "score")
REQUIRED = ("id", "fname", "lname", "score")


def load_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_parquet(spark, tables_dir, "scores").select(*SCORE_COLUMNS)


def load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_parquet(spark, tables_dir, "score_batches")


def audit(batches: DataFrame, existing: DataFrame) -> DataFrame:
    """Score-batch rows with the first constraint each would break (see audit_constraints)."""
    return audit_constraints(batches, existing, KEY, REQUIRED, batch="batch_id")


def final_scores(scores: DataFrame, batches: DataFrame) -> DataFrame:
    """The keyed table after appending every batch's ``ok`` rows."""
    return scores.unionByName(ok_rows(audit(batches, scores), SCORE_COLUMNS))


def scores_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incoming row with its status when its batch is appended."""
    batches = load_batches(spark, tables_dir)
    return audit(batches, load_scores(spark, tables_dir)).select(
        "batch_id", "fname", "lname", "id", "score", "status")


def scores_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, and rows per audit status."""
    audited = audit(load_batches(spark, tables_dir), load_scores(spark, tables_dir))
    status = F.col("status")
    return (audited.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(status == "ok").alias("ok"),
                 F.count_if(status == "null_required").alias("null_required"),
                 F.count_if(status == "key_exists").alias("key_exists"),
                 F.count_if(status == "duplicate_in_batch").alias("duplicate_in_batch")))


def read_jdbc_by_key(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                     connections: int = 16) -> DataFrame:
    """A database table, read over several connections that each take a range of ids."""
    ends = spark.read.jdbc(url, f"(SELECT MIN({KEY}) AS low, MAX({KEY}) AS high FROM {table}) ends",
                           properties=properties).first()
    low, high = ends  # by position, as some databases return upper-case names
    if low is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=KEY, lowerBound=low, upperBound=high + 1,
                           numPartitions=connections, properties=properties)


def append_new_keys(spark: SparkSession, batches: DataFrame, target: str,
                    format: str = "parquet", jdbc: dict | None = None) -> int:
    """Append each batch's acceptable rows to the keyed table; returns rows appended.

    Existing keys are read from the target itself, so rerunning the job, or resuming it
    after a stop in the middle of a batch, appends nothing twice.  Assumes one writer.
    With ``jdbc`` (``url``, ``table``, ``properties``) the target is a database table.
    """
    if jdbc:
        existing = read_jdbc_by_key(spark, **jdbc)
    else:
        existing = spark.read.format(format).load(target)
    # The audit reads the target's keys, so the rows to append are written to the shared
    # checkpoint folder before the target changes.
    shared_dir(spark)
    new_rows = ok_rows(audit(batches, existing.select(KEY)), SCORE_COLUMNS).checkpoint(eager=True)
    if jdbc:
        append_jdbc(new_rows, jdbc["url"], jdbc["table"], jdbc["properties"])
        return new_rows.count()
    return write_table(new_rows, target, format, mode="append")


def scores_append_new_keys(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load ``scores`` into a keyed table, append all batches (twice, to show a rerun adds
    nothing) and return the final table."""
    target = target or fresh_dir(spark, "scores_table")
    write_table(load_scores(spark, tables_dir), target, "parquet")
    batches = load_batches(spark, tables_dir)
    append_new_keys(spark, batches, target)
    append_new_keys(spark, batches, target)
    return spark.read.parquet(target)


def append_checked(spark: SparkSession, rows: DataFrame, target: str, format: str = "parquet") -> int:
    """Append rows to a keyed table, failing without writing if any row breaks a constraint.

    This is the file-table counterpart of a database append: NOT NULL and primary-key
    checks run as one Spark job against the target's keys before anything is written.
    """
    existing = spark.read.format(format).load(target).select(KEY)
    checked = audit_constraints(rows, existing, KEY, REQUIRED)
    bad = checked.filter(F.col("status") != "ok").groupBy("status").count().collect()
    if bad:
        summary = ", ".join(f"{r['status']}={r['count']}" for r in bad)
        raise ValueError(f"append refused, constraint violations: {summary}")
    return write_table(rows.select(*SCORE_COLUMNS), target, format, mode="append")


def scores_jdbc_append(spark: SparkSession, tables_dir: str, target: str | None = None,
                       jdbc: dict | None = None) -> DataFrame:
    """Append the first batch's acceptable rows to the keyed table; return its rows.

    With ``jdbc`` the append is a plain database insert and the database enforces the
    constraints; otherwise the keyed Parquet table is checked by :func:`append_checked`.
    """
    batches = load_batches(spark, tables_dir)
    scores = load_scores(spark, tables_dir)
    first_batch = batches.agg(F.min("batch_id")).first()[0]
    batch = batches.filter(F.col("batch_id") == first_batch)
    rows = ok_rows(audit(batch, scores), SCORE_COLUMNS)
    if jdbc:
        append_jdbc(rows, jdbc["url"], jdbc["table"], jdbc["properties"])
        return read_jdbc_by_key(spark, **jdbc)
    target = target or fresh_dir(spark, "scores_keyed")
    write_table(scores, target, "parquet")
    append_checked(spark, rows, target)
    return spark.read.parquet(target).select(*SCORE_COLUMNS)


def upsert_scores(spark: SparkSession, stored: DataFrame, batches: DataFrame, target: str,
                  format: str = "parquet") -> int:
    """Write ``stored`` with all batches merged in by id as the table at ``target``.

    Later batches overwrite earlier values.  Merging the same batches again changes nothing.
    A file table can't be rewritten while it is read, so ``target`` must be another path.
    """
    updates = last_valid_per_key(batches, KEY, ["fname", "lname", "score"], "batch_id")
    return write_table(merge_by_key(stored, updates, KEY), target, format)


def scores_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge all batches into the score table by id and return the written table."""
    target = target or fresh_dir(spark, "scores_merged")
    upsert_scores(spark, load_scores(spark, tables_dir), load_batches(spark, tables_dir), target)
    return spark.read.parquet(target)


def scores_key_gaps(spark: SparkSession, tables_dir: str, range_size: int = 1_000_000) -> DataFrame:
    """Ranges of unused ids between the smallest and greatest id after the appends.

    Ids are compared with the next one inside ranges of ``range_size`` ids; only each range's
    first and last id meet in one window, so the table is never ordered in one task.
    """
    ids = final_table(spark, tables_dir).select("id", F.floor(F.col("id") / range_size).alias("range"))
    following = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    inside = ids.select("id", following.alias("next"))
    ends = ids.groupBy("range").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    between = ends.select(F.col("high").alias("id"), F.lead("low").over(Window.orderBy("range")).alias("next"))
    return (inside.unionByName(between).filter(F.col("next") > F.col("id") + 1)
            .select((F.col("id") + 1).alias("first_id"), (F.col("next") - 1).alias("last_id"),
                    (F.col("next") - F.col("id") - 1).alias("ids")))


def final_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return final_scores(load_scores(spark, tables_dir), load_batches(spark, tables_dir))


def scores_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competition rank of everyone by score after the appends, and percent rank."""
    ranked = rank_desc(final_table(spark, tables_dir), "score")
    return ranked.select("id", "score", "rank", "pct_rank")


def scores_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate score deciles after the appends, with the exact row count."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = final_table(spark, tables_dir).agg(
        F.percentile_approx("score", qs, accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                F.col("v").alias("value"))).alias("i", "z"), "n") \
        .select(F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n")


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score histogram in buckets of 100 points after the appends, with shares."""
    bucket = (F.floor(F.col("score") / 100) * 100).cast("int").alias("bucket")
    df = final_table(spark, tables_dir).select(bucket)
    return distribution(df, "bucket").select("bucket", F.col("count").alias("people"), "pct")
