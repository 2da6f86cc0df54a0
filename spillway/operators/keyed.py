"""Keyed-table operations: constraint audit, safe appends and merges by key.

A keyed table has a primary key and NOT NULL columns, as a database table would.  The
audit says, for every incoming row, which constraint an append would break; appending only
the ``ok`` rows makes a rerun or a resumed run add nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Audit outcomes, in the order they are checked.
STATUSES = ("null_required", "key_exists", "duplicate_in_batch", "ok")


def audit_constraints(incoming: DataFrame, existing_keys: DataFrame, key: str,
                      required: Sequence[str], batch: str | None = None) -> DataFrame:
    """Label each incoming row with the first constraint it breaks, or ``ok``.

    Batches (ordered by ``batch``) are applied one after another: a key that is ``ok`` in
    one batch already exists for every later batch.  The result is computed in one pass,
    without looping over batches: for each key, the first batch where it occurs on exactly
    one complete row is where it is appended.

    * ``null_required`` - the key or another required column is NULL;
    * ``key_exists``    - the key is in ``existing_keys`` or was appended by an earlier batch;
    * ``duplicate_in_batch`` - the key is on several complete rows of its batch (all copies);
    * ``ok`` - the row is appended.

    Plan: the table's keys are semi-joined with the incoming keys (never de-duplicated
    whole), then joined and aggregated by ``key`` over the incoming rows only.
    """
    batch_col = F.col(batch) if batch else F.lit(0).cast("bigint")
    required = [key, *[c for c in required if c != key]]
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    marked = incoming.withColumn("_batch", batch_col).withColumn("_complete", complete)
    # rows without a key or value are settled already and would all meet under the NULL key
    rows = marked.filter("_complete")
    incomplete = marked.filter("NOT _complete").withColumn("status", F.lit("null_required"))

    per_batch = (rows.groupBy(key, "_batch")
                 .agg(F.count(F.lit(1)).alias("_n")))
    # Only existing keys that also arrive matter: the (large) table's keys are semi-joined
    # with the (small) incoming keys, which AQE broadcasts when they are small enough,
    # instead of shuffling and de-duplicating every key of the table.
    incoming_keys = per_batch.select(F.col(key).alias("_k")).distinct()
    known = (existing_keys.select(F.col(key).alias("_k"))
             .join(incoming_keys, "_k", "left_semi").distinct()
             .withColumn("_exists", F.lit(True)))
    first_ok = (per_batch.groupBy(key)
                .agg(F.min(F.when(F.col("_n") == 1, F.col("_batch"))).alias("_first_ok")))
    keyed = (per_batch.join(first_ok, key, "left")
             .join(known, per_batch[key] == known["_k"], "left")
             .select(key, "_batch", "_n", "_first_ok", F.coalesce("_exists", F.lit(False)).alias("_exists")))
    status = (F.when(F.col("_exists"), "key_exists")
              .when(F.col("_first_ok").isNotNull() & (F.col("_batch") > F.col("_first_ok")), "key_exists")
              .when(F.col("_n") > 1, "duplicate_in_batch")
              .otherwise("ok"))
    labelled = rows.join(keyed, [key, "_batch"], "left")
    return (labelled.withColumn("status", status).drop("_n", "_first_ok", "_exists").unionByName(incomplete)
            .drop("_batch", "_complete"))


def ok_rows(audited: DataFrame, columns: Sequence[str]) -> DataFrame:
    return audited.filter(F.col("status") == "ok").select(*columns)


def merge_by_key(current: DataFrame, updates: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace (or add) rows of ``current`` with the same key.

    ``updates`` must hold at most one row per key.  Plan: an anti join and a union, so
    untouched rows are copied without being compared column by column.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def last_valid_per_key(batches: DataFrame, key: str, value_cols: Sequence[str],
                       batch: str) -> DataFrame:
    """Per key, the values of the latest batch in which the key's complete rows agree.

    Rows with a NULL key or value are skipped; within a batch, a key whose complete rows
    are not all identical is skipped for that batch; exact repeats count once.
    """
    complete = F.lit(True)
    for c in [key, *value_cols]:
        complete = complete & F.col(c).isNotNull()
    values = F.struct(*value_cols)
    per_batch = (batches.filter(complete).groupBy(key, batch)
                 .agg(F.count_distinct(values).alias("_variants"), F.max(values).alias("_v")))
    latest = (per_batch.filter(F.col("_variants") == 1).groupBy(key)
              .agg(F.max_by("_v", F.col(batch)).alias("_v")))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def rank_desc(df: DataFrame, value: str) -> DataFrame:
    """Competition rank by ``value`` descending (1 + rows with a higher value) and pct_rank.

    Ranks come from one count per distinct value, so only the value histogram is ordered
    globally, never the rows; the histogram is joined back on the value.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    higher = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranks = hist.select(value,
                        (F.coalesce(F.sum("_c").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
                        F.sum("_c").over(everything).alias("_n"))
    pct = F.when(F.col("_n") > 1, (F.col("rank") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return df.join(ranks, value, "left").withColumn("pct_rank", pct).drop("_n")
