"""Take back a batch of scores that was sent by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.keyed import merge_by_key, ok_rows
from spillway.operators.sinks import write_table
from spillway.plans.scores import KEY, SCORE_COLUMNS, append_new_keys, audit, load_batches, load_scores
from spillway.session import fresh_dir

VALUES = [c for c in SCORE_COLUMNS if c != KEY]


def recall_changes(stored: DataFrame, original: DataFrame, batches: DataFrame, batch_id: int) -> DataFrame:
    """What to change in ``stored`` so that batch ``batch_id`` had never come.

    ``stored`` is the keyed table after ``batches`` were appended to ``original``.  Only ids that
    the batch itself had added can change: they go to the first acceptable row of another batch,
    which had been refused because of it, or are deleted.  Returns ``id``, ``action`` (``replace``
    or ``delete``) and the new values; nothing if the batch was recalled before.
    """
    mistaken = F.col("batch_id") == batch_id
    arrived = batches.filter(mistaken).select(KEY).distinct()
    rivals = batches.join(arrived, KEY, "left_semi")
    known = original.select(KEY).join(arrived, KEY, "left_semi")
    added = audit(rivals, known).filter(mistaken & (F.col("status") == "ok")).select(KEY)
    others = rivals.filter(F.coalesce(~mistaken, F.lit(True)))
    wanted = ok_rows(audit(others, known), SCORE_COLUMNS).select(KEY, F.struct(*VALUES).alias("_wanted"))
    held = stored.join(added, KEY, "left_semi").select(KEY, F.struct(*VALUES).alias("_held"))
    return (held.join(wanted, KEY, "left").filter(~F.col("_held").eqNullSafe(F.col("_wanted")))
            .select(KEY, F.when(F.col("_wanted").isNull(), "delete").otherwise("replace").alias("action"), "_wanted.*"))


def apply_recall(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The keyed table after ``changes``."""
    gone = changes.filter("action = 'delete'").select(KEY)
    return merge_by_key(stored.join(gone, KEY, "left_anti"), changes.filter("action = 'replace'"), KEY)


def scores_batch_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all batches, recall the first one and return what that changed.

    The changed table is written; recalling the batch again from there finds nothing to do.
    """
    original, batches = load_scores(spark, tables_dir), load_batches(spark, tables_dir)
    target, changed = fresh_dir(spark, "scores_table"), fresh_dir(spark, "scores_recalled")
    write_table(original, target, "parquet")
    append_new_keys(spark, batches, target)
    stored = spark.read.parquet(target)
    changes = recall_changes(stored, original, batches, batches.agg(F.min("batch_id")).first()[0])
    write_table(apply_recall(stored, changes), changed, "parquet")
    return changes
