"""Repairs of a faulty copy, and recalls of a score batch, against plain counts and reruns."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from spillway.operators.reconcile import repaired, row_differences
from spillway.plans.score_recall import apply_recall, recall_changes, scores_batch_recall
from spillway.plans.scores import final_scores, load_batches, load_scores


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_differences_count_repeats_and_nulls(spark):
    draw = random.Random(3)
    table = [(draw.choice(["f1", "f2", "f3", None]), draw.choice([None, "a", "b"]), draw.choice([None, "a", "b"]), 1.5) for _ in range(200)]
    copied = [r for r in table if r[0] != "f2" or draw.random() < 0.5] + [r for r in table if r[0] is None][:9] + [("f4", "a", None, 1.5)]
    source, copy = (spark.createDataFrame(t, "file string, x string, y string, z double") for t in (table, copied))
    m, k = Counter(table), Counter(copied)
    expected = []
    for file in ("f2", "f4", None):
        lack, more = ((sum(n for r, n in part.items() if r[0] == file)) for part in (m - k, k - m))
        expected.append((file, *(sum(n for r, n in side.items() if r[0] == file) for side in (m, k)), lack, more))
    assert rows(row_differences(source, copy, "file")) == sorted(expected, key=repr)
    mended = repaired(source, copy.select("z", "y", "x", "file"), "file")
    assert rows(mended.select(*source.columns)) == rows(source) and row_differences(source, mended, "file").isEmpty()
    # a value that moved to the next column is a difference
    moved = [(spark.createDataFrame([("f", *v, 1.0)], source.schema)) for v in (("a", None), (None, "a"))]
    assert rows(row_differences(*moved, "file")) == [("f", 1, 1, 1, 1)]


def test_recall_leaves_the_table_as_if_the_batch_had_never_come(spark, medium):
    original, batches = load_scores(spark, medium), load_batches(spark, medium)
    stored = final_scores(original, batches)
    for batch in batches.agg(F.min("batch_id"), F.max("batch_id")).first():
        changes = recall_changes(stored, original, batches, batch)
        after = apply_recall(stored, changes)
        assert rows(after) == rows(final_scores(original, batches.filter(F.col("batch_id") != batch)))
        assert not changes.isEmpty() and recall_changes(after, original, batches, batch).isEmpty()


def test_recalled_ids_go_to_the_next_acceptable_row(spark):
    original = spark.createDataFrame([(1, "a", "a", 1)], "id long, fname string, lname string, score int")
    batches = spark.createDataFrame([
        (1, "b", "b", 1, 2), (1, "b", "b", 2, 2), (1, "b", "b", 3, 2), (1, "b", "b", 4, 2), (1, "b", "b", 5, 2), (1, "b", "b", 5, 2),
        (2, None, "c", 2, 3), (2, "c", "c", 3, 3), (2, "b", "b", 4, 2), (3, "d", "d", 2, 4), (3, "d", "d", 3, 4)],
        "batch_id long, fname string, lname string, id long, score int")
    changes = recall_changes(final_scores(original, batches), original, batches, 1)
    assert rows(changes) == [(2, "replace", "d", "d", 4), (3, "replace", "c", "c", 3)]


def test_recall_job_returns_deleted_and_replaced_ids(spark, medium):
    found = scores_batch_recall(spark, medium)
    assert found.columns == ["id", "action", "fname", "lname", "score"]
    assert {r.action for r in found.collect()} <= {"delete", "replace"}
    assert found.filter("action = 'delete' AND (fname IS NOT NULL OR score IS NOT NULL)").isEmpty()
