"""Constraint audit, safe appends and merges against brute-force sequential versions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from spillway.operators.keyed import audit_constraints, last_valid_per_key, merge_by_key, rank_desc
from spillway.plans.scores import append_new_keys


def sequential_audit(existing, rows):
    """Apply batches one at a time, as a database would."""
    table = set(existing)
    out = []
    for b in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == b]
        complete = [r for r in batch if None not in r[1:]]
        counts = {}
        for r in complete:
            counts[r[1]] = counts.get(r[1], 0) + 1
        added = set()
        for r in batch:
            if None in r[1:]:
                out.append((r, "null_required"))
            elif r[1] in table:
                out.append((r, "key_exists"))
            elif counts[r[1]] > 1:
                out.append((r, "duplicate_in_batch"))
            else:
                out.append((r, "ok"))
                added.add(r[1])
        table |= added
    return sorted(out, key=str)


def run_audit(spark, existing, rows):
    inc = spark.createDataFrame(rows, "batch_id long, id long, name string")
    keys = spark.createDataFrame([(k,) for k in existing], "id long")
    got = audit_constraints(inc, keys, "id", ["id", "name"], batch="batch_id").collect()
    return sorted((((r.batch_id, r.id, r.name), r.status) for r in got), key=str)


def test_audit_fixture(spark):
    rows = [(1, 2, "a"), (1, 3, "b"), (1, 3, "c"), (1, 4, "d"), (1, None, "e")]
    got = dict(((r[0][1], r[0][2]), r[1]) for r in run_audit(spark, [1, 2], rows))
    assert got == {(2, "a"): "key_exists", (3, "b"): "duplicate_in_batch",
                   (3, "c"): "duplicate_in_batch", (4, "d"): "ok", (None, "e"): "null_required"}


rows_strategy = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 6)),
                                   st.one_of(st.none(), st.sampled_from(["a", "b"]))),
                         min_size=0, max_size=25)


@settings(max_examples=15, deadline=None)
@given(existing=st.sets(st.integers(0, 6), max_size=3), rows=rows_strategy)
def test_audit_matches_sequential_batches(spark, existing, rows):
    assert run_audit(spark, sorted(existing), rows) == sequential_audit(existing, rows)


def test_append_new_keys_rerun_and_resume_add_nothing(spark, tmp_dir):
    scores = spark.createDataFrame([(1, "a", "b", 5)], "id long, fname string, lname string, score int")
    tmp_dir = tmp_dir + "/table"
    scores.write.parquet(tmp_dir)
    batches = spark.createDataFrame(
        [(1, "x", "y", 2, 1), (1, "x", "y", 3, 1), (1, "x", "y", 3, 2), (2, "p", "q", 3, 7),
         (2, "p", "q", 1, 7), (2, None, "q", 9, 7)],
        "batch_id long, fname string, lname string, id long, score int")
    # A stop in the middle of batch 1: only id 2 made it into the table.
    spark.createDataFrame([(2, "x", "y", 1)], "id long, fname string, lname string, score int") \
        .write.mode("append").parquet(tmp_dir)
    append_new_keys(spark, batches, tmp_dir)
    first = sorted(map(tuple, spark.read.parquet(tmp_dir).collect()))
    append_new_keys(spark, batches, tmp_dir)
    assert sorted(map(tuple, spark.read.parquet(tmp_dir).collect())) == first
    assert first == [(1, "a", "b", 5), (2, "x", "y", 1), (3, "p", "q", 7)]


def test_last_valid_per_key_and_merge(spark):
    batches = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (2, 1, "c"), (1, 2, "d"), (3, 2, None)],
        "batch long, id long, v string")
    updates = last_valid_per_key(batches, "id", ["v"], "batch")
    assert sorted(map(tuple, updates.collect())) == [(1, "a"), (2, "d")]
    current = spark.createDataFrame([(1, "old"), (5, "keep")], "id long, v string")
    merged = merge_by_key(current, updates, "id")
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "d"), (5, "keep")]
    again = merge_by_key(merged, updates, "id")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_rank_desc_matches_definition(spark):
    rnd = random.Random(3)
    vals = [(i, rnd.randint(0, 20)) for i in range(60)]
    got = {r.id: (r.rank, r.pct_rank) for r in rank_desc(
        spark.createDataFrame(vals, "id long, score int"), "score").collect()}
    for i, s in vals:
        rank = 1 + sum(1 for _, t in vals if t > s)
        assert got[i] == (rank, (rank - 1) / (len(vals) - 1))
