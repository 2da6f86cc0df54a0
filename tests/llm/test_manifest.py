"""The dataset manifest against a plain Merkle tree, on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spillway.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place int, digest string, received string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves):
    """Root, and for each leaf its siblings from the bottom to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    proofs = []
    for place in range(len(leaves)):
        proof = []
        for level in levels[:-1]:
            first = place // 3 * 3
            proof += [level[first:place], level[place + 1:first + 3]]
            place //= 3
        proofs.append([d for side in proof for d in side])
    return levels[-1][0], proofs


def rows_of(sizes):
    """Documents of sources of the given sizes; every third one was changed on its way."""
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            text = [f"é text\n{i}", "", None, f"{i}"][i % 4]
            received = text.replace("\n", "") if text and i % 3 == 0 else text
            rows.append((len(rows) * 7919 % 100_003, source, [None, "en"][i % 2], i, text, "x", 1, "y", received))
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {None: 3, "": 4, "b": 10, "B": 1, "é": 244}, {"hot": 800, **{f"s{i}": 1 + i % 2 for i in range(250)}}])
def test_roots_proofs_and_checks_match_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = {r.doc_id: r for r in manifest.merkle_manifest(docs, "received").withColumn(
        "digest", manifest.proof_digest(F.col("proof"))).collect()}
    by_source = defaultdict(list)
    for row in sorted(rows):
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r[:5]) for r in by_source[s]]) for s in sources}
    root, source_proofs = tree([trees[s][0] for s in sources])
    assert len(found) == len(rows)
    for source, above in zip(sources, source_proofs):
        for row, proof in zip(by_source[source], trees[source][1]):
            got = found[row[0]]
            assert (got.source, got.leaf, got.subroot, got.root) == (source, leaf(*row[:5]), trees[source][0], root)
            assert got.digest == h(*proof, *above)
            assert got.verified == (got.folded_root == root) == (row[4] == row[8])


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, None, None, None, None, "x", 1, "y", None)] * 3 + [(5, "a", "en", 1, "t", "x", 1, "y", "t")] * 300
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.merkle_manifest(docs).collect()
    assert len(found) == 303 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert found[0].root == tree([tree([leaf(None, None, None, None, None)] * 3)[0], tree([leaf(5, "a", "en", 1, "t")] * 300)[0]])[0]
    assert manifest.merkle_manifest(docs.limit(0)).collect() == []
