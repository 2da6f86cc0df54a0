"""Quality classifier: a factorisation machine over words, word shapes and text structure.

A document is a sparse vector of hashed words, hashed word shapes (``Words,`` is ``Aaa,``) and
binned structure statistics.  The machine scores single features and all pairs of them: each
feature has a short vector, and the weight of a pair is the product of its two vectors.  The
sum over all pairs is half of the squared sum minus the sum of squares, so scoring takes time
linear in the features present.

It learns from a bounded sample of labelled documents (``TRAINING_ROWS``), and scores every
document.  Labels, language, source and id are never features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import read_table_parquet

TRAINING_ROWS = 8_000
THRESHOLD = 0.7
WORD_BITS, SHAPE_BITS, BINS = 14, 8, 16
#: Shares of letters, digits and symbols; length; word length; lines; distinct words.
STATISTICS = 8
FACTORS = 4
DIMENSIONS = (1 << WORD_BITS) + (1 << SHAPE_BITS) + STATISTICS * BINS
SEGMENT = 1 << 20

#: Byte classes: lower case (and all beyond ASCII), upper case, digit; others stand for themselves.
CLASSES = bytes(ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper()
                else ord("9") if chr(b).isdigit() else b for b in range(256))
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(SEGMENT, base, dtype=np.uint64)))


#: A word's hash is a polynomial of its bytes modulo 2^64, taken from sums over the whole text.
BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def _buckets(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int) -> np.ndarray:
    """Hash buckets of the stretches of ``symbols`` between ``starts`` and ``ends``."""
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * POWERS[:len(symbols)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * INVERSES[starts]
    return ((hashes ^ hashes >> np.uint64(29)) * np.uint64(BASE) >> np.uint64(64 - bits)).astype(np.int64)


def _segments(data: bytes) -> Iterator[bytes]:
    """The text in parts that bound the memory, cut at white space where there is any."""
    at = 0
    while len(data) - at > SEGMENT:
        cut = max(data.rfind(b" ", at + 1, at + SEGMENT), data.rfind(b"\n", at + 1, at + SEGMENT))
        cut = cut if cut > at else at + SEGMENT
        yield data[at:cut]
        at = cut
    yield data[at:]


def features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; words, shapes and statistics each have length 1."""
    words, shapes, seen, n = np.zeros(1 << WORD_BITS), np.zeros(1 << SHAPE_BITS), np.zeros(256), 0
    for part in _segments(data):
        classes = np.frombuffer(part.translate(CLASSES), dtype=np.uint8)
        space = np.ones(len(classes) + 2, dtype=bool)
        space[1:-1] = SPACES[classes]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        n += len(starts)
        seen += np.bincount(classes, minlength=256)
        words += np.bincount(_buckets(np.frombuffer(part.lower(), dtype=np.uint8), starts, ends, WORD_BITS),
                             minlength=len(words))
        # a shape keeps two symbols of each run of the same class
        kept = np.ones(len(classes), dtype=bool)
        kept[2:] = (classes[2:] != classes[1:-1]) | (classes[2:] != classes[:-2])
        place = np.zeros(len(classes) + 1, dtype=np.int64)
        np.cumsum(kept, out=place[1:])
        shapes += np.bincount(_buckets(classes[kept], place[starts], place[ends], SHAPE_BITS), minlength=len(shapes))
    ids, values, first = [], [], 0
    for counts in (words, shapes):
        present = np.flatnonzero(counts)
        ids.append(present + first)
        values.append(np.sqrt(counts[present] / max(1, n)))
        first += len(counts)
    size = max(1, len(data))
    lower, upper, digits, spaces = seen[ord("a")], seen[ord("A")], seen[ord("9")], seen[SPACES].sum()
    shares = np.array([lower / size, upper / size, digits / size,
                       (len(data) - lower - upper - digits - spaces) / size, np.log2(size) / 24,
                       size / (n + 1) / 24, seen[10] * 20 / size, len(ids[0]) / max(1, n)])
    ids.append(first + np.arange(STATISTICS) * BINS + np.clip(shares * BINS, 0, BINS - 1).astype(np.int64))
    values.append(np.full(STATISTICS, STATISTICS ** -0.5))
    return np.concatenate(ids), np.concatenate(values)


@dataclass
class FactorisationMachine:
    """Weights of a trained machine."""

    bias: float
    single: np.ndarray
    factors: np.ndarray

    def margins(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of documents whose features follow each other, and their factor sums."""
        weighted = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(weighted, starts, axis=0)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(weighted ** 2, starts, axis=0)).sum(axis=1)
        return self.bias + np.add.reduceat(self.single[ids] * values, starts) + pairs, sums


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(ids) for ids, _ in rows])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.cumsum(sizes) - sizes


def train(texts: list[str], labels: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.02,
          decay: float = 1e-6, seed: int = 42) -> FactorisationMachine:
    """Fit by Adam on the log loss, both classes weighing the same in total.

    Without labelled texts of both classes the score is the constant share of label 1, or
    one half if there are no labels at all.
    """
    random = np.random.default_rng(seed)
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        odds = np.log((share + 1e-6) / (1 - share + 1e-6))
        return FactorisationMachine(float(odds), np.zeros(DIMENSIONS), np.zeros((DIMENSIONS, FACTORS)))
    rows = [features(t.encode("utf-8")) for t in texts]
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    # one table of parameters: bias in the last row's first column, single weights, factors
    table = np.zeros((DIMENSIONS + 1, 1 + FACTORS))
    table[:-1, 1:] = random.normal(scale=0.05, size=(DIMENSIONS, FACTORS))
    mean, square = np.zeros_like(table), np.zeros_like(table)
    for step in range(1, steps + 1):
        chosen = random.integers(len(rows), size=batch)
        ids, values, starts = _joined([rows[i] for i in chosen])
        machine = FactorisationMachine(table[-1, 0], table[:-1, 0], table[:-1, 1:])
        margin, sums = machine.margins(ids, values, starts)
        error = (1 / (1 + np.exp(-margin)) - labels[chosen]) * balance[chosen] / len(chosen)
        owner = np.repeat(np.arange(len(chosen)), np.diff([*starts, len(ids)]))
        slope = error[owner] * values
        gradient = decay * table
        gradient[-1, 0] = error.sum()
        gradient[:-1, 0] += np.bincount(ids, slope, DIMENSIONS)
        for f in range(FACTORS):
            pull = slope * (sums[owner, f] - table[ids, f + 1] * values)
            gradient[:-1, f + 1] += np.bincount(ids, pull, DIMENSIONS)
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        table -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(table[-1, 0]), table[:-1, 0].copy(), table[:-1, 1:].copy())


def held_out(doc_id) -> F.Column:
    """Rows kept back from training: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Train on at most ``rows`` labelled documents that are not held out."""
    sample = (labels.select(F.col("doc_id").cast("long").alias("_id"), F.col("quality").cast("int").alias("_label"))
              .filter(F.col("_id").isNotNull() & F.col("_label").isin(0, 1) & ~held_out(F.col("_id")))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(rows))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))  # at most `rows` ids and labels
             .select("doc_id", "text", "_label")
             .orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text").limit(rows)  # an id may be on very many rows
             .toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return train(found["text"].to_pylist(), found["_label"].to_numpy().astype(float))


def _scores(texts: pa.ChunkedArray | pa.Array, machine: FactorisationMachine) -> np.ndarray:
    scores = []
    for at in range(0, len(texts), 256):
        margin, _ = machine.margins(*_joined([features(t.as_py() or b"") for t in texts.slice(at, 256).cast(pa.binary())]))
        scores.append(1 / (1 + np.exp(-np.clip(margin, -60, 60))))
    return np.concatenate(scores or [np.zeros(0)])


def score_quality(docs: DataFrame, machine: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """Score documents with a trained machine.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is
    better) and ``predicted`` (1 from ``threshold`` on).  NULL and empty texts are scored by
    their structure alone; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that the classifier does not reject.

    Each row is judged by its own text as it passes, so NULL ids and rows that share an id
    don't matter; an empty table stays empty.  Without labels of both kinds there is nothing
    to tell documents apart by, and all stay.
    """
    machine = fit_quality(docs, labels)
    if not machine.single.any():
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), shared.value) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from ``labels``."""
    docs = read_table_parquet(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table_parquet(spark, tables_dir, "labels")))
