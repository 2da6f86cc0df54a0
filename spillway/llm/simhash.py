"""Near-duplicate documents by SimHash, compared in bit slices.

A fingerprint has a bit set where more than half of the document's shingle hashes have it.
Two fingerprints within ``radius`` bits agree on at least two of ``radius + 2`` blocks of
their 64 bits, so keying every distinct fingerprint by each pair of blocks brings all near
pairs together.  Inside a bucket the fingerprints are stored as 64 bit planes: one machine
word compares a bit with 64 others at once, carry-save counters add up the distances of all
of them, and fingerprints whose whole row has passed the radius are abandoned early.

A bucket larger than ``tile`` is split into parts and every two parts meet in their own
tile, so no task holds an unbounded bucket.  A tile returns a star for each component it
finds instead of all its pairs, which keeps links linear in the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.running import with_row_keys
from spillway.operators.components import connected_components
from spillway.session import materialize, read_table_parquet

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the lower-cased words of ``text`` as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:max(0, len(words) - shingle)])]
    pieces = map(joined.__getitem__, map(slice, starts, ends[min(shingle, len(words)) - 1:]))
    ones, n = np.zeros(BITS), len(starts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(seed)), dtype="<u8", count=n)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(len(part), BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``row``, ``doc_id`` and the fingerprint ``print`` (the 64 bits as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle, seed) for t in batch.column("text")],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(prints.view(np.int64))], names=["row", "doc_id", "print"])

    return docs.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(run, "row long, doc_id long, print long")


def differing(plane: np.ndarray, own: np.ndarray, rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Where one bit of the fingerprints in ``rows`` differs from those in ``blocks`` of 64."""
    return plane[blocks] ^ own[rows]


def near_matrix(prints: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints lie within ``radius`` bits of each other, as packed rows of bits."""
    n = len(prints)
    width = -(-n // BITS)
    bits = np.zeros((width * BITS, BITS), dtype=np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8), bitorder="little").reshape(n, BITS)
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)
    own = np.where(bits[:n].T, np.uint64(2**64 - 1), np.uint64(0))
    near = np.zeros((n, width), dtype=np.uint64)
    # all rows with all blocks at first, later only pairs of a row and a block that can hold a near one
    rows, blocks = np.arange(n)[:, None], np.arange(width)[None, :]
    # counters hold each distance bit by bit; `far` marks those that have overflowed
    counters = [np.zeros((n, width), dtype=np.uint64) for _ in range(radius.bit_length())]
    far = np.zeros((n, width), dtype=np.uint64)

    def add(carry: np.ndarray, weight: int) -> None:
        nonlocal far
        for k in range(weight, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        far = far | carry

    def beyond() -> np.ndarray:
        """Distances above the radius: compare the counter bits from the highest down."""
        above, equal = far, ~far
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal = equal & counters[k]
            else:
                above = above | (equal & counters[k])
                equal = equal & ~counters[k]
        return above

    for at in range(0, BITS, 3):
        diffs = [differing(planes[b], own[b], rows, blocks) for b in range(at, min(at + 3, BITS))]
        if len(diffs) == 3:  # carry-save: three planes become a sum and a carry
            a, b, c = diffs
            half = a ^ b
            add(half ^ c, 0)
            add(a & b | half & c, 1)
        else:
            for diff in diffs:
                add(diff, 0)
        if at % 12 == 9:
            alive = beyond() != np.uint64(2**64 - 1)
            if alive.sum() < 0.75 * alive.size:
                rows, blocks = (np.broadcast_to(x, alive.shape)[alive] for x in (rows, blocks))
                far = far[alive]
                counters = [c[alive] for c in counters]
    near[rows, blocks] = ~beyond()
    if n % BITS:
        near[:, -1] &= np.uint64((1 << n % BITS) - 1)
    return near


def near_stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Members and centres of every component of two or more fingerprints."""
    prints = np.unique(prints)
    near = near_matrix(prints, radius)
    seen = np.zeros(len(prints), dtype=bool)
    members, centres = [], []
    for first in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
        if seen[first]:
            continue
        new = np.array([first])
        seen[first] = True
        while len(new):
            reached = np.bitwise_or.reduce(near[new], axis=0).view(np.uint8)
            reached = np.unpackbits(reached, bitorder="little")[:len(prints)].astype(bool)
            new = np.flatnonzero(reached & ~seen)
            seen[new] = True
            members.append(prints[new])
            centres.append(np.full(len(new), prints[first]))
    empty = [np.empty(0, dtype=np.uint64)]
    return np.concatenate(members or empty), np.concatenate(centres or empty)


def _keys(radius: int) -> list:
    """A key for each two blocks of bits: which two they are, then the bits of both."""
    count = radius + 2
    edges = [BITS * k // count for k in range(count + 1)]

    def block(k: int):
        return F.shiftrightunsigned("print", edges[k]).bitwiseAND((1 << edges[k + 1] - edges[k]) - 1)

    return [F.struct(F.lit(i * count + j).alias("blocks"), block(i).alias("a"), block(j).alias("b"))
            for i, j in combinations(range(count), 2)]


def near_links(prints: DataFrame, radius: int = 4, tile: int = 1024) -> DataFrame:
    """Links (``src``, ``dst``) that connect all of the distinct ``print`` values within ``radius``."""
    keyed = prints.select("print", F.explode(F.array(*_keys(radius))).alias("key"))
    parts = (keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
             .select("key", F.ceil(F.col("n") / tile).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    tiles = (keyed.join(parts, "key")
             .select("key", "print", part.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)
             .select("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(waiting: list) -> pa.RecordBatch:
            # small buckets share one comparison: any two prints that are near may be linked
            members, centres = near_stars(np.concatenate(waiting).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(members.view(np.int64)), pa.array(centres.view(np.int64))],
                                              names=["src", "dst"])

        waiting, size = [], 0
        for batch in batches:
            for bucket in batch.column("prints"):
                waiting.append(bucket.values.to_numpy())
                size += len(waiting[-1])
                if size >= tile:
                    yield links(waiting)
                    waiting, size = [], 0
        if waiting:
            yield links(waiting)

    return tiles.mapInArrow(compare, "src long, dst long").distinct()


def _decisions(docs: DataFrame, shingle: int, radius: int, seed: int) -> DataFrame:
    prints, _ = materialize(document_fingerprints(docs, shingle, seed), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    distinct, _ = materialize(prints.groupBy("print").agg(first.alias("first")), "distinct_prints")
    labels = connected_components(near_links(distinct, radius)).withColumnRenamed("vertex", "print")
    members = distinct.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    smallest = members.groupBy("label").agg(F.min("first").alias("component"))
    components = members.join(smallest, "label").select("print", "component")
    return (prints.join(components, "print")
            .select("row", "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.col("component.doc_id").alias("component_id"), (F.col("row") == F.col("component.row")).alias("kept")))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """Group documents connected by fingerprints that differ in at most ``radius`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id``, the smallest id the document is connected to, and ``kept``, true for one
    row of each component, that with the smallest id.  Documents without words
    have fingerprint zero and link like any other; a text of fewer than ``shingle`` words is
    one shingle.  NULL ids never name a component that has another id; an empty table gives
    an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return _decisions(rows, shingle, radius, seed).drop("row")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each near-duplicate group.

    NULL ids and rows that share an id are judged each by its own text; texts without words are
    one group; an empty table stays empty.
    """
    keyed = with_row_keys(docs)
    dropped = _decisions(keyed.select("row", "doc.doc_id", "doc.text"), 4, 4, 42).filter(~F.col("kept")).select("row")
    return keyed.join(dropped, "row", "left_anti").select("doc.*")


def documents_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every row of ``documents``."""
    return near_duplicates(read_table_parquet(spark, tables_dir, "documents"))
