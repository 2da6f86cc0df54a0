"""Exact dedup of documents by a tree-merge of sorted digest runs.

Every stored partition of digests is a *run*: sorted by digest and collapsed to one row per
text, with the row of the smallest document id and the number of copies.  In each round groups of
``fan_in`` runs exchange their rows by digest and are merged into one longer run, so after
log(runs) rounds a single logical run, spread over the cluster by digest, is left.  A task
never sees more than ``fan_in`` rows of one text, however many copies it has.

A text is identified by its SHA-256, and a merge also requires equal byte length and equal
XXH64: ids are only compared between rows whose three values agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.running import with_row_keys
from spillway.session import materialize, read_table_parquet

TEXT_KEY = ["digest", "n_bytes", "checksum"]
RUN_SCHEMA = "run long, digest binary, n_bytes long, checksum long, keep_id long, keep_row long, group_size long"


def normalised_text(column: str = "text"):
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(column), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def document_digests(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, the values that identify its normalised text, and the run it belongs to."""
    return (docs.select("row", "doc_id", normalised_text().alias("normalised"))
            .select("row", "doc_id", F.unhex(F.sha2("normalised", 256)).alias("digest"),
                    F.octet_length("normalised").cast("long").alias("n_bytes"),
                    F.xxhash64("normalised").alias("checksum"),
                    F.spark_partition_id().cast("long").alias("run")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal neighbours of sorted rows; the last text of a batch waits for the next."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows == 0:
            continue
        new_text = np.ones(batch.num_rows, dtype=bool)
        if batch.num_rows > 1:
            new_text[1:] = False
            for name in ["run", *TEXT_KEY]:
                column = batch.column(name)
                new_text[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new_text)
        # within a text rows are sorted by id with NULL last, so its first id is the smallest
        firsts = batch.take(pa.array(starts))
        sizes = np.add.reduceat(batch.column("group_size").to_numpy(), starts)
        merged = pa.RecordBatch.from_arrays(
            [*firsts.columns[:-1], pa.array(sizes, pa.int64())], schema=batch.schema)
        held = merged.slice(merged.num_rows - 1)
        if merged.num_rows > 1:
            yield merged.slice(0, merged.num_rows - 1)
    if held is not None:
        yield held


def _sorted_run(rows: DataFrame) -> DataFrame:
    """Sort each partition by run and text and collapse equal texts."""
    return (rows.select("run", *TEXT_KEY, "keep_id", "keep_row", "group_size")
            .sortWithinPartitions("run", *TEXT_KEY, F.col("keep_id").asc_nulls_last(), "keep_row")
            .mapInArrow(_collapse, RUN_SCHEMA))


def merge_runs(digests: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per distinct text: its key, smallest id ``keep_id`` with its row, and number of copies."""
    runs = _sorted_run(digests.select("run", *TEXT_KEY, F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"),
                                      F.lit(1).cast("long").alias("group_size")))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        merged = runs.withColumn("run", F.floor(F.col("run") / fan_in))
        runs = _sorted_run(merged.repartition("run", *TEXT_KEY))
        left = -(-left // fan_in)
        if left == 1:
            return runs.drop("run")


def _decisions(docs: DataFrame, fan_in: int) -> DataFrame:
    digests, _ = materialize(document_digests(docs), "text_digests")
    return (digests.join(merge_runs(digests, fan_in), TEXT_KEY)
            .select("row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id with that text),
    ``group_size``, ``kept`` (is it that row) and ``text_sha256``.  NULL and empty texts are
    one group.  A NULL id is never the smallest unless the group has no other.  Exactly one row
    of a group is kept, also where rows share an id, and an empty table gives an empty result.
    """
    return _decisions(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), fan_in).drop("row")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without later copies of a text.

    One row of each group of equal texts stays, that with the smallest id.  NULL ids and rows
    that share an id are judged each by its own text; an empty table stays empty.
    """
    keyed = with_row_keys(docs)
    dropped = _decisions(keyed.select("row", "doc.doc_id", "doc.text"), fan_in=16).filter(~F.col("kept")).select("row")
    return keyed.join(dropped, "row", "left_anti").select("doc.*")


def documents_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate decision for every row of ``documents``."""
    return exact_duplicates(read_table_parquet(spark, tables_dir, "documents"))
