"""Score batches as a stream: each landed batch file is audited and its ok rows appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.keyed import audit_constraints, ok_rows
from spillway.plans.scores import KEY, REQUIRED, SCORE_COLUMNS
from spillway.sources.landing import read_landing
from spillway.streaming.sinks import BATCH_COLUMN, read_log, run_available, write_batch

BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("fname", T.StringType()),
    T.StructField("lname", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("score", T.IntegerType()),
])


#: New files are taken together up to this size, so that the keyed table is read rarely.
BATCH_BYTES = 256 << 20

TABLE_SCHEMA = "id bigint, fname string, lname string, score int"


def start_keyed_table(existing: DataFrame, target: str) -> None:
    """Seed the keyed table with its current rows (as the batch before the first)."""
    write_batch(existing.select(*SCORE_COLUMNS), -1, target)


def stream_append(spark: SparkSession, folder: str, format: str, target: str, checkpoint: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Append each landed batch file's acceptable rows to the keyed table, once.

    Files are applied one after another in the order in which they landed, also those that one
    micro-batch takes together: up to ``BATCH_BYTES``, or ``files_per_trigger`` if given.  A micro-batch is audited against the rows committed by earlier micro-batches only, so
    replaying it after a failure rewrites the same rows; the checkpoint records the files
    already applied.  Never fails on a key clash or a NULL.
    """
    size = {} if files_per_trigger else {"maxBytesPerTrigger": str(BATCH_BYTES)}
    turn = F.struct("_metadata.file_modification_time", "_metadata.file_path", "batch_id")
    rows = read_landing(spark, folder, format, BATCHES_SCHEMA, files_per_trigger, **size).withColumn("_turn", turn)

    def apply(batch: DataFrame, batch_id: int) -> None:
        existing = read_log(spark, target, before=batch_id, schema=TABLE_SCHEMA)
        keys = existing.select("id") if existing is not None else batch.sparkSession.createDataFrame([], "id bigint")
        write_batch(ok_rows(audit_constraints(batch, keys, KEY, REQUIRED, batch="_turn"), SCORE_COLUMNS), batch_id, target)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    run_available(writer)
    return keyed_table(spark, target)


def keyed_table(spark: SparkSession, target: str) -> DataFrame:
    log = read_log(spark, target, schema=TABLE_SCHEMA)
    return log.drop(BATCH_COLUMN) if log is not None else None


