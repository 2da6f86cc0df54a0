"""Sinks: Parquet, CSV, stored tables, JDBC and search-index documents.

Every sink is a single distributed write.  Only metadata (a row count from an
``Observation``) comes back to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spillway.sources.files import CSV_COMMON_OPTIONS

# Writing: NULL is an unquoted empty field and the empty string is a quoted empty field.
CSV_WRITE_OPTIONS = {**CSV_COMMON_OPTIONS, "nullValue": "", "emptyValue": '""',
                     "quoteAll": "false", "escapeQuotes": "true"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write Parquet files.  ``dynamic`` overwrites only the partitions present in ``df``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", files: int | None = None,
              **options: str) -> None:
    """Write CSV files with a header.

    ``files=1`` shuffles into one partition so the folder holds exactly one part file (an
    empty input still gets a header-only file).  Filter before calling: the single task
    then only writes the surviving rows.
    """
    if files is not None:
        df = df.repartition(files)
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).options(**options).csv(path)


def write_table(df: DataFrame, path: str, format: str, mode: str = "overwrite") -> int:
    """Replace (or append to) a stored table and return the number of rows written.

    The count is observed during the write itself, so the input is scanned once.  A Delta
    table overwrite is atomic; a plain Parquet overwrite is not.
    """
    observation = Observation("rows_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.format(format).mode(mode).save(path)
    return int(observation.get["rows"])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Plain append through a JDBC connection; the database enforces its constraints.

    Each partition is one transaction, so a violation fails the job while partitions that
    finished earlier stay committed.  Credentials come in ``properties``.
    """
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)


def to_documents(df: DataFrame, index: str, id_col: str | None = None,
                 exclude: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Render rows as ``(index, doc_id, document)`` for bulk loading into a search index.

    ``document`` is one line of JSON holding the row's non-NULL columns; timestamps are
    written as ``yyyy-MM-dd HH:mm:ss`` UTC text.  ``doc_id`` is NULL without ``id_col``, so
    the index assigns ids.
    """
    fields = [F.col(c) for c in df.columns if c not in exclude]
    doc_id: Column = F.col(id_col).cast("string") if id_col else F.lit(None).cast("string")
    document = F.to_json(F.struct(*fields), {"timestampFormat": "yyyy-MM-dd HH:mm:ss",
                                             "timeZone": "UTC", "ignoreNullFields": "true"})
    return df.select(F.lit(index).alias("index"), doc_id.alias("doc_id"), document.alias("document"))


def bulk_text(documents: DataFrame) -> DataFrame:
    """Bulk-load text: an action line then the document line, per document."""
    action = F.when(F.col("doc_id").isNull(),
                    F.to_json(F.struct(F.struct(F.col("index").alias("_index")).alias("index"))))
    action = action.otherwise(F.to_json(F.struct(F.struct(
        F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index"))))
    return documents.select(F.concat_ws("\n", action, F.col("document")).alias("value"))


def export_index(rows: DataFrame, index: str, id_col: str | None = None, format: str | None = None,
                 options: dict[str, str] | None = None, offline_path: str | None = None) -> None:
    """Replace a search index's contents with one document per row, under ``id_col`` if given.

    With a connector ``format`` (for example ``org.elasticsearch.spark.sql``) the columns are
    sent to the index; otherwise ``offline_path`` receives bulk-load text files.
    """
    if format:
        keyed = {"es.mapping.id": id_col} if id_col else {}
        rows.write.format(format).mode("overwrite").options(**keyed, **(options or {})).save(index)
        return
    if not offline_path:
        raise ValueError("export_index needs a connector format or an offline_path")
    bulk_text(to_documents(rows, index, id_col)).write.mode("overwrite").text(offline_path)
