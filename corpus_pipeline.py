"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns documents with the
same columns; the last returns the place of every piece in the training sequences.

All stages decide row by row: rows without an id and rows that share one are documents of their
own.  A NULL text counts as empty, other columns pass through whatever their names, and an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.llm import exact_dedup, mixing, packing, quality, simhash
from spillway.session import materialize, read_table_parquet


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the ``labels`` table.

    Equal texts share their fate.  Without labels of both kinds none is rejected.
    """
    return quality.keep_good_documents(docs, read_table_parquet(spark, tables_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal up to white space: that with the smallest id.

    Of rows that share the smallest id one stays.  All empty texts are one group.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Of rows that share the smallest id one stays.  All texts without words are one group.
    """
    return simhash.drop_near_duplicates(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take words of each source by its weight; a document may return in a second pass.

    Rows without a source are a source of their own.  Texts without words are never taken.
    """
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and place it in as few sequences as possible.

    An empty text is one token, its end.  Rows that share an id are placed each for itself.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_to_weights),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing what each of them keeps."""
    docs = read_table_parquet(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
