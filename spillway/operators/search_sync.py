"""Bring a search index up to date by sending only documents that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fields(document: str) -> Column:
    """A document's fields in order of their name, so that neither layout nor order matters."""
    return F.array_sort(F.map_entries(F.from_json(document, "map<string,string>")))


def document_changes(indexed: DataFrame, wanted: DataFrame) -> DataFrame:
    """What must change in an index that holds ``indexed`` so that it holds ``wanted``.

    Both have ``doc_id`` and ``document`` (JSON).  Returns ``doc_id``, ``action`` (``create``,
    ``update`` or ``delete``) and the new ``document``, NULL for ``delete``.  Documents without an
    id are left out, as they can't be found again.
    """
    both = (indexed.filter(F.col("doc_id").isNotNull()).select("doc_id", F.col("document").alias("_held"))
            .join(wanted.filter(F.col("doc_id").isNotNull()).select("doc_id", "document"), "doc_id", "full_outer"))
    action = (F.when(F.col("_held").isNull(), "create").when(F.col("document").isNull(), "delete")
              .when(~_fields("_held").eqNullSafe(_fields("document")), "update"))
    return both.select("doc_id", action.alias("action"), "document").filter(F.col("action").isNotNull())


def apply_changes(indexed: DataFrame, changes: DataFrame) -> DataFrame:
    """The index's documents after ``changes``."""
    kept = indexed.select("doc_id", "document").join(changes, "doc_id", "left_anti")
    return kept.unionByName(changes.filter("action != 'delete'").select("doc_id", "document"))


def write_changes(changes: DataFrame, index: str, path: str) -> None:
    """Write ``changes`` as bulk-load text: an action line, then the document if there is one."""
    target = F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id"))
    line = F.when(F.col("action") == "delete", F.to_json(F.struct(target.alias("delete")))).otherwise(
        F.to_json(F.struct(target.alias("index"))))
    changes.select(F.concat_ws("\n", line, "document").alias("value")).write.mode("overwrite").text(path)
