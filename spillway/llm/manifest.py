"""Merkle manifest of a dataset: one root for all documents, and a proof for each of them.

The documents of a source, in order of id, are the leaves of its tree; the roots of the
sources are the leaves of the dataset's tree.  Every ``FAN_OUT`` neighbouring nodes are hashed
into their parent until one is left.

Trees are built block by block.  A block holds an aligned stretch of ``FAN_OUT ** LEVELS`` nodes
and keeps each of its levels as one string of concatenated digests.  Parents are the hashes of
fixed-width substrings of that string, and a node's siblings are the substrings beside it.  The
roots of the blocks are the nodes of the next layer of blocks, so no task sees more than one
block of a source, however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.running import ordered_places
from spillway.session import materialize

FAN_OUT = 3
LEVELS = 5
BLOCK = FAN_OUT ** LEVELS
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_digest(text: str = "text") -> Column:
    """Hash of a document's fields, each as byte length, colon and value, or ``-`` if NULL."""
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _substring(text: Column, nodes_before: Column, nodes: Column) -> Column:
    """``nodes`` digests of a level, from the one after ``nodes_before`` on."""
    return F.substring(text, (nodes_before * DIGEST + 1).cast("int"), (nodes * DIGEST).cast("int"))


def _parents(level: str) -> Column:
    """The level above, as one string again."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN_OUT * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(
        _substring(F.col(level), run * FAN_OUT, F.lit(FAN_OUT)), 256)), "")


def _siblings(place: Column, level: int) -> Column:
    """Digests to the left and right of a node in its run, ``level`` levels above ``place``."""
    node = F.floor(place / FAN_OUT ** level)
    first = F.floor(node / FAN_OUT) * FAN_OUT
    text = F.col(f"level{level}")
    return F.when(F.col("nodes") > FAN_OUT ** level,
                  F.struct(_substring(text, first, node - first).alias("left"),
                           _substring(text, node + 1, first + FAN_OUT - 1 - node).alias("right")))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Hash ``nodes`` (``tree``, ``place``, ``nodes`` in the tree, ``digest``, ``carried``) block by block."""
    member = F.struct("place", "digest", "carried")
    blocks = (nodes.groupBy("tree", "nodes", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(member)).alias("members"))
              .withColumn("level0", F.array_join(F.transform("members", lambda m: m["digest"]), "")))
    for level in range(LEVELS):
        # a tree is finished where one node is left; its levels above are NULL
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("nodes") > FAN_OUT ** level, _parents(f"level{level}")))
    return materialize(blocks, "merkle_blocks")[0]


def _layers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Layers of blocks from the leaves up, and the root of every tree."""
    layers = []
    while True:
        layers.append(_blocks(nodes))
        top = F.coalesce(*[f"level{level}" for level in reversed(range(LEVELS + 1))])
        nodes = layers[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
                                  top.alias("digest"), F.lit(None).cast("string").alias("carried"))
        if (nodes.agg(F.max("nodes")).first()[0] or 1) == 1:
            return layers, nodes.select("tree", "digest")


def _with_proofs(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Go down the layers: each node's siblings in its block, then those of the block itself.

    ``above`` has ``tree``, the siblings ``proof`` of the tree's root, and columns to keep.
    """
    kept = [c for c in above.columns if c not in ("tree", "proof")]
    above = above.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(layers):
        def member(m: Column) -> Column:
            own = F.array_compact(F.array(*[_siblings(m["place"] % BLOCK, level) for level in range(LEVELS)]))
            return F.struct(m["place"].alias("place"), m["digest"].alias("digest"), m["carried"].alias("carried"),
                            F.concat(own, F.col("proof")).alias("proof"))

        above = (blocks.join(above.select("tree", F.col("place").alias("block"), "proof", *kept), ["tree", "block"])
                 .select("tree", *kept, F.explode(F.transform("members", member)).alias("node"))
                 .select("tree", *kept, "node.*"))
    return above


def fold(digest: Column, proof: Column) -> Column:
    """The root that a document's digest and its siblings give."""
    return F.aggregate(proof, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def merkle_manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Manifest of documents, and whether the text in column ``received`` still matches it.

    ``docs`` needs the columns in ``FIELDS``; others are ignored, whatever their names.  Returns
    one row per input row: ``doc_id``, ``source``, ``leaf`` (the document's digest), ``subroot``
    (root of its source), ``root`` (of the dataset), ``proof`` (digests ``left`` and ``right``
    of the node on each level up to the root), ``folded_root`` (the root that the document as
    received gives with them) and ``verified``.  Without ``received`` the text is checked itself.

    Any field may be NULL, which differs from an empty one.  Within a source NULL ids come first
    and rows that share an id follow by digest; documents without a source come before all
    others.  Repeated rows are leaves of their own, and an empty table gives an empty result.
    """
    # a source's name behind a letter: never NULL, and in the same order
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    digest, now = document_digest(), document_digest(received or "text")
    leaves, _ = materialize(docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), digest.alias("digest"),
                                        now.alias("now")), "document_digests")
    leaves = leaves.withColumn("carried", F.struct("doc_id", F.when(F.col("now") != F.col("digest"), F.col("now")).alias("now")))
    layers, subroots = _layers(ordered_places(leaves, "tree", ["doc_id", "digest"], "place", "nodes"))
    sources = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("carried"))
    source_layers, root = _layers(ordered_places(sources, "tree", ["carried"], "place", "nodes"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    above = _with_proofs(source_layers, root.select("tree", F.col("digest").alias("root"), nothing.alias("proof")))
    rows = _with_proofs(layers, above.select(F.col("carried").alias("tree"), "root", F.col("digest").alias("subroot"), "proof"))
    return (rows.select(F.col("carried.doc_id").alias("doc_id"),
                        F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("source"),
                        F.col("digest").alias("leaf"), "subroot", "root", "proof",
                        fold(F.coalesce("carried.now", "digest"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def proof_digest(proof: Column) -> Column:
    """One hash over all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
