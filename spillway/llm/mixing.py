"""Mix sources to target weights, in DataFrame operations only.

The words of a source, document after document, are cut into blocks of a fixed number of
words.  A source's target fixes how many blocks it contributes; a multinomial draw deals
them out to the output shards.  Every draw of a source is a slot with a running number, which
a pseudorandom permutation of the source's blocks turns into a block: the first pass over the
slots takes each block once, the next pass takes them again in another order.  Slots and
blocks meet in a join on source and index, so the mix is reproducible and no source, however
large, is shuffled or sampled in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.llm.running import running_total, with_row_keys
from spillway.session import materialize, read_table_parquet

WORD = r"[^\x20\x09-\x0D]+"
DRAWS_AT_ONCE = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   repeats: float = 2.0) -> DataFrame:
    """Words each source should give to the mix.

    Sources in code-point order, NULL last, take ``weights`` in turn and divide ``share``
    times all words by them.  None gives more than ``repeats`` times its words: what it cannot
    give is divided again among the others.  That settles at ``min(repeats * words, level *
    weight)`` for one common level, found from the sources in order of their limit per weight.
    Returns ``source``, ``source_no``, ``source_size``, ``target``.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("limit_per_weight", "source_no")
    turn = F.col("source_no") % len(weights) + 1
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", (F.col("wanted") - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
                                  + F.col("limit"))
                        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            # the first source whose limit is not below the level shows the common level
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit_per_weight"),
                                              F.struct("limit_per_weight", "source_no", "level")))
                        .over(everything)["level"])
            .select("source", "source_no", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def _draws(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Slots of every source: their number ``slot``, output ``shard``, and place in a pass.

    Each slot picks its shard at random, so a source's counts per shard are one multinomial
    draw whose total is exact.
    """
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("draws") - 1) / DRAWS_AT_ONCE)))
    last = F.least((F.col("chunk") + 1) * DRAWS_AT_ONCE, F.col("draws")) - 1
    return (sources.filter("draws > 0").select("source_no", "blocks", "draws", chunk.alias("chunk"))
            .repartition("source_no", "chunk")
            .select("source_no", "blocks", F.explode(F.sequence(F.col("chunk") * DRAWS_AT_ONCE, last)).alias("slot"))
            .select("source_no", "slot",
                    F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("turn"),
                    (F.col("slot") % F.col("blocks")).alias("index")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``source`` and ``size``, the number of words (0 for a NULL text)."""
    return docs.select("row", F.col("doc_id").cast("long"), "source",
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))


def mix(sizes: DataFrame, block_words: int = 128, shards: int = 256, seed: int = 42,
        **targets) -> tuple[DataFrame, DataFrame]:
    """Draw the mix of stored document sizes.

    Returns ``(parts, sources)``.  ``parts`` has one row for each run of words that the mix
    takes from a document: its ``row``, ``first_word`` and ``words`` in the document, the
    output ``shard``, its ``slot`` in the source, and ``turn``, which counts how often the
    words were taken before.  ``sources`` has the targets.
    """
    # the draws follow the target in units of the source's mean block, as its last may be short
    blocks = F.ceil(F.col("source_size") / block_words)
    sources, _ = materialize(
        source_targets(sizes, **targets).withColumn("blocks", blocks)
        .withColumn("draws", F.when(F.col("blocks") > 0, F.round(
            F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")).otherwise(0)), "mix_sources")
    numbered = sizes.join(sources.select(F.col("source").alias("_source"), "source_no"),
                          sizes["source"].eqNullSafe(F.col("_source"))).select("source_no", "row", "doc_id", "size")
    placed, _ = materialize(numbered.filter("size > 0"), "mix_documents")
    start, end = F.col("before"), F.col("before") + F.col("size")
    pieces = (running_total(placed, ["source_no"], ["doc_id", "size"], F.col("size"), "before", ties="row")
              .withColumn("block", F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))))
              .withColumn("first_word", F.greatest(F.col("block") * block_words - start, F.lit(0)))
              .withColumn("words", F.least((F.col("block") + 1) * block_words - start, F.col("size")) - F.col("first_word"))
              .select("source_no", "block", "row", "first_word", "words"))
    turns, _ = materialize(_block_turns(sources, seed), "mix_blocks")
    shuffled = running_total(turns, ["source_no", "turn"], ["shuffle", "block"], F.lit(1).cast("long"), "index")
    # the draws come from a few source rows, which Spark would take for a small table to broadcast
    drawn = (_draws(sources, shards, seed).hint("merge").join(shuffled.hint("merge"), ["source_no", "turn", "index"])
             .select("source_no", "block", "shard", "slot", "turn"))
    return (pieces.hint("merge").join(drawn.hint("merge"), ["source_no", "block"])
            .select("row", "first_word", "words", "shard", "slot", "turn")), sources


def _block_turns(sources: DataFrame, seed: int) -> DataFrame:
    """Every block of a source, once for each pass that the draws make over it."""
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("blocks") - 1) / DRAWS_AT_ONCE)))
    last = F.least((F.col("chunk") + 1) * DRAWS_AT_ONCE, F.col("blocks")) - 1
    passes = F.sequence(F.lit(0), F.floor((F.col("draws") - 1) / F.col("blocks")).cast("int"))
    return (sources.filter("draws > 0").select("source_no", "blocks", "draws", chunk.alias("chunk"))
            .repartition("source_no", "chunk")
            .select("source_no", F.explode(passes).alias("turn"), "chunk", "blocks")
            .select("source_no", "turn", F.explode(F.sequence(F.col("chunk") * DRAWS_AT_ONCE, last)).alias("block"))
            .withColumn("shuffle", F.xxhash64(F.lit(seed), "source_no", "turn", "block")))


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored, whatever
    their names.  Returns one row per document: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` of its source, and ``taken``, the words taken with repeats.  A NULL source is a
    source of its own, a NULL or empty text has size 0 and is never taken, rows that share an
    id or have none are documents of their own, and an empty table gives an empty result.
    """
    sizes, _ = materialize(document_sizes(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text")),
                           "document_sizes")
    parts, sources = mix(sizes, **options)
    taken = parts.groupBy("row").agg(F.sum("words").alias("_taken"))
    by_source = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (sizes.join(by_source, sizes["source"].eqNullSafe(F.col("_source")))
            .join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    Each passage that a pass over the source takes in one piece is a row, so no text joins words
    that never stood together.  Where a pass takes a document whole, its text is left as it is.
    ``n_chars``, if there is such a column, is counted anew.  Rows that share an id or have none
    are documents of their own; texts without words are never taken.
    """
    keyed = with_row_keys(docs)
    sizes, _ = materialize(document_sizes(keyed.select("row", "doc.doc_id", "doc.source", "doc.text")), "document_sizes")
    parts, _ = mix(sizes, **options)
    # parts that follow each other without a gap are as far from the words taken before them
    before = Window.partitionBy("row", "turn").orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1)
    passages = (parts.withColumn("apart", F.col("first_word") - F.coalesce(F.sum("words").over(before), F.lit(0)))
                .groupBy("row", "turn", "apart").agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("turn", "first_word", "words"))).alias("passages")))
    mixed = keyed.join(passages, "row").withColumn("all", F.regexp_extract_all("doc.text", F.lit(f"({WORD})")))

    def text(p):
        words = F.slice("all", (p["first_word"] + 1).cast("int"), p["words"].cast("int"))
        return F.when(p["words"] == F.size("all"), F.col("doc.text")).otherwise(F.array_join(words, " "))

    mixed = mixed.select("doc", F.explode(F.transform("passages", text)).alias("passage"))
    new = {"text": F.col("passage")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("passage").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``."""
    return mixed_sizes(read_table_parquet(spark, tables_dir, "documents"))
