"""Count the tokens of every document without tokenising documents.

A tokenizer first cuts a text into pre-tokens, such as words and runs of punctuation, and never
joins across them.  So a document's token count is the sum over its pre-tokens of frequency times
pieces, and the pieces are counted once for each distinct pre-token of the corpus.  Most
pre-tokens of a document are among the corpus' most frequent ones: those, up to a fixed number of
bytes, are looked up in a table that every worker holds, and only the rare rest is joined.
That also keeps frequent pre-tokens, which would be hot keys, out of the join.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spillway.session import materialize, read_table_parquet

#: Most bytes of pre-tokens in the table that every worker holds; each entry costs some more.
SHARED_BYTES, ENTRY_BYTES = 48 << 20, 100
#: Words that a worker remembers, and bytes of text after which it passes on what it has counted.
WORDS_HELD, BYTES_HELD = 500_000, 64 << 20
WORDS_AT_ONCE = 2_000
LIMIT = 2048

#: White space as tokenizers know it; Python's also holds some control characters.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space.

    The tokenizer ignores case, so ASCII letters are lowered to make words recur, except where
    the text may hold one of its special strings, whose case counts.
    """
    return (text if b"<|" in text else text.lower()).split()


class PreTokens(dict):
    """The pre-tokens of words, by the tokenizer's own normalisation and pattern; it remembers words."""

    def __init__(self, tokenizer_json: str):
        self.normalizer = load_tokenizer(tokenizer_json).normalizer
        rules = json.loads(tokenizer_json)["pre_tokenizer"] or {}
        patterns = [r["pattern"]["Regex"] for r in rules.get("pretokenizers", [rules]) if "Regex" in r.get("pattern", {})]
        # without a pattern of its own, each word is one
        self.pattern = regex.compile(patterns[0].replace(r"[^\s", f"[^{WHITE_SPACE}")) if patterns else None

    def __missing__(self, word: bytes) -> list[bytes]:
        if self.pattern is None or b"<|" in word:
            found = [word]
        else:
            text = word.decode("utf-8")
            if self.normalizer and not (word.isascii() and word == word.lower()):
                text = self.normalizer.normalize_str(text)
            found = [p.encode("utf-8") for p in self.pattern.findall(text)]
        if len(self) >= WORDS_HELD:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found


def _corpus_words(docs: DataFrame, tokenizer_json: Broadcast[str]) -> DataFrame:
    """Distinct pre-tokens with their frequency."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokens, held, size = PreTokens(tokenizer_json.value), Counter(), 0

        def rows() -> pa.RecordBatch:
            found: Counter[bytes] = Counter()
            for word, frequency in held.items():
                for pre_token in pre_tokens[word]:
                    found[pre_token] += frequency
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                              names=["word", "frequency"])

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                data = text.as_py() or b""
                held.update(words_of(data))
                size += len(data)
                if len(held) > WORDS_HELD or size > BYTES_HELD:
                    yield rows()
                    held.clear()
                    size = 0
        yield rows()

    return (docs.select("text").mapInArrow(run, "word binary, frequency long")
            .groupBy("word").agg(F.sum("frequency").alias("frequency")))


def _pieces(words: DataFrame, tokenizer_json: Broadcast[str]) -> DataFrame:
    """Number of tokens of each distinct pre-token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json.value)
        for batch in batches:
            words = [w.decode("utf-8") for w in batch.column("word").to_pylist()]
            pieces = np.zeros(len(words), dtype=np.int64)
            for at in range(0, len(words), WORDS_AT_ONCE):
                part = words[at:at + WORDS_AT_ONCE]
                encoded = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
                owners = np.array(encoded.word_ids, dtype=np.int64)
                pieces[at:at + len(part)] = np.bincount(owners, minlength=len(part))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces)],
                                             names=[*batch.schema.names, "pieces"])

    return words.mapInArrow(run, "word binary, frequency long, pieces long")


def _split_by_frequency(words: DataFrame, most: int) -> tuple[dict[bytes, int], DataFrame]:
    """Pieces of the most frequent words, as many as fit into ``most`` bytes, and the rows of all others."""
    size = F.sum(F.octet_length("word") + ENTRY_BYTES)
    at_least = (words.groupBy("frequency").agg(size.alias("size"))
                .withColumn("so_far", F.sum("size").over(Window.orderBy(F.desc("frequency"))))
                .filter(F.col("so_far") <= most).agg(F.min("frequency")).first()[0])
    if at_least is None:
        return {}, words
    frequent = words.filter(F.col("frequency") >= at_least).select("word", "pieces").toArrow()
    return (dict(zip(frequent["word"].to_pylist(), frequent["pieces"].to_pylist())),
            words.filter(F.col("frequency") < at_least))


class WordPieces(dict):
    """For each word, the pieces of its frequent pre-tokens and the list of its rare ones; it remembers words."""

    def __init__(self, pre_tokens: PreTokens, known: dict[bytes, int]):
        self.pre_tokens, self.known = pre_tokens, known

    def __missing__(self, word: bytes) -> tuple[int, list[bytes]]:
        pieces = [(p, self.known.get(p)) for p in self.pre_tokens[word]]
        found = sum(n for _, n in pieces if n is not None), [p for p, n in pieces if n is None]
        if len(self) >= WORDS_HELD:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT,
                 shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Bytes and tokens of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` as the tokenizer in
    ``tokenizer_file`` gives them without added special tokens, and ``over_limit``.  NULL and
    empty texts have none; repeated rows and ids are counted each for itself; an empty table
    gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    words, _ = materialize(_pieces(_corpus_words(docs, shared_json), shared_json), "word_pieces")
    known, rare = _split_by_frequency(words, shared_bytes)
    lookup = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the tokens of a document's frequent pre-tokens, and one for each rare one."""
        number = count(TaskContext.get().partitionId() << 40)
        word_pieces = WordPieces(PreTokens(shared_json.value), lookup.value)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())
            rows: list[tuple] = []
            for doc_id, text in zip(ids, texts):
                row, data = next(number), text.as_py() or b""
                tokens, others = 0, Counter()
                for word, frequency in Counter(words_of(data)).items():
                    pieces, unknown = word_pieces[word]
                    tokens += pieces * frequency
                    for pre_token in unknown:
                        others[pre_token] += frequency
                rows += [(row, doc_id, len(data), None, tokens), *((row, None, None, *other) for other in others.items())]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                names=["row", "doc_id", "n_bytes", "word", "frequency"])

    frequencies = (docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(run, "row long, doc_id long, n_bytes long, word binary, frequency long"))
    tokens = F.col("frequency") * F.coalesce("pieces", F.lit(1))
    return (frequencies.join(rare.select("word", "pieces"), "word", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                F.sum(tokens).alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def documents_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every row of ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table_parquet(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
