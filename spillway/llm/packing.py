"""Pack tokenised documents into fixed-length training sequences by best fit.

Only lengths matter for packing, and there are at most ``capacity`` different ones.  So the
packing is planned on the histogram of lengths, whose size does not depend on the number of
documents, and the plan speaks of ranges: "documents 400 to 899 of length 700 go to sequences
1,000 to 1,499 at offset 1,348".  Each document then finds its place from its rank among the
documents of its length.

The plan treats lengths above a third of the capacity first.  At most two of them fit into
one sequence, so a greedy matching pairs each, longest first, with the longest that still
fits.  Shorter documents then go, longest first, into the smallest gap that takes them.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.running import running_total
from spillway.session import materialize, read_table_parquet

CAPACITY = 2048
END_OF_DOCUMENT = 0
CACHED_WORDS = 400_000
RANK_BITS = 48
#: The byte-level vocabulary's split pattern and its one special token.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Places where a single space is not a token boundary by itself.
NOT_BY_WORDS = re.compile(r"\s (?:\s|\Z)|<\|endoftext\|>")
#: Runs of white space that the split pattern could run out of stack on.
LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{10000,}")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of a space and the word behind it, as little-endian 32-bit numbers."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=SPECIAL_TOKENS)

    def whole(self, text: str) -> bytes:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # the pattern leaves a run's last character to the word behind it
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode(text[at:run.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[run.start():end])
            at = end
        ids += self.encoding.encode(text[at:], allowed_special="all")
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.whole(f" {word}")
        return ids

    def text(self, text: str) -> bytes:
        """Ids of a whole text: word by word, since no token reaches across a single space."""
        if NOT_BY_WORDS.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``; a short piece comes first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(ranks_file)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(words.text(text.as_py() or "") + end)
                length = len(ids) // 4
                cuts = [0, *range(length % capacity or capacity, length + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all documents of a length histogram.

    Returns ranges ``(length, first rank, how many, first sequence, offset)``: that many
    documents of the length, from the first rank on, go one each to consecutive sequences.
    """
    left, used, places = dict(counts), dict.fromkeys(counts, 0), []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: ranges of sequences
    opened = 0

    def place(length: int, n: int, sequence: int, gap: int) -> None:
        places.append((length, used[length], n, sequence, capacity - gap))
        used[length] += n
        left[length] -= n

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left.get(length):
            room = capacity - length
            partner = next((m for m in range(min(room, length), third, -1)
                            if left.get(m, 0) > (m == length)), None)
            n = left[length] if partner is None else min(left[length], left[partner])
            if partner == length:
                n = left[length] // 2
            place(length, n, opened, capacity)
            if partner is not None:
                place(partner, n, opened, room)
                room -= partner
            gaps[room].append((opened, n))
            opened += n
    for length in range(min(third, capacity), 0, -1):
        gap = length
        while left.get(length):
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:  # no gap is left: open sequences for all that remain
                gaps[capacity].append((opened, n := -(-left[length] // (capacity // length))))
                opened += n
                gap = capacity
            sequence, free = gaps[gap].pop()
            n = min(free, left[length])
            place(length, n, sequence, gap)
            if n < free:
                gaps[gap].append((sequence + n, free - n))
            gaps[gap - length].append((sequence, n))
            gap = max(length, gap - length)
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of at most ``capacity`` tokens."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    ranked = running_total(pieces, ["length"], ["doc_id", "piece", "start", "ids_crc32"],
                           F.lit(1).cast("long"), "rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ranges in order of length and rank; a document belongs to the last that starts before it
        starts = (places[:, 0] << RANK_BITS) + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(starts, (length << RANK_BITS) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(places[at, 3] + rank - places[at, 1]), pa.array(places[at, 4])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return (ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
            .mapInArrow(run, f"{PIECES}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds the vocabulary.
    A NULL or empty text is a document of its end token alone; repeated rows and ids are
    packed once each; an empty table gives an empty result.  Returns one row per piece with
    its place: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces, _ = materialize(token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity),
                            "token_pieces")
    return pack(pieces, capacity)


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place in the training sequences for every piece of ``documents``."""
    return pack_documents(read_table_parquet(spark, tables_dir, "documents"))
