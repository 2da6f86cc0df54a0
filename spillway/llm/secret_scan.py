"""Secrets in text: three known patterns, and a conditional random field for what they miss.

The known patterns are assignments to a secret's name, access key ids and long hexadecimal
strings.  The linear-chain conditional random field tags words as the beginning of a secret,
its inside, or outside, from the word's shape, its neighbours and features of the file, and
Viterbi finds the best tags.  Every word is scored.  Where a word's lead for "outside" is larger
than all that its neighbours' tags could change, it is outside on the best path, and the chain
is decoded in the stretches between such words.

The field learns from a bounded sample of documents (``TRAINING_DOCUMENTS``), in which the
known patterns say what is a secret.  It sees shapes and context, not the patterns, and so
also tags tokens of other forms in the same surroundings.  Private keys, whose lines are one
secret of many words, are too rare to learn from: made-up ones are put into some of the texts.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import read_table_parquet

#: Known kinds in the order in which spans are listed: pattern, group that counts, least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,40}PRIVATE KEY-----")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
FOUND = "crf"

TRAINING_DOCUMENTS = 6_000
MADE_UP_KEYS = 100
#: Words between two outside ones at which training cuts the chain.
TRAINING_WORDS = 32
#: Words in each step of training; the steps take turns through all of them.
STEP_WORDS = 1 << 14
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_BUCKETS = 1 << 16
CORE = re.compile(r"[A-Za-z0-9+/_=.-]+")
WORD = re.compile(r"\S+")
NO_LETTER = re.compile(r"\W+")
#: Texts are scanned together up to this many characters, and known words forgotten beyond this number.
GROUP_CHARACTERS, KNOWN_WORDS = 1 << 20, 1 << 19
IMPOSSIBLE = -1e9


def _known_matches(text: str) -> Iterator[tuple[re.Match, int, int]]:
    """Matches of the known patterns, each with its kind's number and the group of the secret itself."""
    lowered = text.lower()
    for number, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind == "assign" and not any(name in lowered for name in NAMES):
            continue  # spares most texts the slowest pattern
        yield from ((m, number, group) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, end, kind number)`` of the known patterns, in order."""
    return sorted(((m.start(), m.end(), number) for m, number, _ in _known_matches(text)), key=lambda s: (s[0], s[2]))


def _core(word: str) -> tuple[int, int]:
    """The word without surrounding punctuation: its longest run of token characters."""
    if word.isascii() and word.isalnum():
        return 0, len(word)
    return max((m.span() for m in CORE.finditer(word)), key=lambda r: r[1] - r[0], default=(0, len(word)))


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % FEATURE_BUCKETS


class _Classes(dict):
    """Characters by their class, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        return kind


CLASSES = _Classes()


@lru_cache(1 << 14)
def _form_features(form: str, distinct: int, hexadecimal: bool) -> tuple[int, ...]:
    """Buckets of what a word's characters look like, given their classes."""
    shape = re.sub(r"(.)\1+", r"\1+", form, flags=re.DOTALL)
    classes = "".join(sorted(set(form)))[:6]
    size = min(len(form).bit_length() * 2 + (len(form) >> max(0, len(form).bit_length() - 2) & 1), 20)
    return tuple(map(_bucket, (
        "any", f"size {size}", f"classes {classes}", f"size {size} classes {classes}", f"shape {shape[:12]}",
        f"changes {min(len(shape) // 3, 12)}", f"digits {10 * form.count('9') // max(1, len(form))}",
        f"hex {hexadecimal} {size}", f"distinct {distinct}")))


OWN = 9
#: Columns behind a word's own features: its context as far as its punctuation gives it, what it is to its
#: neighbours, and whether it has a digit.
BEFORE, SIGN, AFTER, AS_BEFORE, AS_SIGN, AS_AFTER, DIGIT, COLUMNS = range(OWN, OWN + 8)


@lru_cache(1 << 14)
def _sign(character: str) -> int:
    return _bucket(f"sign {character}")


def _word_features(word: str) -> tuple[int, ...]:
    start, end = _core(word)
    core, lead = word[start:end], NO_LETTER.sub("", word[:start]).lower() if start else ""
    name = word.lower() if word.isalnum() else NO_LETTER.sub("", word).lower()
    form = core.translate(CLASSES)
    return (*_form_features(form, min(len(set(core)), 24) // 2, not core.strip("0123456789abcdef")),
            _bucket(f"before {lead}") if lead else -1, _sign(word[start - 1]) if start else -1,
            _bucket(f"after {word[end:end + 6]}") if end < len(word) else -1,
            _bucket(f"before {name}") if name or not word else -1, _sign(word[-1:]), _bucket(f"after {word[:6]}"),
            "9" in form)


class Vocabulary(dict):
    """Numbers of words, with the features of each; number 0 stands between texts."""

    def __init__(self):
        self.features = array("i")
        self[""]

    def __missing__(self, word: str) -> int:
        self.features.extend(_word_features(word))
        number = self[word] = len(self)
        return number

    def table(self) -> np.ndarray:
        return np.array(self.features, dtype=np.int32).reshape(-1, COLUMNS)


def lay_out(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts in one row, each text between zeros: their numbers, the features of
    their surroundings and file, and the place of the zero before each text."""
    words, starts = array("i"), []
    for text in texts:
        starts.append(len(words))
        words.append(0)
        words.extend(map(vocabulary.__getitem__, text.split()))
    words.append(0)
    words, starts, table = np.array(words, dtype=np.int32), np.array(starts, dtype=np.int64), vocabulary.table()
    context = np.empty((len(words), 5), dtype=np.int32)
    context[:, :3] = table[words, BEFORE:AFTER + 1]
    before, sign, after = context[:, 0], context[:, 1], context[:, 2]
    for back in (1, 2, 3):  # the nearest word that is more than punctuation
        missing = np.flatnonzero(before < 0)
        before[missing] = table[words[np.maximum(missing - back, 0)], AS_BEFORE]
    before[before < 0] = table[0, AS_BEFORE]
    missing = np.flatnonzero(sign < 0)
    sign[missing] = table[words[np.maximum(missing - 1, 0)], AS_SIGN]
    missing = np.flatnonzero(after < 0)
    after[missing] = table[words[np.minimum(missing + 1, len(words) - 1)], AS_AFTER]
    digits = np.add.reduceat(table[words, DIGIT], starts) if texts else []
    file = [(_bucket(f"file size {len(text).bit_length()}"), _bucket(f"file digits {min(9, 100 * n // (len(text) // 6 + 1))}"))
            for text, n in zip(texts, digits)]
    context[:, 3:] = np.repeat(np.array([*file, (0, 0)]), np.diff([*starts, len(words) - 1, len(words)]), axis=0)
    return words, context, starts


@dataclass
class SecretField:
    """Weights of each feature for the three tags, and of each step from tag to tag."""

    weights: np.ndarray
    steps: np.ndarray

    def swing(self) -> float:
        """The most that steps can lose when a tag becomes outside, and an inside behind it a beginning."""
        s, change = self.steps, [OUTSIDE, BEGIN, BEGIN]
        return max(s[a, x] + s[x, b] + s[b, c] - s[a, OUTSIDE] - s[OUTSIDE, change[b]] - s[change[b], c]
                   for a in range(3) for x in (BEGIN, INSIDE) for b in range(3) for c in range(3))

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The best tags by Viterbi; the first and last word must be outside."""
        tags = np.zeros(len(scores), dtype=np.int8)
        lead = scores[:-1, OUTSIDE] - scores[:-1, BEGIN:].max(axis=1)
        unsure = lead <= self.swing() + np.maximum(0, scores[1:, INSIDE] - scores[1:, BEGIN])
        edges = np.flatnonzero(np.diff(unsure, prepend=False, append=False))
        for start, end in edges.reshape(-1, 2):
            best, back = scores[start] + self.steps[OUTSIDE], []
            for score in scores[start + 1:end]:
                ways = best[:, None] + self.steps
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + score
            tags[end - 1] = (best + self.steps[:, OUTSIDE]).argmax()
            for k, step in zip(range(end - 2, start - 1, -1), reversed(back)):
                tags[k] = step[tags[k + 1]]
        return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _secret_tags(text: str) -> dict[int, int]:
    """Which words of the text are known secrets: the first word of each begins it, others are inside."""
    secrets = [m.span(group) for m, _, group in _known_matches(text)]
    if "PRIVATE KEY" in text:
        secrets += [m.span() for m in PRIVATE_KEY.finditer(text)]
    if not secrets:
        return {}
    spans = [(w.start() + start, w.start() + end) for w in WORD.finditer(text) for start, end in [_core(w[0])]]
    ends = [end for _, end in spans]
    tags: dict[int, int] = {}
    for start, end in secrets:
        first = k = bisect_right(ends, start)
        while k < len(spans) and spans[k][0] < end:
            tags[k] = BEGIN if k == first else INSIDE
            k += 1
    return tags


def with_private_keys(texts: list[str], keys: int = MADE_UP_KEYS) -> list[str]:
    """The texts, the first ``keys`` of them each with a private key between two words.

    The keys are made up of random characters and open nothing.
    """
    draw = random.Random(0)
    characters = string.ascii_letters + string.digits + "+/"
    changed = []
    for text in texts[:keys]:
        kind = draw.choice(["RSA ", "EC ", "OPENSSH ", "ENCRYPTED ", ""])
        lines = ["".join(draw.choices(characters, k=64)) for _ in range(draw.randint(2, 26))]
        lines.append("".join(draw.choices(characters, k=draw.randint(4, 60))) + "=" * draw.randint(0, 2))
        words = [m.start() for m in WORD.finditer(text)] or [0]
        at = draw.choice(words)
        changed.append("\n".join([text[:at], f"-----BEGIN {kind}PRIVATE KEY-----", *lines, f"-----END {kind}PRIVATE KEY-----", text[at:]]))
    return changed + texts[keys:]


def train(texts: list[str], rounds: int = 200, rate: float = 0.05, decay: float = 1e-4) -> SecretField:
    """Maximise the likelihood of the known secrets' tags; the sums run forward and backward.

    The chain is cut at words that are outside.  Every step takes all parts with a secret, and the others in turn, weighted to
    stand for all of them.
    """
    weights, steps = np.zeros((FEATURE_BUCKETS, 3)), np.zeros((3, 3))
    impossible = np.zeros((3, 3))
    impossible[OUTSIDE, INSIDE] = IMPOSSIBLE
    vocabulary = Vocabulary()
    words, context, starts = lay_out(texts, vocabulary)
    own = vocabulary.table()[:, :OWN]
    tags = np.zeros(len(words), dtype=np.int8)
    for text, start in zip(texts, starts):
        for k, tag in _secret_tags(text).items():
            tags[start + 1 + k] = tag
    if not tags.any():
        weights[:, OUTSIDE] = 1.0
        return SecretField(weights, steps + impossible)
    outside = np.flatnonzero(tags == OUTSIDE)
    cuts = np.unique([*outside[np.searchsorted(outside, np.arange(0, len(words) - 1, TRAINING_WORDS))], len(words) - 1])
    first, last = cuts[:-1], cuts[1:]
    longest = int((last - first).max()) + 1
    secret = np.add.reduceat(tags != OUTSIDE, first, dtype=np.int64) > 0
    hot, others = np.flatnonzero(secret), np.random.default_rng(0).permutation(np.flatnonzero(~secret))
    turns = min(rounds, max(1, round(len(others) * TRAINING_WORDS / STEP_WORDS)))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (weights, steps)]
    for turn in range(1, rounds + 1):
        taken = others[turn % turns::turns]
        parts = np.concatenate([hot, taken])
        weight = np.repeat([1.0, len(others) / max(1, len(taken))], [len(hot), len(taken)])
        at = first[parts, None] + np.arange(longest)
        there = at <= last[parts, None]
        row, place = np.nonzero(there)
        at = at[there]
        ids = np.concatenate([own[words[at]], context[at]], axis=1)
        scores = np.zeros((len(parts), longest, 3))
        scores[row, place] = weights[ids].sum(axis=1)
        fixed = (words[at] == 0) | (place == 0) | (at == last[parts][row])
        scores[row[fixed], place[fixed], BEGIN:] = IMPOSSIBLE
        move = steps + impossible
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead = _log_sum(forward[:, t - 1, :, None] + move, 1) + scores[:, t]
            forward[:, t] = np.where(there[:, t, None], ahead, forward[:, t - 1])
        total = _log_sum(forward[:, -1], 1)
        slope_steps = np.zeros((3, 3))
        for t in range(longest - 2, -1, -1):
            onward = move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :]
            on = there[:, t + 1]
            backward[:, t] = np.where(on[:, None], _log_sum(onward, 2), 0)
            slope_steps += np.tensordot(weight[on], np.exp(forward[on, t, :, None] + onward[on] - total[on, None, None]), 1)
        joined = np.flatnonzero(place[1:] > 0)
        np.subtract.at(slope_steps, (tags[at[joined]], tags[at[joined + 1]]), weight[row[joined]])
        error = np.exp(forward[row, place] + backward[row, place] - total[row, None])
        error[np.arange(len(at)), tags[at]] -= 1
        error *= weight[row, None]
        slope = np.stack([np.bincount(ids.ravel(), np.repeat(error[:, k], ids.shape[1]), FEATURE_BUCKETS) for k in range(3)], 1)
        for w, g, (mean, square) in zip((weights, steps), (slope, slope_steps), moments):
            g = g / len(hot) + decay * w
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return SecretField(weights, steps + impossible)


class Tagger:
    """Applies a field to texts and remembers the scores of the words it has seen."""

    def __init__(self, field: SecretField):
        self.field, self.vocabulary, self.own = field, Vocabulary(), np.empty((0, 3))

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Secrets that the field finds in each text."""
        if len(self.vocabulary) > KNOWN_WORDS:
            self.vocabulary, self.own = Vocabulary(), np.empty((0, 3))
        words, context, starts = lay_out(texts, self.vocabulary)
        weights = self.field.weights
        self.own = np.concatenate([self.own, weights[self.vocabulary.table()[len(self.own):, :OWN]].sum(axis=1)])
        scores = self.own[words]
        for column in context.T:
            scores += weights[column]
        scores[words == 0] = 0, IMPOSSIBLE, IMPOSSIBLE
        tags = self.field.tags(scores)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        hits = np.flatnonzero(tags)
        owners = np.searchsorted(starts, hits, side="right") - 1
        for k in np.unique(owners):
            spans = [w.span() for w in WORD.finditer(texts[k])]
            for at in hits[owners == k]:
                start, end = spans[at - starts[k] - 1]
                core = _core(texts[k][start:end])
                if tags[at] == BEGIN:
                    found[k].append((start + core[0], start + core[1], len(KINDS)))
                else:
                    found[k][-1] = (found[k][-1][0], start + core[1], len(KINDS))
        return found


def unknown_spans(found: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of the found secrets that overlap none of the known ones."""
    taken = np.array([(s, e) for s, e, _ in known]).reshape(-1, 2)
    return [f for f in found if not ((taken[:, 0] < f[1]) & (f[0] < taken[:, 1])).any()]


def found_spans(text: str, field: SecretField, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Secrets tagged by the field that overlap none of the known ones."""
    return unknown_spans(Tagger(field).spans([text])[0], known)


def text_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about ``GROUP_CHARACTERS``; NULL becomes an empty text."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def fit_secrets(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> SecretField:
    """Train on at most ``documents`` documents, picked by the hash of their id."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).withColumnRenamed("doc_id", "_id")
    sample = (docs.select("doc_id", "text").filter(F.col("text").isNotNull())
              .join(F.broadcast(ids.distinct()), F.col("doc_id") == F.col("_id"))  # at most `documents` ids
              .select("doc_id", "text").orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text").limit(documents)
              .toArrow())  # an id may be on very many rows
    return train(with_private_keys(sample["text"].to_pylist()))


def scan_secrets(docs: DataFrame, field: SecretField) -> DataFrame:
    """Secrets of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.
    Returns one row per input row: ``doc_id``; ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_found`` (by the field alone); ``spans``, ``kind:start:end`` in code points, in order of
    start and kind and joined by commas; and ``base_sha256``, the hash of those of the known
    kinds.  NULL and empty texts have no secrets; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = [*KINDS, FOUND]

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{names[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value)
        for batch in batches:
            rows = []
            for texts in text_groups(value.as_py() for value in batch.column("text")):
                for text, tagged in zip(texts, tagger.spans(texts)):
                    known = known_spans(text)
                    found = unknown_spans(tagged, known) if tagged else []
                    counts = Counter(kind for *_, kind in known)
                    rows.append((*(counts[k] for k in range(len(KINDS))), len(found),
                                 hashlib.sha256(listed(known).encode()).hexdigest(), listed(known + found)))
            types = [pa.int64()] * 4 + [pa.string()] * 2
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_found", "base_sha256", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, n_found long, base_sha256 string, spans string"))


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    docs = read_table_parquet(spark, tables_dir, "documents")
    return scan_secrets(docs, fit_secrets(docs))
