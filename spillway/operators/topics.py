"""Topics of texts by latent Dirichlet allocation, learnt from all texts in every step.

Spark keeps the word counts, deals them to tasks and adds up what the tasks find.  A task works on
arrays of many texts at once.  Only the topics themselves (``buckets`` x ``topics`` numbers) pass
between the steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A text's topics are settled when a step moves its expected words per topic by less than this, or
#: by less than this part of a hundredth of its words, as single precision can't tell less in long texts.
SETTLED = 1e-3
#: Words of texts that are worked on together, so that their arrays stay in the processor's cache.
CELLS = 1 << 13
#: Turns in which a text's topics leap ahead; later ones take plain steps, which always settle.
LEAPS = 100


def _blocks(indices: pa.ListArray, values: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length together: their positions, and the buckets and counts of their words.

    A column holds a text's words; short ones are filled up with words that count zero times.  Texts
    without words are left out.
    """
    words, counts, ends = indices.flatten().to_numpy(), values.flatten().to_numpy(), indices.offsets.to_numpy()
    starts, lengths = ends[:-1] - ends[0], np.diff(ends)
    order, at = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)], 0
    while at < len(order):
        longest = lengths[order[at]]
        texts = order[at:at + max(1, CELLS // longest)]
        row = np.arange(longest)[:, None]
        filler = row >= lengths[texts]
        place = np.where(filler, 0, starts[texts] + row)
        yield texts, words[place], np.where(filler, 0, counts[place]).astype(np.float32)
        at += len(texts)


def _exp_psi(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive x, to about 1e-10: the series at x + 6, brought back by six steps."""
    u, y = x * (x + 5), x + 6
    back = (2 * x + 5) * (1 / u + 1 / (u + 4) + 1 / (u + 6))
    z = 1 / (y * y)
    return y * np.exp(-0.5 / y - z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z / 240))) - back)


def _typical(weights: np.ndarray) -> np.ndarray:
    """How typical each bucket (column) is of each topic (row): exp(E[log p]) under the topic's Dirichlet distribution."""
    typical = _exp_psi(weights) / _exp_psi(weights.sum(axis=1, keepdims=True))
    return np.maximum(typical / typical.max(axis=0), 1e-30).astype(np.float32)  # only the ratios in a column count


def _mix(typical: np.ndarray, counts: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Expected words of each topic (row) in each text (column), by variational inference.

    Each text starts from a drawn mix; from even ones, all would fall to the same topic.  Plain steps
    creep towards the solution, so two of them tell how far to leap (SQUAREM).
    """
    topics, texts = len(typical), counts.shape[1]
    prior, length = np.float32(1 / topics), counts.sum(axis=0)

    def step(mix: np.ndarray) -> np.ndarray:
        share = _exp_psi(mix)
        return prior + share * np.einsum("kld,ld->kd", typical, counts / np.einsum("kld,kd->ld", typical, share))

    settled, left, turn = np.empty((topics, texts), np.float32), np.arange(texts), 0
    mix, least = draw.gamma(100.0, 0.01, (topics, texts)).astype(np.float32), SETTLED * np.maximum(1, length / 100)
    while len(left):
        once = step(mix)
        settled[:, left] = once
        first = once - mix
        moving = np.flatnonzero(np.abs(first).mean(axis=0) >= least)
        if turn < LEAPS:
            bend = step(once) - once - first
            far = np.sqrt((first**2).sum(axis=0) / np.maximum((bend**2).sum(axis=0), 1e-30)).clip(1)
            once = np.maximum(mix + 2 * far * first + far**2 * bend, prior)
        mix, turn = once, turn + 1
        if len(moving) <= 0.7 * len(left):  # go on with the texts that still move
            typical, counts = typical.take(moving, axis=2), counts.take(moving, axis=1)
            mix, left, least = mix.take(moving, axis=1), left[moving], least[moving]
    return settled


def pace(turn: int) -> float:
    """How far a step moves the topics; the defaults of Spark's LDA."""
    return (1024 + turn) ** -0.51


def learn_topics(counted: DataFrame, topics: int, buckets: int, steps: int, seed: int) -> np.ndarray:
    """Learn ``topics`` from stored word counts (vectors in ``features``): a row of bucket weights for each.

    Each of the ``steps`` reads every text and moves the topics part of the way to what it finds, as in
    Spark's online LDA.  They start from clusters of all texts; drawn ones often end with most texts in
    one topic.
    """
    columns = [f"t{k}" for k in range(topics)]
    weights = np.random.default_rng(seed).gamma(100.0, 0.01, (topics, buckets))
    arrays = F.unwrap_udt("features")
    full = counted.filter(F.size(arrays["indices"]) > 0)
    clusters = KMeans(k=topics, seed=seed, distanceMeasure="cosine").fit(full)
    for k, (center, size) in enumerate(zip(clusters.clusterCenters(), clusters.summary.clusterSizes)):
        weights[k] += size * center
    stored = full.select(arrays["indices"].alias("indices"), arrays["values"].alias("values"))
    for turn in range(1, steps + 1):
        typical = _typical(weights)

        def found(batches: Iterator[pa.RecordBatch], typical: np.ndarray = typical) -> Iterator[pa.RecordBatch]:
            total, draw = np.zeros(typical.shape), np.random.default_rng(seed)
            for batch in batches:
                for _, words, counts in _blocks(*batch.columns):
                    own = typical.take(words, axis=1)
                    own *= _exp_psi(_mix(own, counts, draw))[:, None, :]
                    own *= counts / own.sum(axis=0)
                    for k in range(topics):
                        total[k] += np.bincount(words.ravel(), own[k].ravel(), buckets)
            used = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["bucket", *columns])

        parts = stored.mapInArrow(found, ", ".join(["bucket long", *(f"{c} double" for c in columns)]))
        summed = parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        new = np.full((topics, buckets), 1.0 / topics)
        new[:, summed["bucket"]] += summed[columns].to_numpy().T
        weights += pace(turn) * (new - weights)
    return weights


def main_topic(weights: np.ndarray, seed: int) -> Column:
    """The strongest ``topic`` of a text's word counts (``features``) and its ``weight``; 0 and 0.0 without words."""
    typical = _typical(weights)

    @F.arrow_udf("topic int, weight double")
    def strongest(indices: pa.Array, values: pa.Array) -> pa.Array:
        topic, weight, draw = np.zeros(len(indices), np.int32), np.zeros(len(indices)), np.random.default_rng(seed)
        for texts, words, counts in _blocks(indices, values):
            mix = _mix(typical.take(words, axis=1), counts, draw)
            topic[texts], weight[texts] = mix.argmax(axis=0), mix.max(axis=0) / mix.sum(axis=0)
        return pa.StructArray.from_arrays([pa.array(topic), pa.array(weight)], ["topic", "weight"])

    arrays = F.unwrap_udt("features")
    return strongest(arrays["indices"], arrays["values"])
