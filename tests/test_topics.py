"""Topics learnt from word counts: no word is lost, and they fit as well as those of Spark's own LDA."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from spillway.operators.topics import learn_topics, main_topic, pace
from spillway.session import materialize

BUCKETS = 40


@pytest.fixture(scope="module")
def texts():
    """Made-up word counts of 300 texts, each mostly from one of three themes, and one without words."""
    draw, out = random.Random(5), [{}]
    for i in range(300):
        words = [draw.randrange(12) + 12 * (i % 3 if draw.random() < 0.9 else draw.randrange(3)) for _ in range(draw.randint(1, 60))]
        out.append({w: float(words.count(w)) for w in sorted(set(words))})
    return out


@pytest.fixture(scope="module")
def counted(spark, texts):
    rows = [(i, Vectors.sparse(BUCKETS, t)) for i, t in enumerate(texts)]
    return materialize(spark.createDataFrame(rows, ["id", "features"]), "theme_counts")[0]


def fit(texts, topics):
    """Log-likelihood of the texts when each is the best blend of ``topics`` (rows of word probabilities)."""
    total = 0.0
    for text in filter(None, texts):
        own, counts, blend = topics[:, list(text)], np.array(list(text.values())), np.full(len(topics), 1 / len(topics))
        for _ in range(200):
            blend = (blend[:, None] * own * counts / (blend @ own)).sum(axis=1) / counts.sum()
        total += counts @ np.log(blend @ own)
    return total


def test_every_word_counts_in_each_step(texts, counted):
    words = np.array([sum(t.get(b, 0) for t in texts) for b in range(BUCKETS)])
    start = learn_topics(counted, 3, BUCKETS, 0, seed=1).sum(axis=0)
    for steps in (1, 3):
        left = np.prod([1 - pace(turn) for turn in range(1, steps + 1)])
        weights = learn_topics(counted, 3, BUCKETS, steps, seed=1)
        assert np.allclose(weights.sum(axis=0), left * start + (1 - left) * (1 + words), rtol=1e-5)


def test_topics_fit_as_well_as_those_of_spark(texts, counted):
    weights = learn_topics(counted, 3, BUCKETS, 20, seed=1)
    model = LDA(k=3, maxIter=20, seed=1, optimizer="online", subsamplingRate=1.0).fit(counted)
    spark_topics = model.topicsMatrix().toArray().T
    ours, theirs = (fit(texts, t / t.sum(axis=1, keepdims=True)) for t in (weights, spark_topics))
    assert ours >= theirs * 1.01  # both are negative


def test_main_topic_follows_the_theme_and_takes_empty_texts(texts, counted):
    found = counted.select("id", main_topic(learn_topics(counted, 3, BUCKETS, 20, seed=1), seed=1).alias("m")).select("id", "m.*")
    rows = {r.id: r for r in found.collect()}
    assert len(rows) == len(texts) and (rows[0].topic, rows[0].weight) == (0, 0.0)
    long = [i for i, t in enumerate(texts) if sum(t.values()) > 20]
    assert len({((i - 1) % 3, rows[i].topic) for i in long}) == 3 and all(1 / 3 < rows[i].weight <= 1 for i in long)
    assert found.filter(F.col("topic").isNull()).isEmpty()
