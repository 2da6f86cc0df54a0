"""Sharding against a plain search over all groups."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spillway.llm import sharding


def filled(sizes, capacity):
    """Shards needed when they are filled in turn."""
    shards, room = 1, capacity
    for size in sizes:
        if size > capacity:
            return len(sizes) + 1
        if size > room:
            shards, room = shards + 1, capacity
        room -= size
    return shards


def least_capacity(sizes, shards):
    """The smallest sum of neighbours that is enough, by trying all."""
    sums = sorted({sum(sizes[i:j]) for i in range(len(sizes)) for j in range(i + 1, len(sizes) + 1)})
    return next(c for c in sums if filled(sizes, c) <= shards)


@pytest.mark.parametrize("seed", range(2))
def test_cuts_give_the_smallest_possible_largest_shard(spark, seed):
    draw = random.Random(seed)
    groups = sorted({draw.randrange(2 ** draw.choice([20, 62])): draw.choice([1, 8, 300, 4000]) for _ in range(120)}.items())
    df = spark.createDataFrame(groups, "place long, size long")
    for shards in (1, 7):
        cuts = sharding.minimax_cuts(df, shards, summary_bits=3)
        load = Counter()
        for place, size in groups:
            load[sum(c <= place for c in cuts)] += size
        assert len(cuts) < shards and max(load.values()) == least_capacity([s for _, s in groups], shards)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("abcé \n", k=draw.randint(0, 300))) for _ in range(500)]
    texts += [draw.choice(texts) for _ in range(200)] + ["hot"] * 6000 + [None, "", "x" * 40_000]
    rows = [(draw.choice([i, i, i, 7, None]), t, "s", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, place string, shard int, size int").repartition(5)


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(docs):
    found = sharding.shard_documents(docs, summary_bits=5).collect()
    texts = docs.select("doc_id", "text").collect()
    expected = Counter((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    shards, load, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in found:
        shards[r.text_crc32].add(r.shard)
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # two groups have a shard of their own, the others share the rest evenly
    assert sorted(load) == list(range(24)) and load[0] == 66_000 and load[1] == 40_008
    rest = [load[s] for s in range(2, 24)]
    assert max(rest) - sum(rest) / len(rest) < 700


def test_empty_and_tiny_tables(docs):
    assert sharding.shard_documents(docs.limit(0)).collect() == []
    assert sorted(r.slot for r in sharding.shard_documents(docs.filter("text = 'hot'").limit(3)).collect()) == [0, 1, 2]


def test_written_shards_read_back_whole(spark, docs, tmp_dir):
    written = spark.read.parquet(sharding.write_shards(docs, f"{tmp_dir}/shards", shards=4, files_per_shard=2))
    assert Counter(map(tuple, written.drop("_shard").collect())) == Counter(map(tuple, docs.collect()))
    assert written.groupBy("text").agg(F.countDistinct("_shard").alias("n")).filter("n > 1").count() == 0
