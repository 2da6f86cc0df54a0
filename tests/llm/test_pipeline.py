"""Every stage of the corpus pipeline against a plain version, on a few dozen documents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spillway.session import materialize


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What goes into each stage and what comes out of the last."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(300)]
    good = [" ".join(draw.choices(words, k=draw.randint(5, 300))) for _ in range(60)]
    bad = [" ".join(w + "%%%" for w in draw.choices(words, k=80)) for _ in range(40)]
    copies = [good[0].replace(" ", " \n", 3), good[1], good[2] + " end", None, "", " "]
    rows = [(i, t, f"s{i % 3}", int(t in bad)) for i, t in enumerate(good + bad + copies)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int").select("doc_id", "text", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(t not in bad)) for i, t, *_ in rows[:100]], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], folder), "stage")[0])
    return [[r.asDict() for r in t.collect()] for t in tables], {t for t in bad}


def texts(rows):
    return {r["doc_id"]: r["text"] for r in rows}


def test_classifier_drops_the_bad_documents(stages):
    (before, after, *_), bad = stages
    assert {i for i, t in texts(before).items() if t in bad}.isdisjoint(texts(after))
    assert len(texts(before).keys() - texts(after).keys()) <= len(bad) + 3  # texts without words may go either way


def test_one_document_of_each_text_stays(stages):
    before, after = map(texts, stages[0][1:3])
    first = {}
    for i in sorted(before):
        first.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", before[i] or ""), i)
    assert set(after) == set(first.values())


def test_sequences_hold_every_token_of_the_mix(stages):
    before, pieces = stages[0][4:]
    bpe = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = Counter()
    for r in before:
        tokens[r["doc_id"]] += len(bpe.encode(r["text"], add_special_tokens=False).ids) + 1
    packed = Counter()
    for p in pieces:
        packed[p["doc_id"]] += p["length"]
    assert packed == tokens
