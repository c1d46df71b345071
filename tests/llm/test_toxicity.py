"""Toxicity scores: the block search against all examples, and held-out accuracy on built rows."""

from __future__ import annotations

import os
import random

import numpy as np

from campaignflow.llm import toxicity


def test_block_search_equals_full_search():
    rng = np.random.default_rng(2)
    vectors = []
    for i in range(500):
        terms = np.sort(rng.choice(60, rng.integers(1, 8), False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((i, int(rng.integers(0, 2)), terms, weights / np.linalg.norm(weights)))
    index = toxicity.ExampleIndex.build(vectors, 60)
    dense = np.zeros((500, 60))
    for i, _, terms, unit in vectors:
        dense[i, terms] = unit
    for i, _, terms, unit in vectors[:60]:
        cosines = dense @ dense[i]
        cosines[i] = -1
        want = sorted(cosines[cosines > 0])[::-1][:15]
        others = [c for c, other, _ in index.nearest(terms, unit, 16) if other != i]
        assert np.allclose(others[:15], want)


def test_texts_searched_together_find_the_same_as_alone():
    rng = np.random.default_rng(4)
    vectors = []
    for i in range(1500):
        terms = np.sort(rng.choice(90, rng.integers(1, 12), False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((i, int(i % 5 == 0), terms, weights / np.linalg.norm(weights)))
    index = toxicity.ExampleIndex.build(vectors, 90)
    texts = [(terms, unit) for _, _, terms, unit in vectors[:70]] + [(np.zeros(0, np.int64), np.zeros(0))]
    together = index.nearest_to_all(texts, 15)
    assert [[i for _, i, _ in near] for near in together] == [[i for _, i, _ in index.nearest(*text, 15)] for text in texts]
    assert together[-1] == [] and all(len(near) == 15 for near in together[:-1])


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(2000)]
    marks = ["vileword", "nastyword", "meanword"]  # made up for the test
    rows = [(i, " ".join(rng.choices(words, k=60) + (rng.choices(marks, k=3) if i % 8 == 0 else []))) for i in range(1200)]
    rows += [(5000, None), (5001, ""), (5002, "vileword " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(600)] + [(601, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == (i % 8 == 0) for i in range(600, 1200))
    assert got[5000] == got[5001] < 0.3 <= got[5002]


def test_toxic_words_of_few_examples_count(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    marks = [f"vile{k}" for k in "abcdefghijkl"]  # made up for the test; each stands in four examples
    rows = [(i, " ".join(rng.choices(words, k=30) + ([marks[i // 8 % 12]] * 2 if i % 8 == 0 else []))) for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(384)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((got[i] >= toxicity.TOXIC_FROM) == (i % 8 == 0) for i in range(384, 480))


def test_tables_without_examples(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, none).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(docs.limit(0), none).collect() == []


def test_held_out_quarter_of_the_corpus(spark, medium):
    tables = os.path.join(os.path.dirname(medium), "sf0.1")  # smaller tables have too few toxic examples to learn from
    scored = toxicity.toxicity_job(spark, tables).where("held_out")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).where("toxic is not null")
    rows = scored.join(labels, "doc_id").select("predicted", "toxic").collect()
    caught = sum(r.predicted for r in rows if r.toxic) / max(1, sum(r.toxic for r in rows))
    false = sum(r.predicted for r in rows if not r.toxic) / max(1, sum(1 - r.toxic for r in rows))
    assert caught >= 0.8 and false <= 0.05, (caught, false)


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, "bad" if i % 2 else "good", "x") for i in range(40)], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert got[1] > 0.9 > 0.1 > got[2]
