"""Mixing rates: expected domain tokens must match their targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from campaignflow.llm import mixing


def test_expected_tokens_match_targets(spark):
    rng = random.Random(3)
    kinds = {"good": "lamp desk chair", "poor": "zap zip zop", "toxic": "grr brr trr"}
    rows = [(i, k, " ".join(rng.choices(kinds[k].split() + ["the", "of"], k=rng.randint(5, 80)))) for i, k in enumerate(rng.choices(list(kinds), [6, 3, 1], k=600))]
    docs = spark.createDataFrame([(i, t, "x") for i, _, t in rows] + [(900, None, "x"), (901, "", None)], "doc_id bigint, text string, rate string")
    labels = spark.createDataFrame([(i, k) for i, k, _ in rows[:200]] + [(300, None)], "doc_id bigint, domain string")
    mixed = mixing.mix(docs, labels, {"good": 0.5, "poor": 0.45, "toxic": 0.05})
    sums = mixed.agg(F.min("rate"), F.count("*"), F.sum("tokens"), *(F.sum(F.col("rate") * F.col("tokens") * F.col(f"m{k}")) for k in range(3))).first()
    assert sums[0] >= 0 and sums[1] == 602
    assert [s / sums[2] for s in sums[3:]] == pytest.approx([0.5, 0.45, 0.05], abs=0.002)
    copied = mixed.agg(F.sum("copies"), F.sum("rate")).first()
    assert copied[0] == pytest.approx(copied[1], rel=0.1)


def test_tables_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, domain string")
    assert [r.rate for r in mixing.mix(docs, none, mixing.TARGETS).collect()] == [1.0, 1.0]
    assert mixing.mix(docs.limit(0), none, mixing.TARGETS).collect() == []
