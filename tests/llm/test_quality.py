"""Quality rules: held-out accuracy, compiled rules and odd rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from campaignflow.llm import quality
from campaignflow.llm.quality import Rule, RuleModel

TREE = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 10.0)
   If (feature 1 <= 0.5)
    Predict: 0.0
   Else (feature 1 > 0.5)
    Predict: 1.0
  Else (feature 0 > 10.0)
   If (feature 0 <= 20.5)
    Predict: 1.0
   Else (feature 0 > 20.5)
    Predict: 0.0
"""


def test_paths_become_rules():
    rules = {str(r) for r in quality.tree_paths(TREE, ["size", "share"])}
    assert rules == {
        "size <= 10",
        "share <= 0.5 and size <= 10",
        "share > 0.5 and size <= 10",
        "size > 10",
        "size <= 20.5 and size > 10",
        "size > 20.5",
    }


def test_compiled_rules_on_odd_rows(spark):
    model = RuleModel({Rule((("characters", ">", 3.0),)): 2.0, Rule((("capitals", ">", 0.5), ("digits", "<=", 0.0))): -1.0}, 0.5)
    rows = [(1, None, 9), (2, "", 9), (3, "AB", 9), (4, "ÀÉÎÕ", 9), (5, "ab " * 400_000, 9), (5, "Ab1C", 9)]
    docs = spark.createDataFrame(rows, "id int, text string, characters int")
    found = [(r["id"], r["characters"], r["score"]) for r in quality.score_quality(docs, model).collect()]
    expected = [0.5, 0.5, -0.5, 1.5, 2.5, 2.5]
    assert [f[:2] for f in found] == [(r[0], 9) for r in rows]
    assert [f[2] for f in found] == pytest.approx([1 / (1 + math.exp(-x)) for x in expected])


def test_labels_of_one_kind(spark):
    assert quality.learn_rules(spark.createDataFrame([], "text string, good int")).weights == {}
    alike = quality.learn_rules(spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("c", None)], "text string, good int"))
    docs = spark.createDataFrame([("a",)], "text string")
    assert quality.score_quality(docs, alike).first()["score"] == pytest.approx(3.5 / 4)


def test_held_out_accuracy(spark, medium):
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    scored = quality.quality_job(spark, medium)
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    assert scored.count() == spark.read.parquet(os.path.join(medium, "documents.parquet")).count()
