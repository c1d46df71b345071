"""Mixing documents to target domain weights.

A classifier learned from a labelled table gives every document a soft membership in each domain.
Projected-gradient least squares then finds nonnegative rates, one per document, so that the expected
tokens of each domain match the targets.

* Null and empty texts have no tokens and the memberships of the labelled table as a whole.
* Rows without a label teach nothing; without any label every document keeps the rate 1.
* Domains that no document belongs to cannot be filled; the others are fitted as well as they can be.
* Repeated rows each have a rate; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged
from campaignflow.llm.text_model import add_fits, train, words

TARGETS = {"good": 0.80, "poor": 0.18, "toxic": 0.02}
#: At most this many labelled documents, chosen by a hash of their ids, train the classifier.
EXAMPLES = 20_000
#: Words of a text repeat each other's evidence, so a text counts as this many at most.
TEXT_WEIGHT = 60
ROUNDS = 25
TOLERANCE = 1e-3


def domain_of(quality: Column, toxic: Column) -> Column:
    """Domain of a labelled row, or null."""
    return F.when(toxic == 1, "toxic").when(quality == 1, "good").when(quality == 0, "poor")


def add_memberships(docs: DataFrame, labels: DataFrame, domains: list[str], examples: int = EXAMPLES) -> DataFrame:
    """(doc_id, tokens, m0, m1, ...): words of each document and its posterior for each of ``domains``.

    A column ``row`` of ``docs`` passes through.
    """
    kept = ["doc_id", *(c for c in docs.columns if c == "row")]
    sample = labels.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "domain").limit(examples)
    sample = staged(sample.select("doc_id", F.col("domain").alias("label")), "labelled")
    model = train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text"), words)
    seen = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    rows = add_fits(docs.select(*kept, "text"), model)
    weight = F.least("n_features", F.lit(TEXT_WEIGHT))
    scores = {c: F.get("fits", F.lit(k)) * weight + float(np.log(seen[c])) for k, c in enumerate(model.classes)}
    if not scores:
        return rows.select(*kept, F.col("n_features").alias("tokens"), *(F.lit(0.0).alias(f"m{k}") for k in range(len(domains))))
    top = F.array_max(F.array(*scores.values()))
    parts = {c: F.exp(s - top) for c, s in scores.items()}
    whole = F.aggregate(F.array(*parts.values()), F.lit(0.0), lambda a, b: a + b)
    members = [(parts[d] / whole if d in parts else F.lit(0.0)).alias(f"m{k}") for k, d in enumerate(domains)]
    return rows.select(*kept, F.col("n_features").alias("tokens"), *members)


def fit_rates(members: DataFrame, weights: list[float]) -> Column:
    """The rate of a row of ``members`` as a column expression.

    Each round is one grouped sum over all documents: the domains' expected tokens at the present
    rates. The gradient, scaled by the domains' overlap, gives a step for every document, and rates
    below zero are set to zero. A step that makes the fit worse is halved.
    """
    count = len(weights)
    m = [F.col(f"m{k}") for k in range(count)]
    overlap = [F.sum(F.col("tokens") * m[i] * m[j]) for i in range(count) for j in range(count)]
    first = members.agg(F.sum("tokens"), *overlap).first()
    tokens = float(first[0] or 0)
    rate, best = F.lit(1.0), None
    if not tokens or not any(first[1:]):
        return rate
    scale = np.linalg.pinv(np.array(first[1:], float).reshape(count, count) / tokens, rcond=1e-6)
    target = np.array(weights) / sum(weights)
    step = np.zeros(count)
    for _ in range(ROUNDS):
        moved = F.greatest(F.lit(0.0), rate - sum((m[k] * float(step[k]) for k in range(1, count)), m[0] * float(step[0])))
        sums = members.agg(*(F.sum(moved * F.col("tokens") * p) for p in m)).first()
        gap = np.array(sums, float) / tokens - target
        if best is None or np.linalg.norm(gap) < best:
            rate, best = moved, float(np.linalg.norm(gap))
            step = scale @ gap
        else:
            step = step / 2
        if best < TOLERANCE:
            break
    return rate


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """(doc_id, tokens, m0.., rate, copies) for every row of ``docs`` (doc_id, text, and row if it has one).

    ``labels`` has doc_id and domain; ``targets`` maps domains to their shares of all tokens.
    ``copies`` is the rate rounded up or down by a hash of the id, so that its mean is the rate.
    """
    members = staged(add_memberships(docs, labels, list(targets)), "memberships")
    rated = members.withColumn("rate", fit_rates(members, list(targets.values())))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    up = (chance < F.col("rate") - F.floor("rate")).cast("bigint")
    return rated.withColumn("copies", F.floor("rate") + up)


def read_domains(spark: SparkSession, warehouse: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents."""
    labels = read_corpus_table(spark, warehouse, "labels", "doc_id bigint, quality int, toxic int")
    return labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("domain"))


def mixing_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Domain memberships, rate and copies of every document for the default targets."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    mixed = mix(docs, read_domains(spark, warehouse), TARGETS)
    return mixed.select("doc_id", "tokens", *(F.col(f"m{k}").alias(f"p_{d}") for k, d in enumerate(TARGETS)), "rate", "copies")
