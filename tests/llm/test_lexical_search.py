"""Ranked lexical search against a plain scorer."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from campaignflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(docs, items, best=10):
    """Every document's score for every item, without any index."""
    counts = [(d, Counter(TERM.findall((t or "").translate(UPPER)))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, own in counts:
            m = 100 - 75 + 75 * sum(own.values()) * n_docs // n_terms
            score = 0
            for term in TERM.findall((text or "").translate(UPPER)):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += w * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        ranked = sorted(scored)[:best]
        rows += [(item_id, k + 1, d, -s) for k, (s, _, d) in enumerate(ranked)]
    return rows


def found(spark, docs, items):
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    return sorted(map(tuple, lexical_search.search(frame, asked).collect()))


def test_equals_a_plain_scorer(spark):
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(400)] + ["Été", "ÉTÉ", "x-1"]
    docs = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40, 300])))) for k in range(300)]
    docs += [(1000 + k, docs[7][1]) for k in range(20)] + [(2000, None), (2001, "!!")]
    # The last item has over 64 different terms.
    items = [(k, " ".join(rng.choices(vocabulary, k=12))) for k in range(15)] + [(90, " ".join(sorted(set(vocabulary))))]
    assert found(spark, docs, items) == sorted(plain_ranking(docs, items))


def test_ties_nulls_and_empty_tables(spark):
    docs = [(None, "red fox"), (5, "red fox"), (3, "Red, FOX"), (9, "blue"), (8, "blue"), (7, "blue"), (4, None)]
    result = found(spark, docs, [(1, "fox"), (1, "fox"), (2, None), (3, "!")])
    assert [r[:3] for r in result] == [(1, 1, 3), (1, 2, 5), (1, 3, None)]
    assert [r[:3] for r in found(spark, docs, [(None, "blue")])] == [(None, 1, 7), (None, 2, 8), (None, 3, 9)]
    assert found(spark, [], [(1, "fox")]) == []
    assert found(spark, docs, []) == []
