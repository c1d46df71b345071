"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from campaignflow.llm import collocations
from campaignflow.llm.storage import staged

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(docs, least, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    rows = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    inside[phrase[at : at + size]] = max(inside[phrase[at : at + size]], a)
        ranked = []
        for phrase, a in candidates.items():
            if inside[phrase] >= a:
                continue
            cuts = [(1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def mined(spark, docs, **limits):
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    return sorted(map(tuple, collocations.mine_collocations(frame, **limits).collect()))


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "Été", "ÉTÉ", "a b", "to", "be"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\r\n", "\x0b", " ! "]
    docs = []
    for k in range(400):
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([0, 1, 8, 60])))
        docs.append((rng.choice(["en", "fr", None]), text + (" it was the best of times" if k % 3 else "")))
    docs += [("en", None), ("en", "so so so so so so so so"), ("en", "so so so")] * 4
    assert mined(spark, docs, least=6) == plain_collocations(docs, 6, 2000)
    assert mined(spark, docs, least=6, first=7) == plain_collocations(docs, 6, 7)


def test_empty_and_rare(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("en", "too few words here"), ("en", None)]) == []


def test_one_long_text_is_joined_in_slices(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 7)
    docs = [("en", "to be or not to be " * 9), ("en", "be or"), ("en", "not to be, or not to"), (None, "to be or not")] * 2
    assert mined(spark, docs, least=2) == plain_collocations(docs, 2, 2000)


def test_joining_a_large_batch_takes_little_memory():
    count = 2_000_000
    places = np.arange(count, dtype=np.int32) % 200
    batch = collocations._relation(places, np.arange(count) % 1000, np.arange(0, count + 1, 200))
    tracemalloc.start()
    pairs = sum(len(collocations.pair_keys(first, second)) for _, first, second in collocations._joined(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == count - count // 200
    assert peak < 40e6


def test_parts_of_a_phrase_are_sent_once(spark):
    docs = spark.createDataFrame([("en", "to be or not to be")] * 400, "lang string, text string").repartition(8)
    words = collocations._numbered(collocations.count_words(docs))
    relation = staged(collocations.word_occurrences(docs, words), "occurrences")
    pairs = collocations.count_pairs(relation)
    assert relation.select("share").distinct().count() > 1
    assert pairs.count() == collocations.phrase_parts(pairs, relation).count() == 4
