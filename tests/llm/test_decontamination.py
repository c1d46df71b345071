"""Benchmark phrases found through the index against a plain search of every document."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from campaignflow.llm import decontamination as dec


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        ws = words(body)
        for s in range(max(1, len(ws) - 12) if ws else 0):
            run = ws[s : s + 13]
            for p in range(len(own) - len(run) + 1):
                if own[p : p + len(run)] == run:
                    hit |= set(range(p, p + len(run)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    vocabulary = ["the", "of", "É", "é", "Zürich", "a1", "x𝄞"] + ["".join(rng.choices("abcde", k=3)) for _ in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(10, 40)))) for i in range(12)]
    items += [(20, None), (21, " .. "), (22, "rareword"), (23, "the the of"), (5, items[5][1]), (24, items[3][1].upper()), (25, "unseenword the")]
    texts = [None, "", "?", "rareword", "THE the, of the the of RAREWORD"]
    for _ in range(60):
        body = rng.choices(vocabulary, k=rng.randint(1, 300))
        for _ in range(rng.randint(0, 3)):
            ws = words(rng.choice(items)[1])
            a = rng.randint(0, len(ws))
            body[rng.randint(0, len(body)) : 0] = ws[a : a + rng.randint(5, 30)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(body))
    texts.append("the of " * 30000 + items[0][1])
    return list(enumerate(texts)), items


def test_hits_match_plain_search(spark, tmp_path, tables):
    docs, items = tables
    spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, term string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in dec.decontamination_job(spark, str(tmp_path)).collect()}
    assert got == {i: plain(t, items) for i, t in docs}


def test_proximity_allows_small_shifts(spark):
    docs = spark.createDataFrame([(1, "q alpha x beta"), (2, "alpha beta"), (3, "alpha 1 2 3 4 beta"), (4, "beta")], "doc_id bigint, text string")
    phrases = dec.phrases_of(spark.createDataFrame([(1, "alpha beta")], "item_id bigint, text string"))
    terms = dec.rarest_terms(docs, phrases)
    near = dec.proximity_matches(dec.build_index(docs, terms), terms, 2)
    assert sorted(r.doc_id for r in near.collect()) == [1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert dec.flag_contaminated(docs, items).collect() == []
    one = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    assert [r.n_hit for r in dec.flag_contaminated(one, items).collect()] == [0]
