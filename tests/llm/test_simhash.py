"""SimHash groups against an all-pairs comparison of plainly computed fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from campaignflow.llm import simhash
from campaignflow.llm.components import connected_components


def plain_print(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefÉß", k=rng.randint(1, 7))) for _ in range(300)]
    made = [None, "", " \t\n", "One", "one", "two words", "A\x0bB\x0cc d e"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(5, 400))
        made.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            near = base[:]
            near[rng.randrange(len(near))] = "changed"
            made.append("\n".join(near))
    made.append("long " * 150000 + "text")
    return made + made[7:12]


def test_groups_match_all_pairs(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, component string")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = [plain_print(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(range(len(texts)), near)


def test_tiles_find_every_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 700, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, k, False)) for k in rng.integers(0, 7, 700)], np.uint64)
    for left, right in ((np.concatenate([base, base ^ flips]), None), (base, base ^ flips)):
        linked = simhash.link_fingerprints(left, right, 4)
        every = left if right is None else np.concatenate([left, right])
        close = np.bitwise_count(every[:, None] ^ every) <= 4
        if right is not None:
            close[: len(left), : len(left)] = close[len(left) :, len(left) :] = False
        want = components(range(len(every)), zip(*map(list, np.nonzero(close)), strict=True))
        assert {i: int(r) for i, r in enumerate(linked.roots)} == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(500, 100 + i) for i in range(80)] + [(7000, 7000), (500, 100)]
    links = spark.createDataFrame(chain + star, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in [500, *range(101, 180)]}


def test_rows_without_an_id_are_linked_with_nothing(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (3, text), (1 << 60, text), (None, "other words"), (3, text)], "doc_id bigint, text string")
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, None), (None, None), (3, 3), (3, 3), (1 << 60, 3)], key=str)
