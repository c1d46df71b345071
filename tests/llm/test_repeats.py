"""Repeated strings against a plain search of every 100-byte window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from campaignflow.llm import repeats


def plain(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[doc] = (len(data), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(6)

    def fresh(n):
        return "".join(rng.choices("abcdeé \n\0", k=n))

    shared = [fresh(n) for n in (95, 99, 100, 101, 160, 400)]
    made = [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "ab" * 300]
    for _ in range(120):
        made.append("".join(rng.choice(shared) if rng.random() < 0.5 else fresh(rng.randint(0, 250)) for _ in range(rng.randint(1, 6))))
    made += [made[20], made[21], made[20] + "x"]
    rng.shuffle(made)
    return list(enumerate(made))


@pytest.mark.parametrize("anchor_rows", [4096, 7])
def test_removed_bytes_match_plain_search(spark, monkeypatch, docs, anchor_rows):
    monkeypatch.setattr(repeats, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(repeats, "BUCKET_ROWS", 500)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, spans string")
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(df).collect()}
    assert got == plain(docs)


def test_anchors_do_not_depend_on_chunks(monkeypatch):
    text = random.Random(1).randbytes(5000)
    whole = repeats.anchors(text)
    monkeypatch.setattr(repeats, "_CHUNK", 700)
    parts = repeats.anchors(text)
    assert set(whole[1]) == set(parts[1])
    assert sum(whole[3] - whole[2] + 1) == sum(parts[3] - parts[2] + 1) == 4901


def test_suffix_sort_equals_byte_sort():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (700, 100)).astype(np.uint8)
    rows[300:] = rows[rng.integers(0, 300, 400)]
    rows[500:, 60:] = 0
    order, common = repeats.HashedSuffixes(rows).sort()
    assert [bytes(r) for r in rows[order]] == sorted(bytes(r) for r in rows)
    assert all((rows[order[k], : common[k]] == rows[order[k - 1], : common[k]]).all() for k in range(1, 700))


def test_repeated_rows_and_null_ids_keep_their_text(spark):
    rng = random.Random(4)
    one, two, three = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))  # made up for the test
    rows = [(7, one), (7, one), (7, two), (9, two), (None, three), (None, three), (None, one), (None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got)
    assert kept == sorted([(7, one), (7, one), (7, two), (9, ""), (0, three), (0, three), (0, ""), (0, "")])


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
