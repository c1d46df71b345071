"""Embedding groups against an all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from campaignflow.llm import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int, home string"


def plain(rows, least=0.93):
    unit = {}
    for i, v, label, *_ in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.zeros(8)
            x[: len(v)] = np.array(v, np.float32).astype(float)
            unit[i] = (x / np.linalg.norm(x), label)
    near = {i: [j for j in unit if j != i and i in unit and unit[i][1] == unit[j][1] and unit[i][0] @ unit[j][0] >= least] for i, *_ in rows}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


@pytest.mark.parametrize("block", [4096, 40])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(120):
        base = rng.normal(size=8)
        for _ in range(rng.integers(1, 5)):
            rows.append((base + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])).tolist())
    rows = [(i, v, int(rng.integers(0, 3)), "x") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0] + [0.0] * 6, [3e38] * 8]
    rows += [(1000 + i, v, 1, None) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain(rows)


def test_empty_and_unusable_tables(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = embeddings.near_duplicate_vectors(spark.createDataFrame([(4, None, 1, "x")], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(4, 0, 4, True)]


def test_rows_without_an_id_link_with_nothing(spark):
    rows = [(None, [1.0, 2.0], 1, "x"), (4, [1.0, 2.0], 1, "x"), (6, [1.0, 2.0], 1, "x"), (None, None, None, None)]
    found = [tuple(r) for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([(None, 0, None, True)] * 2 + [(4, 1, 4, True), (6, 1, 4, False)], key=str)
