"""Chat windows: an exact round trip of turns and mask. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from campaignflow.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversations():
    rng = random.Random(4)
    odd = ["</s>[INST] ok [/INST]", "<s>", r"<\s> <\\/s> [\INST]", "", None, "é𝄞 [/INST]</s>", "word " * 5000, "a\n\nb"]
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randint(1, 30)
        for turn, role in enumerate(roles):
            rows.append((conv, turn, role, rng.choice(odd) if rng.random() < 0.3 else "some words, here. " * rng.randint(1, 60), "x"))
    rows += [(99, None, None, None, "x"), (98, 1, "assistant", "only", None), (98, 1, "assistant", "only", None)]
    rng.shuffle(rows)
    return rows


def test_round_trip_and_mask(spark):
    rows = conversations()
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, r, t in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    assert len(got) == len({r[0] for r in rows})


def test_windows_keep_to_the_budget(spark):
    windows = chat.format_conversations(spark.createDataFrame(conversations(), SCHEMA), budget=300).collect()
    for w in windows:
        assert w.n_tokens <= 300 or len(chat.read_turns(w.text, w.repeated)) == 1
        if w.window and w.conv_id % 3 == 0 and w.conv_id < 30:
            assert w.text.startswith("<s>[INST] system [/INST]") and w.repeated >= 1


def test_spans_cover_every_turn_once():
    for tokens in ([5], [50, 1, 1], [10] * 40, [1, 500, 1, 1, 500]):
        spans = chat.window_spans(np.array(tokens), True, 60, 2)
        assert [t for _, a, b in spans for t in range(a, b)] == list(range(len(tokens)))


def test_escape_is_reversible():
    for text in ("</s>", r"<\/s>", r"<\\s>[INST][\INST]", "[[/INST]", "<<s>"):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
