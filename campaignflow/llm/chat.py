"""Chat formatting: training windows of a token budget, cut between turns, with a loss mask.

Prefix sums of the turns' tokens choose how many turns fit a window. Every later window starts with
the system turn and a limited number of earlier turns, which are context only: the mask covers each
assistant text exactly once over all windows of a conversation.

* Null texts and roles are written as empty ones. Turns of equal number keep the order role, text.
* A turn that alone exceeds the budget is kept whole in a window of its own.
* Repeated rows are turns of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.storage import staged

WINDOW_TOKENS = 1024
HISTORY_TURNS = 2
#: History may fill at most this share of a window.
HISTORY_SHARE = 0.25

#: The template of one turn. Its marks are also what is escaped inside texts and roles.
TURN = "<s>[INST] {role} [/INST]{text}</s>"
_MARK = r"([<\[])({slashes}\\*)(/?(?:s>|INST\]))"
_PLAIN, _ESCAPED = re.compile(_MARK.format(slashes="")), re.compile(_MARK.format(slashes=r"\\"))
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)

WINDOWS = (
    "conv_id bigint, window int, text string, repeated int, n_tokens bigint, "
    "loss array<struct<start:int,end:int>>"
)


def escape(text: str) -> str:
    """The text without template marks: each gets one more backslash after its first character."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return _ESCAPED.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks, a stand-in for a tokenizer's count, plus the turn's own marks."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 4


def window_spans(tokens: np.ndarray, system: bool, budget: int, history: int) -> list[tuple[int, int, int]]:
    """(first context turn, first new turn, end) of each window; the system turn comes on top.

    ``tokens`` holds the turns' counts; with ``system``, turn 0 is repeated in every later window.
    """
    sums = np.concatenate([[0], np.cumsum(tokens)])
    spans, at = [], 0
    while at < len(tokens):
        context = at
        fixed = int(tokens[0]) if system and at else 0
        while at and context > max(int(system), at - history) and sums[at] - sums[context - 1] <= HISTORY_SHARE * budget:
            context -= 1
        room = budget - fixed - (sums[at] - sums[context])
        end = max(at + 1, int(np.searchsorted(sums, sums[at] + room, side="right")) - 1)
        if sums[end] - sums[at] > room:  # a long turn goes without history
            context = at
        spans.append((context, at, end))
        at = end
    return spans


def format_conversations(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TURNS) -> DataFrame:
    """Windows of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window, text, repeated (leading turns that are context), n_tokens, and loss: the
    code point spans of ``text`` to learn from.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), count_tokens(F.col("text")).alias("tokens"))
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("conv_id", pa.int64()),
                ("window", pa.int32()),
                ("text", pa.string()),
                ("repeated", pa.int32()),
                ("n_tokens", pa.int64()),
                ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ]
        )
        for batch in batches:
            rows = [w for conv in batch.to_pylist() for w in _windows(conv["conv_id"], conv["turns"], budget, history)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return whole.mapInArrow(run, WINDOWS)


def _windows(conv_id: int, turns: list[dict], budget: int, history: int) -> Iterator[dict]:
    system = turns[0]["role"] == "system"
    tokens = np.array([t["tokens"] for t in turns])
    for number, (context, new, end) in enumerate(window_spans(tokens, system, budget, history)):
        shown = [0] * (system and new > 0) + list(range(context, end))
        pieces, loss, at = [], [], 0
        for k in shown:
            role, text = escape(turns[k]["role"]), escape(turns[k]["text"])
            piece = TURN.format(role=role, text=text)
            if k >= new and turns[k]["role"] == "assistant":
                to = at + len(piece) - len("</s>")
                loss.append({"start": to - len(text), "end": to})
            pieces.append(piece)
            at += len(piece)
        yield {
            "conv_id": conv_id,
            "window": number,
            "text": "".join(pieces),
            "repeated": len(shown) - (end - new),
            "n_tokens": int(tokens[shown].sum()),
            "loss": loss,
        }


def read_turns(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """(role, text) of a window's new turns, as they were before formatting."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)[repeated:]]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the windows back, and describe what they hold.

    Per conversation: the turns read back (count and digest), the text under the loss mask (length and
    digest) and the length of all its windows.
    """
    windows = staged(format_conversations(turns), "windows")
    window = F.struct("window", "text", "repeated", "loss")
    whole = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_digest(conv["conv_id"], conv["windows"]) for conv in batch.to_pylist()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return whole.mapInArrow(
        run,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _digest(conv_id: int, windows: list[dict]) -> dict:
    turns = [t for w in windows for t in read_turns(w["text"], w["repeated"])]
    learned = "".join(unescape(w["text"][s["start"] : s["end"]]) for w in windows for s in w["loss"])

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

    return {
        "conv_id": conv_id,
        "n_turns": len(turns),
        "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in turns)),
        "loss_chars": len(learned),
        "loss_sha256": digest(learned),
        "formatted_chars": sum(len(w["text"]) for w in windows),
    }
