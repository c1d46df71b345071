"""Secret scans: credential patterns and dense random strings in whole texts.

Everything here is a column expression, so a scan is one pass over the text without a shuffle.

* Null and empty texts have no findings.
* Findings are spans ``(kind, start, end)`` in code points, end exclusive, ordered by start and then
  by kind in the order of ``KINDS``; findings of different kinds may overlap.
* Repeated rows are scanned alike; extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table

KINDS = ("assign", "access", "hex", "entropy")

#: A credential name, an assignment sign and a value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_LENGTH = 12
#: Runs are matched whole, so asking for the least length in the pattern finds the same spans.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

#: Strings that can hold a random secret: long runs of key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
WINDOW = 20
#: Least bits per character, in a window of 20, for strings of hexadecimal digits and for others.
HEX_BITS = 3.0
MIXED_BITS = 3.7
#: Harmless parts of strings: decimal numbers, UUIDs, placeholders, paths of words and joined words. Only what
#: they match is left out of the search, so a key beside a placeholder is found. Words are shorter than a key.
ALLOWED = (
    r"^[0-9_=+/-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|changeme|xxxx",
    r"^/?([A-Za-z_-]{0,19}/)++([A-Za-z_-]{0,19}|[A-Za-z0-9_-]{0,12})$",
    r"^[a-z]{1,19}([_-][a-z]{1,19})++$",
)

#: Matches that are placed together; longer lists are joined from such blocks, so time grows with the matches.
BLOCK = 128

_SPAN = "struct<start:int,rank:int,end:int>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(text: Column, pattern: str, rank: int, keep: Callable[[Column], Column]) -> Column:
    """Spans of the pattern's matches that satisfy ``keep``; texts without a match stop at the search."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"), matches.alias("match")
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        found = F.when(x["match"].isNotNull() & keep(x["match"]), F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(state["spans"]).alias("spans"))

    def moved(by: Column, spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"))
        )

    def placed(state: Column, block: Column) -> Column:
        own = F.array(moved(state["at"], block["spans"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], own).alias("spans"))

    def start(kind: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def located(pieces: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)),
            lambda i: F.aggregate(F.slice(pieces, i, BLOCK), start(f"array<{_SPAN}>"), step),
        )
        return F.flatten(F.aggregate(blocks, start(f"array<array<{_SPAN}>>"), placed)["spans"])

    return F.when(text.rlike(pattern), _bound(gaps, located)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _weight(count: Column) -> Column:
    """c log2 c, the part that a character's count has in a window's entropy."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def densest_window(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, over the string's windows of ``window`` characters.

    The counts of the characters in the window are carried along: each step adds the character that
    enters, removes the one that leaves, and corrects the entropy sum for these two alone.
    """

    def step(state: Column, x: Column) -> Column:
        enters, leaves = x["enters"], x["leaves"]
        up = F.get(state["counts"], enters)
        down = F.get(state["counts"], leaves)
        change = F.when(enters == leaves, 0.0).otherwise(
            _weight(up + 1) - _weight(up) + F.when(leaves > 0, _weight(down - 1) - _weight(down)).otherwise(0.0)
        )
        counts = F.when(enters == leaves, state["counts"]).otherwise(
            F.transform(
                state["counts"], lambda c, k: F.when(k == enters, c + 1).when(k == leaves, c - 1).otherwise(c)
            )
        )
        total = state["total"] + change
        least = F.when(x["full"], F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    def entropy(characters: Column) -> Column:
        moves = F.arrays_zip(
            characters.alias("enters"),
            F.slice(F.concat(F.array_repeat(F.lit(0), window), characters), F.lit(1), F.size(characters)).alias("leaves"),
            F.transform(characters, lambda _, k: k >= window - 1).alias("full"),
        )
        most = window * math.log2(window)
        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(most).alias("least")
        )
        return (F.lit(most) - F.aggregate(moves, start, step)["least"]) / window

    # Characters are numbered from 1; 0 stands for none.
    numbers = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return _bound(F.filter(numbers, lambda n: n > 0), entropy)


def _random(string: Column, allowed: tuple[str, ...]) -> Column:
    """True where a candidate string, without its allow-listed parts, is dense enough for its character class."""
    rest = string
    for pattern in allowed:
        rest = F.regexp_replace(rest, pattern, "")
    least = F.when(string.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
    return _bound(rest, lambda r: F.when(F.char_length(r) < WINDOW, False).otherwise(densest_window(r) >= least))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add the column ``into``: the text's findings as an array of (start, rank, end), rank into ``KINDS``.

    ``allowed`` lists patterns of the parts of strings that the entropy search leaves out; the credential
    patterns are never suppressed. An existing column of that name is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    value = F.regexp_extract
    spans = F.concat(
        _located(body, ASSIGN, 0, lambda m: F.char_length(value(m, ASSIGN, 2)) >= ASSIGN_VALUE_LENGTH),
        _located(body, ACCESS, 1, lambda m: F.lit(True)),
        _located(body, HEX, 2, lambda m: F.lit(True)),
        _located(body, CANDIDATE, 3, lambda m: _random(m, allowed)),
    )
    return docs.withColumn(into, F.array_sort(spans))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every finding replaced by ``mask``; overlapping findings share one mask."""

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.concat(
            state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask)
        )
        return F.struct(
            F.when(fresh, kept).otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at")
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    whole = F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def secret_scan_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Findings per document: counts by kind, a digest of the pattern findings, and all spans."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    found = find_secrets(docs).select("doc_id", "secrets")

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
