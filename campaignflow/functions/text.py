"""Text helpers: SQL ``LIKE`` patterns for names, and cleaning of coded values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_regex(pattern: str) -> re.Pattern[str]:
    """SQL ``LIKE`` pattern as a regular expression: ``%`` any run, ``_`` any one character."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return re.compile("".join(parts), re.DOTALL)


def name_like(name: str, pattern: str) -> bool:
    """Case-sensitive SQL ``LIKE`` test of a name (used on schema names, not on data)."""
    return like_regex(pattern).fullmatch(name) is not None


def remove_all(text: Column, *tokens: str) -> Column:
    """``text`` with every occurrence of each token removed, in order."""
    out = text
    for token in tokens:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def null_if_empty(text: Column) -> Column:
    """Empty text as NULL."""
    return F.nullif(text, F.lit(""))


def backfill_when(value: Column, fallback: Column, condition: Column) -> Column:
    """``fallback`` where ``value`` is NULL and ``condition`` holds; otherwise ``value`` unchanged.

    Only NULL counts as missing here: a placeholder such as ``NONE`` is kept.
    """
    return F.when(value.isNull() & condition, fallback).otherwise(value)
