"""Aggregations: ungrouped summaries, ordered string lists and the latest row of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row of named measures over the whole table (e.g. counts, sums, minima, maxima)."""
    return df.agg(*[expr.alias(name) for name, expr in measures.items()])


def string_agg(
    df: DataFrame, keys: Sequence[str], column: str, separator: str = ",", distinct: bool = True, out: str | None = None
) -> DataFrame:
    """Per key, the values of ``column`` in ascending order joined by ``separator``.

    Values are collected per key with map-side combining (a set when ``distinct``), sorted, then
    joined as text; the list holds one entry per value, however many rows carry it.
    """
    collect = F.collect_set if distinct else F.collect_list
    agg = df.groupBy(*keys).agg(F.sort_array(collect(column)).alias("__values"))
    return agg.select(
        *keys,
        F.size("__values").cast("long").alias("__count"),
        F.array_join(F.transform("__values", lambda v: v.cast("string")), separator).alias(out or f"{column}_list"),
    )


def latest_row(df: DataFrame, by: str, tie_break: Sequence[Column]) -> DataFrame:
    """The single row with the greatest ``by`` value, ties broken by ``tie_break`` (ascending).

    A top-1 merge of per-partition candidates: only one row per task reaches the final merge.
    """
    return df.orderBy(F.col(by).desc(), *tie_break).limit(1)
