"""Row changes as new table versions: update-only merge, conditional update and delete.

Plain Parquet tables cannot be updated in place, so each operator returns the table's next
version as a DataFrame, to be written to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignflow.operators.joins import split_by_keys


class MergeConflict(ValueError):
    """One target key has several different source values."""


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    candidates: Column | None = None,
    changed_col: str | None = None,
) -> DataFrame:
    """Update-only merge: matched target rows take the source's ``columns``, even NULL values.

    NULL keys never match, nothing is inserted or deleted, and source rows equal in key and
    values count once; a key with two different values raises :class:`MergeConflict`.

    Only target rows with every key present (and, if given, satisfying ``candidates``, a
    predicate every matching row must meet) whose key may be in the source take part in the join;
    all other rows pass through without being shuffled. ``changed_col`` adds a flag for rows whose values changed.
    """
    src = source.select(*keys, *columns).dropna(subset=list(keys)).dropDuplicates()
    conflict = src.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if conflict:
        shown = {k: conflict[0][k] for k in keys}
        raise MergeConflict(f"several source values for key {shown}")
    renamed = src.select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"__new_{c}") for c in columns],
        F.lit(True).alias("__matched"),
    )
    eligible = F.lit(True)
    for k in keys:
        eligible = eligible & F.col(k).isNotNull()
    if candidates is not None:
        eligible = eligible & F.coalesce(candidates, F.lit(False))
    part, unmatched = split_by_keys(target.filter(eligible), src, keys)
    rest = target.filter(~eligible).unionByName(unmatched)
    joined = part.join(renamed, list(keys), "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out_cols = [
        F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    if changed_col:
        differs = F.lit(False)
        for c in columns:
            differs = differs | ~F.col(f"__new_{c}").eqNullSafe(F.col(c))
        out_cols.append((matched & differs).alias(changed_col))
        rest = rest.withColumn(changed_col, F.lit(False))
    return joined.select(*out_cols).unionByName(rest)


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column | None = None) -> DataFrame:
    """Set columns on rows meeting ``predicate`` (all rows when it is None); a NULL test leaves rows as they are."""
    out = {}
    for name, value in assignments.items():
        out[name] = value if predicate is None else F.when(F.coalesce(predicate, F.lit(False)), value).otherwise(F.col(name))
    return df.withColumns(out)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows meeting ``predicate``; a NULL test keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))
