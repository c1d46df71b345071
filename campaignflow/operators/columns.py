"""Column selection and fixed layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignflow.functions.text import name_like


def columns_not_like(columns: Sequence[str], exclude: Sequence[str], keep: Sequence[str] = ()) -> list[str]:
    """Names whose upper-cased form matches none of the ``exclude`` LIKE patterns.

    ``_`` is a wildcard as in SQL, so ``ST_%`` also drops ``STATUS``; ``keep`` names exceptions.
    """
    keep_upper = {k.upper() for k in keep}
    return [
        c for c in columns
        if c.upper() in keep_upper or not any(name_like(c.upper(), p.upper()) for p in exclude)
    ]


def select_by_pattern(df: DataFrame, exclude: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``df`` without the columns whose upper-cased name is LIKE one of ``exclude``; order kept."""
    return df.select(*columns_not_like(df.columns, exclude, keep))


def conform_layout(df: DataFrame, layout: StructType | str, values: Mapping[str, Column] | None = None) -> DataFrame:
    """Map rows onto a fixed layout in one ``select``.

    Each layout column takes, in order of preference, an expression from ``values``, the
    same-named column of ``df``, or a NULL; all are cast to the layout's type.
    """
    schema = StructType.fromDDL(layout) if isinstance(layout, str) else layout
    values = dict(values or {})
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in values:
            expr = values[field.name]
        elif field.name.lower() in present:
            expr = F.col(present[field.name.lower()])
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)
