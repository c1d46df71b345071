"""Join operators.

Broadcasts are only used for sides whose row count has been checked; anything larger is left to
a shuffle join, where adaptive execution can still switch strategy at run time. Rows whose join
key is NULL can never match, so the outer and anti joins spread them over many shuffle partitions
instead of piling them into the one partition that NULL hashes to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 250_000
# Shuffle partitions that rows with a NULL join key are spread over.
NULL_KEY_SPREAD = 64

# A key with at least this share of all rows is heavy: one task would do the work of many. Keys of few rows
# are never worth spreading.
HEAVY_SHARE = 0.01
HEAVY_ROWS = 5_000
# Shuffle partitions that the rows of a heavy key are spread over.
HEAVY_KEY_SPREAD = 64
# Keys that the sketch for heavy ones keeps track of.
_TRACKED_KEYS = 4096

# Size of the bit table that tells which rows may have a key of a set: 2^26 bits, 64 in a row, whatever the set.
_KEY_BITS = 26

_SPREAD = "__null_spread"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small; unchanged (shuffled) otherwise."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hashed_side(attributes: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``attributes`` of few rows as they are; larger ones marked to be joined through hash tables, one a task.

    Wide facts are then shuffled only; a merge join would also sort them, and spill most of them to disk.
    """
    return attributes if fits_broadcast(attributes, max_rows) else attributes.hint("shuffle_hash")


def split_by_keys(df: DataFrame, keyed: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that may have the ``keys`` of a row of ``keyed``, and all other rows.

    The keys reach the tasks as a bit table of fixed size, so no row of ``df`` is shuffled. Wide rows that a
    join would leave as they are can thus pass it by. No row with one of the keys is among the others, where
    NULL counts as a value; a few rows without one are in the first part. Keys whose types differ between the
    two sides cannot be told apart this way, and then the first part is all of ``df``.
    """
    if any(df.schema[k].dataType != keyed.schema[k].dataType for k in keys):
        return df, df.where(F.lit(False))
    slot = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _KEY_BITS)
    word, place = F.shiftright(slot, 6), (slot % 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    table = F.broadcast(keyed.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits")))
    found = (word == F.col("__word")) & (F.getbit("__bits", place) == 1)
    return df.join(table, found, "left_semi"), df.join(table, found, "left_anti")


def _with_spread(df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] | None) -> DataFrame:
    """Add a salt that is 0 for rows with full keys and 1..N for rows with a NULL key."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    cols = [F.col(c) for c in (spread_by or df.columns)]
    salt = F.pmod(F.xxhash64(*cols), F.lit(NULL_KEY_SPREAD)) + 1
    return df.withColumn(_SPREAD, F.when(any_null, salt).otherwise(F.lit(0)))


def _salted_match(left_key: Column, left_salt: Column, right_key: Column, right_salt: Column) -> Column:
    """Equality of (key, salt) as one value, so that the shuffle hashes the salt too."""
    return F.struct(left_key.alias("key"), left_salt.alias("salt")) == F.struct(right_key.alias("key"), right_salt.alias("salt"))


def _keyed(df: DataFrame) -> DataFrame:
    """Add the salt column with 0, the value every row with a full key carries."""
    return df.withColumn(_SPREAD, F.lit(0))


def heavy_keys(df: DataFrame, key: str, share: float = HEAVY_SHARE) -> tuple[int, list]:
    """Number of rows, and the non-NULL keys that hold at least ``share`` of them (and ``HEAVY_ROWS``).

    One pass over the key column with a frequency sketch of fixed size, which combines before the shuffle.
    The sketch never misses a key of that share, as it tracks far more keys than there can be.
    """
    most = int(1 / share)
    top = F.expr(f"approx_top_k(`{key}`, {most}, {max(_TRACKED_KEYS, 4 * most)})")
    rows, found = df.agg(F.count(F.lit(1)), top).first()
    return rows, [f["item"] for f in found or [] if f["item"] is not None and f["count"] >= max(HEAVY_ROWS, share * rows)]


def enrich_left(
    facts: DataFrame,
    attributes: DataFrame,
    fact_key: str,
    attribute_key: str,
    spread_by: Sequence[str] | None = None,
    heavy: Sequence = (),
) -> DataFrame:
    """Left equi-join of facts to attributes (one row per key); unmatched facts get NULLs.

    A column name present on both sides is an error, as in an unqualified select list. Facts of the
    ``heavy`` keys (see :func:`heavy_keys`) are spread over many partitions, each with its own copy of the
    key's attributes.
    """
    clash = set(facts.columns) & set(attributes.columns)
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")
    left = _with_spread(facts, [fact_key], spread_by)
    right = _keyed(attributes)
    if heavy:
        part = F.pmod(F.xxhash64(*(spread_by or facts.columns)), F.lit(HEAVY_KEY_SPREAD))
        left = left.withColumn(_SPREAD, F.when(F.col(fact_key).isin(list(heavy)), part).otherwise(F.col(_SPREAD)))
        last = F.when(F.col(attribute_key).isin(list(heavy)), HEAVY_KEY_SPREAD - 1).otherwise(0)
        right = right.withColumn(_SPREAD, F.explode(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"))))
    cond = _salted_match(left[fact_key], left[_SPREAD], right[attribute_key], right[_SPREAD])
    joined = left.join(right, cond, "left")
    return joined.select(*[left[c] for c in facts.columns], *[right[c] for c in attributes.columns])


def lookup_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    dim_filter: Column | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join to a dimension with a predicate inside ``ON``: facts failing it keep NULLs.

    The predicate is applied to the dimension before the join, never to the joined rows.
    """
    d = dim.filter(dim_filter) if dim_filter is not None else dim
    d = checked_broadcast(d, max_rows)
    return facts.join(d, facts[fact_key] == d[dim_key], "left")


def exclude_keys(
    df: DataFrame,
    excluded: DataFrame,
    key: str,
    excluded_key: str | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``df`` whose key is not a non-NULL key of ``excluded``; NULL keys stay."""
    ek = excluded_key or key
    keys = excluded.select(F.col(ek).alias("__excluded_key")).filter(F.col("__excluded_key").isNotNull()).distinct()
    left = _with_spread(df, [key], spread_by)
    right = keys.withColumn(_SPREAD, F.lit(0))
    cond = _salted_match(left[key], left[_SPREAD], right["__excluded_key"], right[_SPREAD])
    return left.join(right, cond, "left_anti").drop(_SPREAD)


def flag_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    flag: str,
    other_key: str | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row's key is a non-NULL key of ``keys_df``. Row count is kept."""
    ok = other_key or key
    keys = (
        keys_df.select(F.col(ok).alias("__flag_key"))
        .filter(F.col("__flag_key").isNotNull())
        .distinct()
        .withColumn(_SPREAD, F.lit(0))
        .withColumn(flag, F.lit(True))
    )
    left = _with_spread(df, [key], spread_by)
    cond = _salted_match(left[key], left[_SPREAD], keys["__flag_key"], keys[_SPREAD])
    out = left.join(keys, cond, "left")
    return out.select(*[left[c] for c in df.columns], F.coalesce(keys[flag], F.lit(False)).alias(flag))


def tag_snapshot(facts: DataFrame, catalog: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """Pair every fact with each catalog row whose trimmed name has the date at characters 23-28.

    No matching catalog row gives no rows; two matching rows double them. The few catalog rows of one
    date are read first and exploded from a literal array, so the facts are scanned once.
    """
    types = dict(catalog.dtypes)
    matching = catalog.select("table_name", "created_date").filter(
        F.substring(F.trim(F.col("table_name")), 23, 6) == F.lit(suffix_of(snapshot_date))
    )
    names = [
        F.struct(
            F.lit(row["table_name"]).cast(types["table_name"]).alias("table_name"),
            F.lit(row["created_date"]).cast(types["created_date"]).alias("created_date"),
        )
        for row in matching.collect()
    ]
    empty = F.array().cast(f"array<struct<table_name:{types['table_name']},created_date:{types['created_date']}>>")
    tagged = facts.withColumn("__archive", F.explode(F.array(*names) if names else empty))
    return tagged.withColumns({c: F.col(f"__archive.{c}") for c in ("table_name", "created_date")}).drop("__archive")


def lookup_previous_key(df: DataFrame, key: str, value: str, out: str, default=0) -> DataFrame:
    """Add ``out``: ``value`` of the row whose ``key`` is one lower, or ``default`` if none.

    A self-join on ``key - 1``, which stays right when the keys have gaps (``lag`` would not).
    """
    prev = df.select((F.col(key) + 1).alias("__next_key"), F.col(value).alias("__prev_value"))
    joined = df.join(prev, df[key] == prev["__next_key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(prev["__prev_value"], F.lit(default)).alias(out))


def snapshot_as_of(facts: DataFrame, catalog: DataFrame, day_col: str, lag_days: int = 7) -> DataFrame:
    """Tag each fact with the archive created ``lag_days`` before the newest one not after its day.

    Each fact is judged by its own day. The as-of date is resolved once per distinct day (a set
    bounded by the calendar, not by the data) with a running ``last`` over days and catalog
    dates in order, then joined back to the facts by day.
    """
    cat = catalog.select(F.trim("table_name").alias("table_name"), "created_date")
    days = facts.select(F.col(day_col).alias("__d")).distinct().withColumn("__c", F.lit(None).cast("date"))
    dates = cat.select(F.col("created_date").alias("__d"), F.col("created_date").alias("__c")).distinct()
    order = Window.orderBy(F.col("__d"), F.col("__c").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    asof = (
        days.unionByName(dates)
        .withColumn("__asof", F.last("__c", ignorenulls=True).over(order))
        .filter(F.col("__c").isNull())
        .select(F.col("__d").alias("__day"), F.date_sub("__asof", lag_days).alias("__target"))
    )
    targets = asof.join(checked_broadcast(cat), asof["__target"] == cat["created_date"], "left").select(
        "__day", F.col("created_date").alias("archive_date"), "table_name"
    )
    # One row per day and archive, so the facts need no shuffle on their few days.
    return facts.join(checked_broadcast(targets), facts[day_col] == F.col("__day"), "left").drop("__day")


def resolve_week(calendar: DataFrame, run_date: dt.date) -> dt.date:
    """Week start of ``run_date`` from the calendar; fails unless exactly one row matches."""
    rows = calendar.filter(F.col("day") == F.lit(run_date)).select("week_start").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"calendar has {len(rows)} rows for {run_date}; expected exactly one")
    return rows[0][0]


def week_window(calendar: DataFrame, run_date: dt.date, before: int = 5, after: int = 1) -> tuple[dt.date, dt.date]:
    """The business week window of ``run_date``: (week start - before, week start + after)."""
    w = resolve_week(calendar, run_date)
    return w - dt.timedelta(days=before), w + dt.timedelta(days=after)


def suffix_of(day: dt.date) -> str:
    """``ddMMyy`` text of a date, as archive names carry it."""
    return day.strftime("%d%m%y")


__all__ = [
    "checked_broadcast",
    "enrich_left",
    "heavy_keys",
    "exclude_keys",
    "fits_broadcast",
    "flag_keys",
    "hashed_side",
    "lookup_dimension",
    "lookup_previous_key",
    "resolve_week",
    "snapshot_as_of",
    "split_by_keys",
    "suffix_of",
    "tag_snapshot",
    "week_window",
]
