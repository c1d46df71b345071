"""Ranking without sorting whole groups in one task.

``bottom_k_per_group`` keeps each group's first ``k`` rows in a given order exactly. Rows carry a
bucket that is monotone in the order (a hash prefix, or a quantile range of a number). A
histogram of rows per (group, bucket) -- a small, map-side-combined aggregate -- shows which
buckets lie wholly inside the first ``k``; only the rows of those buckets move, and only the one
boundary bucket per group is ranked row by row. A group holding a third of all rows is thereby
spread over many buckets and tasks.

``number_rows`` gives a whole table consecutive row numbers with range partitioning and per
partition offsets, instead of a window over a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantile ranges used when ordering by a number.
NUMERIC_BUCKETS = 1024


def bucket_histogram(df: DataFrame, group: Sequence[str], bucket: str) -> DataFrame:
    """Rows per (group, bucket)."""
    return df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("__n"))


def bottom_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    limits: DataFrame,
    bucket: str,
    order: Sequence[Column | str],
    position: str | None = None,
    hist: DataFrame | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Each group's first ``k`` rows by ``order`` (``limits`` holds the group columns and ``k``).

    ``bucket`` must never decrease along ``order`` within a group. With ``position`` set, kept
    rows are numbered 1..k in order. Groups missing from ``limits`` keep nothing. Set
    ``few_groups`` when ``limits`` is bounded by a small fixed table (such as the sampling
    rules): the per-group tables are then broadcast instead of shuffled.
    """
    g = list(group)
    hist = hist if hist is not None else bucket_histogram(df, g, bucket)
    # Derived per-group tables are left to adaptive execution, which broadcasts them once their
    # measured size is known to be small.
    lim = limits.select(*g, F.col("k").cast("long").alias("__k"))
    if few_groups:
        lim = F.broadcast(lim)
    running = Window.partitionBy(*g).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        hist.join(lim, g)
        .withColumn("__before", F.sum("__n").over(running) - F.col("__n"))
        .filter(F.col("__before") < F.col("__k"))
    )
    # Per group: the last bucket needed; every bucket up to it is kept.
    edge = buckets.groupBy(*g).agg(F.max(bucket).alias("__edge"))
    if few_groups:
        edge = F.broadcast(edge)
    pre = df.join(edge, g).filter(F.col(bucket) <= F.col("__edge"))
    offsets = buckets.select(*g, bucket, "__before", "__n", "__k")
    kept = pre.join(offsets, g + [bucket])
    if position is None:
        whole = kept.filter(F.col("__before") + F.col("__n") <= F.col("__k"))
        edge_rows = kept.filter(F.col("__before") + F.col("__n") > F.col("__k"))
        in_bucket = Window.partitionBy(*g, bucket).orderBy(*order)
        edge_rows = edge_rows.withColumn("__pos", F.col("__before") + F.row_number().over(in_bucket)).filter(
            F.col("__pos") <= F.col("__k")
        )
        return whole.select(*df.columns).unionByName(edge_rows.select(*df.columns))
    in_bucket = Window.partitionBy(*g, bucket).orderBy(*order)
    ranked = kept.withColumn(position, F.col("__before") + F.row_number().over(in_bucket))
    return ranked.filter(F.col(position) <= F.col("__k")).select(*df.columns, position)


def numeric_bucket(
    df: DataFrame, group: Sequence[str], value: str, out: str, buckets: int = NUMERIC_BUCKETS, few_groups: bool = False
) -> DataFrame:
    """Add a bucket of ``value`` within each group, monotone in ``value``, with about equally many rows each.

    The bounds are quantiles from a sketch that combines before the shuffle, so a few far-off values do
    not crowd all others into one bucket. ``buckets`` is a power of two; ``few_groups`` is as in
    :func:`bottom_k_per_group`.
    """
    g = list(group)
    inner = [k / buckets for k in range(1, buckets)]
    bounds = df.groupBy(*g).agg(F.percentile_approx(value, inner, 4 * buckets).alias("__bounds"))
    if few_groups:
        bounds = F.broadcast(bounds)
    # Binary search for the number of bounds below the value.
    steps = F.array(*(F.lit(buckets >> k) for k in range(1, buckets.bit_length())))
    below = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get("__bounds", at + step - 1) < F.col(value), at + step).otherwise(at),
    )
    return df.join(bounds, g).withColumn(out, below).drop("__bounds")


def number_rows(df: DataFrame, order: Sequence[str], out: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Consecutive numbers 1..N over the whole table in ``order``, without a single-task window.

    Rows are range-partitioned by the order and sorted within partitions; each row's position in
    its partition comes from ``monotonically_increasing_id`` (partition index in the upper bits,
    record index in the lower 33), and per-partition counts give each partition's offset. The
    partitioned rows are checkpointed first so both uses see the same layout.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mid"), 33)
    counts = laid.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__cnt"))
    every = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: at most ``n`` rows, so it is broadcast.
    offsets = F.broadcast(counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(every), F.lit(0))))
    local = F.col("__mid") - F.shiftleft(part, 33)
    joined = laid.join(offsets, part == offsets["__part"])
    return joined.select(*df.columns, (F.col("__off") + local + 1).alias(out))


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (per-partition top-n, then a merge of the partial results)."""
    return df.orderBy(*order).limit(n)
