"""Stratified sampling by rule quotas: exact, repeatable and independent of partitioning.

A sampling rule defines a stratum (the rows of one product, channel and conversion outcome) and
a rate. Odd rule keys take a percent of their stratum; even rule keys take a multiple of the
quota of the rule one below them (a case-control style balance). Quotas are exact decimals.

Within a stratum, rows are ordered by the md5 of ``seed|rule_key|row id`` (then the row id), and
the first ``min(quota, eligible)`` eligible rows are drawn. The order depends only on the seed and
the row, so the same rows are drawn on any cluster layout.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignflow.functions.hashing import hex_bucket, sample_hash
from campaignflow.operators.joins import checked_broadcast, flag_keys, lookup_previous_key
from campaignflow.operators.ranking import bottom_k_per_group, bucket_histogram

HASH_DIGITS = 4
_PERCENT = Decimal("0.01")


def assign_strata(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each row with every rule whose product, channel and conversion it matches exactly.

    The rules are a small fixed table, so this is a broadcast equi-join; a row matching several
    rules appears once per rule.
    """
    r = checked_broadcast(
        rules.select(
            F.col("product").alias("__product"),
            F.col("channel").alias("__channel"),
            F.col("conversion").alias("__conversion"),
            "rule_key",
        )
    )
    cond = (
        (rows["product_name"] == r["__product"])
        & (rows["channel"] == r["__channel"])
        & (rows["conversion"] == r["__conversion"])
    )
    return rows.join(r, cond, "inner").drop("__product", "__channel", "__conversion")


def with_sample_hash(tagged: DataFrame, seed: int, id_col: str = "response_id") -> DataFrame:
    """Add the stratum-local order key ``__h`` and its bucket ``__b``."""
    h = sample_hash(seed, F.col("rule_key"), F.col(id_col))
    return tagged.withColumn("__h", h).withColumn("__b", hex_bucket(F.col("__h"), HASH_DIGITS))


def percent_quota(candidates, rate):
    """``ceil(candidates * rate / 100)`` in exact decimals; 0 when the rate is NULL."""
    q = F.ceil(F.col(candidates).cast("decimal(16,0)") * F.col(rate) * F.lit(_PERCENT))
    return F.coalesce(q.cast("long"), F.lit(0).cast("long"))


def quota_plan(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule with candidates: candidates, size_rank and quota.

    ``counts`` holds ``rule_key`` and ``candidates``. Odd keys: percent of candidates. Even keys:
    ``ceil(rate * quota of key - 1)``, 0 when that rule belongs to another product or has no
    candidates, or the rate is NULL.
    Each rule uses its own rate, and gaps in the keys are allowed.
    """
    product = F.col("product") if "product" in rules.columns else F.lit(None).cast("string")
    base = counts.join(checked_broadcast(rules.select("rule_key", "rate", product.alias("__product"))), "rule_key", "left")
    odd = base.filter(F.col("rule_key") % 2 == 1).withColumn("quota", percent_quota("candidates", "rate"))
    sized = odd.select("rule_key", "quota", "__product").unionByName(
        base.filter(F.col("rule_key") % 2 == 0).select("rule_key", F.lit(None).cast("long").alias("quota"), "__product")
    )
    with_prev = lookup_previous_key(
        sized.select("rule_key", "__product", F.struct("quota", "__product").alias("__own")), "rule_key", "__own", "__prev", default=None
    )
    same_product = F.col("__prev.__product").eqNullSafe(F.col("__product"))
    with_prev = with_prev.withColumn("__prev_quota", F.when(same_product, F.col("__prev.quota")))
    even = (
        base.filter(F.col("rule_key") % 2 == 0)
        .join(with_prev.select("rule_key", "__prev_quota"), "rule_key")
        .withColumn(
            "quota",
            F.coalesce(
                F.ceil(F.col("rate") * F.col("__prev_quota").cast("decimal(20,0)")).cast("long"),
                F.lit(0).cast("long"),
            ),
        )
        .drop("__prev_quota")
    )
    plan = odd.unionByName(even).drop("rate", "__product")
    by_size = Window.orderBy("candidates", "rule_key")
    return plan.withColumn("size_rank", F.row_number().over(by_size)).select(
        "rule_key", "candidates", "size_rank", "quota"
    )


def flag_excluded(
    tagged: DataFrame, excluded: DataFrame, seed: int, id_col: str = "response_id", key: str = "account_key"
) -> DataFrame:
    """Tagged rows with their order key and whether their ``key`` is excluded (never, if it is NULL)."""
    return flag_keys(with_sample_hash(tagged, seed, id_col), excluded, key, "__excluded", spread_by=[id_col])


def sample_plan(flagged: DataFrame, rules: DataFrame):
    """Plan and eligible rows for a stratified sample.

    Returns ``(plan, eligible, hist)``: the per-rule plan (candidates, size_rank, quota,
    eligible, sampled), the eligible rows with their order key, and their bucket histogram.
    ``flagged`` comes from :func:`flag_excluded`. It is read for the counts and again for the draw, so
    large inputs should be written and read back first.
    """
    hist_all = flagged.groupBy("rule_key", "__b").agg(
        F.count(F.lit(1)).alias("__cand"), F.count_if(~F.col("__excluded")).alias("__n")
    )
    counts = hist_all.groupBy("rule_key").agg(
        F.sum("__cand").alias("candidates"), F.sum("__n").alias("eligible")
    )
    plan = (
        quota_plan(counts.select("rule_key", "candidates"), rules)
        .join(counts.select("rule_key", "eligible"), "rule_key")
        .withColumn("sampled", F.least(F.col("quota"), F.col("eligible")))
    )
    eligible = flagged.filter(~F.col("__excluded")).drop("__excluded")
    hist = hist_all.filter(F.col("__n") > 0).select("rule_key", "__b", "__n")
    return plan, eligible, hist


def draw_sample(eligible: DataFrame, hist: DataFrame, plan: DataFrame, id_col: str = "response_id") -> DataFrame:
    """The ``sampled`` first eligible rows of each stratum in hash order (plan from :func:`sample_plan`).

    The plan has one row per sampling rule, so its per-stratum tables are broadcast.
    """
    limits = plan.select("rule_key", F.col("sampled").alias("k"))
    picked = bottom_k_per_group(
        eligible, ["rule_key"], limits, "__b", [F.col("__h"), F.col(id_col)], hist=hist, few_groups=True
    )
    return picked.drop("__h", "__b")


def stratified_sample(
    tagged: DataFrame, rules: DataFrame, excluded: DataFrame, seed: int, id_col: str = "response_id", key: str = "account_key"
):
    """Exactly ``min(quota, eligible)`` rows per stratum, skipping rows whose ``key`` is excluded.

    ``excluded`` holds the excluded values in a column named ``key``. Rows whose key is NULL stay
    eligible. Returns ``(sample, plan)``; the sample keeps the tagged rows' columns.
    """
    plan, eligible, hist = sample_plan(flag_excluded(tagged, excluded, seed, id_col, key), rules)
    return draw_sample(eligible, hist, plan, id_col), plan


def draw_positions(spark: SparkSession, plan_rows: list, seed: int) -> DataFrame:
    """Distinct positions in ``1..candidates`` per rule: the ``min(quota, candidates)`` with the
    smallest md5 of ``seed|rule_key|position``, numbered by ``slot`` in that order.

    ``plan_rows`` holds one (rule_key, candidates, quota) per rule -- a list bounded by the rule
    table. Each rule's positions are a distributed ``range``.
    """
    frames = []
    for rule_key, candidates, quota in plan_rows:
        frames.append(
            spark.range(1, candidates + 1).select(F.lit(rule_key).cast("long").alias("rule_key"), F.col("id").alias("position"))
        )
    if not frames:
        return spark.createDataFrame([], "rule_key bigint, slot bigint, position bigint")
    positions = frames[0]
    for f in frames[1:]:
        positions = positions.unionByName(f)
    hashed = positions.withColumn("__h", sample_hash(seed, F.col("rule_key"), F.col("position"))).withColumn(
        "__b", hex_bucket(F.col("__h"), HASH_DIGITS)
    )
    limits = spark.createDataFrame(
        [(r, min(q, n)) for r, n, q in plan_rows], "rule_key bigint, k bigint"
    )
    picked = bottom_k_per_group(
        hashed, ["rule_key"], limits, "__b", [F.col("__h"), F.col("position")], position="slot", few_groups=True
    )
    return picked.select("rule_key", F.col("slot").cast("long"), "position")


def pick_by_position(numbered: DataFrame, pool: DataFrame, plan_rows: list) -> DataFrame:
    """Replay a stored position list onto numbered stratum rows.

    ``numbered`` holds ``rule_key`` and ``position`` (1-based within the stratum); ``pool`` holds each
    rule's positions with their draw order ``slot``; ``plan_rows`` is one (rule_key, quota) per rule -- a
    list bounded by the rule table. Every stratum, of whatever size, takes the rows at its positions in
    slot order until its quota is reached; positions without a row are skipped.
    """
    limits = numbered.sparkSession.createDataFrame(plan_rows, "rule_key bigint, k bigint")
    hits = numbered.join(pool, ["rule_key", "position"]).withColumn("__b", F.floor(F.col("slot") / 1024).cast("int"))
    return bottom_k_per_group(hits, ["rule_key"], limits, "__b", [F.col("slot")], few_groups=True).select(
        *numbered.columns, "slot"
    )


def roll_exclusions(sample: DataFrame, key: str = "account_key") -> DataFrame:
    """The next exclusion list: the distinct non-NULL accounts just sampled (one run's memory)."""
    return sample.select(key).filter(F.col(key).isNotNull()).distinct()


__all__ = [
    "assign_strata",
    "bucket_histogram",
    "draw_positions",
    "flag_excluded",
    "percent_quota",
    "pick_by_position",
    "quota_plan",
    "roll_exclusions",
    "sample_plan",
    "draw_sample",
    "stratified_sample",
    "with_sample_hash",
]
