"""Promotion tier backfill over all weekly account archives, and reports built on it.

The weekly archives are one table (``account_snapshots``) holding every week; the archive date is
read from each row's archive name, so all weeks are processed by a single plan instead of one
statement per week. Promotions are a fixed-size dimension and are broadcast after a size check.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.functions.dates import archive_date_from_name
from campaignflow.functions.tiers import allowance, backfilled_tier, is_bad_allowance, tier_for
from campaignflow.operators.changes import merge_update
from campaignflow.operators.joins import lookup_dimension
from campaignflow.session import new_run_dir
from campaignflow.sinks.state import VersionedTable
from campaignflow.sinks.tables import replace_table
from campaignflow.sources.ingest import read_archive_tables
from campaignflow.sources.tables import read_table, table_path

# Promotions whose product line matches this LIKE pattern count as mobile promotions.
MOBILE_LINE = "%Mob%"

TIER_COLUMNS = [
    "snapshot_date", "x_attr_13", "mob_status", "group_l1", "product_name",
    "account_key", "launch_day", "wave_id", "campaign_id", "new_tier",
]


def promo_tier_backfill(
    snapshots: DataFrame, promotions: DataFrame, mobile_line: str = MOBILE_LINE, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per archive row (repeats kept) with its tier filled in where it was missing.

    Columns of ``snapshots`` named in ``keep`` come first.
    """
    mobile = promotions.select("promotion_key", "product_line", "group_l1", "group_l4")
    joined = lookup_dimension(
        snapshots, mobile, "mob_promotion_key", "promotion_key", F.col("product_line").like(mobile_line)
    )
    return joined.select(
        *keep,
        archive_date_from_name(F.col("snapshot_name")).alias("snapshot_date"),
        "x_attr_13",
        "mob_status",
        "group_l1",
        "product_name",
        "account_key",
        F.to_date("launch_ts").alias("launch_day"),
        "wave_id",
        "campaign_id",
        backfilled_tier(F.col("x_attr_13"), F.col("mob_status"), F.col("group_l1"), F.col("group_l4")).alias("new_tier"),
    )


def archive_table_tiers(spark: SparkSession, folder: str, promotions: DataFrame, out: str) -> DataFrame:
    """Fill in tiers over weekly archives stored as one table each under ``folder``.

    Writes one tier table per archive table to ``out`` and returns their rows with ``archive_table``.
    """
    archives = read_archive_tables(spark, folder).withColumn("archive_table", F.col("snapshot_name"))
    tiers = promo_tier_backfill(archives, promotions, keep=["archive_table"])
    return replace_table(tiers, out, ["archive_table"])


# What identifies the responses that an archive row's tier belongs to.
TIER_MERGE_KEYS = ["product_name", "campaign_id", "wave_id", "account_key"]


def tier_fixes(tiers: DataFrame) -> DataFrame:
    """Filled-in tiers by merge key: the tier, or the least and greatest where the archives disagree."""
    filled = tiers.where("new_tier is not null and not new_tier <=> x_attr_13").dropna(subset=TIER_MERGE_KEYS)
    return filled.groupBy(*TIER_MERGE_KEYS).agg(F.min("new_tier").alias("new_tier"), F.max("new_tier").alias("other_tier"))


def merge_tiers(responses: DataFrame, tiers: DataFrame, table: VersionedTable, root: str) -> DataFrame:
    """Publish the responses with missing tiers taken from the archives' filled-in ones.

    Tiers that a response already has stay. Keys with different filled-in tiers change nothing and go to
    the table ``tier_conflicts`` under ``root``.
    """
    fixes = replace_table(tier_fixes(tiers), os.path.join(root, "tier_fixes"))
    replace_table(fixes.where("new_tier <> other_tier"), os.path.join(root, "tier_conflicts"))
    agreed = fixes.where("new_tier = other_tier").select(*TIER_MERGE_KEYS, F.col("new_tier").alias("x_attr_13"))
    missing = F.col("x_attr_13").isNull() | (F.col("x_attr_13") == "NONE")
    return table.publish(merge_update(responses, agreed, TIER_MERGE_KEYS, ["x_attr_13"], candidates=missing))


def promo_tier_counts(tiers: DataFrame) -> DataFrame:
    """Rows per archive date and filled-in tier; a NULL tier is its own group."""
    return tiers.groupBy("snapshot_date", "new_tier").agg(F.count(F.lit(1)).alias("rows"))


def promotion_tier_lookup(promotions: DataFrame, mobile_line: str = MOBILE_LINE) -> DataFrame:
    """The tier an eligible, live account holding each mobile promotion would receive."""
    mobile = promotions.filter(F.col("product_line").like(mobile_line))
    allow = allowance(F.col("group_l4"))
    return mobile.select(
        "promotion_key",
        "group_l1",
        "group_l4",
        allow.alias("allowance"),
        tier_for(F.col("group_l1"), allow, F.lit(None).cast("string"), on_bad="null").alias("tier"),
        is_bad_allowance(F.col("group_l1"), allow).alias("bad_allowance"),
    )


def tier_transitions(tiers: DataFrame, step_days: int = 7) -> DataFrame:
    """Accounts by (previous week's tier, this week's tier) for consecutive archives.

    An account's weekly tier is its greatest non-NULL tier that week. The previous week is found
    with an equi-join on (account, date) against (account, date + step), so each account-week
    meets at most one earlier account-week.
    """
    weekly = (
        tiers.filter(F.col("account_key").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("account_key", "snapshot_date")
        .agg(F.max("new_tier").alias("tier"))
    )
    prev = weekly.select(
        F.col("account_key").alias("p_account"),
        F.date_add("snapshot_date", step_days).alias("p_next"),
        F.col("tier").alias("prev_tier"),
    )
    pairs = weekly.join(
        prev, (weekly["account_key"] == prev["p_account"]) & (weekly["snapshot_date"] == prev["p_next"]), "inner"
    )
    return pairs.groupBy("snapshot_date", "prev_tier", "tier").agg(F.count(F.lit(1)).alias("accounts"))


def _backfill_from(spark: SparkSession, warehouse: str) -> DataFrame:
    return promo_tier_backfill(
        read_table(spark, warehouse, "account_snapshots"), read_table(spark, warehouse, "promotion_dim")
    )


def promo_tier_backfill_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill tiers for every archived week and store them as one table split by archive date."""
    out = os.path.join(new_run_dir(spark, "promo_tier_backfill"), "tiers")
    return replace_table(_backfill_from(spark, warehouse), out, ["snapshot_date"])


def promo_tier_counts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Tier counts per archive date after backfill."""
    return promo_tier_counts(_backfill_from(spark, warehouse))


def promotion_tier_lookup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Tier per mobile promotion for an eligible live account."""
    return promotion_tier_lookup(read_table(spark, warehouse, "promotion_dim"))


def tier_transitions_weekly_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Week-on-week tier transitions of accounts."""
    return tier_transitions(_backfill_from(spark, warehouse))


def tier_fix_merge_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The response table after the archives' filled-in tiers are merged into it."""
    root = new_run_dir(spark, "tier_fix_merge")
    table = VersionedTable(spark, os.path.join(root, "campaign_response"), table_path(warehouse, "campaign_response"))
    return merge_tiers(read_table(spark, warehouse, "campaign_response"), _backfill_from(spark, warehouse), table, root)


_TIER_SQL = """
WITH p AS (
  SELECT promotion_key, group_l1,
         NULLIF(replace(replace(group_l4, 'D-', ''), 'GB', ''), '') AS allowance
  FROM promotion_dim WHERE product_line LIKE '%Mob%'
), t AS (
  SELECT TRY_CAST(try_strptime(right(s.snapshot_name, 6), '%d%m%y') AS DATE) AS snapshot_date,
         s.x_attr_13, s.mob_status, p.group_l1, s.product_name, s.account_key,
         CAST(s.launch_ts AS DATE) AS launch_day, s.wave_id, s.campaign_id,
         CASE WHEN (s.x_attr_13 IS NULL OR s.x_attr_13 = 'NONE') AND s.mob_status = 'L' THEN
           CASE WHEN p.group_l1 = 'SIM Only' AND p.allowance = 'UNL' THEN 'SIMO_HIGH'
                WHEN p.group_l1 = 'SIM Only' AND TRY_CAST(p.allowance AS DECIMAL(38,10)) < 2 THEN 'SIMO_LOW'
                WHEN p.group_l1 = 'SIM Only' AND TRY_CAST(p.allowance AS DECIMAL(38,10)) < 10 THEN 'SIMO_MED'
                WHEN p.group_l1 = 'SIM Only' AND TRY_CAST(p.allowance AS DECIMAL(38,10)) >= 10 THEN 'SIMO_HIGH'
                WHEN p.group_l1 LIKE '%Handset%' THEN 'Handset'
                WHEN p.group_l1 = 'Multi SIM only' THEN 'Multi SIM only'
                ELSE s.x_attr_13 END
         ELSE s.x_attr_13 END AS new_tier
  FROM account_snapshots s LEFT JOIN p ON s.mob_promotion_key = p.promotion_key
)
"""

# DuckDB statement of the tier backfill, used to test the Spark plan.
PROMO_TIER_BACKFILL_SQL = _TIER_SQL + "SELECT * FROM t"

# DuckDB statement of the per-week tier counts.
PROMO_TIER_COUNTS_SQL = _TIER_SQL + "SELECT snapshot_date, new_tier, count(*) AS rows FROM t GROUP BY 1, 2"

# DuckDB statement of week-on-week tier transitions.
TIER_TRANSITIONS_WEEKLY_SQL = _TIER_SQL + """
, w AS (SELECT account_key, snapshot_date, max(new_tier) AS tier FROM t
        WHERE account_key IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY 1, 2)
SELECT a.snapshot_date, b.tier AS prev_tier, a.tier, count(*) AS accounts
FROM w a JOIN w b ON a.account_key = b.account_key AND a.snapshot_date = b.snapshot_date + INTERVAL 7 DAY
GROUP BY 1, 2, 3
"""

# DuckDB statement of the response table after the tier merge.
TIER_FIX_MERGE_SQL = _TIER_SQL + """
, f AS (SELECT product_name, campaign_id, wave_id, account_key, min(new_tier) AS tier
        FROM t WHERE new_tier IS NOT NULL AND new_tier IS DISTINCT FROM x_attr_13
        GROUP BY ALL HAVING count(DISTINCT new_tier) = 1)
SELECT r.* REPLACE (CASE WHEN f.tier IS NOT NULL AND (r.x_attr_13 IS NULL OR r.x_attr_13 = 'NONE')
                         THEN f.tier ELSE r.x_attr_13 END AS x_attr_13)
FROM campaign_response r LEFT JOIN f ON r.product_name = f.product_name AND r.campaign_id = f.campaign_id
  AND r.wave_id = f.wave_id AND r.account_key = f.account_key
"""

# DuckDB statement of the per-promotion tier lookup.
PROMOTION_TIER_LOOKUP_SQL = """
WITH p AS (
  SELECT promotion_key, group_l1, group_l4,
         NULLIF(replace(replace(group_l4, 'D-', ''), 'GB', ''), '') AS allowance
  FROM promotion_dim WHERE product_line LIKE '%Mob%'
)
SELECT promotion_key, group_l1, group_l4, allowance,
       CASE WHEN group_l1 = 'SIM Only' AND allowance = 'UNL' THEN 'SIMO_HIGH'
            WHEN group_l1 = 'SIM Only' AND allowance IS NOT NULL AND TRY_CAST(allowance AS DECIMAL(38,10)) IS NULL THEN NULL
            WHEN group_l1 = 'SIM Only' AND TRY_CAST(allowance AS DECIMAL(38,10)) < 2 THEN 'SIMO_LOW'
            WHEN group_l1 = 'SIM Only' AND TRY_CAST(allowance AS DECIMAL(38,10)) < 10 THEN 'SIMO_MED'
            WHEN group_l1 = 'SIM Only' AND TRY_CAST(allowance AS DECIMAL(38,10)) >= 10 THEN 'SIMO_HIGH'
            WHEN group_l1 LIKE '%Handset%' THEN 'Handset'
            WHEN group_l1 = 'Multi SIM only' THEN 'Multi SIM only'
       END AS tier,
       coalesce(group_l1 = 'SIM Only' AND allowance IS NOT NULL AND allowance <> 'UNL'
                AND TRY_CAST(allowance AS DECIMAL(38,10)) IS NULL, false) AS bad_allowance
FROM p
"""
