"""Weekly samples drawn from stored row positions.

A stored position list holds, for every sampling rule, each position of its stratum once, in draw
order (``slot``). Replaying the list gives the same sample again without drawing; a stored plan, the
list with each rule's quota, is carried into the next week instead of being drawn anew.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.operators.changes import delete_where, update_where
from campaignflow.operators.joins import exclude_keys
from campaignflow.operators.ranking import number_rows
from campaignflow.operators.sampling import draw_positions, pick_by_position, quota_plan
from campaignflow.plans.weekly_sample import DEFAULT_SEED, week_candidates
from campaignflow.sinks.state import VersionedTable
from campaignflow.sinks.tables import replace_table
from campaignflow.sources.tables import read_table

PLAN_COLUMNS = ["rule_key", "slot", "position", "quota"]


def week_strata(spark: SparkSession, warehouse: str, run_date: dt.date, products: Sequence[str]) -> tuple[DataFrame, list]:
    """The week's candidates with their rule, and one (rule_key, candidates, quota) per rule that has any."""
    tagged, rules, _, _ = week_candidates(
        read_table(spark, warehouse, "campaign_response"),
        read_table(spark, warehouse, "sampling_rules"),
        read_table(spark, warehouse, "day_calendar"),
        run_date,
        products,
    )
    counts = tagged.groupBy("rule_key").agg(F.count(F.lit(1)).alias("candidates"))
    plan = quota_plan(counts, rules).collect()  # bounded by the rule table
    return tagged, [(r["rule_key"], r["candidates"], r["quota"]) for r in plan]


def position_list(spark: SparkSession, strata: list, seed: int = DEFAULT_SEED) -> DataFrame:
    """(rule_key, slot, position): every position of each stratum, in the order in which it is drawn."""
    return draw_positions(spark, [(rule, candidates, candidates) for rule, candidates, _ in strata], seed)


def number_strata(tagged: DataFrame) -> DataFrame:
    """(rule_key, position, response_id, account_key): each rule's candidates from 1 by response id.

    All rules are numbered in one range-partitioned pass, so a large stratum is not sorted by one task.
    """
    rows = number_rows(tagged.select("rule_key", "response_id", "account_key"), ["rule_key", "response_id"], "__row")
    first = rows.groupBy("rule_key").agg(F.min("__row").alias("__first"))
    position = F.col("__row") - F.col("__first") + 1
    return rows.join(F.broadcast(first), "rule_key").select("rule_key", position.alias("position"), "response_id", "account_key")


def replay_positions(tagged: DataFrame, positions: DataFrame, strata: list, excluded: DataFrame) -> DataFrame:
    """The sample that ``positions`` give: each rule's first candidates in slot order, up to its quota.

    Candidates whose account is in ``excluded`` are passed over; those without an account stay.
    """
    eligible = exclude_keys(number_strata(tagged), excluded, "account_key", spread_by=["response_id"])
    picked = pick_by_position(eligible, positions, [(rule, quota) for rule, _, quota in strata])
    return picked.select("rule_key", "slot", "position", "response_id", "account_key")


def refresh_stored_plan(stored: VersionedTable, strata: list, report_path: str) -> DataFrame:
    """Carry a stored plan (``PLAN_COLUMNS``) into the week that ``strata`` describe; returns the new version.

    Positions beyond a rule's candidates are deleted, then quotas that changed are updated. Nothing is
    added. The numbers of deleted and updated rows are written to ``report_path``.
    """
    plan = stored.read()
    spark = plan.sparkSession
    now = spark.createDataFrame(strata, "rule_key bigint, __candidates bigint, __quota bigint")
    known = plan.join(F.broadcast(now), "rule_key", "left")  # one row per sampling rule
    gone = F.col("position") > F.coalesce("__candidates", F.lit(0))
    changed = ~F.col("quota").eqNullSafe(F.col("__quota"))
    report = known.agg(F.count_if(gone).alias("deleted"), F.count_if(~gone & changed).alias("updated"))
    replace_table(report, report_path)
    return stored.publish(update_where(delete_where(known, gone), {"quota": F.col("__quota")}, changed).select(*PLAN_COLUMNS))


def store_plan(spark: SparkSession, strata: list, root: str, seed: int = DEFAULT_SEED) -> VersionedTable:
    """Draw and store the plan of one week: its position list with each rule's quota."""
    quotas = spark.createDataFrame([(rule, quota) for rule, _, quota in strata], "rule_key bigint, quota bigint")
    stored = VersionedTable(spark, os.path.join(root, "sample_plan"))
    stored.publish(position_list(spark, strata, seed).join(F.broadcast(quotas), "rule_key").select(*PLAN_COLUMNS))
    return stored
