"""Physical plans: filters reach the scan, no Python row functions, no pair-producing joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignflow.operators.joins import enrich_left, hashed_side, heavy_keys, split_by_keys
from campaignflow.operators.sampling import draw_sample, flag_excluded, sample_plan
from campaignflow.plans import reports, tiers, weekly_sample, weekly_snapshot
from campaignflow.sources.ingest import collapse_repeats
from campaignflow.sources.tables import read_table
from campaignflow.streaming.jobs import new_responses

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def snapshot_frame(spark, warehouse):
    snap, _, _ = weekly_snapshot.weekly_snapshot(
        read_table(spark, warehouse, "campaign_response"),
        read_table(spark, warehouse, "account_extract"),
        read_table(spark, warehouse, "snapshot_catalog"),
        read_table(spark, warehouse, "day_calendar"),
        dt.date(2024, 3, 18),
    )
    return snap


def sample_frame(spark, warehouse):
    tagged, rules, _, _ = weekly_sample.week_candidates(
        read_table(spark, warehouse, "campaign_response"),
        read_table(spark, warehouse, "sampling_rules"),
        read_table(spark, warehouse, "day_calendar"),
        dt.date(2024, 3, 18),
        ("Broadband",),
    )
    flagged = flag_excluded(tagged, read_table(spark, warehouse, "sampled_accounts"), 42)
    plan, eligible, hist = sample_plan(flagged, rules)
    return draw_sample(eligible, hist, plan)


@pytest.mark.parametrize(
    "build",
    [
        snapshot_frame,
        sample_frame,
        lambda s, w: tiers.promo_tier_backfill(read_table(s, w, "account_snapshots"), read_table(s, w, "promotion_dim")),
        lambda s, w: reports.product_pair_affinity(read_table(s, w, "campaign_response")),
        lambda s, w: reports.weekly_response_summary(read_table(s, w, "campaign_response")),
    ],
    ids=["snapshot", "sample", "tiers", "pair_affinity", "weekly_summary"],
)
def test_no_python_rows_or_pair_joins(spark, small, build):
    text = plan_text(build(spark, small))
    for node in BANNED:
        assert node not in text, node


def test_week_filter_reaches_the_response_scan(spark, small):
    text = plan_text(snapshot_frame(spark, small))
    scan = next(line for line in text.splitlines() if "campaign_response.parquet" in line)
    pushed = scan.split("PushedFilters:")[1]
    assert "product_name" in pushed and "launch_ts" in pushed


def test_reports_read_only_their_columns(spark, small):
    text = plan_text(reports.weekly_response_summary(read_table(spark, small, "campaign_response")))
    scan = next(line for line in text.splitlines() if "campaign_response.parquet" in line)
    schema = scan.split("ReadSchema:")[1]
    assert "offer_description" not in schema and "x_attr_1" not in schema


def test_an_account_with_a_third_of_the_rows_is_spread(spark):
    responses = spark.range(30_000).select(F.col("id").alias("response_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("account_key"))
    accounts = spark.range(30_000).select(F.col("id").alias("ext_account_key"), (F.col("id") * 2).alias("value"))
    rows, heavy = heavy_keys(responses, "account_key")
    assert (rows, heavy) == (30_000, [7])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = enrich_left(responses, accounts, "account_key", "ext_account_key", ["response_id"], heavy).withColumn("task", F.spark_partition_id())
        plain = enrich_left(responses, accounts, "account_key", "ext_account_key", ["response_id"])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        largest = joined.groupBy("task").count().agg(F.max("count")).first()[0]
        assert largest < 2 * rows / 8
        assert joined.drop("task").exceptAll(plain).isEmpty() and joined.count() == rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_without_the_keys_stay_in_place(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 0, 1000 - F.col("id")).alias("k"), F.col("id").alias("n")).coalesce(1)
    keyed = spark.createDataFrame([(5,), (7,), (None,), (5000,)], "k bigint")
    touched, others = split_by_keys(rows, keyed, ["k"])
    assert {(r.k, r.n) for r in touched.collect()} >= {(5, 995), (7, 993), (None, 0)}
    kept = [r.n for r in others.collect()]
    assert kept == sorted(kept) and len(kept) + touched.count() == 1000 and len(kept) > 980
    assert "Exchange hashpartitioning(k" not in plan_text(others)
    touched, others = split_by_keys(rows, keyed.select(F.col("k").cast("string")), ["k"])
    assert touched.count() == 1000 and others.isEmpty()


def test_single_deliveries_are_not_shuffled(spark):
    rows = spark.range(1000).select((1000 - F.col("id")).alias("response_id"), F.lit("é ").alias("v"))
    again = rows.where("response_id in (3, 4)")
    once = collapse_repeats(rows.unionByName(again).unionByName(again).coalesce(1))
    ids = [r.response_id for r in once.collect()]
    assert sorted(ids) == list(range(1, 1001))
    in_order = [i for i in ids if i not in (3, 4)]
    assert in_order == sorted(in_order, reverse=True)


def test_large_attributes_are_joined_without_a_sort(spark):
    facts = spark.range(100).select(F.col("id").alias("n"), (F.col("id") % 7).alias("k"))
    attributes = spark.range(5).select(F.col("id").alias("ak"), F.lit("a").alias("v"))
    joined = enrich_left(facts, hashed_side(attributes, max_rows=4), "k", "ak", ["n"])
    assert "ShuffledHashJoin" in plan_text(joined) and "Sort" not in plan_text(joined)
    assert joined.where("v is not null").count() == facts.where("k < 5").count() and joined.count() == 100


def test_first_deliveries_in_a_stream_are_not_shuffled(spark):
    rows = spark.range(1000).select((1000 - F.col("id")).alias("response_id"), F.lit("v").alias("v"))
    batch = rows.unionByName(rows.where("response_id in (3, 4)")).coalesce(1)
    stored = spark.createDataFrame([(4,), (7,), (5000,)], "response_id bigint")
    ids = [r.response_id for r in new_responses(batch, stored).collect()]
    assert sorted(ids) == [i for i in range(1, 1001) if i not in (4, 7)]
    in_order = [i for i in ids if i != 3]
    assert in_order == sorted(in_order, reverse=True)


def test_snapshot_joins_only_accounts_of_the_week(spark, medium, monkeypatch):
    joined = []

    def noted(facts, attributes, *args, **kwargs):
        joined.append((facts, attributes))
        return enrich_left(facts, attributes, *args, **kwargs)

    monkeypatch.setattr(weekly_snapshot, "enrich_left", noted)
    snapshot_frame(spark, medium)
    [(week, accounts)] = joined
    known = read_table(spark, medium, "account_extract").join(week, F.col("ext_account_key") == F.col("account_key"), "left_semi").count()
    # A few others pass the bit table.
    assert known <= accounts.count() <= known + 5
    assert known < read_table(spark, medium, "account_extract").count() / 2
