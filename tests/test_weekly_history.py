"""Small hand-worked cases of the jobs that carry state or history from week to week."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignflow.plans.archives import SnapshotArchive, UnknownArchive
from campaignflow.plans.consent_feed import consent_periods
from campaignflow.plans.reports import contact_pressure
from campaignflow.plans.restatement import adding_run, catch_up, snapshot_additions
from campaignflow.plans.stored_samples import refresh_stored_plan, replay_positions, store_plan
from campaignflow.plans.tiers import merge_tiers
from campaignflow.plans.weekly_cycle import weekly_cycle_run_job
from campaignflow.plans.weekly_sample import WEEKLY_RUN, SampleState, all_products_weekly_sample_job, run_weekly_sample
from campaignflow.sinks.state import VersionedTable
from campaignflow.sources.tables import read_table


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def test_consent_periods_join_equal_outcomes(spark):
    rows = [(1, at(1), "A"), (1, at(2), "A"), (1, at(3), None), (1, at(3), "B"), (1, at(4), "A"), (2, at(1), None), (2, at(2), None)]
    got = consent_periods(spark.createDataFrame(rows, "contact_key bigint, response_ts timestamp_ntz, outcome_code string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, at(1), at(3), "A"), (1, at(3), at(4), "B"), (1, at(4), None, "A"), (2, at(1), None, None)
    ]


def test_contact_pressure_counts_thirty_days_inclusive(spark):
    launches = [(1, at(1), "Y"), (2, at(31), "N"), (3, at(31), "N"), (4, at(31, 1), None), (4, at(31, 1), None)]
    rows = [(i, 7, ts, c) for i, ts, c in launches] + [(9, None, at(1), "Y")]
    got = contact_pressure(spark.createDataFrame(rows, "response_id bigint, account_key bigint, launch_ts timestamp_ntz, conversion string"))
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 1, 1.0), (1, 2, 1, 0, 0.0), (2, 1, 1, 0, None)]


@pytest.mark.parametrize(
    "load_ts,expected",
    [(at(8), at(11)), (at(11, 6), at(11)), (at(11, 7), at(18)), (at(17), at(18)), (at(18, 6), at(18)), (at(19), at(25))],
)
def test_rows_are_added_by_the_first_run_that_sees_them(spark, load_ts, expected):
    row = spark.createDataFrame([(load_ts, dt.date(2024, 3, 10))], "load_ts timestamp_ntz, week date")
    assert row.select(adding_run(F.col("load_ts"), F.col("week"))).first()[0] == expected.date()


def test_replay_skips_excluded_accounts_and_fills_the_quota(spark):
    tagged = spark.createDataFrame([(1, i, i % 5) for i in range(20)], "rule_key bigint, response_id bigint, account_key bigint")
    positions = spark.createDataFrame([(1, s, 21 - s) for s in range(1, 21)], "rule_key bigint, slot bigint, position bigint")
    excluded = spark.createDataFrame([(4,), (None,)], "account_key bigint")
    got = replay_positions(tagged, positions, [(1, 20, 3)], excluded).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 19, 18, 3), (1, 3, 18, 17, 2), (1, 4, 17, 16, 1)]


def test_refreshing_a_plan_twice_changes_nothing_more(spark, tmp_path):
    stored = store_plan(spark, [(1, 5, 2), (2, 3, 1), (3, 2, 2)], str(tmp_path))
    later = [(1, 3, 4), (2, 9, 1)]
    once = sorted(tuple(r) for r in refresh_stored_plan(stored, later, str(tmp_path / "first")).collect())
    assert [(r[0], r[3]) for r in once] == [(1, 4)] * 3 + [(2, 1)] * 3
    assert tuple(spark.read.parquet(str(tmp_path / "first")).first()) == (4, 3)
    assert sorted(tuple(r) for r in refresh_stored_plan(stored, later, str(tmp_path / "second")).collect()) == once
    assert tuple(spark.read.parquet(str(tmp_path / "second")).first()) == (0, 0)


def test_tier_merge_keeps_existing_tiers_and_reports_conflicts(spark, tmp_path):
    keys = "product_name string, campaign_id bigint, wave_id bigint, account_key bigint, x_attr_13 string"
    responses = spark.createDataFrame([("P", 1, 1, 1, None), ("P", 1, 1, 1, "OLD"), ("P", 1, 1, 2, "NONE"), ("P", 1, 1, None, None)], keys)
    fixes = [(1, None, "T"), (1, "NONE", "T"), (2, None, "T"), (2, None, "U"), (None, None, "T")]
    tiers = spark.createDataFrame([("P", 1, 1, a, old, new) for a, old, new in fixes], keys + ", new_tier string")
    merged = merge_tiers(responses, tiers, VersionedTable(spark, str(tmp_path / "responses")), str(tmp_path))
    assert sorted(map(str, (r.x_attr_13 for r in merged.collect()))) == ["NONE", "None", "OLD", "T"]
    assert [r.account_key for r in spark.read.parquet(str(tmp_path / "tier_conflicts")).collect()] == [2]


def test_snapshots_are_found_by_archive_name(spark, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path))
    for value, name in [(1, " Week_One "), (2, "week_two"), (3, "week_one")]:
        row = spark.createDataFrame([(value, name, dt.date(2024, 3, 10))], "value int, table_name string, created_date date")
        archive.store(row, dt.date(2024, 3, 4), dt.date(2024, 3, 10))
    assert [(r.value, r.archive_name) for r in archive.find(" week_one").collect()] == [(3, "WEEK_ONE")]
    assert archive.find("WEEK_TWO").first().value == 2
    with pytest.raises(UnknownArchive, match="week_six"):
        archive.find("week_six")


def test_products_in_turn_share_one_exclusion_list(spark, medium, tmp_path):
    state = SampleState(spark, str(tmp_path), medium)
    first = run_weekly_sample(spark, medium, state, products=("Broadband",), shared_list=True)
    sampled = {r[0] for r in first["sample"].select("account_key").collect()} - {None}
    assert sampled and {r[0] for r in state.exclusions(WEEKLY_RUN).collect()} == sampled
    second = run_weekly_sample(spark, medium, state, products=("Mobile",), shared_list=True)
    assert second["run_date"] - first["run_date"] == dt.timedelta(days=7)
    assert not sampled & {r[0] for r in second["sample"].select("account_key").collect()}


def test_weekly_cycle_changes_only_the_merged_group(spark, medium):
    cycle, alone = weekly_cycle_run_job(spark, medium), all_products_weekly_sample_job(spark, medium)
    assert cycle.columns == alone.columns and cycle.count() > 0
    assert cycle.drop("x_attr_5").exceptAll(alone.drop("x_attr_5")).isEmpty() and cycle.count() == alone.count()
    # The samples come from the merged responses: live accounts' missing groups are filled in.
    extract = read_table(spark, medium, "account_extract").select(F.col("ext_account_key").alias("account_key"), "bb_status", "bb_group_curr")
    fillable = (F.col("bb_status") == "L") & F.col("bb_group_curr").isNotNull() & F.col("x_attr_5").isNull()
    assert alone.join(extract, "account_key").where(fillable).count() > 0
    assert cycle.join(extract, "account_key").where(fillable).count() == 0


def test_second_catch_up_leaves_untouched_weeks_alone(spark, small, tmp_path):
    additions = snapshot_additions(read_table(spark, small, "campaign_response"), read_table(spark, small, "snapshot_catalog"))
    extract = read_table(spark, small, "account_extract")
    middle, last = dt.date(2024, 4, 1), additions.agg(F.max("added_on")).first()[0]
    once = catch_up(additions, extract, str(tmp_path / "once"), last).read().drop("stored_by")
    stored = catch_up(additions, extract, str(tmp_path / "twice"), middle)
    files = set(stored.read().inputFiles())
    stored = catch_up(additions, extract, str(tmp_path / "twice"), last, after=middle)
    assert files < set(stored.read().inputFiles())  # what was stored first is still read as it was
    twice = stored.read().drop("stored_by")
    assert twice.count() == once.count() > 0 and once.exceptAll(twice).isEmpty()
