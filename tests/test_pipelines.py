"""Whole runs: restarts, published state, streams fed in pieces, estimates and the model."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campaignflow.plans import consent_feed, estimates, weekly_sample, weekly_snapshot
from campaignflow.sinks.audit import read_audit
from campaignflow.sinks.storage import path_exists
from campaignflow.sources.tables import CONSENT_SCHEMA, RESPONSE_SCHEMA, read_table
from campaignflow.streaming import jobs as streams
from oracle import assert_same_rows, duckdb_rows


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-")


def test_sample_stop_leaves_state_and_rerun_moves_cursor_once(spark, small):
    state = weekly_sample.SampleState(spark, fresh("sample"), small)
    start = state.cursor_date(weekly_sample.WEEKLY_RUN)

    def stop(step):
        raise weekly_sample.StopRequested(step)

    with pytest.raises(weekly_sample.StopRequested):
        weekly_sample.run_weekly_sample(spark, small, state, after_step=stop)
    assert state.cursor_date(weekly_sample.WEEKLY_RUN) == start
    assert state.exclusions(weekly_sample.WEEKLY_RUN, "Broadband").count() == read_table(spark, small, "sampled_accounts").count()
    first = weekly_sample.run_weekly_sample(spark, small, state)
    assert first["run_date"] == start
    assert state.cursor_date(weekly_sample.WEEKLY_RUN) == start + dt.timedelta(days=7)
    second = weekly_sample.run_weekly_sample(spark, small, state)
    assert second["run_date"] == start + dt.timedelta(days=7)
    audit = read_audit(spark, os.path.join(state.root, "audit")).collect()
    assert [r.status for r in audit] == ["FAILED", "SUCCESS", "SUCCESS"]  # the stopped run published nothing


def test_failed_sample_run_is_audited_and_raised(spark, small):
    state = weekly_sample.SampleState(spark, fresh("sample-fail"), small)
    with pytest.raises(ValueError):
        weekly_sample.run_weekly_sample(spark, small, state, run_date=dt.date(2030, 1, 1))
    audit = read_audit(spark, os.path.join(state.root, "audit")).collect()
    assert [r.status for r in audit] == ["FAILED"]
    assert state.run_date(weekly_sample.WEEKLY_RUN) is None


def test_consecutive_samples_never_share_accounts(spark, medium):
    runs = weekly_sample.multi_week_sample_run_job(spark, medium)
    by_run = {}
    for r in runs.filter(F.col("account_key").isNotNull()).select("run_date", "account_key").collect():
        by_run.setdefault(r.run_date, set()).add(r.account_key)
    dates = sorted(by_run)
    assert len(dates) == 4 and dates[-1] - dates[0] == dt.timedelta(days=21)
    for a, b in zip(dates, dates[1:]):
        assert not by_run[a] & by_run[b]


def test_snapshot_checks_before_writing(spark, small):
    root = fresh("snapshot")
    table = weekly_snapshot.response_table(spark, small, root)
    with pytest.raises(weekly_snapshot.UnlistedProduct):
        weekly_snapshot.run_weekly_snapshot(spark, small, root, table, products=("Home Phone",))
    with pytest.raises(weekly_snapshot.EmptyWeek):
        weekly_snapshot.run_weekly_snapshot(spark, small, root, table, run_date=dt.date(2023, 11, 6))
    assert not path_exists(spark, os.path.join(root, "weekly_snapshot"))
    assert table.publications() == 0


def test_feed_run_audits_each_step(spark, small):
    audit = consent_feed.job_audit_log_job(spark, small).collect()
    extract_rows = consent_feed.consent_feed_extract_job(spark, small).count()
    assert [r.step for r in audit] == ["extract", "history", "export", "retention"]
    assert [r.row_count for r in audit] == [extract_rows, extract_rows, extract_rows, 0]
    assert all(r.status == "SUCCESS" and r.start_ts <= r.end_ts for r in audit)


def test_feed_restart_keeps_one_copy_and_full_audit(spark, small):
    feed = consent_feed.ConsentFeed(spark, fresh("feed"))
    consent = read_table(spark, small, "consent_response")

    def fail(step):
        if step == "export":
            raise consent_feed.InjectedFailure("export failed")

    with pytest.raises(consent_feed.InjectedFailure):
        feed.run(consent, dt.date(2024, 3, 18), before_step=fail)
    feed.run(consent, dt.date(2024, 3, 18))
    statuses = [(r.step, r.status) for r in feed.audit.read().collect()]
    assert statuses == [("extract", "SUCCESS"), ("history", "SUCCESS"), ("export", "FAILED"),
                        ("extract", "SUCCESS"), ("history", "SUCCESS"), ("export", "SUCCESS"), ("retention", "SUCCESS")]
    counts = feed.history_counts().collect()
    assert len(counts) == 1 and counts[0].rows == feed.spark.read.parquet(feed.extract_path).count()
    assert len(os.listdir(feed.feed_dir)) == 1


def split_table(spark, warehouse, table, pieces):
    """Write a table as several files of a new folder, in shuffled order."""
    out = os.path.join(fresh(f"split-{table}"), "parts")
    spark.read.parquet(os.path.join(warehouse, f"{table}.parquet")).orderBy(F.rand(3)).repartition(pieces).write.parquet(out)
    return out, sorted(f for f in os.listdir(out) if f.endswith(".parquet"))


def test_stream_dedupe_over_split_input_and_restart(spark, medium):
    folder, files = split_table(spark, medium, "campaign_response", 6)
    root = fresh("dedupe-stream")
    half = fresh("dedupe-half")
    for f in files[:3]:
        os.link(os.path.join(folder, f), os.path.join(half, f))
    streams.stream_dedupe(spark, streams.table_stream(spark, half, RESPONSE_SCHEMA, max_files=1), root)
    for f in files[3:]:
        os.link(os.path.join(folder, f), os.path.join(half, f))
    out = streams.stream_dedupe(spark, streams.table_stream(spark, half, RESPONSE_SCHEMA, max_files=2), root)
    assert out.count() == out.select("response_id").distinct().count()
    assert_same_rows(out, medium, "SELECT DISTINCT * FROM campaign_response")


def test_stream_weekly_counts_over_split_input(spark, medium):
    from campaignflow.plans import reports

    folder, _ = split_table(spark, medium, "campaign_response", 5)
    out = streams.stream_weekly_counts(spark, streams.table_stream(spark, folder, RESPONSE_SCHEMA, max_files=1), fresh("weekly"))
    assert_same_rows(out, medium, reports.WEEKLY_RESPONSE_SUMMARY_SQL)


def test_consent_state_does_not_depend_on_the_split(spark, small):
    folder, _ = split_table(spark, small, "consent_response", 4)
    out = streams.stream_consent_state(spark, streams.table_stream(spark, folder, CONSENT_SCHEMA, max_files=1), fresh("state"))
    assert_same_rows(out, small, streams.CONSENT_STATE_UPSERT_SQL)


def test_late_rows_go_to_the_side_table(spark, small):
    counts, side = streams.stream_late_side_output(
        spark, streams.table_stream(spark, small, RESPONSE_SCHEMA, "campaign_response.parquet"), fresh("late")
    )
    late_total = sum(r.late for r in counts.collect())
    assert side.count() == late_total and side.select("response_id").distinct().count() == late_total


def test_reach_estimates_stay_within_bounds(spark, medium):
    got = {r[0]: r[1] for r in estimates.campaign_reach_approx_job(spark, medium).collect()}
    _, exact = duckdb_rows(medium, "SELECT campaign_id, count(DISTINCT account_key) FROM campaign_response GROUP BY 1")
    for campaign, n in exact:
        assert abs(got[campaign] - n) <= (2 if n < 100 else 0.03 * n)


def test_lag_quantiles_are_actual_values_near_their_rank(spark, medium):
    got = {r.product_name: r for r in estimates.load_lag_quantiles_approx_job(spark, medium).collect()}
    _, lags = duckdb_rows(
        medium,
        "SELECT product_name, list(epoch_us(load_ts - launch_ts) / 3.6e9 ORDER BY epoch_us(load_ts - launch_ts)) "
        "FROM (SELECT DISTINCT * FROM campaign_response) GROUP BY 1",
    )
    for product, values in lags:
        row = got[product]
        assert row.rows == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, "the estimate is one of the group's values"
            target = q * len(values)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values)) + 1


def test_snapshot_family_from_weekly_tables(spark, small):
    from campaignflow.sources.ingest import scan_snapshot_family

    snaps = read_table(spark, small, "account_snapshots")
    names = [r[0] for r in snaps.select("snapshot_name").distinct().collect()][:3]
    root = fresh("weekly-tables")
    paths = {}
    for i, name in enumerate(names):
        paths[name] = os.path.join(root, f"week_{i}")
        snaps.filter(F.col("snapshot_name") == name).drop("snapshot_name").write.parquet(paths[name])
    family = scan_snapshot_family(spark, paths)
    assert family.count() == snaps.filter(F.col("snapshot_name").isin(names)).count()
    assert family.filter(F.col("snapshot_date").isNull()).count() == 0 or any(not n[-6:].isdigit() for n in names)


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(weekly_sample.weekly_stratified_sample_job(spark, small), small, weekly_sample.WEEKLY_STRATIFIED_SAMPLE_SQL)
        assert_same_rows(consent_feed.consent_feed_extract_job(spark, small), small, consent_feed.CONSENT_FEED_EXTRACT_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_catchup_keeps_rows_and_touches_one_product(spark, small):
    dates = [weekly_snapshot.CATCHUP_START + dt.timedelta(days=7 * k) for k in range(3)] + [dt.date(2030, 1, 7)]
    table, done, failed = weekly_snapshot.snapshot_catchup(spark, small, fresh("catchup"), dates)
    original = read_table(spark, small, "campaign_response")
    assert done == dates[:3] and failed == dates[3]
    assert table.count() == original.count()
    others = F.coalesce(F.col("product_name") != "Broadband", F.lit(True))
    assert table.filter(others).exceptAll(original.filter(others)).count() == 0
