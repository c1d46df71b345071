"""Every job with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from campaignflow.plans import archives, catalog, consent_feed, estimates, reports, restatement, tiers, weekly_sample, weekly_snapshot
from campaignflow.sources import ingest
from campaignflow.streaming import jobs as streams
from oracle import assert_same_rows

CASES = [
    (tiers.promo_tier_backfill_job, tiers.PROMO_TIER_BACKFILL_SQL),
    (tiers.promo_tier_counts_job, tiers.PROMO_TIER_COUNTS_SQL),
    (tiers.promotion_tier_lookup_job, tiers.PROMOTION_TIER_LOOKUP_SQL),
    (tiers.tier_transitions_weekly_job, tiers.TIER_TRANSITIONS_WEEKLY_SQL),
    (weekly_snapshot.weekly_campaign_snapshot_job, weekly_snapshot.WEEKLY_CAMPAIGN_SNAPSHOT_SQL),
    (weekly_snapshot.response_bb_group_merge_job, weekly_snapshot.RESPONSE_BB_GROUP_MERGE_SQL),
    (weekly_snapshot.snapshot_backfill_report_job, weekly_snapshot.SNAPSHOT_BACKFILL_REPORT_SQL),
    (weekly_snapshot.weekly_snapshot_restart_job, weekly_snapshot.RESPONSE_BB_GROUP_MERGE_SQL),
    (weekly_snapshot.weekly_snapshot_all_products_job, weekly_snapshot.WEEKLY_SNAPSHOT_ALL_PRODUCTS_SQL),
    (weekly_snapshot.weekly_merge_undo_job, weekly_snapshot.WEEKLY_MERGE_UNDO_SQL),
    (weekly_sample.parallel_sample_runs_job, weekly_sample.PARALLEL_SAMPLE_RUNS_SQL),
    (weekly_sample.weekly_stratified_sample_job, weekly_sample.WEEKLY_STRATIFIED_SAMPLE_SQL),
    (weekly_sample.sample_quota_plan_job, weekly_sample.SAMPLE_QUOTA_PLAN_SQL),
    (weekly_sample.sample_run_state_job, weekly_sample.SAMPLE_RUN_STATE_SQL),
    (weekly_sample.run_cursor_advance_job, weekly_sample.RUN_CURSOR_ADVANCE_SQL),
    (weekly_sample.weekly_sample_restart_job, weekly_sample.WEEKLY_STRATIFIED_SAMPLE_SQL),
    (weekly_sample.draw_sample_positions_job, weekly_sample.DRAW_SAMPLE_POSITIONS_SQL),
    (weekly_sample.stratum_trim_to_quota_job, weekly_sample.STRATUM_TRIM_TO_QUOTA_SQL),
    (weekly_sample.table_reload_conform_job, weekly_sample.TABLE_RELOAD_CONFORM_SQL),
    (consent_feed.consent_feed_extract_job, consent_feed.CONSENT_FEED_EXTRACT_SQL),
    (consent_feed.consent_feed_export_job, consent_feed.CONSENT_FEED_EXPORT_SQL),
    (consent_feed.consent_history_load_job, consent_feed.CONSENT_HISTORY_LOAD_SQL),
    (consent_feed.consent_history_retention_job, consent_feed.CONSENT_HISTORY_RETENTION_SQL),
    (consent_feed.consent_feed_restart_job, consent_feed.CONSENT_FEED_RESTART_SQL),
    (consent_feed.consent_outcome_daily_job, consent_feed.CONSENT_OUTCOME_DAILY_SQL),
    (reports.table_summary_job, reports.TABLE_SUMMARY_SQL),
    (reports.weekly_response_summary_job, reports.WEEKLY_RESPONSE_SUMMARY_SQL),
    (reports.channel_conversion_rates_job, reports.CHANNEL_CONVERSION_RATES_SQL),
    (reports.campaign_wave_funnel_job, reports.CAMPAIGN_WAVE_FUNNEL_SQL),
    (reports.top_campaigns_by_responses_job, reports.TOP_CAMPAIGNS_BY_RESPONSES_SQL),
    (reports.late_response_report_job, reports.LATE_RESPONSE_REPORT_SQL),
    (reports.duplicate_response_report_job, reports.DUPLICATE_RESPONSE_REPORT_SQL),
    (reports.unmatched_account_report_job, reports.UNMATCHED_ACCOUNT_REPORT_SQL),
    (reports.promotion_line_coverage_job, reports.PROMOTION_LINE_COVERAGE_SQL),
    (reports.account_campaign_list_job, reports.ACCOUNT_CAMPAIGN_LIST_SQL),
    (reports.product_pair_affinity_job, reports.PRODUCT_PAIR_AFFINITY_SQL),
    (reports.treatment_conversion_lift_job, reports.TREATMENT_CONVERSION_LIFT_SQL),
    (reports.response_attribute_profile_job, reports.RESPONSE_ATTRIBUTE_PROFILE_SQL),
    (reports.global_row_numbers_job, reports.GLOBAL_ROW_NUMBERS_SQL),
    (reports.first_rows_by_order_job, reports.FIRST_ROWS_BY_ORDER_SQL),
    (archives.archive_week_window_job, archives.ARCHIVE_WEEK_WINDOW_SQL),
    (archives.archive_catalog_tag_job, archives.ARCHIVE_CATALOG_TAG_SQL),
    (archives.archive_name_dates_job, archives.ARCHIVE_NAME_DATES_SQL),
    (archives.latest_archive_name_job, archives.LATEST_ARCHIVE_NAME_SQL),
    (archives.archive_as_of_lookup_job, archives.ARCHIVE_AS_OF_LOOKUP_SQL),
    (catalog.table_column_catalog_job, catalog.TABLE_COLUMN_CATALOG_SQL),
    (catalog.extract_column_prune_job, catalog.EXTRACT_COLUMN_PRUNE_SQL),
    (ingest.response_ingest_validate_job, ingest.RESPONSE_INGEST_VALIDATE_SQL),
    (ingest.snapshot_family_ingest_job, ingest.SNAPSHOT_FAMILY_INGEST_SQL),
    (estimates.heavy_contact_accounts_approx_job, estimates.HEAVY_CONTACT_ACCOUNTS_APPROX_SQL),
    (streams.response_stream_dedupe_job, ingest.RESPONSE_INGEST_VALIDATE_SQL),
    (streams.response_stream_weekly_counts_job, reports.WEEKLY_RESPONSE_SUMMARY_SQL),
    (streams.late_response_side_output_job, streams.LATE_RESPONSE_SIDE_OUTPUT_SQL),
    (streams.tier_backfill_stream_job, tiers.PROMO_TIER_BACKFILL_SQL),
    (streams.consent_state_upsert_job, streams.CONSENT_STATE_UPSERT_SQL),
    (consent_feed.consent_validity_periods_job, consent_feed.CONSENT_VALIDITY_PERIODS_SQL),
    (reports.contact_pressure_conversion_job, reports.CONTACT_PRESSURE_CONVERSION_SQL),
    (tiers.tier_fix_merge_job, tiers.TIER_FIX_MERGE_SQL),
    (archives.snapshot_week_archive_name_job, archives.SNAPSHOT_WEEK_ARCHIVE_NAME_SQL),
    (restatement.late_snapshot_restatement_job, restatement.LATE_SNAPSHOT_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_matches_duckdb(spark, request, scale, job, sql):
    warehouse = request.getfixturevalue(scale)
    assert os.path.isdir(warehouse)
    assert_same_rows(job(spark, warehouse), warehouse, sql)
