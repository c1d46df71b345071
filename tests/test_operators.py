"""Operators on small hand-built rows, including the odd cases each rule has to handle."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from campaignflow.functions.dates import archive_date_from_name, week_end_sunday, within_days
from campaignflow.functions.tiers import backfilled_tier
from campaignflow.operators.changes import MergeConflict, delete_where, merge_update, update_where
from campaignflow.operators.columns import columns_not_like, conform_layout
from campaignflow.operators.joins import enrich_left, exclude_keys, resolve_week, tag_snapshot
from campaignflow.operators.ranking import bottom_k_per_group, number_rows, numeric_bucket
from campaignflow.operators.sampling import quota_plan, stratified_sample
from campaignflow.sinks.feed import export_feed, read_feed
from campaignflow.sinks.state import HistoryTable


def tier_of(spark, current, status, group_l1, group_l4):
    df = spark.createDataFrame([(current, status, group_l1, group_l4)], "t string, s string, g1 string, g4 string")
    return df.select(backfilled_tier(F.col("t"), F.col("s"), F.col("g1"), F.col("g4"))).first()[0]


@pytest.mark.parametrize(
    "group_l4,tier",
    [("D-1.99GB", "SIMO_LOW"), ("D-2GB", "SIMO_MED"), ("D-9.99GB", "SIMO_MED"), ("D-10GB", "SIMO_HIGH"), ("D-UNL", "SIMO_HIGH")],
)
def test_allowance_bands(spark, group_l4, tier):
    assert tier_of(spark, None, "L", "SIM Only", group_l4) == tier


def test_tier_kept_when_not_eligible_or_unknown(spark):
    assert tier_of(spark, None, "L", "SIM Only", None) is None
    assert tier_of(spark, "NONE", "L", "SIM Only", "D-GB") == "NONE"
    assert tier_of(spark, None, "C", "SIM Only", "D-1GB") is None
    assert tier_of(spark, "PRESET", "L", "SIM Only", "D-1GB") == "PRESET"
    assert tier_of(spark, "none", "L", "Handset Plan", "D-1GB") == "none"
    assert tier_of(spark, "NONE", "L", "Handset Upgrade", None) == "Handset"
    assert tier_of(spark, None, "L", "Multi SIM only", None) == "Multi SIM only"
    assert tier_of(spark, None, "L", "SIM only", "D-1GB") is None


def test_bad_allowance_fails_only_when_it_matters(spark):
    assert tier_of(spark, None, "L", "Handset Plan", "D-500MB") == "Handset"
    assert tier_of(spark, None, "C", "SIM Only", "D-500MB") is None
    with pytest.raises(Exception, match="allowance is not a number"):
        tier_of(spark, None, "L", "SIM Only", "D-500MB")


def test_like_patterns_treat_underscore_as_wildcard():
    cols = ["PAID", "STATUS", "ST_X", "ST", "IDEA", "customer_id", "st_score", "status_note", "ext_account_key"]
    assert columns_not_like(cols, ["%ID", "ST_%"]) == ["ST", "IDEA", "ext_account_key"]


def test_day_window_counts_whole_days(spark):
    rows = [(dt.datetime(2024, 3, 17, 23, 59, 59),), (dt.datetime(2024, 3, 18, 0, 0, 0),), (dt.datetime(2024, 3, 11),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    kept = df.filter(within_days(F.col("ts"), dt.date(2024, 3, 11), dt.date(2024, 3, 17))).collect()
    assert sorted(r[0] for r in kept) == [dt.datetime(2024, 3, 11), dt.datetime(2024, 3, 17, 23, 59, 59)]


def test_archive_dates_and_week_ends(spark):
    df = spark.createDataFrame(
        [("ACCOUNT_WEEKLY_ARCHIVE170324", dt.date(2024, 3, 17)), ("ACCOUNT_WEEKLY_ARCHIVE310224", dt.date(2024, 3, 3)),
         ("ACCOUNT_WEEKLY_ARCHIVE_V", dt.date(2024, 3, 4))],
        "name string, d date",
    )
    out = df.select(archive_date_from_name(F.col("name")), week_end_sunday(F.col("d"))).collect()
    assert out[0][0] == dt.date(2024, 3, 17) and out[1][0] is None and out[2][0] is None
    assert [r[1] for r in out] == [dt.date(2024, 3, 17), dt.date(2024, 3, 3), dt.date(2024, 3, 10)]


def test_catalog_tag_doubles_or_drops_rows(spark):
    facts = spark.createDataFrame([(1,), (2,)], "id long")
    catalog = spark.createDataFrame(
        [("ACCOUNT_WEEKLY_ARCHIVE280424  ", dt.date(2024, 4, 28)), ("ACCOUNT_WEEKLY_ARCHIVE280424", dt.date(2024, 4, 29))],
        "table_name string, created_date date",
    )
    assert tag_snapshot(facts, catalog, dt.date(2024, 4, 28)).count() == 4
    assert tag_snapshot(facts, catalog, dt.date(2024, 3, 10)).count() == 0


def test_week_lookup_requires_one_calendar_row(spark):
    cal = spark.createDataFrame([(dt.date(2024, 3, 18), dt.date(2024, 3, 16))], "day date, week_start date")
    assert resolve_week(cal, dt.date(2024, 3, 18)) == dt.date(2024, 3, 16)
    with pytest.raises(ValueError):
        resolve_week(cal, dt.date(2024, 3, 19))


def test_left_join_keeps_null_and_unknown_keys(spark):
    facts = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id long, acct long")
    attrs = spark.createDataFrame([(10, "L")], "key long, status string")
    out = {r.id: r.status for r in enrich_left(facts, attrs, "acct", "key", spread_by=["id"]).collect()}
    assert out == {1: "L", 2: None, 3: None}


def test_exclusion_keeps_null_keys(spark):
    rows = spark.createDataFrame([(1, 10), (2, None), (3, 11)], "id long, acct long")
    excluded = spark.createDataFrame([(10,), (None,)], "acct long")
    assert sorted(r.id for r in exclude_keys(rows, excluded, "acct", spread_by=["id"]).collect()) == [2, 3]


MERGE_KEYS = ["k1", "k2"]


def _target(spark):
    return spark.createDataFrame(
        [(1, 1, "a"), (1, None, "b"), (2, 2, "c"), (3, 3, "d"), (3, 3, "d")], "k1 long, k2 long, v string"
    )


def test_merge_updates_matches_only(spark):
    source = spark.createDataFrame([(1, 1, None), (2, 2, "C"), (9, 9, "z"), (2, 2, "C")], "k1 long, k2 long, v string")
    merged = merge_update(_target(spark), source, MERGE_KEYS, ["v"])
    rows = sorted(merged.collect(), key=lambda r: (r.k1, r.k2 if r.k2 is not None else -1, r.v or ""))
    assert [(r.k1, r.k2, r.v) for r in rows] == [(1, None, "b"), (1, 1, None), (2, 2, "C"), (3, 3, "d"), (3, 3, "d")]
    again = merge_update(merged, source, MERGE_KEYS, ["v"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_merge_rejects_conflicting_source_values(spark):
    source = spark.createDataFrame([(2, 2, "x"), (2, 2, "y")], "k1 long, k2 long, v string")
    with pytest.raises(MergeConflict):
        merge_update(_target(spark), source, MERGE_KEYS, ["v"])


def test_update_and_delete_leave_null_tests_alone(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "n long, v string")
    updated = update_where(df, {"v": F.lit("z")}, F.col("n") == 1)
    assert sorted(r.v for r in updated.collect()) == ["b", "z"]
    assert delete_where(df, F.col("n") == 1).collect()[0].v == "b"


def test_quota_rules(spark):
    counts = spark.createDataFrame([(1, 100), (2, 40), (3, 10), (5, 33), (6, 8)], "rule_key long, candidates long")
    rules = spark.createDataFrame(
        [(1, Decimal("7")), (2, Decimal("1.5")), (3, Decimal("50")), (4, Decimal("2")), (5, None), (6, Decimal("3")),
         (8, Decimal("2"))],
        "rule_key long, rate decimal(18,6)",
    )
    plan = {r.rule_key: (r.quota, r.size_rank) for r in quota_plan(counts, rules).collect()}
    # 100 rows at 7 percent is exactly 7; 1.5 x 7 rounds up to 11; a NULL rate gives 0, and so does
    # an even rule whose partner has a zero quota.
    assert plan == {1: (7, 5), 2: (11, 4), 3: (5, 2), 5: (0, 3), 6: (0, 1)}


def _strata(spark, n_hot=3000):
    rows = [(i, i % 37 if i % 11 else None, 1 if i < n_hot else 2 + i % 3) for i in range(1, 6000)]
    return spark.createDataFrame(rows, "response_id long, account_key long, rule_key long")


def test_stratified_sample_properties(spark):
    tagged = _strata(spark)
    rules = spark.createDataFrame(
        [(1, Decimal("10")), (2, Decimal("2")), (3, Decimal("100")), (4, Decimal("1"))], "rule_key long, rate decimal(18,6)"
    )
    excluded = spark.createDataFrame([(5,), (6,), (None,)], "account_key long")
    sample, plan = stratified_sample(tagged, rules, excluded, seed=7)
    got = sample.collect()
    assert not any(r.account_key in (5, 6) for r in got)
    per_rule = {}
    for r in got:
        per_rule[r.rule_key] = per_rule.get(r.rule_key, 0) + 1
    for p in plan.collect():
        assert per_rule.get(p.rule_key, 0) == min(p.quota, p.eligible)
    again, _ = stratified_sample(tagged.repartition(13), rules, excluded, seed=7)
    assert sorted(r.response_id for r in again.collect()) == sorted(r.response_id for r in got)
    nulls = [r for r in got if r.account_key is None]
    assert nulls, "rows without an account stay eligible"


def test_bottom_k_matches_a_full_sort(spark):
    df = _strata(spark).withColumn("h", F.md5(F.col("response_id").cast("string")))
    df = df.withColumn("b", F.conv(F.substring("h", 1, 2), 16, 10).cast("int"))
    limits = spark.createDataFrame([(1, 500), (2, 3), (3, 10_000)], "rule_key long, k long")
    got = bottom_k_per_group(df, ["rule_key"], limits, "b", ["h", "response_id"], position="pos")
    w = Window.partitionBy("rule_key").orderBy("h", "response_id")
    want = df.join(limits, "rule_key").withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= F.col("k"))
    assert sorted((r.rule_key, r.pos, r.response_id) for r in got.collect()) == sorted(
        (r.rule_key, r.pos, r.response_id) for r in want.collect()
    )


def test_numeric_buckets_keep_order(spark):
    df = numeric_bucket(_strata(spark), ["rule_key"], "response_id", "b", buckets=16)
    limits = spark.createDataFrame([(1, 17), (3, 5)], "rule_key long, k long")
    got = bottom_k_per_group(df, ["rule_key"], limits, "b", ["response_id"], position="pos").collect()
    first_hot = sorted(r.response_id for r in got if r.rule_key == 1)
    assert first_hot == list(range(1, 18))


def test_row_numbers_are_consecutive(spark):
    rows = [(i % 50, i) for i in range(2000)] + [(3, 7)]
    df = spark.createDataFrame(rows, "t long, id long")
    got = sorted((r.row_num, r.t, r.id) for r in number_rows(df, ["t", "id"], "row_num", partitions=5).collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == sorted((t, i) for t, i in rows)


def test_layout_fills_missing_columns_with_typed_nulls(spark):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    out = conform_layout(df, "b string, c bigint, a int", {"c": F.lit(5)})
    assert out.schema.simpleString() == "struct<b:string,c:bigint,a:int>"
    assert tuple(out.first()) == ("x", 5, 1)


def test_feed_file_round_trip(spark):
    # Made-up feed values: a comma, quotes, a line break, a leading zero, spaces and NULLs.
    rows = [("a,b", 'say "hi"', "0123", None), ("line\nbreak", "  padded ", "é£", "")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    out = tempfile.mkdtemp(prefix="feed-test-")
    path = export_feed(df, out, "feed_", dt.datetime(2024, 3, 18, 6, 0), df.columns)
    assert os.path.basename(path) == "feed_20240318_060000"
    back = sorted(tuple(r) for r in read_feed(spark, path, df.columns).collect())
    assert back == sorted([("a,b", 'say "hi"', "0123", None), ("line\nbreak", "  padded ", "é£", None)])
    empty = export_feed(df.limit(0), out, "empty_", dt.datetime(2024, 3, 18, 6, 0), df.columns, single_file=True)
    lines = []
    for name in os.listdir(empty):
        if name.endswith(".csv"):
            with open(os.path.join(empty, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines == ["c1,c2,c3,c4"]


@pytest.mark.parametrize("loads,left", [(1, 1), (3, 3), (4, 3), (6, 5)])
def test_retention_drops_one_load_per_run(spark, loads, left):
    from pyspark.sql.types import StructType

    root = tempfile.mkdtemp(prefix="history-test-")
    schema = StructType.fromDDL("v long, load_date date")
    rows = spark.createDataFrame([(1,)], "v long")
    days = [dt.date(2024, 2, 11) + dt.timedelta(days=7 * i) for i in range(loads)]
    assert HistoryTable(spark, root, schema, "load_date").read().count() == 0
    for d in [*days, days[-1]]:
        HistoryTable(spark, root, schema, "load_date").load(rows, d)
    dropped, removed = HistoryTable(spark, root, schema, "load_date").expire()
    history = HistoryTable(spark, root, schema, "load_date")
    assert (dropped, removed) == ((str(days[1]), 1) if loads > 3 else (None, 0))
    assert history.values() == [str(d) for d in days if str(d) != dropped]
    assert sorted(str(r.load_date) for r in history.read().collect()) == history.values()
    assert len(history.values()) == left


def test_consent_history_outlives_the_object_that_wrote_it(spark):
    from campaignflow.plans.consent_feed import ConsentFeed

    root = tempfile.mkdtemp(prefix="feed-test-")
    columns = "contact_key long, address_key long, telephone_no string, validate_flag string, outcome_code string"
    consent = spark.createDataFrame([(1, 2, "01", "Y", "OC080"), (3, 4, "02", "N", "OC010")], columns)  # made up for the test
    days = [dt.date(2024, 2, 11) + dt.timedelta(days=7 * i) for i in range(4)]
    for d in days:
        ConsentFeed(spark, root).run(consent, d, steps=("extract", "history", "retention"))
    left = {r.load_date: r.rows for r in ConsentFeed(spark, root).history_counts().collect()}
    assert left == {days[0]: 1, days[2]: 1, days[3]: 1}


def test_position_replay_matches_its_definition(spark):
    from campaignflow.operators.sampling import pick_by_position

    sizes = {1: 5, 2: 699, 3: 700, 4: 3000}
    quotas = {1: 9, 2: 50, 3: 30, 4: 1500}
    numbered = spark.createDataFrame(
        [(r, p) for r, n in sizes.items() for p in range(1, n + 1) if p % 10], "rule_key long, position long"
    )
    order = {r: sorted(range(1, n + 1), key=lambda p: (p * 7919) % 3001) for r, n in sizes.items()}
    pool = spark.createDataFrame(
        [(r, slot, p) for r, ps in order.items() for slot, p in enumerate(ps, 1)], "rule_key long, slot long, position long"
    )
    got = {(r.rule_key, r.position) for r in pick_by_position(numbered, pool, list(quotas.items())).collect()}
    assert got == {(r, p) for r, ps in order.items() for p in [p for p in ps if p % 10][: quotas[r]]}


def test_merge_lets_null_keys_pass(spark):
    from campaignflow.operators.changes import MergeConflict, merge_update

    target = spark.createDataFrame([(1, "a"), (None, "b")], "k long, v string")
    source = spark.createDataFrame([(None, "x"), (None, "y"), (1, "z")], "k long, v string")
    assert sorted(r.v for r in merge_update(target, source, ["k"], ["v"]).collect()) == ["b", "z"]
    with pytest.raises(MergeConflict):
        merge_update(target, source.fillna(1, ["k"]), ["k"], ["v"])


def test_quotas_are_exact_and_stay_within_a_product(spark):
    from decimal import Decimal

    from campaignflow.operators.sampling import quota_plan

    rules = spark.createDataFrame(
        [(1, "A", Decimal("33.333334")), (2, "B", Decimal("2")), (3, "B", Decimal("100")), (4, "B", Decimal("2"))],
        "rule_key long, product string, rate decimal(18,6)",
    )
    counts = spark.createDataFrame([(1, 3), (2, 50), (3, 7), (4, 50)], "rule_key long, candidates long")
    assert {r.rule_key: r.quota for r in quota_plan(counts, rules).collect()} == {1: 2, 2: 0, 3: 7, 4: 14}


def test_null_keys_are_spread_by_the_shuffle(spark):
    from campaignflow.operators.joins import enrich_left, exclude_keys, flag_keys

    facts = spark.createDataFrame([(1, 5), (2, None), (3, None)], "id long, k long")
    other = spark.createDataFrame([(5, "a"), (None, "b")], "ok long, v string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (
            enrich_left(facts, other, "k", "ok"),
            exclude_keys(facts, other, "k", "ok"),
            flag_keys(facts, other, "k", "known", "ok"),
        ):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert any("hashpartitioning" in line and "null_spread" in line for line in plan.splitlines()), plan
        assert [(r.id, r.v) for r in enrich_left(facts, other, "k", "ok").orderBy("id").collect()] == [(1, "a"), (2, None), (3, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_audit_keeps_the_whole_error_text(spark, tmp_path):
    from campaignflow.sinks.audit import AuditLog

    log = AuditLog(spark, str(tmp_path / "audit"), "p")
    with pytest.raises(RuntimeError), log.step("s", "t"):
        raise RuntimeError("x" * 10_000)
    assert len(log.read().first().message) >= 10_000


def test_responses_a_microsecond_apart_are_not_identical(spark):
    import datetime as dt

    from campaignflow.plans.reports import duplicate_response_report

    day = dt.datetime(2024, 1, 1)
    rows = [(1, day), (1, day + dt.timedelta(microseconds=1)), (2, day), (2, day), (3, day)]
    got = duplicate_response_report(spark.createDataFrame(rows, "response_id long, launch_ts timestamp_ntz")).collect()
    assert {(r.response_id, r.copies, r.identical) for r in got} == {(1, 2, False), (2, 2, True)}


def test_state_keeps_tables_of_earlier_runs(spark, tmp_path):
    from campaignflow.sinks.state import PublishedState

    state = PublishedState(spark, str(tmp_path))
    for name, value in (("a", 1), ("b", 2), ("a", 3)):
        run, _ = state.stage({name: spark.range(value)})
        state.publish("k", run, [name])
    assert (state.read("k", "a").count(), state.read("k", "b").count()) == (3, 2)


def test_consent_state_survives_a_restart_over_a_folder_table(spark, tmp_path):
    import datetime as dt

    from campaignflow.sources.tables import CONSENT_SCHEMA
    from campaignflow.streaming.jobs import stream_consent_state, warehouse_stream

    def deliver(*contacts):
        rows = [(c, None, None, "Y", "OC010", 1, dt.datetime(2024, 1, 1)) for c in contacts]
        names = ["contact_key", "address_key", "telephone_no", "validate_flag", "outcome_code", "campaign_id", "response_ts"]
        kinds = "bigint, bigint, string, string, string, bigint, timestamp_ntz".split(", ")
        schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "consent_response.parquet"))

    def run():
        stream = warehouse_stream(spark, str(tmp_path), "consent_response", CONSENT_SCHEMA)
        return {r.contact_key for r in stream_consent_state(spark, stream, str(tmp_path / "state")).collect()}

    deliver(1, 2)
    assert run() == {1, 2}
    deliver(3)
    assert run() == {1, 2, 3} == run()
