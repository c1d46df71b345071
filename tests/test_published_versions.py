"""Published versions: overlapping runs, tables in parts, undone merges, checked writes, long logs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from campaignflow.operators.ranking import numeric_bucket
from campaignflow.plans import consent_feed, weekly_snapshot
from campaignflow.plans.weekly_sample import WEEKLY_RUN, SampleState, run_weekly_sample
from campaignflow.sinks.audit import AuditLog
from campaignflow.sinks.state import PublishConflict, PublishedState, SplitTable
from campaignflow.sinks.tables import UnlistedPartitionValue, read_list_partitioned, write_list_partitioned
from campaignflow.sources.tables import RESPONSE_SCHEMA, read_table


def overlapping(spark, root):
    """Two runs that have both read the state before either publishes."""
    first, second = PublishedState(spark, root), PublishedState(spark, root)
    first.paths("k"), second.paths("k")
    return first, second


def test_overtaken_run_fails_and_changes_nothing(spark, tmp_path):
    first, second = overlapping(spark, str(tmp_path))
    runs = [state.stage({"cursor": spark.range(n)})[0] for n, state in enumerate((first, second), 1)]
    first.publish("k", runs[0], ["cursor"])
    with pytest.raises(PublishConflict):
        second.publish("k", runs[1], ["cursor"])
    assert PublishedState(spark, str(tmp_path)).read("k", "cursor").count() == 1
    second.publish("k", second.stage({"cursor": spark.range(5)})[0], ["cursor"])  # after reading the state anew
    assert PublishedState(spark, str(tmp_path)).read("k", "cursor").count() == 5


def test_overlapping_runs_with_other_tables_are_merged(spark, tmp_path):
    first, second = overlapping(spark, str(tmp_path))
    first.publish("k", first.stage({"a": spark.range(1)})[0], ["a"])
    second.publish("k", second.stage({"b": spark.range(2)})[0], ["b"])
    assert set(PublishedState(spark, str(tmp_path)).paths("k")) == {"a", "b"}
    first, second = overlapping(spark, str(tmp_path))
    first.publish("k", first.stage({"a": spark.range(3)})[0], ["a"])
    with pytest.raises(PublishConflict):  # built on a table that has changed
        second.publish("k", second.stage({"b": spark.range(3)})[0], ["b"], reads=["a"])
    assert PublishedState(spark, str(tmp_path)).read("k", "b").count() == 2


def test_samples_of_different_products_can_overlap(spark, medium, tmp_path):
    state = SampleState(spark, str(tmp_path), medium)
    start = state.cursor_date(WEEKLY_RUN)

    def other_runs(step):
        if step == "staged":
            for product in ("Mobile", "Broadband"):
                run_weekly_sample(spark, medium, SampleState(spark, str(tmp_path), medium), products=(product,), own_cursor=True)

    with pytest.raises(PublishConflict):
        run_weekly_sample(spark, medium, state, seed=7, after_step=other_runs, own_cursor=True)
    after = SampleState(spark, str(tmp_path), medium)
    for product in ("Broadband", "Mobile"):
        assert after.cursor_date(WEEKLY_RUN, product=product) == start + dt.timedelta(days=7)
        drawn = after.read(WEEKLY_RUN, f"sample of {product}").select("account_key").dropna().distinct()
        assert drawn.count() > 0 and drawn.exceptAll(after.exclusions(WEEKLY_RUN, product)).isEmpty()
    assert after.cursor_date(WEEKLY_RUN) == start


def test_merge_writes_only_its_product(spark, small, tmp_path):
    table = weekly_snapshot.response_table(spark, small, str(tmp_path))
    result = weekly_snapshot.run_weekly_snapshot(spark, small, str(tmp_path), table)
    products, rows = table.written_by(result["publication"], table.schema)
    assert products == ["Broadband"]
    assert {r[0] for r in rows.select("product_name").distinct().collect()} == {"Broadband"}
    responses = read_table(spark, small, "campaign_response")
    assert table.read().drop("x_attr_5").exceptAll(responses.drop("x_attr_5")).isEmpty()
    assert table.read().count() == responses.count()

    def stop(step):
        if step == "merge":
            raise weekly_snapshot.StopRequested(step)

    with pytest.raises(weekly_snapshot.StopRequested):
        weekly_snapshot.run_weekly_snapshot(spark, small, str(tmp_path), table, after_step=stop)
    assert table.publications() == result["publication"] and table.read().count() == responses.count()


def response(spark, rows):
    """Responses from (id, product, account, group); all else is NULL or alike."""
    frame = spark.createDataFrame(rows, "response_id bigint, product_name string, account_key bigint, x_attr_5 string")
    frame = frame.withColumns({c: F.lit(1).cast("bigint") for c in ("campaign_id", "treatment_id", "wave_id")})
    fields = [f.strip().split(" ") for f in RESPONSE_SCHEMA.split(",")]
    return frame.select(*(F.col(n) if n in frame.columns else F.lit(None).cast(t).alias(n) for n, t in fields))


def test_undone_merge_keeps_later_changes(spark, tmp_path):
    start = [(1, "TV", 1, None), (2, "TV", 2, "A"), (2, "TV", 2, "A"), (3, "TV", None, "A"), (4, "Mobile", 1, "A"), (5, None, 1, "A")]
    response(spark, start).write.parquet(str(tmp_path / "responses"))
    table = SplitTable(spark, str(tmp_path / "versions"), str(tmp_path / "responses"), "product_name", RESPONSE_SCHEMA)
    audit = AuditLog(spark, str(tmp_path / "audit"), "test")

    def merge(*groups):
        source = response(spark, [(0, "TV", account, group) for account, group in groups]).withColumns(
            {"bb_group_curr": F.lit(None).cast("string"), "bb_status": F.lit(None).cast("string")}
        )
        run_id, parts, _ = table.stage(weekly_snapshot._merged_rows(table.read(["TV"]), source, ["TV"]), ["TV"])
        return table.publish(run_id, parts)

    def groups():
        return sorted((r.response_id, r.x_attr_5) for r in table.read().collect())

    wrong = merge((1, "X"), (2, "X"))
    merge((2, "Y"))
    assert groups() == [(1, "X"), (2, "Y"), (2, "Y"), (3, "A"), (4, "A"), (5, "A")]
    for restored in (1, 0):  # undoing twice changes nothing more
        assert weekly_snapshot.undo_merge(table, wrong, audit)["restored"] == restored
        assert groups() == [(1, None), (2, "Y"), (2, "Y"), (3, "A"), (4, "A"), (5, "A")]
    assert [(r.status, r.row_count) for r in audit.read().collect()] == [("SUCCESS", 1), ("SUCCESS", 0)]


def test_a_version_is_written_without_sorting_its_rows(spark, tmp_path):
    start = [(n, ("TV", "Mobile", "Sport")[n % 3], n, "A") for n in range(30)]
    response(spark, start).write.parquet(str(tmp_path / "responses"))
    table = SplitTable(spark, str(tmp_path / "versions"), str(tmp_path / "responses"), "product_name", RESPONSE_SCHEMA)
    values = ["TV", "Mobile", "Fibre"]
    run_id, parts, written = table.stage(response(spark, [r for r in start if r[1] in values]).coalesce(1), values)
    assert [r.response_id for r in written.collect()] == [n for n in range(30) if n % 3 < 2]
    table.publish(run_id, parts)
    run_id, parts, _ = table.stage(response(spark, [(99, "TV", 1, "B")]), ["TV"])
    table.publish(run_id, parts)
    assert sorted(r.response_id for r in table.read().collect()) == [n for n in range(30) if n % 3] + [99]
    assert table.read(["TV", "Fibre"]).count() == 1


def test_list_partitioned_write_keeps_the_old_table_on_error(spark, tmp_path):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "n int, p string")
    path = str(tmp_path / "listed")
    assert write_list_partitioned(good, path, "p", ["a", "b"]).count() == 2
    for value in ("c", None):
        with pytest.raises(UnlistedPartitionValue, match="NULL" if value is None else "c"):
            write_list_partitioned(good.unionByName(spark.createDataFrame([(3, value)], good.schema)), path, "p", ["a", "b"])
    assert sorted(map(tuple, read_list_partitioned(spark, path, good.schema).collect())) == [(1, "a"), (2, "b")]


def test_long_logs_open_few_files(spark, tmp_path):
    log = AuditLog(spark, str(tmp_path / "audit"), "test")
    now = dt.datetime(2024, 1, 1, 0, 0, 0, 5)
    for number in range(205):
        log.record(f"step {number}", "t", "SUCCESS", now, now, number, "é\nx")
    rows = log.read()
    assert [(r.row_count, r.start_ts, r.message) for r in rows.collect()] == [(n, now, "é\nx") for n in range(205)]
    assert len(rows.inputFiles()) == 5 + 1
    assert len([f for f in os.listdir(tmp_path / "audit") if f.endswith(".json")]) == 205


def test_far_off_values_leave_the_buckets_even(spark):
    rows = spark.range(4000).select(F.lit(1).alias("g"), F.when(F.col("id") == 0, 10**15).otherwise(F.col("id")).alias("v"))
    bucketed = numeric_bucket(rows, ["g"], "v", "b", buckets=16, few_groups=True)
    sizes = [r[0] for r in bucketed.groupBy("b").agg(F.count("*")).select("count(1)").collect()]
    assert len(sizes) == 16 and max(sizes) <= 500
    out_of_order = bucketed.alias("x").groupBy("b").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("b").collect()
    assert all(a.hi < b.lo for a, b in zip(out_of_order, out_of_order[1:]))


def test_unused_history_files_can_go(spark, small):
    feed = consent_feed._retained_history(spark, small, "test", [*consent_feed.RETENTION_LOAD_DATES, consent_feed.RETENTION_LOAD_DATES[-1]])
    unused = feed.loads.unused_loads().collect()
    assert [(r.load_no, r.reason) for r in unused] == [(2, "EXPIRED"), (3, "EXPIRED"), (4, "EXPIRED"), (6, "REPLACED")]
    live = set(feed.history().inputFiles())
    for r in unused:
        stored = spark.read.parquet(*r.file_paths)
        assert stored.count() == r.row_count == spark.read.parquet(feed.extract_path).count()
        assert {str(d[0]) for d in stored.select("load_date").distinct().collect()} == {r.load}
        assert not live & set(r.file_paths)
