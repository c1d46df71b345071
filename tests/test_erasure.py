"""Account erasure: the record, what is left in every table, restarts, and files of old versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignflow.plans import erasure
from campaignflow.plans.weekly_sample import WEEKLY_RUN, SampleState, run_weekly_sample
from campaignflow.sources.tables import read_table
from oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_record_matches_duckdb(spark, request, scale):
    warehouse = request.getfixturevalue(scale)
    assert_same_rows(erasure.account_erasure_job(spark, warehouse), warehouse, erasure.ACCOUNT_ERASURE_SQL)


class Stopped(RuntimeError):
    pass


@pytest.mark.parametrize("stop", ["counted account_extract", "erased account_extract"])
def test_restart_erases_the_same_accounts(spark, small, tmp_path, stop):
    def stop_at(step):
        if step == stop:
            raise Stopped

    def started():
        return erasure.AccountErasure(spark, str(tmp_path / "requests"), erasure.warehouse_tables(spark, small, str(tmp_path)))

    first = started()
    first.request(erasure.closed_accounts(read_table(spark, small, "account_extract")))
    with pytest.raises(Stopped):
        first.run(stop_at)
    again = started()
    assert again.is_open()
    with pytest.raises(RuntimeError, match="open request"):
        again.request(spark.range(3).withColumnRenamed("id", "account_key"))
    assert_same_rows(again.run(), small, erasure.ACCOUNT_ERASURE_SQL)
    assert not again.is_open()
    erased = again.record()
    accounts = erased.select("account_key").distinct()
    for table in again.tables:
        old, new = read_table(spark, small, table.name), table.read()
        lost = old.exceptAll(new)
        assert new.exceptAll(old).isEmpty()
        assert lost.count() == sum(r.rows_erased for r in erased.where(erased.table_name == table.name).collect())
        assert new.join(accounts, new[table.column] == accounts["account_key"], "left_semi").isEmpty()
    listed = again.old_files().groupBy("table_name").sum("row_count").collect()
    assert dict(map(tuple, listed)) == dict(map(tuple, erased.groupBy("table_name").sum("rows_erased").collect()))


def test_stored_samples_and_exclusion_lists_lose_the_accounts_too(spark, small, tmp_path):
    state = SampleState(spark, str(tmp_path / "samples"), small)
    sample = run_weekly_sample(spark, small, state)["sample"]
    drawn = sample.where("account_key is not null").select("account_key").limit(2).collect()
    kinds = [name for name in state.paths(WEEKLY_RUN) if name.startswith(("sample", "exclusions of"))]
    held = [erasure.HeldTable(name, state, WEEKLY_RUN, name) for name in kinds]
    job = erasure.AccountErasure(spark, str(tmp_path / "requests"), held)
    job.request(spark.createDataFrame(drawn))
    erased = job.run()
    keys = [r.account_key for r in drawn]
    assert {r.table_name for r in erased.select("table_name").distinct().collect()} == set(kinds) and len(kinds) == 2
    of_them = F.col("account_key").isin(keys)
    for table in held:
        assert table.read().where(of_them).isEmpty()
    sampled = next(table for table in held if table.name.startswith("sample"))
    assert sampled.read().count() == sample.where(F.coalesce(~of_them, F.lit(True))).count() > 0
    assert job.old_files().count() >= 2
