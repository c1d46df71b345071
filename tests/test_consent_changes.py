"""Daily change feeds: the same changes as comparing whole lists, and lists that stay right over several runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from campaignflow.plans import consent_changes
from campaignflow.sources.tables import CONSENT_SCHEMA, read_table, table_path
from oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_changes_match_duckdb(spark, request, scale):
    warehouse = request.getfixturevalue(scale)
    assert_same_rows(consent_changes.consent_feed_changes_job(spark, warehouse), warehouse, consent_changes.CONSENT_FEED_CHANGES_SQL)


def applied(start, changes):
    """The partner's list after ``changes`` in order; a change that does not fit the list is an error."""
    held = {r.contact_key: r.telephone_number for r in start.collect()}
    for c in changes.orderBy("feed_date").collect():
        assert (c.contact_key in held) == (c.change != "ADD")
        if c.change == "REMOVE":
            del held[c.contact_key]
        else:
            held[c.contact_key] = c.telephone_number
    return held


def test_feeds_keep_the_partners_list_right_over_two_runs(spark, small, tmp_path):
    consents = read_table(spark, small, "consent_response")
    feed = consent_changes.ConsentChangeFeed(spark, str(tmp_path), table_path(small, "run_cursor"))
    held = feed.cursor().where("cursor_key = 'FEED_DAILY'").first()["last_run_date"]
    # The first run lacks later responses, and a tenth of the earlier ones, which arrive late.
    some = consents.where((F.col("response_ts") < held + dt.timedelta(days=20)) & (F.col("contact_key") % 10 != 3))
    start = consent_changes.consented_contacts(some, held)
    feeds = feed.run(some)
    first = feed.cursor().where("cursor_key = 'FEED_DAILY'").first()["last_run_date"]
    assert held < first <= held + dt.timedelta(days=21)
    assert {f for f in os.listdir(feeds) if f.startswith("feed_date=")} == {f"feed_date={r[0]}" for r in feed.changes().select("feed_date").distinct().collect()}
    feed.run(consents)
    assert feed.run(consents) is None
    final = {r.contact_key: r.telephone_number for r in feed.partner_list().collect()}
    assert applied(start, feed.changes()) == final
    last = feed.cursor().where("cursor_key = 'FEED_DAILY'").first()["last_run_date"]
    assert final == {r.contact_key: r.telephone_number for r in consent_changes.consented_contacts(consents, last).collect()}


def test_changes_undone_before_the_next_feed_are_not_sent(spark):
    held = dt.date(2024, 3, 1)
    # Made-up contacts: 1 withdraws and consents again within a day, 2 gets a new number, 3 answers exactly at feed time.
    rows = [
        (1, "0100", "OC080", dt.datetime(2024, 2, 1)), (1, "0100", "OC010", dt.datetime(2024, 3, 1, 7)),
        (1, "0100", "OC080", dt.datetime(2024, 3, 2, 5)), (2, "0200", "OC080", dt.datetime(2024, 2, 1)),
        (2, None, "OC080", dt.datetime(2024, 3, 1, 8)), (3, "0300", "OC080", dt.datetime(2024, 3, 2, 6)),
        (3, "0300", None, dt.datetime(2024, 3, 3, 6)),
    ]
    consents = spark.createDataFrame([(k, None, tel, "Y", code, 1, ts) for k, tel, code, ts in rows], CONSENT_SCHEMA)
    partner = consent_changes.consented_contacts(consents, held)
    changes = consent_changes.list_changes(consents, partner, held, dt.date(2024, 3, 4)).collect()
    assert {tuple(c) for c in changes} == {
        (dt.date(2024, 3, 2), 2, "UPDATE", None), (dt.date(2024, 3, 3), 3, "ADD", "0300"), (dt.date(2024, 3, 4), 3, "REMOVE", None),
    }
