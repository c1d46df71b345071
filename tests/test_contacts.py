"""Contact histories, on the warehouse tables and on small contact plans with hand-worked answers."""

from __future__ import annotations

import datetime as dt

import pytest

from campaignflow.plans import contacts
from oracle import assert_same_rows

START = dt.datetime(2024, 3, 1, 9)
SCHEMA = (
    "response_id bigint, account_key bigint, launch_ts timestamp_ntz, load_ts timestamp_ntz, product_name string, "
    "campaign_id bigint, treatment_id bigint, conversion string"
)


def plan(spark, *rows):
    """Rows of (response, account, days after the start, outcome); loaded an hour after launch, the first one twice."""
    full = [
        (r, a, START + dt.timedelta(days=d), START + dt.timedelta(days=d, hours=1), "TV", 1, r % 2, outcome) for r, a, d, outcome in rows
    ]
    return spark.createDataFrame([full[0], *full], SCHEMA)


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (contacts.contact_frequency_cap_job, contacts.CONTACT_FREQUENCY_CAP_SQL),
        (contacts.conversion_attribution_job, contacts.CONVERSION_ATTRIBUTION_SQL),
        (contacts.response_history_features_job, contacts.RESPONSE_HISTORY_FEATURES_SQL),
    ],
    ids=["frequency", "attribution", "features"],
)
def test_job_matches_duckdb(spark, request, scale, job, sql):
    warehouse = request.getfixturevalue(scale)
    assert_same_rows(job(spark, warehouse), warehouse, sql)


def test_dropped_contacts_block_nothing(spark):
    big = 2**60 + 1
    rows = plan(spark, (1, big, 0, "N"), (2, big, 6, "N"), (3, big, 7, "N"), (4, big, 7, "N"), (5, None, 0, "N"), (6, None, 1, "N"), (7, big + 1, 1, "N"))
    out = {r.response_id: (r.account_key, r.kept, r.blocked_by) for r in contacts.cap_contact_frequency(rows).collect()}
    assert out == {
        1: (big, True, None), 2: (big, False, 1), 3: (big, True, None), 4: (big, False, 3),
        5: (None, True, None), 6: (None, True, None), 7: (big + 1, True, None),
    }


def test_credit_is_shared_within_thirty_days(spark):
    rows = plan(spark, (1, 9, 0, "N"), (2, 9, 1, "N"), (3, 9, 31, "Y"), (4, 9, 31, None), (5, None, 31, "Y"))
    out = {r.treatment_id: (r.contacts, r.conversions, r.credit) for r in contacts.attribute_conversions(rows).collect()}
    # Response 2 is exactly 30 days before response 3; response 1 is too early and 4 is simultaneous.
    assert out == {0: (2, 0, 0.5), 1: (3, 2, 1.5)}


def test_features_do_not_look_ahead(spark):
    rows = plan(spark, (2, 9, 0, "Y"), (4, 9, 1 / 24, "N"), (6, 9, 2.5, None), (8, 7, 3, "Y"))
    out = {r.response_id: tuple(r)[1:] for r in contacts.history_features(rows).collect()}
    # Response 2 is loaded at the very moment at which response 4 is launched, so it is not known yet.
    assert out == {2: (0, 0, 0, None, None), 4: (0, 0, 0, None, None), 6: (2, 1, 2, 2, 0.5), 8: (0, 0, 0, None, 0.5)}
