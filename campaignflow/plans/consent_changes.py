"""Daily change feeds: an outside partner's list of consented contacts, kept up to date by differences.

The partner's list, the cursor and the record of all changes are published together, after the feeds of all
due days are written. A run that stops earlier leaves the cursor where it was, and its rerun sends the same
days again. Changes are taken against the list that the partner really holds, so a response that arrives
after its day was fed is made good by the next feed.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignflow.functions.dates import day_start, ntz_literal
from campaignflow.plans.consent_feed import DEFAULT_OUTCOME
from campaignflow.plans.weekly_sample import advance_cursor
from campaignflow.session import new_run_dir
from campaignflow.sinks.feed import export_daily_feeds
from campaignflow.sinks.state import PublishedState
from campaignflow.sources.tables import CURSOR_SCHEMA, read_table, table_path

FEED_CURSOR = "FEED_DAILY"
#: Time of day at which a feed is sent; it covers all responses before that moment.
FEED_TIME = dt.timedelta(hours=6)

CHANGES = "feed_date date, contact_key bigint, change string, telephone_number string"
PARTNER_LIST = "contact_key bigint, telephone_number string"


def feed_day(response_ts: Column) -> Column:
    """The day of the first feed that covers a response."""
    return F.date_add(F.to_date(response_ts - F.lit(FEED_TIME)), 1)


def _latest(consents: DataFrame, *by: str) -> DataFrame:
    """The latest response per contact (and ``by``): whether it gives consent, and its telephone number.

    Ties go to the greatest outcome code, then telephone number; NULLs are lowest.
    """
    last = F.max(F.struct("response_ts", "outcome_code", "telephone_no")).alias("last")
    return consents.groupBy("contact_key", *by).agg(last).select(
        "contact_key",
        *by,
        F.coalesce(F.col("last.outcome_code") == DEFAULT_OUTCOME, F.lit(False)).alias("listed"),
        F.col("last.telephone_no").alias("telephone_number"),
    )


def consented_contacts(consents: DataFrame, day: dt.date) -> DataFrame:
    """(contact_key, telephone_number) of the contacts listed when the feed of ``day`` is sent."""
    sent = ntz_literal(dt.datetime.combine(day, dt.time()) + FEED_TIME)
    return _latest(consents.where(F.col("response_ts") < sent)).where("listed").drop("listed")


def list_changes(consents: DataFrame, partner: DataFrame, held: dt.date, last: dt.date) -> DataFrame:
    """Changes that turn the list ``partner``, held since ``held``, into that of every day up to ``last``.

    One row per feed and contact whose entry differs from the feed before: ``ADD``, ``REMOVE``, or ``UPDATE``
    for another telephone number.
    """
    day = F.greatest(feed_day(F.col("response_ts")), F.date_add(F.lit(held), 1))
    due = consents.where(F.col("response_ts") < day_start(last) + F.lit(FEED_TIME)).withColumn("feed_date", day)
    known = partner.select("contact_key", F.lit(held).alias("feed_date"), F.lit(True).alias("listed"), "telephone_number")
    by_day = Window.partitionBy("contact_key").orderBy("feed_date")
    before = F.coalesce(F.lag("listed").over(by_day), F.lit(False))
    entries = _latest(due, "feed_date").unionByName(known).select(
        "*", before.alias("was_listed"), F.lag("telephone_number").over(by_day).alias("old_number")
    )
    change = (
        F.when(F.col("listed") & ~F.col("was_listed"), "ADD")
        .when(~F.col("listed") & F.col("was_listed"), "REMOVE")
        .when(F.col("listed") & ~F.col("telephone_number").eqNullSafe(F.col("old_number")), "UPDATE")
    )
    return entries.where(F.col("feed_date") > F.lit(held)).select(
        "feed_date", "contact_key", change.alias("change"), F.when(F.col("listed"), F.col("telephone_number")).alias("telephone_number")
    ).where("change is not null")


class ConsentChangeFeed:
    """The partner's list, the feeds sent so far and the feed cursor, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, cursor_path: str):
        self.spark = spark
        self.root = root
        self.cursor_path = cursor_path

    def _state(self) -> PublishedState:
        return PublishedState(self.spark, self.root, {"cursor": self.cursor_path})

    def cursor(self) -> DataFrame:
        return self._state().read(FEED_CURSOR, "cursor", CURSOR_SCHEMA)

    def partner_list(self) -> DataFrame:
        """The list that the partner holds after all feeds sent so far."""
        return self._state().read(FEED_CURSOR, "list", PARTNER_LIST)

    def changes(self) -> DataFrame:
        """The changes of all feeds sent so far."""
        paths = [path for name, path in self._state().paths(FEED_CURSOR).items() if name.startswith("changes")]
        reader = self.spark.read.schema(CHANGES)
        return reduce(DataFrame.unionByName, map(reader.parquet, paths), self.spark.createDataFrame([], CHANGES))

    def run(self, consents: DataFrame) -> str | None:
        """Send a feed for every day since the cursor, until all responses are covered.

        Returns the folder of the feeds, one subfolder per day with changes, or None if none was due.
        """
        state = self._state()
        cursor = state.read(FEED_CURSOR, "cursor", CURSOR_SCHEMA)
        row = cursor.where(F.col("cursor_key") == FEED_CURSOR).first()
        if row is None:
            raise ValueError(f"the run cursor has no row {FEED_CURSOR}")
        held = row["last_run_date"]
        last = consents.agg(feed_day(F.max("response_ts"))).first()[0]
        if last is None or last <= held:
            return None
        first_run = "list" not in state.paths(FEED_CURSOR)
        partner = consented_contacts(consents, held) if first_run else state.read(FEED_CURSOR, "list", PARTNER_LIST)
        name = f"changes from {held + dt.timedelta(days=1)}"
        run_id, written = state.stage(
            {
                name: list_changes(consents, partner, held, last),
                "list": consented_contacts(consents, last),
                "cursor": advance_cursor(cursor, FEED_CURSOR, (last - held).days),
            }
        )
        feeds = export_daily_feeds(written[name], os.path.join(self.root, run_id, "feeds"), "feed_date")
        state.publish(FEED_CURSOR, run_id, list(written), last)
        return feeds


def consent_feed_changes_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The changes of all daily feeds that are due since the feed cursor's date."""
    feed = ConsentChangeFeed(spark, new_run_dir(spark, "consent_feed_changes"), table_path(warehouse, "run_cursor"))
    feed.run(read_table(spark, warehouse, "consent_response"))
    return feed.changes()


# DuckDB statement of the changes: the whole list of every day, compared with that of the day before.
CONSENT_FEED_CHANGES_SQL = """
WITH c AS (SELECT last_run_date AS held FROM run_cursor WHERE cursor_key = 'FEED_DAILY'),
days AS (
  SELECT CAST(unnest(generate_series(CAST(held AS TIMESTAMP), (SELECT max(response_ts) + INTERVAL 18 HOUR FROM consent_response), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c),
ranked AS (
  SELECT day, contact_key, telephone_no, outcome_code, row_number() OVER (
    PARTITION BY day, contact_key ORDER BY response_ts DESC, outcome_code DESC NULLS LAST, telephone_no DESC NULLS LAST) AS rn
  FROM days JOIN consent_response ON response_ts < day + INTERVAL 6 HOUR),
listed AS (SELECT day, contact_key, telephone_no FROM ranked WHERE rn = 1 AND outcome_code = 'OC080'),
later AS (SELECT * FROM listed WHERE day > (SELECT held FROM c)),
earlier AS (SELECT CAST(day + INTERVAL 1 DAY AS DATE) AS day, contact_key, telephone_no FROM listed WHERE day < (SELECT max(day) FROM days))
SELECT coalesce(n.day, o.day) AS feed_date, coalesce(n.contact_key, o.contact_key) AS contact_key,
       CASE WHEN o.day IS NULL THEN 'ADD' WHEN n.day IS NULL THEN 'REMOVE' ELSE 'UPDATE' END AS change, n.telephone_no AS telephone_number
FROM later n FULL JOIN earlier o ON n.day = o.day AND n.contact_key = o.contact_key
WHERE n.day IS NULL OR o.day IS NULL OR n.telephone_no IS DISTINCT FROM o.telephone_no
"""
