"""Consent feed: extract one consent outcome into the fixed feed layout, keep history, export.

One run:

1. extract -- replace the 33-column extract table with the consent responses of one outcome code
   (exact match; repeats kept; no date filter), stamped with the run time;
2. history -- load the extract into the history table under the load date, replacing that date's
   load if it is already there, so a rerun does not duplicate it;
3. export -- write the extract's first 31 columns as the delimited feed named for the run time;
4. retention -- with more than three load dates, drop the second oldest (the first stays).

Steps 2 and 3 read the table written in step 1, so all see the same rows. Every step is audited
with its own row count; a failing step is audited as FAILED and its error raised.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignflow.functions.dates import ntz_literal
from campaignflow.operators.columns import conform_layout
from campaignflow.session import new_run_dir
from campaignflow.sinks.audit import AUDIT_COLUMNS, AuditLog
from campaignflow.sinks.feed import export_feed, feed_name, read_feed
from campaignflow.sinks.state import HistoryTable
from campaignflow.sinks.tables import replace_table
from campaignflow.sources.tables import read_table

PROCEDURE = "consent_feed"
DEFAULT_OUTCOME = "OC080"
DEFAULT_RUN_TS = dt.datetime(2024, 3, 18, 6, 0)
FEED_PREFIX = "consent_feed_"
# Constant activity code carried by every feed row.
ACTIVITY = "TM_REPERMISSION"

_NULLS_1 = ["ext_urn", "ext_akey", "ext_ikey", "urn", "title", "first_name", "surname"]
_NULLS_2 = [f"address_field_{i}" for i in range(1, 6)] + ["postcode", "supplier_name", "supplier_code"]
_NULLS_3 = ["email_flag", "email_address", "competitor_1", "competitor_2", "competitor_3", "expiry_date",
            "licensed_usage", "number_of_uses"]
# The feed's 31 exported fields, in order, followed by the two load timestamps.
FEED_COLUMNS = (
    _NULLS_1 + ["activity"] + _NULLS_2 + ["contact_key", "address_key", "telephone_number"] + _NULLS_3
    + ["spare_1", "spare_2", "spare_3", "spare_date_1"]
)
_TYPES = {"contact_key": "bigint", "address_key": "bigint"}
FEED_LAYOUT = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in FEED_COLUMNS) + ", update_ts timestamp_ntz, created_ts timestamp_ntz"
HISTORY_PARTITION = "load_date"


def consent_extract(consent: DataFrame, outcome: str, run_ts: dt.datetime) -> DataFrame:
    """Consent responses with ``outcome`` (exact match) in the 33-column feed layout."""
    ts = ntz_literal(run_ts)
    rows = consent.filter(F.col("outcome_code") == outcome)
    return conform_layout(
        rows,
        FEED_LAYOUT,
        {
            "activity": F.lit(ACTIVITY),
            "telephone_number": F.col("telephone_no"),
            "spare_1": F.col("validate_flag"),
            "spare_2": F.col("outcome_code"),
            "update_ts": ts,
            "created_ts": ts,
        },
    )


class ConsentFeed:
    """Tables of one consent feed deployment under ``root``: extract, history, feed files, audit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.extract_path = os.path.join(root, "extract")
        self.feed_dir = os.path.join(root, "feed")
        self.audit = AuditLog(spark, os.path.join(root, "audit"), PROCEDURE)
        schema = StructType.fromDDL(FEED_LAYOUT).add(HISTORY_PARTITION, "date")
        self.loads = HistoryTable(spark, os.path.join(root, "history"), schema, HISTORY_PARTITION)

    def new_audit(self) -> AuditLog:
        self.audit = AuditLog(self.spark, self.audit.path, PROCEDURE)
        return self.audit

    def history(self) -> DataFrame:
        return self.loads.read()

    def history_counts(self) -> DataFrame:
        return self.history().groupBy(HISTORY_PARTITION).agg(F.count(F.lit(1)).alias("rows"))

    def run(
        self,
        consent: DataFrame,
        load_date: dt.date,
        outcome: str = DEFAULT_OUTCOME,
        run_ts: dt.datetime = DEFAULT_RUN_TS,
        steps: Sequence[str] = ("extract", "history", "export", "retention"),
        before_step: Callable[[str], None] | None = None,
    ) -> dict:
        """Run the feed's steps in order; returns what each step produced."""
        audit = self.new_audit()
        out: dict = {}

        def enter(name: str) -> None:
            if before_step:
                before_step(name)

        if "extract" in steps:
            with audit.step("extract", self.extract_path) as s:
                enter("extract")
                extract = replace_table(consent_extract(consent, outcome, run_ts), self.extract_path)
                s.row_count = extract.count()
                s.message = f"outcome {outcome}"
            out["extract"] = extract
        extract = self.spark.read.schema(FEED_LAYOUT).parquet(self.extract_path)
        if "history" in steps:
            with audit.step("history", self.loads.root) as s:
                enter("history")
                s.row_count = self.loads.load(extract, load_date)
                s.message = f"load date {load_date}"
        if "export" in steps:
            path = os.path.join(self.feed_dir, feed_name(FEED_PREFIX, run_ts))
            with audit.step("export", path) as s:
                enter("export")
                path = export_feed(extract, self.feed_dir, FEED_PREFIX, run_ts, FEED_COLUMNS)
                feed = read_feed(self.spark, path, FEED_COLUMNS)
                s.row_count = feed.count()
                s.message = path
            out["feed"] = feed
        if "retention" in steps:
            with audit.step("retention", self.loads.root) as s:
                enter("retention")
                dropped, removed = self.loads.expire()
                s.row_count = removed
                s.message = f"dropped load date {dropped}" if dropped else "nothing dropped"
            out["dropped"] = dropped
        return out


def _feed(spark: SparkSession, job: str) -> ConsentFeed:
    return ConsentFeed(spark, new_run_dir(spark, job))


def _consent(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "consent_response")


def consent_feed_extract_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The extract table for outcome OC080, stamped 2024-03-18 06:00."""
    feed = _feed(spark, "consent_feed_extract")
    return feed.run(_consent(spark, warehouse), DEFAULT_RUN_TS.date(), steps=("extract",))["extract"]


def consent_feed_export_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The exported feed file read back."""
    feed = _feed(spark, "consent_feed_export")
    return feed.run(_consent(spark, warehouse), DEFAULT_RUN_TS.date(), steps=("extract", "export"))["feed"]


# Load dates applied in order by the history load job (the last one is a rerun).
HISTORY_LOAD_DATES = [dt.date(2024, 3, 3), dt.date(2024, 3, 10), dt.date(2024, 3, 17), dt.date(2024, 3, 17)]
# Weekly load dates used by the retention job.
RETENTION_LOAD_DATES = [dt.date(2024, 2, 11) + dt.timedelta(days=7 * k) for k in range(6)]


def consent_history_load_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The history after four loads, the last one repeating a load date."""
    feed = _feed(spark, "consent_history_load")
    consent = _consent(spark, warehouse)
    for d in HISTORY_LOAD_DATES:
        feed.run(consent, d, steps=("extract", "history"))
    return feed.history()


def _retained_history(spark: SparkSession, warehouse: str, job: str, load_dates: Sequence[dt.date]) -> ConsentFeed:
    """A feed after loads of one extract, each followed by retention."""
    feed = _feed(spark, job)
    consent = _consent(spark, warehouse)
    feed.run(consent, load_dates[0], steps=("extract",))
    for d in load_dates:
        feed.run(consent, d, steps=("history", "retention"))
    return feed


def consent_history_retention_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load dates left, with their row counts, after six weekly loads each followed by retention."""
    return _retained_history(spark, warehouse, "consent_history_retention", RETENTION_LOAD_DATES).history_counts()


def expired_history_files_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Files that the history no longer uses after six weekly loads and a second load of the last date."""
    dates = [*RETENTION_LOAD_DATES, RETENTION_LOAD_DATES[-1]]
    unused = _retained_history(spark, warehouse, "expired_history_files", dates).loads.unused_loads()
    return unused.withColumn("load", F.to_date("load")).withColumnRenamed("load", HISTORY_PARTITION)


def job_audit_log_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The audit rows of one full feed run on an empty history."""
    feed = _feed(spark, "job_audit_log")
    feed.run(_consent(spark, warehouse), DEFAULT_RUN_TS.date())
    return feed.audit.read().filter(F.col("run_id") == feed.audit.run_id).select(*AUDIT_COLUMNS)


class InjectedFailure(RuntimeError):
    """A failure raised on purpose inside a step."""


def consent_feed_restart_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """History per load date after a run that failed during export and its rerun."""
    feed = _feed(spark, "consent_feed_restart")
    consent = _consent(spark, warehouse)

    def fail_export(step: str) -> None:
        if step == "export":
            raise InjectedFailure("export failed")

    try:
        feed.run(consent, DEFAULT_RUN_TS.date(), before_step=fail_export)
    except InjectedFailure:
        pass
    feed.run(consent, DEFAULT_RUN_TS.date())
    return feed.history_counts()


def consent_outcome_daily(consent: DataFrame) -> DataFrame:
    """Consent outcomes per day and code (as stored): rows and distinct contacts."""
    return consent.groupBy(F.to_date("response_ts").alias("day"), "outcome_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("contact_key").alias("contacts")
    )


def consent_outcome_daily_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily consent outcome counts."""
    return consent_outcome_daily(_consent(spark, warehouse))


def consent_periods(consents: DataFrame) -> DataFrame:
    """Each contact's outcomes as successive periods; ``valid_to`` is exclusive, and NULL for the last.

    Of several responses at one time, the greatest outcome code counts, NULL lowest.
    """
    moments = consents.groupBy("contact_key", "response_ts").agg(F.max("outcome_code").alias("outcome_code"))
    by_time = Window.partitionBy("contact_key").orderBy("response_ts")
    same = F.lag("outcome_code").over(by_time).eqNullSafe(F.col("outcome_code")) & (F.row_number().over(by_time) > 1)
    starts = moments.withColumn("__same", same).where("not __same")
    return starts.select(
        "contact_key",
        F.col("response_ts").alias("valid_from"),
        F.lead("response_ts").over(by_time).alias("valid_to"),
        "outcome_code",
    )


def consent_validity_periods_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The outcome that is valid for each contact at any moment."""
    return consent_periods(read_table(spark, warehouse, "consent_response"))


_EXTRACT_SQL = f"""
WITH extract AS (
  SELECT {", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in _NULLS_1)},
         '{ACTIVITY}' AS activity,
         {", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in _NULLS_2)},
         contact_key, address_key, telephone_no AS telephone_number,
         {", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in _NULLS_3)},
         validate_flag AS spare_1, outcome_code AS spare_2,
         CAST(NULL AS VARCHAR) AS spare_3, CAST(NULL AS VARCHAR) AS spare_date_1,
         TIMESTAMP '2024-03-18 06:00:00' AS update_ts, TIMESTAMP '2024-03-18 06:00:00' AS created_ts
  FROM consent_response WHERE outcome_code = 'OC080')
"""

# DuckDB statement of the consent feed extract.
CONSENT_FEED_EXTRACT_SQL = _EXTRACT_SQL + "SELECT * FROM extract"

# DuckDB statement of the exported feed read back (strings, empty as NULL).
CONSENT_FEED_EXPORT_SQL = _EXTRACT_SQL + "SELECT " + ", ".join(
    f"NULLIF(CAST({c} AS VARCHAR), '') AS {c}" for c in FEED_COLUMNS
) + " FROM extract"

# DuckDB statement of the history after the default loads.
CONSENT_HISTORY_LOAD_SQL = _EXTRACT_SQL + """
SELECT e.*, d.load_date FROM extract e,
  (VALUES (DATE '2024-03-03'), (DATE '2024-03-10'), (DATE '2024-03-17')) AS d(load_date)
"""

# DuckDB statement of the history left after retention.
CONSENT_HISTORY_RETENTION_SQL = _EXTRACT_SQL + """
SELECT d.load_date, (SELECT count(*) FROM extract) AS rows
FROM (VALUES (DATE '2024-02-11'), (DATE '2024-03-10'), (DATE '2024-03-17')) AS d(load_date)
"""

# DuckDB statement of the history after a failed run and its rerun.
CONSENT_FEED_RESTART_SQL = _EXTRACT_SQL + "SELECT DATE '2024-03-18' AS load_date, count(*) AS rows FROM extract"

# DuckDB statement of daily consent outcome counts.
CONSENT_OUTCOME_DAILY_SQL = """
SELECT CAST(response_ts AS DATE) AS day, outcome_code, count(*) AS rows, count(DISTINCT contact_key) AS contacts
FROM consent_response GROUP BY 1, 2
"""

# DuckDB statement of the consent periods.
CONSENT_VALIDITY_PERIODS_SQL = """
WITH m AS (SELECT contact_key, response_ts, max(outcome_code) AS outcome_code FROM consent_response GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER w = 1 OR lag(outcome_code) OVER w IS DISTINCT FROM outcome_code AS starts
      FROM m WINDOW w AS (PARTITION BY contact_key ORDER BY response_ts))
SELECT contact_key, response_ts AS valid_from,
       lead(response_ts) OVER (PARTITION BY contact_key ORDER BY response_ts) AS valid_to, outcome_code
FROM s WHERE starts
"""
