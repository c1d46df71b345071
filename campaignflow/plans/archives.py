"""Weekly archive names: business weeks, archive date suffixes and catalog lookups.

Archives are named ``ACCOUNT_WEEKLY_ARCHIVE`` followed by the archive Sunday as ``ddMMyy``
(characters 23 to 28 of the trimmed name). The catalog and calendar are small fixed tables, so
they are broadcast after a size check; the response table is only ever scanned and joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.functions.dates import archive_suffix, parse_archive_suffix
from campaignflow.operators.aggregates import latest_row
from campaignflow.operators.joins import checked_broadcast, snapshot_as_of, suffix_of
from campaignflow.plans.weekly_snapshot import _WEEK_SQL, DEFAULT_PRODUCT, EmptyWeek, read_cursor, stage_week, weekly_snapshot
from campaignflow.operators.joins import week_window
from campaignflow.session import new_run_dir
from campaignflow.sinks.state import PublishedState
from campaignflow.sources.tables import read_table, read_tables

# Archive names carry their date at these 1-based character positions of the trimmed name.
SUFFIX_START, SUFFIX_LENGTH = 23, 6
# Days from the week start back to the window's first day, and on to its last day (the archive Sunday).
WINDOW_BEFORE, WINDOW_AFTER = 5, 1


class CalendarGap(ValueError):
    """A run date has no calendar row, or several."""


def name_suffix(name) -> F.Column:
    """Characters 23-28 of the trimmed archive name."""
    return F.substring(F.trim(name), SUFFIX_START, SUFFIX_LENGTH)


def archive_week_window(cursor: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each cursor's run date with its week window and archive suffix; fails on a calendar gap."""
    cal = checked_broadcast(calendar.select("day", "week_start"))
    joined = cursor.join(cal, cursor["last_run_date"] == cal["day"], "left")
    checks = joined.groupBy("cursor_key").agg(F.count("day").alias("n")).filter(F.col("n") != 1).limit(1).collect()
    if checks:
        raise CalendarGap(f"cursor {checks[0]['cursor_key']} has {checks[0]['n']} calendar rows")
    end = F.date_add("week_start", WINDOW_AFTER)
    return joined.select(
        "cursor_key",
        F.col("last_run_date").alias("run_date"),
        F.date_sub("week_start", WINDOW_BEFORE).alias("window_start"),
        end.alias("window_end"),
        archive_suffix(end).alias("suffix"),
    )


def archive_catalog_tag(catalog: DataFrame, first_sunday: dt.date, last_sunday: dt.date) -> DataFrame:
    """For every Sunday in the range, the number of catalog rows carrying its date in their name."""
    spark = catalog.sparkSession
    sundays = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_sunday), F.lit(last_sunday), F.expr("INTERVAL 7 DAYS"))).alias("snapshot_date")
    )
    names = checked_broadcast(catalog.select(name_suffix(F.col("table_name")).alias("__suffix")))
    keyed = sundays.withColumn("__want", archive_suffix(F.col("snapshot_date")))
    joined = keyed.join(names, keyed["__want"] == names["__suffix"], "left")
    return joined.groupBy("snapshot_date").agg(F.count("__suffix").alias("matches"))


def archive_name_dates(catalog: DataFrame) -> DataFrame:
    """Each catalog row's trimmed name, its date suffix and date, and whether that is the creation day."""
    name = F.trim(F.col("table_name"))
    suffix = F.when(F.length(name) >= SUFFIX_START + SUFFIX_LENGTH - 1, F.substring(name, SUFFIX_START, SUFFIX_LENGTH))
    archive_date = parse_archive_suffix(suffix)
    return catalog.select(
        name.alias("name"),
        suffix.alias("suffix"),
        archive_date.alias("archive_date"),
        "created_date",
        (archive_date == F.col("created_date")).alias("same_day"),
    )


def latest_archive_name(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The catalog entry, among those paired with staged rows, with the latest creation date.

    Ties go to the smallest name. Fails, naming the week, when nothing was staged.
    """
    pairs = staged.select("table_name", "created_date").distinct()
    top = latest_row(pairs, "created_date", [F.col("table_name")])
    if not top.collect():
        raise EmptyWeek(f"no responses staged for the week {first} to {last} (archive {suffix_of(last)})")
    return top.select(
        "table_name",
        "created_date",
        name_suffix(F.col("table_name")).alias("suffix"),
        F.upper(F.trim(F.col("table_name"))).alias("upper_name"),
    )


class UnknownArchive(LookupError):
    """No snapshot is stored under the archive name asked for."""


class SnapshotArchive:
    """Weekly snapshots kept under their archive names; case and outer spaces of a name do not matter."""

    def __init__(self, spark: SparkSession, root: str):
        self.state = PublishedState(spark, root)

    def store(self, snapshot: DataFrame, first: dt.date, last: dt.date) -> str:
        """Store one week's snapshot and return the archive name picked for it; other weeks stay."""
        run_id, written = self.state.stage({"rows": snapshot})
        name = latest_archive_name(written["rows"], first, last).first()["upper_name"]
        self.state.publish(name, run_id, ["rows"])
        return name

    def find(self, name: str) -> DataFrame:
        """The snapshot stored under ``name``, with its ``archive_name``."""
        key = name.strip(" ").upper()
        if "rows" not in self.state.paths(key):
            raise UnknownArchive(f"no snapshot is stored under the archive name {name!r}")
        return self.state.read(key, "rows").withColumn("archive_name", F.lit(key))


def archive_as_of_lookup(responses: DataFrame, catalog: DataFrame, lag_days: int = 7) -> DataFrame:
    """Each response tagged with the archive created ``lag_days`` before the newest at its launch."""
    facts = responses.select("response_id", "launch_ts", F.to_date("launch_ts").alias("__launch_day"))
    tagged = snapshot_as_of(facts, catalog, "__launch_day", lag_days)
    return tagged.select("response_id", "launch_ts", "archive_date", "table_name")


def archive_week_window_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Week window and archive suffix of each run cursor."""
    return archive_week_window(read_table(spark, warehouse, "run_cursor"), read_table(spark, warehouse, "day_calendar"))


# Archive Sundays covered by the response period.
PERIOD_FIRST_SUNDAY = dt.date(2024, 1, 7)
PERIOD_LAST_SUNDAY = dt.date(2024, 6, 30)


def archive_catalog_tag_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Catalog matches per archive Sunday of the response period."""
    return archive_catalog_tag(read_table(spark, warehouse, "snapshot_catalog"), PERIOD_FIRST_SUNDAY, PERIOD_LAST_SUNDAY)


def archive_name_dates_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive names parsed into dates."""
    return archive_name_dates(read_table(spark, warehouse, "snapshot_catalog"))


def latest_archive_name_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The archive name for the cursor week's Broadband responses."""
    run_date = read_cursor(spark, warehouse)
    first, last = week_window(read_table(spark, warehouse, "day_calendar"), run_date)
    staged = stage_week(
        read_table(spark, warehouse, "campaign_response"),
        read_table(spark, warehouse, "snapshot_catalog"),
        first,
        last,
        (DEFAULT_PRODUCT,),
    )
    return latest_archive_name(staged, first, last)


def snapshot_week_archive_name_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The cursor week's Broadband snapshot, stored under its archive name and found again by it."""
    tables = read_tables(spark, warehouse, "campaign_response", "account_extract", "snapshot_catalog", "day_calendar")
    archive = SnapshotArchive(spark, new_run_dir(spark, "snapshot_archive"))
    return archive.find(archive.store(*weekly_snapshot(*tables, read_cursor(spark, warehouse))))


def archive_as_of_lookup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every response tagged with its as-of archive."""
    return archive_as_of_lookup(read_table(spark, warehouse, "campaign_response"), read_table(spark, warehouse, "snapshot_catalog"))


# DuckDB statements of the archive queries above.
ARCHIVE_WEEK_WINDOW_SQL = """
SELECT r.cursor_key, r.last_run_date AS run_date, CAST(c.week_start - 5 AS DATE) AS window_start,
       CAST(c.week_start + 1 AS DATE) AS window_end, strftime(c.week_start + 1, '%d%m%y') AS suffix
FROM run_cursor r JOIN day_calendar c ON c.day = r.last_run_date
"""

ARCHIVE_CATALOG_TAG_SQL = """
WITH s AS (SELECT CAST(d AS DATE) AS snapshot_date
           FROM range(DATE '2024-01-07', DATE '2024-07-01', INTERVAL 7 DAY) t(d))
SELECT s.snapshot_date, count(c.table_name) AS matches
FROM s LEFT JOIN snapshot_catalog c ON substr(trim(c.table_name), 23, 6) = strftime(s.snapshot_date, '%d%m%y')
GROUP BY 1
"""

ARCHIVE_NAME_DATES_SQL = """
WITH n AS (SELECT trim(table_name) AS name, created_date FROM snapshot_catalog),
s AS (SELECT name, CASE WHEN length(name) >= 28 THEN substr(name, 23, 6) END AS suffix, created_date FROM n)
SELECT name, suffix, CAST(try_strptime(suffix, '%d%m%y') AS DATE) AS archive_date, created_date,
       CAST(try_strptime(suffix, '%d%m%y') AS DATE) = created_date AS same_day
FROM s
"""

LATEST_ARCHIVE_NAME_SQL = """
WITH cur AS (SELECT last_run_date AS run_date FROM run_cursor WHERE cursor_key = 'WEEKLY_RUN'),
wk AS (SELECT c.week_start - 5 AS first_day, c.week_start + 1 AS last_day FROM day_calendar c JOIN cur ON c.day = cur.run_date),
cat AS (SELECT k.table_name, k.created_date FROM snapshot_catalog k, wk
        WHERE substr(trim(k.table_name), 23, 6) = strftime(wk.last_day, '%d%m%y')),
staged AS (SELECT DISTINCT cat.table_name, cat.created_date FROM campaign_response r, wk, cat
           WHERE r.product_name = 'Broadband' AND CAST(r.launch_ts AS DATE) BETWEEN wk.first_day AND wk.last_day)
SELECT table_name, created_date, substr(trim(table_name), 23, 6) AS suffix, upper(trim(table_name)) AS upper_name
FROM staged ORDER BY created_date DESC, table_name LIMIT 1
"""

SNAPSHOT_WEEK_ARCHIVE_NAME_SQL = _WEEK_SQL + """
SELECT *, (SELECT upper(trim(table_name)) FROM snap ORDER BY created_date DESC, table_name LIMIT 1) AS archive_name FROM snap
"""

ARCHIVE_AS_OF_LOOKUP_SQL = """
WITH c AS (SELECT trim(table_name) AS table_name, created_date FROM snapshot_catalog),
r AS (SELECT response_id, launch_ts,
             (SELECT max(created_date) FROM c WHERE c.created_date <= CAST(x.launch_ts AS DATE)) AS a
      FROM campaign_response x)
SELECT r.response_id, r.launch_ts, c.created_date AS archive_date, c.table_name
FROM r LEFT JOIN c ON c.created_date = CAST(r.a - INTERVAL 7 DAY AS DATE)
"""
