"""Weekly campaign snapshot and the broadband-group merge back into the response table.

One run, for one business week and one (or every listed) product:

1. read the run date from the run cursor and find its week in the calendar;
2. stage the week's responses, tagged with the archive whose name carries the week's Sunday;
3. widen them with the account attributes, dropping key-like and score-like columns by pattern;
4. replace the snapshot table, split by product, after checking the product list and that the
   week is not empty (nothing is written otherwise);
5. merge the backfilled broadband group into the response table, update only, and publish the
   merged table as a new version -- the snapshot written in step 4 is the merge's source;
6. audit the run.

The cursor is read but never moved here; the weekly sample moves it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignflow.functions.dates import within_days
from campaignflow.functions.text import backfill_when
from campaignflow.operators.changes import merge_update
from campaignflow.operators.columns import select_by_pattern
from campaignflow.operators.joins import enrich_left, heavy_keys, split_by_keys, suffix_of, tag_snapshot, week_window
from campaignflow.session import new_run_dir
from campaignflow.sinks.audit import AuditLog
from campaignflow.sinks.state import SplitTable
from campaignflow.sinks.tables import replace_table, write_list_partitioned
from campaignflow.sources.tables import RESPONSE_SCHEMA, read_table, table_path

# Products the snapshot table is split over, exactly as the responses store them.
LISTED_PRODUCTS = [
    "Broadband", "Fibre", "Mobile", "TV", "Sport", "Family SIM", "Handsets", "SIMO", "Ultrafast",
    "BB_CHURN", "SIM_CHURN", "HANDSET_CHURN", "LIVE_ACCOUNT",
]
# Account attribute columns whose upper-cased names match these LIKE patterns are left out.
ATTRIBUTE_EXCLUDE = ("%ID", "ST_%")
# The five columns that identify a response for the merge.
MERGE_KEYS = ["product_name", "campaign_id", "treatment_id", "wave_id", "account_key"]
WEEKLY_RUN = "WEEKLY_RUN"
DEFAULT_PRODUCT = "Broadband"
PROCEDURE = "weekly_snapshot"


class EmptyWeek(ValueError):
    """No responses were staged for the week, so nothing may be written."""


class UnlistedProduct(ValueError):
    """The product is not one the snapshot table is split over."""


class StopRequested(RuntimeError):
    """Raised by a step callback to stop a run at a chosen point."""


def read_cursor(spark: SparkSession, warehouse: str, key: str = WEEKLY_RUN) -> dt.date:
    """The last run date stored under ``key`` in the run cursor table."""
    rows = (
        read_table(spark, warehouse, "run_cursor")
        .filter(F.col("cursor_key") == key)
        .select("last_run_date")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"run cursor has {len(rows)} rows for {key}")
    return rows[0][0]


def stage_week(
    responses: DataFrame, catalog: DataFrame, first: dt.date, last: dt.date, products: Sequence[str]
) -> DataFrame:
    """The week's responses for ``products`` (exact match), tagged with their archive name."""
    week = responses.filter(F.col("product_name").isin(list(products)) & within_days(F.col("launch_ts"), first, last))
    return tag_snapshot(week, catalog, last)


def weekly_snapshot(
    responses: DataFrame,
    extract: DataFrame,
    catalog: DataFrame,
    calendar: DataFrame,
    run_date: dt.date,
    products: Sequence[str] = (DEFAULT_PRODUCT,),
) -> tuple[DataFrame, dt.date, dt.date]:
    """The week's staged responses widened with account attributes, and the week's bounds.

    Raises :class:`EmptyWeek` when nothing was launched.
    """
    first, last = week_window(calendar, run_date)
    staged = stage_week(responses, catalog, first, last, products)
    # One pass over the staged account keys shows an empty week and the accounts that would fill a task.
    rows, heavy = heavy_keys(staged, "account_key")
    if not rows:
        raise EmptyWeek(f"no responses for {list(products)} launched {first} to {last} (archive {suffix_of(last)})")
    attributes = select_by_pattern(extract, ATTRIBUTE_EXCLUDE)
    # One week reaches few of all accounts, so the others are left out before the join shuffles them.
    reached = staged.select(F.col("account_key").alias("ext_account_key"))
    attributes, _ = split_by_keys(attributes, reached, ["ext_account_key"])
    snapshot = enrich_left(staged, attributes, "account_key", "ext_account_key", spread_by=["response_id"], heavy=heavy)
    return snapshot, first, last


def bb_group_source(snapshot: DataFrame) -> DataFrame:
    """Merge source: the response key and the broadband group after backfill.

    The group is taken from the account's current group when the response has none and the
    account's broadband service is live (``L``); a ``NONE`` value is not treated as missing.
    """
    value = backfill_when(F.col("x_attr_5"), F.col("bb_group_curr"), F.col("bb_status") == "L")
    return snapshot.select(*MERGE_KEYS, value.alias("x_attr_5"))


def merge_bb_group(responses: DataFrame, snapshot: DataFrame, products: Sequence[str], changed_col: str | None = None) -> DataFrame:
    """The response table with matched rows' broadband group replaced by the snapshot's value."""
    return merge_update(
        responses,
        bb_group_source(snapshot),
        MERGE_KEYS,
        ["x_attr_5"],
        candidates=F.col("product_name").isin(list(products)),
        changed_col=changed_col,
    )


#: What a merged row tells about its merge, beside the response's own columns.
BEFORE, CHANGED = "x_attr_5_before", "merge_changed"


def _merged_rows(responses: DataFrame, snapshot: DataFrame, products: Sequence[str]) -> DataFrame:
    """The responses for ``products`` after the merge, each with its earlier group and whether it changed."""
    return merge_bb_group(responses.withColumn(BEFORE, F.col("x_attr_5")), snapshot, products, changed_col=CHANGED)


def undo_merge(responses: SplitTable, publication: int, audit: AuditLog) -> dict:
    """Take back the broadband groups that one publication merged in; other merges stay.

    A response gets back its value from just before that merge, unless a later publication changed it
    again. The restored rows are a new version, which can be undone too. Undoing a merge twice changes
    nothing more.
    """
    with audit.step("undo merge", "campaign_response") as step:
        schema = StructType.fromDDL(RESPONSE_SCHEMA).add(BEFORE, "string").add(CHANGED, "boolean")
        row = ["response_id", *MERGE_KEYS]

        def changes(number: int) -> DataFrame:
            return responses.written_by(number, schema)[1].where(CHANGED)

        products, written = responses.written_by(publication, schema)
        restored = written.where(CHANGED).groupBy(*row).agg(F.min(F.struct(BEFORE)).alias("restored"))
        for later in range(publication + 1, responses.publications() + 1):
            restored = restored.join(changes(later).select(*row).distinct(), row, "left_anti")
        # Only rows that may have been changed are joined; all others are written as they are.
        touched, others = split_by_keys(responses.read(products), restored, row)
        back = F.col("restored").isNotNull()
        undone = touched.join(restored, row, "left").unionByName(others, allowMissingColumns=True).withColumns(
            {BEFORE: F.col("x_attr_5"), CHANGED: back, "x_attr_5": F.when(back, F.col("restored")[BEFORE]).otherwise(F.col("x_attr_5"))}
        )
        run_id, parts, rows = responses.stage(undone.select(*schema.fieldNames()), products)
        step.row_count = rows.where(CHANGED).count()
        step.message = f"publication {publication}"
        responses.publish(run_id, parts)
    return {"responses": responses.read(), "restored": step.row_count}


def _check_products(products: Sequence[str]) -> None:
    unlisted = [p for p in products if p not in LISTED_PRODUCTS]
    if unlisted:
        raise UnlistedProduct(f"products not in the snapshot table's list: {unlisted}")


def run_weekly_snapshot(
    spark: SparkSession,
    warehouse: str,
    out_root: str,
    responses: SplitTable,
    run_date: dt.date | None = None,
    products: Sequence[str] = (DEFAULT_PRODUCT,),
    audit: AuditLog | None = None,
    after_step: Callable[[str], None] | None = None,
    merge: bool = True,
) -> dict:
    """One weekly snapshot run; returns the written snapshot, the published responses and counts.

    With ``merge=False`` only the snapshot is written (and audited); the response table is left
    as it is.

    ``responses`` is the response table to merge into; its new version is published only after
    the snapshot is written and the merge is complete. ``after_step`` is called with the name of
    each finished step (``"snapshot"``, ``"merge"``), e.g. to report progress.
    """
    audit = audit or AuditLog(spark, os.path.join(out_root, "audit"), PROCEDURE)
    snapshot_path = os.path.join(out_root, "weekly_snapshot")
    result: dict = {}
    with audit.step("snapshot", snapshot_path) as step:
        _check_products(products)
        if run_date is None:
            run_date = read_cursor(spark, warehouse)
        current = responses.read(products)
        snapshot, first, last = weekly_snapshot(
            current,
            read_table(spark, warehouse, "account_extract"),
            read_table(spark, warehouse, "snapshot_catalog"),
            read_table(spark, warehouse, "day_calendar"),
            run_date,
            products,
        )
        written = write_list_partitioned(snapshot, snapshot_path, "product_name", LISTED_PRODUCTS)
        counts = written.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("ext_account_key").isNull()).alias("no_account"),
            F.count_if(F.col("x_attr_5").isNull() & (F.col("bb_status") == "L")).alias("backfilled"),
        ).first()
        step.row_count = counts["rows"]
        step.message = f"week {first} to {last}"
        result.update(snapshot=written, run_date=run_date, first=first, last=last,
                      snapshot_rows=counts["rows"], no_account=counts["no_account"], backfilled=counts["backfilled"])
    if after_step:
        after_step("snapshot")
    if not merge:
        return result
    with audit.step("merge", "campaign_response") as step:
        # Only the products' own rows are written; all others are carried over into the new version.
        run_id, parts, rows = responses.stage(_merged_rows(current, written, products), products)
        changed = rows.where(CHANGED).count()
        if after_step:
            after_step("merge")
        publication = responses.publish(run_id, parts, run_date)
        step.row_count = changed
        step.message = "rows whose broadband group changed"
        result.update(responses=responses.read(), changed=changed, publication=publication)
    return result


def response_table(spark: SparkSession, warehouse: str, root: str) -> SplitTable:
    """The warehouse's response table, with its changes kept per product under ``root``."""
    return SplitTable(
        spark, os.path.join(root, "campaign_response"), table_path(warehouse, "campaign_response"), "product_name", RESPONSE_SCHEMA
    )


def _run(spark: SparkSession, warehouse: str, **kwargs) -> dict:
    root = new_run_dir(spark, "weekly_snapshot")
    return run_weekly_snapshot(spark, warehouse, root, response_table(spark, warehouse, root), **kwargs)


def weekly_campaign_snapshot_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The week's snapshot for Broadband, as written to the snapshot table."""
    return _run(spark, warehouse, merge=False)["snapshot"]


def response_bb_group_merge_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The response table after merging the week's backfilled broadband groups."""
    return _run(spark, warehouse)["responses"]


def snapshot_backfill_report_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row: snapshot rows, rows without an account, rows backfilled, response rows changed."""
    r = _run(spark, warehouse, merge=False)
    responses = read_table(spark, warehouse, "campaign_response").where(F.col("product_name") == DEFAULT_PRODUCT)
    changed = _merged_rows(responses, r["snapshot"], [DEFAULT_PRODUCT]).where(CHANGED).count()
    return spark.createDataFrame(
        [(r["snapshot_rows"], r["no_account"], r["backfilled"], changed)],
        "snapshot_rows bigint, no_account bigint, backfilled bigint, changed bigint",
    )


def weekly_snapshot_restart_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """A run stopped after writing the snapshot, then rerun: the result of one complete run."""
    root = new_run_dir(spark, "weekly_snapshot_restart")
    table = response_table(spark, warehouse, root)

    def stop_after_snapshot(step: str) -> None:
        if step == "snapshot":
            raise StopRequested("stopped after the snapshot was written")

    try:
        run_weekly_snapshot(spark, warehouse, root, table, after_step=stop_after_snapshot)
    except StopRequested:
        pass
    return run_weekly_snapshot(spark, warehouse, root, table)["responses"]


def unlisted_product_report(responses: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The week's responses whose product is not exactly a listed value, counted by value."""
    week = responses.filter(within_days(F.col("launch_ts"), first, last))
    unlisted = week.filter(~F.coalesce(F.col("product_name").isin(LISTED_PRODUCTS), F.lit(False)))
    return unlisted.groupBy("product_name").agg(F.count(F.lit(1)).alias("rows"))


def weekly_snapshot_all_products_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The week's snapshot for all listed products at once, stored split by product.

    Rows of other product values are left out and counted by value in a report table.
    """
    root = new_run_dir(spark, "weekly_snapshot_all_products")
    r = run_weekly_snapshot(
        spark, warehouse, root, response_table(spark, warehouse, root), products=LISTED_PRODUCTS, merge=False
    )
    report = unlisted_product_report(read_table(spark, warehouse, "campaign_response"), r["first"], r["last"])
    replace_table(report, os.path.join(root, "unlisted_products"))
    return r["snapshot"]


# Run dates of the catch-up: weekly from this date up to the end of June.
CATCHUP_START = dt.date(2024, 3, 18)
CATCHUP_WEEKS = 16


def snapshot_catchup(
    spark: SparkSession, warehouse: str, root: str, run_dates: Sequence[dt.date], product: str = DEFAULT_PRODUCT
) -> tuple[DataFrame, list[dt.date], dt.date | None]:
    """Snapshot and merge week after week, each on the table left by the previous week.

    Stops at the first failing week; returns the last published table, the weeks done and the
    failing week (or None).
    """
    table = response_table(spark, warehouse, root)
    audit = AuditLog(spark, os.path.join(root, "audit"), PROCEDURE)
    done: list[dt.date] = []
    failed = None
    for run_date in run_dates:
        try:
            run_weekly_snapshot(spark, warehouse, os.path.join(root, f"week_{run_date:%Y%m%d}"), table,
                                run_date=run_date, products=(product,), audit=audit)
        except Exception:  # the run's audit row holds the error text
            failed = run_date
            break
        done.append(run_date)
    return table.read(), done, failed


def snapshot_weekly_catchup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Catch up sixteen weeks of snapshots and merges from 18 March 2024."""
    root = new_run_dir(spark, "snapshot_weekly_catchup")
    dates = [CATCHUP_START + dt.timedelta(days=7 * k) for k in range(CATCHUP_WEEKS)]
    table, done, failed = snapshot_catchup(spark, warehouse, root, dates)
    spark.createDataFrame(
        [(d, "done") for d in done] + ([(failed, "failed")] if failed else []), "run_date date, outcome string"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "catchup_report"))
    return table


def weekly_merge_undo_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Three weeks of merges for all products, and the response table once the second one is undone."""
    root = new_run_dir(spark, "weekly_merge_undo")
    table, audit = response_table(spark, warehouse, root), AuditLog(spark, os.path.join(root, "audit"), PROCEDURE)
    first = read_cursor(spark, warehouse)
    merges = [
        run_weekly_snapshot(
            spark, warehouse, os.path.join(root, f"week_{week}"), table,
            run_date=first + dt.timedelta(days=7 * week), products=LISTED_PRODUCTS, audit=audit,
        )
        for week in range(3)
    ]
    return undo_merge(table, merges[1]["publication"], audit)["responses"]


_WEEK_SQL = """
WITH cur AS (SELECT last_run_date AS run_date FROM run_cursor WHERE cursor_key = 'WEEKLY_RUN'),
wk AS (SELECT c.week_start - 5 AS first_day, c.week_start + 1 AS last_day
       FROM day_calendar c JOIN cur ON c.day = cur.run_date),
cat AS (SELECT k.table_name, k.created_date FROM snapshot_catalog k, wk
        WHERE substr(trim(k.table_name), 23, 6) = strftime(wk.last_day, '%d%m%y')),
staged AS (SELECT r.*, cat.table_name, cat.created_date FROM campaign_response r, wk, cat
           WHERE r.product_name = 'Broadband'
             AND CAST(r.launch_ts AS DATE) BETWEEN wk.first_day AND wk.last_day),
snap AS (SELECT s.*, e.ext_account_key, e.mob_status, e.mob_promotion_key, e.bb_status, e.bb_group_curr,
                e.region_code, e.tenure_months, e.arpu, e.contract_end, e.extract_ts
         FROM staged s LEFT JOIN account_extract e ON s.account_key = e.ext_account_key),
src AS (SELECT DISTINCT product_name, campaign_id, treatment_id, wave_id, account_key,
               CASE WHEN x_attr_5 IS NULL AND bb_status = 'L' THEN bb_group_curr ELSE x_attr_5 END AS v
        FROM snap),
merged AS (
  SELECT r.* REPLACE (CASE WHEN s.campaign_id IS NOT NULL THEN s.v ELSE r.x_attr_5 END AS x_attr_5),
         s.campaign_id IS NOT NULL AND s.v IS DISTINCT FROM r.x_attr_5 AS changed
  FROM campaign_response r LEFT JOIN src s
    ON r.product_name = s.product_name AND r.campaign_id = s.campaign_id AND r.treatment_id = s.treatment_id
   AND r.wave_id = s.wave_id AND r.account_key = s.account_key)
"""

# DuckDB statement of the Broadband weekly snapshot for the cursor's week.
WEEKLY_CAMPAIGN_SNAPSHOT_SQL = _WEEK_SQL + "SELECT * FROM snap"

# DuckDB statement of the response table after the broadband-group merge.
RESPONSE_BB_GROUP_MERGE_SQL = _WEEK_SQL + "SELECT * EXCLUDE (changed) FROM merged"

# DuckDB statement of the snapshot backfill report.
SNAPSHOT_BACKFILL_REPORT_SQL = _WEEK_SQL + """
SELECT (SELECT count(*) FROM snap) AS snapshot_rows,
       (SELECT count(*) FROM snap WHERE ext_account_key IS NULL) AS no_account,
       (SELECT count(*) FROM snap WHERE x_attr_5 IS NULL AND bb_status = 'L') AS backfilled,
       (SELECT count(*) FROM merged WHERE changed) AS changed
"""

# DuckDB statement of the all-products snapshot.
WEEKLY_SNAPSHOT_ALL_PRODUCTS_SQL = WEEKLY_CAMPAIGN_SNAPSHOT_SQL.replace(
    "r.product_name = 'Broadband'",
    "r.product_name IN (" + ", ".join(f"'{p}'" for p in LISTED_PRODUCTS) + ")",
)


def _merged_week_sql(source: str, week: int) -> str:
    """The table ``merge_<week>``: ``source`` after one more week's merge, with each row's earlier group."""
    match = " AND ".join(f"r.{k} = s.{k}" for k in MERGE_KEYS)
    return f"""
days_{week} AS (SELECT c.week_start - 5 AS first_day, c.week_start + 1 AS last_day
                FROM day_calendar c JOIN cur ON c.day = cur.run_date + {7 * week}),
source_{week} AS (
  SELECT DISTINCT {", ".join(f"r.{k}" for k in MERGE_KEYS)},
         CASE WHEN r.x_attr_5 IS NULL AND e.bb_status = 'L' THEN e.bb_group_curr ELSE r.x_attr_5 END AS v
  FROM {source} r
  JOIN days_{week} d ON CAST(r.launch_ts AS DATE) BETWEEN d.first_day AND d.last_day
  JOIN snapshot_catalog k ON substr(trim(k.table_name), 23, 6) = strftime(d.last_day, '%d%m%y')
  LEFT JOIN account_extract e ON r.account_key = e.ext_account_key
  WHERE r.product_name IN ({", ".join(f"'{p}'" for p in LISTED_PRODUCTS)})),
merge_{week} AS (
  SELECT r.* REPLACE (CASE WHEN s.campaign_id IS NOT NULL THEN s.v ELSE r.x_attr_5 END AS x_attr_5),
         r.x_attr_5 AS before_{week}, s.campaign_id IS NOT NULL AND s.v IS DISTINCT FROM r.x_attr_5 AS changed_{week}
  FROM {source} r LEFT JOIN source_{week} s ON {match})"""


# DuckDB statement of the response table after three weeks' merges, the second of them undone.
WEEKLY_MERGE_UNDO_SQL = f"""
WITH cur AS (SELECT last_run_date AS run_date FROM run_cursor WHERE cursor_key = 'WEEKLY_RUN'),
{_merged_week_sql("campaign_response", 0)},{_merged_week_sql("merge_0", 1)},{_merged_week_sql("merge_1", 2)}
SELECT * EXCLUDE (before_0, changed_0, before_1, changed_1, before_2, changed_2)
         REPLACE (CASE WHEN changed_1 AND NOT changed_2 THEN before_1 ELSE x_attr_5 END AS x_attr_5)
FROM merge_2
"""
