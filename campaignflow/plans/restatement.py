"""Weekly snapshots kept complete: responses that arrive late are added to the week they belong to.

Runs take place every Monday at 06:00. A run adds the week that ended the day before and whatever has
arrived since the previous run for earlier weeks. Each catch-up stores its additions as a load of its
own, so weeks without new arrivals, and everything stored earlier, stay untouched.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from campaignflow.functions.dates import archive_suffix, week_end_sunday
from campaignflow.operators.columns import select_by_pattern
from campaignflow.operators.joins import checked_broadcast, enrich_left, hashed_side
from campaignflow.plans.archives import name_suffix
from campaignflow.plans.weekly_snapshot import ATTRIBUTE_EXCLUDE, LISTED_PRODUCTS
from campaignflow.session import new_run_dir
from campaignflow.sinks.state import HistoryTable
from campaignflow.sinks.tables import replace_table
from campaignflow.sources.tables import read_table

STORED_BY = "stored_by"


def adding_run(load_ts: Column, snapshot_date: Column) -> Column:
    """Date of the Monday run that adds a row: the first after its week that starts once the row is there."""
    last_missed = F.to_date(load_ts - F.expr("INTERVAL '06:00:00.000001' HOUR TO SECOND"))
    return F.greatest(F.date_add(snapshot_date, 1), F.next_day(last_missed, "Mon"))


def snapshot_additions(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Responses for listed products with their week's archive and the run that adds them.

    A row is paired with every catalog entry whose name carries its week's Sunday.
    """
    listed = responses.where(F.col("product_name").isin(LISTED_PRODUCTS))
    dated = listed.withColumn("snapshot_date", week_end_sunday(F.to_date("launch_ts")))
    names = checked_broadcast(catalog.select("table_name", "created_date", name_suffix(F.col("table_name")).alias("__suffix")))
    tagged = dated.join(names, archive_suffix(F.col("snapshot_date")) == F.col("__suffix")).drop("__suffix")
    return tagged.withColumn("added_on", adding_run(F.col("load_ts"), F.col("snapshot_date"))).withColumn(
        "restated", F.col("added_on") > F.date_add("snapshot_date", 1)
    )


def catch_up(
    additions: DataFrame, extract: DataFrame, root: str, until: dt.date, after: dt.date | None = None
) -> HistoryTable:
    """Store what the runs after ``after`` up to ``until`` add; repeating a catch-up replaces its own load.

    The stored rows have the columns of the weekly snapshot. Rows added per run and week are reported
    beside the load.
    """
    spark = additions.sparkSession
    due = additions.where(F.col("added_on") <= F.lit(until))
    if after is not None:
        due = due.where(F.col("added_on") > F.lit(after))
    attributes = hashed_side(select_by_pattern(extract, ATTRIBUTE_EXCLUDE))
    snapshot = enrich_left(due, attributes, "account_key", "ext_account_key", spread_by=["response_id"])
    schema = StructType([*snapshot.schema.fields]).add(STORED_BY, DateType())
    stored = HistoryTable(spark, os.path.join(root, "weekly_snapshots"), schema, STORED_BY)
    stored.load(snapshot, until)
    added = stored.read().where(F.col(STORED_BY) == F.lit(until)).groupBy("added_on", "snapshot_date").agg(F.count("*").alias("rows"))
    replace_table(added, os.path.join(root, "added_rows", str(until)))
    return stored


def late_snapshot_restatement_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """All weekly snapshots once every response has arrived, with the run that added each row."""
    additions = snapshot_additions(
        read_table(spark, warehouse, "campaign_response"), read_table(spark, warehouse, "snapshot_catalog")
    )
    columns = ["response_id", "account_key", "product_name", "launch_ts", "load_ts", "snapshot_date", "table_name", "added_on", "restated"]
    last_run = additions.agg(F.max("added_on")).first()[0]
    if last_run is None:
        return additions.select(*columns)
    root = new_run_dir(spark, "snapshot_restatement")
    return catch_up(additions, read_table(spark, warehouse, "account_extract"), root, last_run).read().select(*columns)


# DuckDB statement of the restated snapshots.
LATE_SNAPSHOT_RESTATEMENT_SQL = f"""
WITH s AS (SELECT *, CAST(launch_ts AS DATE) + CAST(7 - isodow(launch_ts) AS INTEGER) AS snapshot_date,
                  CAST(load_ts - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS missed
           FROM campaign_response WHERE product_name IN ({", ".join(f"'{p}'" for p in LISTED_PRODUCTS)})),
a AS (SELECT s.*, c.table_name, greatest(snapshot_date + 1, missed + CAST(8 - isodow(missed) AS INTEGER)) AS added_on
      FROM s JOIN snapshot_catalog c ON substr(trim(c.table_name), 23, 6) = strftime(s.snapshot_date, '%d%m%y'))
SELECT response_id, account_key, product_name, launch_ts, load_ts, snapshot_date, table_name, added_on,
       added_on > snapshot_date + 1 AS restated
FROM a
"""
