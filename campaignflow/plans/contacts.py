"""Contact histories: limits on contact frequency, shared credit for conversions, and model features.

All three look at each account's contacts in launch order. One shuffle on the account serves both the removal
of repeated deliveries and every step per account. A contact without an account is a history of its own, so
such rows spread evenly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignflow.plans.reports import CONVERTED, NOT_CONVERTED
from campaignflow.sources.tables import read_table

CONTACT_GAP = dt.timedelta(days=7)
CREDIT_DAYS = 30

# Tells apart the contacts without an account; NULL for all others.
_ALONE = "__alone"
HISTORY = ("account_key", _ALONE)

_TICK = "interval '0.000001' second"


def contact_histories(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct responses with ``columns``, each account's rows in one partition.

    Window functions partitioned by ``HISTORY`` need no further shuffle.
    """
    alone = F.when(F.col("account_key").isNull(), F.col("response_id"))
    rows = responses.select(*dict.fromkeys(["response_id", "account_key", "launch_ts", *columns]), alone.alias(_ALONE))
    return rows.repartition(*HISTORY).distinct()


def cap_contact_frequency(responses: DataFrame, gap: dt.timedelta = CONTACT_GAP) -> DataFrame:
    """Decide for each planned contact whether it is kept, and name the kept contact that blocks it if not.

    An account's contacts are decided in launch order, ties by response id. One is dropped if a kept contact
    was launched less than ``gap`` before it. Whether a contact is kept depends on all decisions before it,
    so the sorted rows stream through a loop that remembers only the last kept contact.
    """
    wait = np.timedelta64(gap)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        account, kept_id, free_from = None, None, None
        for batch in batches:
            blocked_by = []
            rows = zip(batch["account"], batch["response_id"], batch["launch_ts"].to_numpy())
            for key, response_id, launch in rows:
                if key is None or key != account or launch >= free_from:
                    account, kept_id, free_from = key, response_id, launch + wait
                    blocked_by.append(None)
                else:
                    blocked_by.append(kept_id)
            yield batch.assign(blocked_by=pd.array(blocked_by, dtype="Int64"))

    # As text, large account keys pass through pandas unrounded beside NULLs.
    planned = contact_histories(responses, []).select("response_id", F.col("account_key").cast("string").alias("account"), "launch_ts")
    decided = planned.sortWithinPartitions("account", "launch_ts", "response_id").mapInPandas(
        decide, "response_id bigint, account string, launch_ts timestamp_ntz, blocked_by bigint"
    )
    return decided.select(
        "response_id",
        F.col("account").cast("bigint").alias("account_key"),
        "launch_ts",
        F.col("blocked_by").isNull().alias("kept"),
        "blocked_by",
    )


def attribute_conversions(responses: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Share each conversion's credit equally among itself and the account's contacts in the ``days`` before.

    Both the number of sharers and the credit that a contact collects from later conversions are differences
    of running totals, so the cost per row does not depend on how many contacts an account has.
    """
    rows = contact_histories(responses, ["campaign_id", "treatment_id", "conversion"])
    converted = F.coalesce(F.col("conversion") == CONVERTED, F.lit(False))

    def up_to(total: str, bound: str) -> Column:
        by = ", ".join(HISTORY)
        return F.expr(f"{total} over (partition by {by} order by launch_ts range between unbounded preceding and {bound})")

    earlier = up_to("count(*)", f"{_TICK} preceding")
    too_early = up_to("count(*)", f"interval '{days} 00:00:00.000001' day to second preceding")
    shared = rows.withColumn("share", F.when(converted, 1 / (earlier - too_early + 1)).otherwise(0.0))
    later = up_to("sum(share)", f"interval '{days}' day following") - up_to("sum(share)", "current row")
    return (
        shared.withColumn("credit", F.col("share") + later)
        .groupBy("campaign_id", "treatment_id")
        .agg(F.count(F.lit(1)).alias("contacts"), F.count_if(converted).alias("conversions"), F.sum("credit").alias("credit"))
    )


def history_features(responses: DataFrame) -> DataFrame:
    """What was known about a response's account and treatment at its launch, for training without look-ahead.

    A response becomes known once it is both launched and loaded. Every response therefore stands twice on the
    time line: it asks at its launch, and is counted from the moment after it is known. Running totals over
    the time line answer all questions. A treatment can hold a large share of all rows, so its totals are
    taken within each hour and added to those of the hours before.
    """
    rows = contact_histories(responses, ["load_ts", "product_name", "treatment_id", "conversion"])
    asks = F.struct(F.col("launch_ts").alias("moment"), F.lit(False).alias("known"))
    counts = F.struct(F.greatest("launch_ts", "load_ts").alias("moment"), F.lit(True).alias("known"))
    line = rows.withColumn("point", F.explode(F.array(asks, counts))).select("*", "point.*").drop("point", "load_ts")

    def so_far(*by: str) -> Window:
        return Window.partitionBy(*by).orderBy("moment", "known").rowsBetween(Window.unboundedPreceding, 0)

    known, converted = F.col("known"), F.col("conversion") == CONVERTED
    account, product = so_far(*HISTORY), so_far(*HISTORY, "product_name")
    last_contact = F.max(F.when(known, F.col("launch_ts"))).over(account)
    told = line.select(
        "response_id",
        "treatment_id",
        "moment",
        "known",
        F.date_trunc("hour", "moment").alias("hour"),
        (known & converted).cast("int").alias("converted"),
        (known & F.col("conversion").isin(CONVERTED, NOT_CONVERTED)).cast("int").alias("decided"),
        F.count_if(known).over(account).alias("prior_contacts"),
        F.count_if(known & converted).over(account).alias("prior_conversions"),
        F.when(F.col("product_name").isNull(), 0).otherwise(F.count_if(known).over(product)).alias("same_product_contacts"),
        F.date_part(F.lit("day"), F.col("launch_ts") - last_contact).cast("int").alias("days_since_contact"),
    )
    hourly = told.groupBy("treatment_id", "hour").agg(F.sum("converted").alias("y"), F.sum("decided").alias("n"))
    before = Window.partitionBy("treatment_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hourly.select("treatment_id", "hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("y", "n")))
    treatment = so_far("treatment_id", "hour")
    y = F.col("y_before") + F.coalesce(F.sum("converted").over(treatment), F.lit(0))
    n = F.col("n_before") + F.coalesce(F.sum("decided").over(treatment), F.lit(0))
    return (
        told.join(earlier, ["treatment_id", "hour"])
        .withColumn("treatment_rate", F.try_divide(y, n))
        .where(~known)
        .select(
            "response_id", "prior_contacts", "prior_conversions", "same_product_contacts", "days_since_contact", "treatment_rate"
        )
    )


def contact_frequency_cap_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The contact plan thinned out to one contact per account in seven days."""
    return cap_contact_frequency(read_table(spark, warehouse, "campaign_response"))


def conversion_attribution_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Contacts, conversions and shared credit per campaign and treatment."""
    return attribute_conversions(read_table(spark, warehouse, "campaign_response"))


def response_history_features_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Training features of every response, as known at its launch."""
    return history_features(read_table(spark, warehouse, "campaign_response"))


# DuckDB statement of the capped contact plan: follow each account from one kept contact to the next.
CONTACT_FREQUENCY_CAP_SQL = """
WITH RECURSIVE d AS (
  SELECT *, row_number() OVER (PARTITION BY account_key ORDER BY launch_ts, response_id) AS rn
  FROM (SELECT DISTINCT response_id, account_key, launch_ts FROM campaign_response)),
walk AS (
  SELECT account_key, rn, response_id, launch_ts, response_id AS kept_id, launch_ts AS kept_ts
  FROM d WHERE rn = 1 AND account_key IS NOT NULL
  UNION ALL
  SELECT d.account_key, d.rn, d.response_id, d.launch_ts,
         CASE WHEN d.launch_ts >= w.kept_ts + INTERVAL 168 HOUR THEN d.response_id ELSE w.kept_id END,
         CASE WHEN d.launch_ts >= w.kept_ts + INTERVAL 168 HOUR THEN d.launch_ts ELSE w.kept_ts END
  FROM walk w JOIN d ON d.account_key = w.account_key AND d.rn = w.rn + 1)
SELECT response_id, account_key, launch_ts, kept_id = response_id AS kept, NULLIF(kept_id, response_id) AS blocked_by FROM walk
UNION ALL
SELECT response_id, account_key, launch_ts, true, NULL FROM d WHERE account_key IS NULL
"""

# DuckDB statement of the shared credit: every pair of a conversion and a contact that led up to it.
CONVERSION_ATTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT response_id, account_key, launch_ts, campaign_id, treatment_id, conversion FROM campaign_response),
pairs AS (
  SELECT c.response_id AS conversion_id, r.response_id
  FROM d c JOIN d r ON r.response_id = c.response_id
    OR (r.account_key = c.account_key AND r.launch_ts < c.launch_ts AND r.launch_ts >= c.launch_ts - INTERVAL 720 HOUR)
  WHERE c.conversion = 'Y'),
shares AS (SELECT response_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY conversion_id) AS share FROM pairs),
credits AS (SELECT response_id, sum(share) AS credit FROM shares GROUP BY 1)
SELECT campaign_id, treatment_id, count(*) AS contacts, count(*) FILTER (WHERE conversion = 'Y') AS conversions,
       coalesce(sum(credit), 0) AS credit
FROM d LEFT JOIN credits USING (response_id) GROUP BY 1, 2
"""

# DuckDB statement of the features: each response is compared with all that were known before its launch.
RESPONSE_HISTORY_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT response_id, account_key, launch_ts, load_ts, product_name, treatment_id, conversion FROM campaign_response),
a AS (
  SELECT r.response_id, count(k.response_id) AS prior_contacts, count(*) FILTER (WHERE k.conversion = 'Y') AS prior_conversions,
         count(*) FILTER (WHERE k.product_name = r.product_name) AS same_product_contacts,
         CAST(floor(epoch_us(any_value(r.launch_ts) - max(k.launch_ts)) / 86400000000) AS INTEGER) AS days_since_contact
  FROM d r LEFT JOIN d k ON k.account_key = r.account_key AND k.launch_ts < r.launch_ts AND k.load_ts < r.launch_ts GROUP BY 1),
t AS (
  SELECT r.response_id, count(*) FILTER (WHERE k.conversion = 'Y') / NULLIF(count(*) FILTER (WHERE k.conversion IN ('Y', 'N')), 0) AS treatment_rate
  FROM d r LEFT JOIN d k ON k.treatment_id = r.treatment_id AND k.launch_ts < r.launch_ts AND k.load_ts < r.launch_ts GROUP BY 1)
SELECT a.*, t.treatment_rate FROM a JOIN t USING (response_id)
"""
