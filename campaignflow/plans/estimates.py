"""Estimates with stated error bounds, computed in one pass with mergeable sketches.

* Reach per campaign: HyperLogLog++ (``approx_count_distinct``) with a 1% relative standard
  deviation, so each campaign's estimate is within about 3% (three deviations); each task keeps
  a fixed-size register array per campaign, however many rows the campaign has.
* Arrival-delay quantiles per product: Greenwald-Khanna summaries (``percentile_approx``) with
  accuracy 10,000, so a returned value's rank is within 0.01% of rows of the wanted rank, and is an
  actual value of the group.
* Most-contacted accounts: distinct responses are counted per account with map-side combining;
  the counts are exact, which is within the allowed error, and only the top 100 reach one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.plans.reports import distinct_responses
from campaignflow.sources.tables import read_table

# Relative standard deviation of the reach sketch.
REACH_RSD = 0.01
# Quantile summary accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = (0.5, 0.9, 0.99)
HEAVY_LIMIT = 100
MICROS_PER_HOUR = 3_600_000_000


def campaign_reach(responses: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct non-NULL accounts per campaign (repeats never raise the estimate)."""
    return responses.groupBy("campaign_id").agg(
        F.approx_count_distinct("account_key", rsd).cast("double").alias("reach_estimate")
    )


def load_lag_quantiles(responses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: distinct rows and the 50th, 90th and 99th percentile of arrival delay in hours."""
    d = distinct_responses(responses, ["product_name", "launch_ts", "load_ts"])
    lag = (F.timestamp_diff("MICROSECOND", F.col("launch_ts"), F.col("load_ts")) / F.lit(MICROS_PER_HOUR)).cast("double")
    agg = d.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(lag, list(LAG_QUANTILES), accuracy).alias("__q"),
    )
    return agg.select(
        "product_name", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def heavy_contact_accounts(responses: DataFrame, limit: int = HEAVY_LIMIT) -> DataFrame:
    """The ``limit`` accounts with the most distinct responses, most first, ties by account."""
    per = (
        responses.filter(F.col("account_key").isNotNull())
        .select("account_key", "response_id")
        .distinct()
        .groupBy("account_key")
        .agg(F.count(F.lit(1)).alias("contacts_estimate"))
    )
    return per.orderBy(F.col("contacts_estimate").desc(), F.col("account_key")).limit(limit)


def campaign_reach_approx_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimated reach per campaign."""
    return campaign_reach(read_table(spark, warehouse, "campaign_response"))


def load_lag_quantiles_approx_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Arrival-delay quantiles per product."""
    return load_lag_quantiles(read_table(spark, warehouse, "campaign_response"))


def heavy_contact_accounts_approx_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The most-contacted accounts."""
    return heavy_contact_accounts(read_table(spark, warehouse, "campaign_response"))


# DuckDB statement of the most-contacted accounts (the Spark counts are exact).
HEAVY_CONTACT_ACCOUNTS_APPROX_SQL = """
SELECT account_key, count(DISTINCT response_id) AS contacts_estimate
FROM campaign_response WHERE account_key IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100
"""
