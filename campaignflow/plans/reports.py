"""Reports over the campaign response table.

Responses delivered more than once are identical copies sharing a ``response_id``, so "distinct
responses" is a de-duplication on that id (one shuffle on a uniformly spread key) after pruning
to the columns a report needs. Aggregations combine map-side, so a product or campaign holding a
large share of the rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignflow.functions.dates import week_end_sunday
from campaignflow.operators.aggregates import string_agg, summarize
from campaignflow.operators.joins import checked_broadcast, flag_keys
from campaignflow.operators.ranking import first_rows, number_rows
from campaignflow.plans.weekly_snapshot import LISTED_PRODUCTS
from campaignflow.sources.tables import RESPONSE_SCHEMA, column_names, read_table

RESPONSE_COLUMNS = column_names(RESPONSE_SCHEMA)
CONVERTED = "Y"
NOT_CONVERTED = "N"
CONTROL_TREATMENT = "Control"


def distinct_responses(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per response id with ``columns`` (copies of a response are identical)."""
    cols = list(dict.fromkeys(["response_id", *columns]))
    return responses.select(*cols).distinct()


def _responses(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "campaign_response")


def table_summary(responses: DataFrame) -> DataFrame:
    """One row: rows, distinct responses, NULL accounts, converted rows and time range."""
    return summarize(
        responses,
        {
            "rows": F.count(F.lit(1)),
            "responses": F.count_distinct("response_id"),
            "null_accounts": F.count_if(F.col("account_key").isNull()),
            "converted": F.count_if(F.col("conversion") == CONVERTED),
            "first_launch": F.min("launch_ts"),
            "last_launch": F.max("launch_ts"),
            "last_load": F.max("load_ts"),
        },
    )


def weekly_response_summary(responses: DataFrame) -> DataFrame:
    """Per product and Monday-to-Sunday week: responses, accounts reached, conversions."""
    d = distinct_responses(responses, ["product_name", "launch_ts", "account_key", "conversion"])
    return d.groupBy("product_name", week_end_sunday(F.to_date("launch_ts")).alias("week_end")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("account_key").alias("accounts"),
        F.count_if(F.col("conversion") == CONVERTED).alias("converted"),
    )


def channel_conversion_rates(responses: DataFrame) -> DataFrame:
    """Conversion rate per product and channel over responses with a Y or N outcome."""
    d = distinct_responses(responses, ["product_name", "channel", "conversion"])
    agg = d.groupBy("product_name", "channel").agg(
        F.count_if(F.col("conversion").isin(CONVERTED, NOT_CONVERTED)).alias("responses"),
        F.count_if(F.col("conversion") == CONVERTED).alias("converted"),
    )
    rate = F.when(F.col("responses") > 0, F.col("converted") / F.col("responses"))
    return agg.withColumn("rate", rate.cast("double"))


def campaign_wave_funnel(responses: DataFrame) -> DataFrame:
    """Reach and conversion per campaign, treatment and wave."""
    d = distinct_responses(responses, ["campaign_id", "treatment_id", "wave_id", "account_key", "conversion", "launch_ts"])
    return d.groupBy("campaign_id", "treatment_id", "wave_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("account_key").alias("accounts"),
        F.count_if(F.col("conversion") == CONVERTED).alias("converted"),
        F.min("launch_ts").alias("first_launch"),
        F.max("launch_ts").alias("last_launch"),
    )


def top_campaigns(responses: DataFrame, n: int = 5) -> DataFrame:
    """Each product's ``n`` campaigns with the most distinct responses (ties by campaign id)."""
    per = responses.groupBy("product_name", "campaign_id").agg(F.count_distinct("response_id").alias("responses"))
    order = Window.partitionBy("product_name").orderBy(F.col("responses").desc(), F.col("campaign_id"))
    ranked = per.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("product_name", F.col("rank").cast("int"), "campaign_id", "responses")


def late_response_report(responses: DataFrame) -> DataFrame:
    """Per launch week: responses, those loaded after the week closed, and the worst delay in days."""
    d = distinct_responses(responses, ["launch_ts", "load_ts"])
    week_end = week_end_sunday(F.to_date("launch_ts"))
    closes = F.date_add(week_end, 1).cast("timestamp_ntz")
    lag_days = F.greatest(F.floor(F.timestamp_diff("SECOND", F.col("launch_ts"), F.col("load_ts")) / 86400), F.lit(0))
    return (
        d.select(week_end.alias("week_end"), (F.col("load_ts") >= closes).alias("__late"), lag_days.alias("__lag"))
        .groupBy("week_end")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if("__late").alias("late"),
            F.max("__lag").cast("int").alias("max_lag_days"),
        )
    )


def row_digest(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """SHA-256 of a row's values (NULLs included, times to the microsecond), to compare whole rows cheaply."""
    texts = [F.col(c).cast("string").alias(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*texts), {"ignoreNullFields": "false"}), 256)


def duplicate_response_report(responses: DataFrame) -> DataFrame:
    """Response ids delivered more than once, the number of copies, and whether they are identical.

    Rows are compared by a digest of all their values, so only (id, digest) pairs are shuffled.
    """
    digests = responses.select("response_id", row_digest(responses, responses.columns).alias("__d"))
    agg = digests.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("__d").alias("__lo"), F.max("__d").alias("__hi")
    )
    return agg.filter(F.col("copies") >= 2).select(
        "response_id", "copies", (F.col("__lo") == F.col("__hi")).alias("identical")
    )


def unmatched_account_report(responses: DataFrame, extract: DataFrame) -> DataFrame:
    """Per product: responses with no account, with an account unknown to the extract, and matched."""
    d = distinct_responses(responses, ["product_name", "account_key"])
    flagged = flag_keys(d, extract, "account_key", "__known", other_key="ext_account_key", spread_by=["response_id"])
    return flagged.groupBy("product_name").agg(
        F.count_if(F.col("account_key").isNull()).alias("null_account"),
        F.count_if(F.col("account_key").isNotNull() & ~F.col("__known")).alias("unmatched"),
        F.count_if(F.col("__known")).alias("matched"),
    )


def promotion_line_coverage(extract: DataFrame, promotions: DataFrame) -> DataFrame:
    """Accounts by the product line and level-1 group of their mobile promotion."""
    dim = checked_broadcast(promotions.select("promotion_key", "product_line", "group_l1"))
    joined = extract.join(dim, extract["mob_promotion_key"] == dim["promotion_key"], "left")
    return joined.groupBy("product_line", "group_l1").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("mob_status") == "L").alias("live")
    )


def account_campaign_list(responses: DataFrame) -> DataFrame:
    """Per account: number of distinct campaigns and their ids in ascending order, comma-joined."""
    listed = string_agg(responses.filter(F.col("account_key").isNotNull()), ["account_key"], "campaign_id", ",", out="campaign_list")
    return listed.select("account_key", F.col("__count").alias("campaigns"), "campaign_list")


def product_pair_affinity(responses: DataFrame, products: Sequence[str] = tuple(LISTED_PRODUCTS)) -> DataFrame:
    """Accounts contacted for both products of each pair of listed products.

    Each account is reduced to a bit mask of its products; accounts are counted per mask (at
    most 2^13 masks), and only the small mask table is expanded into product pairs -- no
    per-account pairs are formed.
    """
    names = sorted(products)
    index = F.create_map(*[x for i, p in enumerate(names) for x in (F.lit(p), F.lit(i))])
    rows = responses.filter(F.col("account_key").isNotNull() & F.col("product_name").isin(names))
    masks = rows.select("account_key", F.pow(F.lit(2), index[F.col("product_name")]).cast("long").alias("__bit")).groupBy(
        "account_key"
    ).agg(F.bit_or("__bit").alias("__mask"))
    per_mask = masks.groupBy("__mask").agg(F.count(F.lit(1)).alias("__accounts"))
    pairs = F.array(
        *[
            F.when(
                (F.col("__mask").bitwiseAND(1 << i) != 0) & (F.col("__mask").bitwiseAND(1 << j) != 0),
                F.struct(F.lit(a).alias("product_a"), F.lit(b).alias("product_b")),
            )
            for i, a in enumerate(names)
            for j, b in enumerate(names)
            if i < j
        ]
    )
    exploded = per_mask.select(F.explode(F.array_compact(pairs)).alias("__p"), "__accounts")
    return exploded.groupBy(F.col("__p.product_a").alias("product_a"), F.col("__p.product_b").alias("product_b")).agg(
        F.sum("__accounts").cast("long").alias("accounts")
    )


def treatment_conversion_lift(responses: DataFrame) -> DataFrame:
    """Each treatment's conversion rate against its campaign's ``Control`` treatment."""
    d = distinct_responses(responses, ["campaign_id", "treatment_id", "treatment_name", "conversion"]).filter(
        F.col("conversion").isin(CONVERTED, NOT_CONVERTED)
    )
    y = (F.col("conversion") == CONVERTED).cast("int")
    per = d.groupBy("campaign_id", "treatment_id").agg(
        F.count(F.lit(1)).alias("responses"), F.avg(y).alias("rate")
    )
    control = d.filter(F.col("treatment_name") == CONTROL_TREATMENT).groupBy("campaign_id").agg(
        F.avg(y).alias("control_rate")
    )
    out = per.join(control, "campaign_id", "left")
    return out.select(
        "campaign_id", "treatment_id", "responses", F.col("rate").cast("double"), F.col("control_rate").cast("double"),
        (F.col("rate") - F.col("control_rate")).cast("double").alias("lift"),
    )


def response_attribute_profile(responses: DataFrame) -> DataFrame:
    """Per column: rows, non-NULL rows and distinct non-NULL values (exact).

    Columns are unpivoted into (column, value) pairs; a first aggregation removes repeated values
    map-side, a second counts rows, filled rows and distinct values per column in one pass.
    """
    cols = responses.columns
    position = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i + 1))])
    as_text = responses.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("__n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("__n")).otherwise(0)).cast("long").alias("filled"),
        F.count("value").cast("long").alias("distinct_values"),
    )
    return per_column.select("column_name", position[F.col("column_name")].cast("int").alias("position"),
                             "rows", "filled", "distinct_values")


def global_row_numbers(responses: DataFrame) -> DataFrame:
    """Every response row numbered 1..N in launch order, then response id."""
    rows = responses.select("response_id", "launch_ts")
    return number_rows(rows, ["launch_ts", "response_id"], "row_num").select("row_num", "response_id", "launch_ts")


def first_rows_by_order(responses: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` earliest-launched distinct responses, ranked 1..n.

    Copies of a response sit next to each other in launch order, so a top-k over the raw rows,
    de-duplicated, holds the answer once it has at least ``n`` distinct responses; ``k`` starts
    at twice ``n`` and doubles until it does. Only a top-k merge and ``k`` rows reach one task.
    """
    cols = ["response_id", "launch_ts", "account_key", "campaign_id"]
    order = [F.col("launch_ts"), F.col("response_id")]
    k = 2 * n
    while True:
        raw = first_rows(responses.select(*cols), k, order).cache()
        top = raw.dropDuplicates(["response_id"])
        if raw.count() < k or top.count() >= n:
            break
        raw.unpersist()
        k *= 2
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).filter(F.col("rank") <= n)
    return ranked.select(F.col("rank").cast("int"), *cols)


def contact_pressure(responses: DataFrame, days: int = 30) -> DataFrame:
    """Conversion by the number of contacts that an account had in the ``days`` before a response.

    Earlier contacts are the difference of two running counts, so an account with very many contacts
    costs no more per row than any other.
    """
    d = distinct_responses(responses.where("account_key is not null"), ["account_key", "launch_ts", "conversion"])
    frame = "count(*) over (partition by account_key order by launch_ts range between unbounded preceding and {} preceding)"
    tick = "interval '0.000001' second"
    earlier = F.expr(frame.format(tick)) - F.expr(frame.format(f"interval '{days} 00:00:00.000001' day to second"))
    converted = F.count_if(F.col("conversion") == CONVERTED)
    return d.withColumn("prior_contacts", earlier).groupBy("prior_contacts").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("account_key").alias("accounts"),
        converted.alias("converted"),
        F.try_divide(converted, F.count_if(F.col("conversion").isin(CONVERTED, NOT_CONVERTED))).alias("rate"),
    )


def contact_pressure_conversion_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Conversion by the number of contacts in the 30 days before."""
    return contact_pressure(_responses(spark, warehouse))


def table_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """One-row summary of the response table."""
    return table_summary(_responses(spark, warehouse))


def weekly_response_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Responses, reach and conversions per product and week."""
    return weekly_response_summary(_responses(spark, warehouse))


def channel_conversion_rates_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Conversion rates per product and channel."""
    return channel_conversion_rates(_responses(spark, warehouse))


def campaign_wave_funnel_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reach and conversion per campaign, treatment and wave."""
    return campaign_wave_funnel(_responses(spark, warehouse))


def top_campaigns_by_responses_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Top five campaigns per product."""
    return top_campaigns(_responses(spark, warehouse))


def late_response_report_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Late arrivals per launch week."""
    return late_response_report(_responses(spark, warehouse))


def duplicate_response_report_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Responses delivered more than once."""
    return duplicate_response_report(_responses(spark, warehouse))


def unmatched_account_report_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Responses per product by account match."""
    return unmatched_account_report(_responses(spark, warehouse), read_table(spark, warehouse, "account_extract"))


def promotion_line_coverage_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Accounts per promotion line and group."""
    return promotion_line_coverage(read_table(spark, warehouse, "account_extract"), read_table(spark, warehouse, "promotion_dim"))


def account_campaign_list_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Campaign lists per account."""
    return account_campaign_list(_responses(spark, warehouse))


def product_pair_affinity_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Shared accounts per pair of listed products."""
    return product_pair_affinity(_responses(spark, warehouse))


def treatment_conversion_lift_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Treatment conversion against the campaign's control."""
    return treatment_conversion_lift(_responses(spark, warehouse))


def response_attribute_profile_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fill and variety of every response column."""
    return response_attribute_profile(_responses(spark, warehouse))


def global_row_numbers_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Consecutive row numbers over all responses."""
    return global_row_numbers(_responses(spark, warehouse))


def first_rows_by_order_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The thousand earliest distinct responses."""
    return first_rows_by_order(_responses(spark, warehouse))


_D = "(SELECT DISTINCT * FROM campaign_response)"

# DuckDB statements of the reports above.
TABLE_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT response_id) AS responses,
       count(*) FILTER (WHERE account_key IS NULL) AS null_accounts,
       count(*) FILTER (WHERE conversion = 'Y') AS converted,
       min(launch_ts) AS first_launch, max(launch_ts) AS last_launch, max(load_ts) AS last_load
FROM campaign_response
"""

WEEKLY_RESPONSE_SUMMARY_SQL = f"""
SELECT product_name, CAST(CAST(launch_ts AS DATE) + CAST((7 - dayofweek(CAST(launch_ts AS DATE))) % 7 AS INTEGER) AS DATE) AS week_end,
       count(*) AS responses, count(DISTINCT account_key) AS accounts,
       count(*) FILTER (WHERE conversion = 'Y') AS converted
FROM {_D} d GROUP BY 1, 2
"""

CHANNEL_CONVERSION_RATES_SQL = f"""
SELECT product_name, channel, count(*) FILTER (WHERE conversion IN ('Y', 'N')) AS responses,
       count(*) FILTER (WHERE conversion = 'Y') AS converted,
       CAST(count(*) FILTER (WHERE conversion = 'Y') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE conversion IN ('Y', 'N')), 0) AS rate
FROM {_D} d GROUP BY 1, 2
"""

CAMPAIGN_WAVE_FUNNEL_SQL = f"""
SELECT campaign_id, treatment_id, wave_id, count(*) AS responses, count(DISTINCT account_key) AS accounts,
       count(*) FILTER (WHERE conversion = 'Y') AS converted, min(launch_ts) AS first_launch, max(launch_ts) AS last_launch
FROM {_D} d GROUP BY 1, 2, 3
"""

TOP_CAMPAIGNS_BY_RESPONSES_SQL = """
WITH per AS (SELECT product_name, campaign_id, count(DISTINCT response_id) AS responses
             FROM campaign_response GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY responses DESC, campaign_id) AS rank FROM per)
SELECT product_name, CAST(rank AS INTEGER) AS rank, campaign_id, responses FROM r WHERE rank <= 5
"""

LATE_RESPONSE_REPORT_SQL = f"""
WITH d AS (SELECT launch_ts, load_ts,
                  CAST(CAST(launch_ts AS DATE) + CAST((7 - dayofweek(CAST(launch_ts AS DATE))) % 7 AS INTEGER) AS DATE) AS week_end
           FROM {_D} x)
SELECT week_end, count(*) AS responses,
       count(*) FILTER (WHERE load_ts >= CAST(week_end + INTERVAL 1 DAY AS TIMESTAMP)) AS late,
       CAST(max(greatest(floor(epoch(load_ts - launch_ts) / 86400), 0)) AS INTEGER) AS max_lag_days
FROM d GROUP BY 1
"""

DUPLICATE_RESPONSE_REPORT_SQL = """
SELECT response_id, count(*) AS copies, count(DISTINCT md5(CAST(to_json(c) AS VARCHAR))) = 1 AS identical
FROM campaign_response c GROUP BY 1 HAVING count(*) >= 2
"""

UNMATCHED_ACCOUNT_REPORT_SQL = f"""
SELECT d.product_name,
       count(*) FILTER (WHERE d.account_key IS NULL) AS null_account,
       count(*) FILTER (WHERE d.account_key IS NOT NULL AND e.ext_account_key IS NULL) AS unmatched,
       count(*) FILTER (WHERE e.ext_account_key IS NOT NULL) AS matched
FROM {_D} d LEFT JOIN account_extract e ON d.account_key = e.ext_account_key
GROUP BY 1
"""

PROMOTION_LINE_COVERAGE_SQL = """
SELECT p.product_line, p.group_l1, count(*) AS accounts, count(*) FILTER (WHERE e.mob_status = 'L') AS live
FROM account_extract e LEFT JOIN promotion_dim p ON e.mob_promotion_key = p.promotion_key
GROUP BY 1, 2
"""

ACCOUNT_CAMPAIGN_LIST_SQL = """
SELECT account_key, count(*) AS campaigns, string_agg(CAST(campaign_id AS VARCHAR), ',' ORDER BY campaign_id) AS campaign_list
FROM (SELECT DISTINCT account_key, campaign_id FROM campaign_response WHERE account_key IS NOT NULL) t
GROUP BY 1
"""

PRODUCT_PAIR_AFFINITY_SQL = """
WITH ap AS (SELECT DISTINCT account_key, product_name FROM campaign_response
            WHERE account_key IS NOT NULL AND product_name IN (""" + ", ".join(f"'{p}'" for p in LISTED_PRODUCTS) + """))
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS accounts
FROM ap a JOIN ap b ON a.account_key = b.account_key AND a.product_name < b.product_name
GROUP BY 1, 2
"""

TREATMENT_CONVERSION_LIFT_SQL = f"""
WITH d AS (SELECT * FROM {_D} x WHERE conversion IN ('Y', 'N')),
per AS (SELECT campaign_id, treatment_id, count(*) AS responses, avg(CASE WHEN conversion = 'Y' THEN 1.0 ELSE 0.0 END) AS rate
        FROM d GROUP BY 1, 2),
ctl AS (SELECT campaign_id, avg(CASE WHEN conversion = 'Y' THEN 1.0 ELSE 0.0 END) AS control_rate
        FROM d WHERE treatment_name = 'Control' GROUP BY 1)
SELECT p.campaign_id, p.treatment_id, p.responses, CAST(p.rate AS DOUBLE) AS rate, CAST(c.control_rate AS DOUBLE) AS control_rate,
       CAST(p.rate - c.control_rate AS DOUBLE) AS lift
FROM per p LEFT JOIN ctl c USING (campaign_id)
"""

RESPONSE_ATTRIBUTE_PROFILE_SQL = "WITH t AS (SELECT * FROM campaign_response) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS rows, count({c}) AS filled, "
    f"count(DISTINCT {c}) AS distinct_values FROM t"
    for i, c in enumerate(RESPONSE_COLUMNS)
)

GLOBAL_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY launch_ts, response_id) AS row_num, response_id, launch_ts FROM campaign_response
"""

FIRST_ROWS_BY_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY launch_ts, response_id) AS INTEGER) AS rank,
       response_id, launch_ts, account_key, campaign_id
FROM {_D} d ORDER BY launch_ts, response_id LIMIT 1000
"""

# DuckDB statement of conversion by earlier contacts.
CONTACT_PRESSURE_CONVERSION_SQL = """
WITH d AS (SELECT DISTINCT response_id, account_key, launch_ts, conversion FROM campaign_response WHERE account_key IS NOT NULL),
p AS (SELECT d.response_id, count(e.response_id) AS prior_contacts
      FROM d LEFT JOIN d e ON e.account_key = d.account_key AND e.launch_ts < d.launch_ts
                          AND e.launch_ts >= d.launch_ts - INTERVAL 720 HOUR
      GROUP BY 1)
SELECT prior_contacts, count(*) AS contacts, count(DISTINCT account_key) AS accounts,
       count(*) FILTER (WHERE conversion = 'Y') AS converted,
       count(*) FILTER (WHERE conversion = 'Y') / nullif(count(*) FILTER (WHERE conversion IN ('Y', 'N')), 0) AS rate
FROM d JOIN p USING (response_id) GROUP BY 1
"""
