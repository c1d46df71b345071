"""Weekly stratified sample with run state: the exclusion list and the run cursor.

One run, for one business week:

1. read the current state: the run cursor's date and the accounts sampled last time;
2. find the week, tag its responses with every matching sampling rule of the product;
3. count candidates per rule, rank rules by size, set quotas, and draw exactly
   ``min(quota, eligible)`` rows per rule, skipping last run's accounts (one pass for counts, one
   for the draw; no stratum is sorted in a single task);
4. stage the sample, the next exclusion list and the moved cursor in a new run folder, and only
   then publish them together and audit the run -- a run that stops earlier leaves the state unchanged.

State is kept under a caller-chosen key, so products can share one list (as a single shared run
does) or keep their own.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.functions.dates import ntz_literal, within_days
from campaignflow.operators.columns import conform_layout
from campaignflow.operators.joins import week_window
from campaignflow.operators.ranking import bottom_k_per_group, numeric_bucket
from campaignflow.operators.sampling import (
    assign_strata,
    draw_positions,
    draw_sample,
    flag_excluded,
    quota_plan,
    roll_exclusions,
    sample_plan,
)
from campaignflow.plans.weekly_snapshot import StopRequested
from campaignflow.session import new_run_dir
from campaignflow.sinks.audit import AuditLog
from campaignflow.sinks.state import PublishConflict, PublishedState
from campaignflow.sinks.tables import reload_table, replace_table
from campaignflow.sources.tables import ATTR_SLOTS, CURSOR_SCHEMA, SAMPLED_SCHEMA, read_table, table_path

DEFAULT_PRODUCT = "Broadband"
DEFAULT_SEED = 42
WEEKLY_RUN = "WEEKLY_RUN"
RUN_HOUR = 6
CURSOR_STEP_DAYS = 7
PROCEDURE = "weekly_sample"

# The sample table's 39 columns, in order.
SAMPLE_LAYOUT = (
    ", ".join(f"{c} string" for c in ATTR_SLOTS)
    + ", offer_name string, offer_description string, treatment_name string, treatment_id bigint, "
    "launch_ts timestamp_ntz, marketing_channel string, wave_id bigint, campaign_name string, "
    "campaign_id bigint, account_key bigint, product_name string, rule_key bigint, "
    "create_ts timestamp_ntz, update_ts timestamp_ntz"
)
# The attribute slot that carries the conversion outcome in the sample layout.
CONVERSION_SLOT = "x_attr_19"
EXCLUSION_KEY = "__exclusion_key"


def sample_layout(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Map sampled response rows onto the sample table layout."""
    ts = ntz_literal(run_ts)
    return conform_layout(
        rows,
        SAMPLE_LAYOUT,
        {
            CONVERSION_SLOT: F.col("conversion"),
            "marketing_channel": F.col("channel"),
            "create_ts": ts,
            "update_ts": ts,
        },
    )


def week_candidates(responses: DataFrame, rules: DataFrame, calendar: DataFrame, run_date: dt.date, products: Sequence[str]):
    """The week's responses paired with each matching rule of ``products``, and the week's bounds."""
    first, last = week_window(calendar, run_date)
    product_rules = rules.filter(F.col("product").isin(list(products)))
    week = responses.filter(F.col("product_name").isin(list(products)) & within_days(F.col("launch_ts"), first, last))
    return assign_strata(week, product_rules), product_rules, first, last


def default_run_ts(run_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(run_date, dt.time(RUN_HOUR))


def _owned(part: str, product: str | None) -> str:
    """Name of a product's own table; without a product, of the one that all share."""
    return part if product is None else f"{part} of {product}"


class SampleState(PublishedState):
    """Sample, exclusion lists and run cursor, published as one unit.

    Each of them is shared by all products or a product's own. Overlapping runs for different products
    keep each other's own tables; runs that both replace a table exclude each other.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: str):
        super().__init__(
            spark,
            root,
            {"exclusions": table_path(warehouse, "sampled_accounts"), "cursor": table_path(warehouse, "run_cursor")},
        )

    def exclusions(self, key: str, product: str | None = None) -> DataFrame:
        """The list of ``product``, or the one that all products share."""
        return self._own_or_shared(key, "exclusions", product, SAMPLED_SCHEMA)

    def cursor(self, key: str, product: str | None = None) -> DataFrame:
        """The cursor of ``product``, or the one that all products share."""
        return self._own_or_shared(key, "cursor", product, CURSOR_SCHEMA)

    def _own_or_shared(self, key: str, part: str, product: str | None, schema: str) -> DataFrame:
        paths = self.paths(key)
        return self.spark.read.schema(schema).parquet(paths.get(_owned(part, product), paths[part]))

    def cursor_date(self, key: str, cursor_key: str = WEEKLY_RUN, product: str | None = None) -> dt.date:
        rows = self.cursor(key, product).filter(F.col("cursor_key") == cursor_key).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"run cursor has {len(rows)} rows for {cursor_key}")
        return rows[0]["last_run_date"]


def advance_cursor(cursor: DataFrame, cursor_key: str = WEEKLY_RUN, days: int = CURSOR_STEP_DAYS) -> DataFrame:
    """The cursor table with ``cursor_key``'s date moved on by ``days``; other rows unchanged."""
    moved = F.when(F.col("cursor_key") == cursor_key, F.date_add("last_run_date", days)).otherwise(F.col("last_run_date"))
    return cursor.select("cursor_key", moved.alias("last_run_date"))


def run_weekly_sample(
    spark: SparkSession,
    warehouse: str,
    state: SampleState,
    state_key: str = WEEKLY_RUN,
    products: Sequence[str] = (DEFAULT_PRODUCT,),
    seed: int = DEFAULT_SEED,
    run_date: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    audit: AuditLog | None = None,
    after_step: Callable[[str], None] | None = None,
    shared_list: bool = False,
    responses: DataFrame | None = None,
    own_cursor: bool = False,
) -> dict:
    """One weekly sample run over ``products``, each with its own exclusion list.

    With ``shared_list``, all products skip and replace one common list. ``responses`` stands in for
    the warehouse's response table. With ``own_cursor``, a run for one product keeps the product's own
    cursor and sample, so that runs for different products can overlap.

    Publishes the sample, every product's next exclusion list and the moved cursor together. The
    run's audit row says whether that happened: a run that stops earlier, or finds that another run has
    published one of these tables since it read the state, is audited as failed and changes nothing.
    ``after_step`` is called with ``"staged"`` once the tables are written but not yet published.
    """
    if own_cursor and len(products) != 1:
        raise ValueError("only a run for one product can have the product's own cursor")
    owner = products[0] if own_cursor else None
    audit = audit or AuditLog(spark, os.path.join(state.root, "audit"), PROCEDURE)
    with audit.step("sample", os.path.join(state.root, "sample")) as step:
        if run_date is None:
            run_date = state.cursor_date(state_key, product=owner)
        run_ts = run_ts or default_run_ts(run_date)
        if responses is None:
            responses = read_table(spark, warehouse, "campaign_response")
        rules = read_table(spark, warehouse, "sampling_rules")
        calendar = read_table(spark, warehouse, "day_calendar")
        tagged, product_rules, first, last = week_candidates(responses, rules, calendar, run_date, products)
        # Exclusion lists are per product, so rows and lists are matched on (product, account).
        excluded = None
        for p in products:
            e = state.exclusions(state_key, None if shared_list else p).select(F.lit(p).alias("product_name"), "account_key")
            excluded = e if excluded is None else excluded.unionByName(e)
        excluded = excluded.filter(F.col("account_key").isNotNull()).select(
            F.struct("product_name", "account_key").alias(EXCLUSION_KEY)
        )
        keyed = tagged.withColumn(
            EXCLUSION_KEY, F.when(F.col("account_key").isNotNull(), F.struct("product_name", "account_key"))
        )
        run_id = uuid.uuid4().hex

        def stored(name: str, df: DataFrame) -> DataFrame:
            return state.stage({name: df}, run_id)[1][name]

        # The week's rows are hashed and matched with the lists once; counting and drawing read the result.
        flagged = stored("candidates", flag_excluded(keyed, excluded, seed, key=EXCLUSION_KEY).drop(EXCLUSION_KEY))
        plan, eligible, hist = sample_plan(flagged, product_rules)
        # The plan (one row per rule) is written first and read back, so the draw reuses it.
        plan = stored(_owned("plan", owner), plan)
        rows = stored(_owned("sample", owner), sample_layout(draw_sample(eligible, hist, plan), run_ts))
        later = {_owned("cursor", owner): advance_cursor(state.cursor(state_key, owner))}
        if shared_list:
            later["exclusions"] = roll_exclusions(rows)
        else:
            later.update({_owned("exclusions", p): roll_exclusions(rows.filter(F.col("product_name") == p)) for p in products})
        state.stage(later, run_id)
        step.row_count = rows.count()
        step.message = f"week {first} to {last}"
        if after_step:
            after_step("staged")
        state.publish(state_key, run_id, [_owned("plan", owner), _owned("sample", owner), *later], run_date)
    return {"run_id": run_id, "run_date": run_date, "first": first, "last": last, "plan": plan, "sample": rows}


def _fresh_state(spark: SparkSession, warehouse: str, job: str) -> SampleState:
    return SampleState(spark, new_run_dir(spark, job), warehouse)


def weekly_stratified_sample_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The Broadband sample for the cursor's week (seed 42), as published."""
    return run_weekly_sample(spark, warehouse, _fresh_state(spark, warehouse, "weekly_sample"))["sample"]


def sample_quota_plan_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-rule plan of the Broadband sample: candidates, size rank, quota, eligible, sampled."""
    r = run_weekly_sample(spark, warehouse, _fresh_state(spark, warehouse, "weekly_sample"))
    return r["plan"].select("rule_key", "candidates", F.col("size_rank").cast("int"), "quota", "eligible", "sampled")


def sample_run_state_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The exclusion list published by a Broadband sample run."""
    state = _fresh_state(spark, warehouse, "weekly_sample")
    run_weekly_sample(spark, warehouse, state)
    return state.exclusions(WEEKLY_RUN, DEFAULT_PRODUCT)


def run_cursor_advance_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The run cursor published after a successful weekly sample."""
    state = _fresh_state(spark, warehouse, "weekly_sample")
    run_weekly_sample(spark, warehouse, state)
    return state.cursor(WEEKLY_RUN)


def weekly_sample_restart_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """A sample run stopped after staging its tables, then rerun: the rows of one complete run."""
    state = _fresh_state(spark, warehouse, "weekly_sample_restart")

    def stop(step: str) -> None:
        if step == "staged":
            raise StopRequested("stopped before publishing")

    try:
        run_weekly_sample(spark, warehouse, state, after_step=stop)
    except StopRequested:
        pass
    return run_weekly_sample(spark, warehouse, state)["sample"]


def all_products_weekly_sample_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The week's sample for every product with rules, each with its own exclusion list."""
    products = sorted(r[0] for r in read_table(spark, warehouse, "sampling_rules").select("product").distinct().collect())
    state = _fresh_state(spark, warehouse, "all_products_weekly_sample")
    return run_weekly_sample(spark, warehouse, state, products=products)["sample"]


# Consecutive weekly runs made by the multi-week job.
MULTI_WEEK_RUNS = 4


def multi_week_sample_run_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Four consecutive weekly samples, each skipping the previous week's accounts."""
    state = _fresh_state(spark, warehouse, "multi_week_sample_run")
    return _dated_samples(run_weekly_sample(spark, warehouse, state) for _ in range(MULTI_WEEK_RUNS))


def _dated_samples(runs: Iterable[dict]) -> DataFrame:
    """The samples of successive runs as one table, with their run dates."""
    return reduce(DataFrame.unionByName, [r["sample"].withColumn("run_date", F.lit(r["run_date"])) for r in runs])


def shared_list_sample_turns_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """One weekly sample per product in turn, all sharing one exclusion list and one cursor."""
    rules = read_table(spark, warehouse, "sampling_rules").groupBy("product").agg(F.min("rule_key").alias("first_rule"))
    products = [r["product"] for r in rules.orderBy("first_rule").collect()]
    state = _fresh_state(spark, warehouse, "shared_list_sample_turns")
    return _dated_samples(run_weekly_sample(spark, warehouse, state, products=(p,), shared_list=True) for p in products)


def overlapping_samples(
    spark: SparkSession, warehouse: str, root: str, runs: Sequence[tuple[str, int]], state_key: str = WEEKLY_RUN
) -> list[PublishConflict | None]:
    """Weekly samples for several (product, seed) at the same time, each on the state as it was before all.

    Runs for one product publish in the order given, so the first one counts: the others have been
    overtaken, change nothing and have their error in the result.
    """
    all_staged = threading.Barrier(len(runs))
    finished = [threading.Event() for _ in runs]
    earlier = [[finished[j] for j in range(k) if runs[j][0] == product] for k, (product, _) in enumerate(runs)]

    def run(number: int) -> PublishConflict | None:
        def take_turn(step: str) -> None:
            try:
                all_staged.wait()
            except threading.BrokenBarrierError:
                pass  # another run has failed and will not publish; this one can
            for event in earlier[number]:
                event.wait()

        product, seed = runs[number]
        try:
            run_weekly_sample(
                spark, warehouse, SampleState(spark, root, warehouse), state_key, (product,), seed, after_step=take_turn, own_cursor=True
            )
        except PublishConflict as conflict:
            return conflict
        except BaseException:
            all_staged.abort()
            raise
        finally:
            finished[number].set()
        return None

    # Every run needs a thread of its own, as all of them wait for each other.
    with ThreadPoolExecutor(len(runs)) as pool:
        return list(pool.map(run, range(len(runs))))


def parallel_sample_runs_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Next exclusion lists and cursors after all products' samples ran at once, the first product's twice."""
    rules = read_table(spark, warehouse, "sampling_rules").groupBy("product").agg(F.min("rule_key").alias("first_rule"))
    products = [r["product"] for r in rules.where("product is not null").orderBy("first_rule").collect()]
    if not products:
        return spark.createDataFrame([], "product_name string, account_key bigint, next_run_date date")
    root = new_run_dir(spark, "parallel_sample_runs")
    overlapping_samples(spark, warehouse, root, [*((p, DEFAULT_SEED) for p in products), (products[0], DEFAULT_SEED + 1)])
    state = SampleState(spark, root, warehouse)

    def next_list(product: str) -> DataFrame:
        day = state.cursor_date(WEEKLY_RUN, product=product)
        return state.exclusions(WEEKLY_RUN, product).select(F.lit(product).alias("product_name"), "account_key", F.lit(day).alias("next_run_date"))

    return reduce(DataFrame.unionByName, map(next_list, products))


def draw_sample_positions_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each Broadband rule's distinct random row positions for the cursor's week (seed 42)."""
    state = _fresh_state(spark, warehouse, "draw_sample_positions")
    run_date = state.cursor_date(WEEKLY_RUN)
    tagged, product_rules, _, _ = week_candidates(
        read_table(spark, warehouse, "campaign_response"),
        read_table(spark, warehouse, "sampling_rules"),
        read_table(spark, warehouse, "day_calendar"),
        run_date,
        (DEFAULT_PRODUCT,),
    )
    counts = tagged.groupBy("rule_key").agg(F.count(F.lit(1)).alias("candidates"))
    plan = quota_plan(counts, product_rules)
    # One row per rule: bounded by the rule table.
    plan_rows = [(r["rule_key"], r["candidates"], r["quota"]) for r in plan.collect()]
    return draw_positions(spark, plan_rows, DEFAULT_SEED)


def stratum_trim_to_quota_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each Broadband stratum cut to its quota, keeping the lowest response ids."""
    state = _fresh_state(spark, warehouse, "stratum_trim_to_quota")
    run_date = state.cursor_date(WEEKLY_RUN)
    tagged, product_rules, _, _ = week_candidates(
        read_table(spark, warehouse, "campaign_response"),
        read_table(spark, warehouse, "sampling_rules"),
        read_table(spark, warehouse, "day_calendar"),
        run_date,
        (DEFAULT_PRODUCT,),
    )
    return trim_to_quota(tagged.select("rule_key", "response_id", "account_key"), product_rules)


def trim_to_quota(tagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep each rule's first ``min(quota, candidates)`` rows by response id, numbered by position."""
    counts = tagged.groupBy("rule_key").agg(F.count(F.lit(1)).alias("candidates"))
    plan = quota_plan(counts, rules)
    limits = plan.select("rule_key", F.least("quota", "candidates").alias("k"))
    bucketed = numeric_bucket(tagged, ["rule_key"], "response_id", "__b", few_groups=True)
    kept = bottom_k_per_group(bucketed, ["rule_key"], limits, "__b", ["response_id"], position="position", few_groups=True)
    return kept.select("rule_key", F.col("position").cast("long"), "response_id", "account_key")


# Load time stamped on rows refilled into the sample table.
RELOAD_RUN_TS = dt.datetime(2024, 3, 18, 6, 0)


def table_reload_conform_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refill the sample table with every response, keeping its 39-column layout and types."""
    root = new_run_dir(spark, "table_reload_conform")
    target = os.path.join(root, "sample")
    # The sample table exists before the reload, with its own schema and earlier rows.
    replace_table(spark.createDataFrame([], SAMPLE_LAYOUT), target)
    schema = spark.read.parquet(target).schema
    rows = sample_layout(read_table(spark, warehouse, "campaign_response"), RELOAD_RUN_TS).withColumn(
        "rule_key", F.lit(None).cast("long")
    )
    return reload_table(rows, target, schema)


_SAMPLE_SQL = """
WITH cur AS (SELECT last_run_date AS run_date FROM run_cursor WHERE cursor_key = 'WEEKLY_RUN'),
wk AS (SELECT c.week_start - 5 AS first_day, c.week_start + 1 AS last_day, cur.run_date
       FROM day_calendar c JOIN cur ON c.day = cur.run_date),
rules AS (SELECT * FROM sampling_rules WHERE product = 'Broadband'),
cand AS (SELECT r.*, ru.rule_key FROM campaign_response r
         JOIN rules ru ON r.product_name = ru.product AND r.channel = ru.channel AND r.conversion = ru.conversion
         JOIN wk ON CAST(r.launch_ts AS DATE) BETWEEN wk.first_day AND wk.last_day),
counts AS (SELECT rule_key, count(*) AS candidates FROM cand GROUP BY 1),
odd AS (SELECT c.rule_key, c.candidates,
               coalesce(CAST(ceil(c.candidates * ru.rate * 0.01) AS BIGINT), 0) AS quota
        FROM counts c JOIN rules ru USING (rule_key) WHERE c.rule_key % 2 = 1),
even AS (SELECT c.rule_key, c.candidates,
                coalesce(CAST(ceil(ru.rate * o.quota) AS BIGINT), 0) AS quota
         FROM counts c JOIN rules ru USING (rule_key) LEFT JOIN odd o ON o.rule_key = c.rule_key - 1
         WHERE c.rule_key % 2 = 0),
plan0 AS (SELECT * FROM odd UNION ALL SELECT * FROM even),
excl AS (SELECT DISTINCT account_key FROM sampled_accounts WHERE account_key IS NOT NULL),
elig AS (SELECT c.*, md5('42|' || c.rule_key || '|' || c.response_id) AS h FROM cand c
         WHERE c.account_key IS NULL OR c.account_key NOT IN (SELECT account_key FROM excl)),
ecount AS (SELECT rule_key, count(*) AS eligible FROM elig GROUP BY 1),
plan AS (SELECT p.rule_key, p.candidates,
                CAST(row_number() OVER (ORDER BY p.candidates, p.rule_key) AS INTEGER) AS size_rank,
                p.quota, coalesce(e.eligible, 0) AS eligible, least(p.quota, coalesce(e.eligible, 0)) AS sampled
         FROM plan0 p LEFT JOIN ecount e USING (rule_key)),
ranked AS (SELECT e.*, row_number() OVER (PARTITION BY e.rule_key ORDER BY h, response_id) AS rn FROM elig e),
picked AS (SELECT r.* FROM ranked r JOIN plan p USING (rule_key) WHERE r.rn <= p.quota),
sample AS (
  SELECT x_attr_1, x_attr_2, x_attr_3, x_attr_4, x_attr_5, x_attr_6, x_attr_7, x_attr_8, x_attr_9,
         x_attr_10, x_attr_11, x_attr_12, x_attr_13, x_attr_14, x_attr_15, x_attr_16, x_attr_17, x_attr_18,
         conversion AS x_attr_19, x_attr_20, x_attr_21, x_attr_22, x_attr_23, x_attr_24, x_attr_25,
         offer_name, offer_description, treatment_name, treatment_id, launch_ts, channel AS marketing_channel,
         wave_id, campaign_name, campaign_id, account_key, product_name, rule_key,
         CAST(wk.run_date AS TIMESTAMP) + INTERVAL 6 HOUR AS create_ts,
         CAST(wk.run_date AS TIMESTAMP) + INTERVAL 6 HOUR AS update_ts
  FROM picked, wk)
"""

# DuckDB statement of the Broadband weekly sample for the cursor's week, seed 42.
WEEKLY_STRATIFIED_SAMPLE_SQL = _SAMPLE_SQL + "SELECT * FROM sample"

# DuckDB statement of the per-rule sample plan.
SAMPLE_QUOTA_PLAN_SQL = _SAMPLE_SQL + "SELECT * FROM plan"

# DuckDB statement of the next exclusion list.
SAMPLE_RUN_STATE_SQL = _SAMPLE_SQL + "SELECT DISTINCT account_key FROM sample WHERE account_key IS NOT NULL"

# DuckDB statement of the run cursor after the sample.
RUN_CURSOR_ADVANCE_SQL = """
SELECT cursor_key,
       CASE WHEN cursor_key = 'WEEKLY_RUN' THEN CAST(last_run_date + INTERVAL 7 DAY AS DATE) ELSE last_run_date END
         AS last_run_date
FROM run_cursor
"""

# DuckDB statement of each rule's drawn row positions.
DRAW_SAMPLE_POSITIONS_SQL = _SAMPLE_SQL + """
, pos AS (SELECT p.rule_key, g.position, p.quota,
                 md5('42|' || p.rule_key || '|' || g.position) AS h
          FROM plan p, LATERAL (SELECT unnest(range(1, p.candidates + 1)) AS position) g),
r AS (SELECT rule_key, row_number() OVER (PARTITION BY rule_key ORDER BY h, position) AS slot, position, quota FROM pos)
SELECT rule_key, CAST(slot AS BIGINT) AS slot, position FROM r WHERE slot <= quota
"""

# DuckDB statement of strata cut to their quotas by response id.
STRATUM_TRIM_TO_QUOTA_SQL = _SAMPLE_SQL + """
, r AS (SELECT c.rule_key, row_number() OVER (PARTITION BY c.rule_key ORDER BY c.response_id) AS position,
               c.response_id, c.account_key FROM cand c)
SELECT r.rule_key, CAST(r.position AS BIGINT) AS position, r.response_id, r.account_key
FROM r JOIN plan p USING (rule_key) WHERE r.position <= least(p.quota, p.candidates)
"""

# DuckDB statement of the sample table refilled with every response.
TABLE_RELOAD_CONFORM_SQL = """
SELECT x_attr_1, x_attr_2, x_attr_3, x_attr_4, x_attr_5, x_attr_6, x_attr_7, x_attr_8, x_attr_9,
       x_attr_10, x_attr_11, x_attr_12, x_attr_13, x_attr_14, x_attr_15, x_attr_16, x_attr_17, x_attr_18,
       conversion AS x_attr_19, x_attr_20, x_attr_21, x_attr_22, x_attr_23, x_attr_24, x_attr_25,
       offer_name, offer_description, treatment_name, treatment_id, launch_ts, channel AS marketing_channel,
       wave_id, campaign_name, campaign_id, account_key, product_name, CAST(NULL AS BIGINT) AS rule_key,
       TIMESTAMP '2024-03-18 06:00:00' AS create_ts, TIMESTAMP '2024-03-18 06:00:00' AS update_ts
FROM campaign_response
"""

# DuckDB statement of every product's next exclusion list, as if each product had one run alone.
PARALLEL_SAMPLE_RUNS_SQL = (
    _SAMPLE_SQL.replace("rules AS (SELECT * FROM sampling_rules WHERE product = 'Broadband')", "rules AS (SELECT * FROM sampling_rules)")
    .replace("LEFT JOIN odd o ON o.rule_key = c.rule_key - 1", "LEFT JOIN (SELECT o.*, r2.product FROM odd o JOIN rules r2 USING (rule_key)) o ON o.rule_key = c.rule_key - 1 AND o.product = ru.product")
    + """
SELECT DISTINCT product_name, account_key, CAST(wk.run_date + INTERVAL 7 DAY AS DATE) AS next_run_date
FROM sample, wk WHERE account_key IS NOT NULL
"""
)
