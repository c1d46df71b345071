"""Structured Streaming jobs over arriving responses, archive rows and consent outcomes.

Sources are Parquet file streams: files may arrive in any order and any split. Progress lives in
each query's checkpoint folder, so a restart resumes from the last committed batch.

Exactly-once output comes from two patterns:

* file sinks (append), whose commit log makes every batch land once;
* ``foreachBatch`` writers that put each batch in a folder named by its batch id and overwrite
  that folder on a replay, so a batch rerun after a failure replaces its own earlier output.

The cleaned response table is its own memory of the response ids seen: each batch is compared with the ids
that earlier batches stored, so whole rows are shuffled only where an id repeats.

The counts remove repeated deliveries with ``dropDuplicates`` on the response id, whose state is kept
in the checkpoint. No watermark bounds that state, because no response may be dropped for
arriving late; large deployments should use the RocksDB state store provider.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignflow.functions.dates import week_end_sunday
from campaignflow.operators.joins import checked_broadcast, split_by_keys
from campaignflow.plans.consent_feed import DEFAULT_OUTCOME, FEED_LAYOUT, consent_extract
from campaignflow.plans.reports import CONVERTED
from campaignflow.plans.tiers import MOBILE_LINE, promo_tier_backfill
from campaignflow.session import new_run_dir
from campaignflow.sinks.state import VersionedTable
from campaignflow.sinks.storage import is_folder, path_exists
from campaignflow.sources.ingest import collapse_repeats
from campaignflow.sources.tables import (
    CONSENT_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_SCHEMA,
    column_names,
    read_table,
    table_path,
)

RESPONSE_COLUMNS = column_names(RESPONSE_SCHEMA)
CONSENT_COLUMNS = column_names(CONSENT_SCHEMA)


def table_stream(
    spark: SparkSession, folder: str, schema: str, file_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(StructType.fromDDL(schema)).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def warehouse_stream(spark: SparkSession, warehouse: str, name: str, schema: str) -> DataFrame:
    """A stream of a warehouse table, stored as one file or as a folder of part files."""
    path = table_path(warehouse, name)
    if is_folder(spark, path):
        return table_stream(spark, path, schema)
    return table_stream(spark, warehouse, schema, os.path.basename(path))


def run_to_end(writer, checkpoint: str) -> None:
    """Start a query that processes everything available, and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``out/batch_id=<id>``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return write


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All batches written by :func:`batch_writer`, with their ``batch_id``."""
    return spark.read.schema(StructType.fromDDL(schema).add("batch_id", "long")).parquet(out)


# -- responses ---------------------------------------------------------------------------------


def dedupe_responses(stream: DataFrame) -> DataFrame:
    """Pass each response id once; later copies are dropped (they are identical)."""
    return stream.dropDuplicates(["response_id"])


def new_responses(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """One copy of each response of ``batch`` whose id is not among the ``stored`` ones."""
    again = batch.select("response_id").distinct().join(stored.select("response_id"), "response_id", "left_semi")
    known, fresh = split_by_keys(batch, again, ["response_id"])
    return collapse_repeats(known.join(again, "response_id", "left_anti").unionByName(fresh))


def stream_dedupe(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Append the first copy of every response to a cleaned table; returns that table."""
    out = os.path.join(root, "responses")
    write = batch_writer(out)

    def append(batch: DataFrame, batch_id: int) -> None:
        if batch_id and path_exists(batch.sparkSession, out):
            stored = read_batches(batch.sparkSession, out, "response_id bigint").where(F.col("batch_id") < batch_id)
            write(new_responses(batch, stored), batch_id)
        else:
            write(collapse_repeats(batch), batch_id)

    run_to_end(stream.writeStream.foreachBatch(append), os.path.join(root, "_checkpoint"))
    return read_batches(spark, out, RESPONSE_SCHEMA).drop("batch_id")


WEEKLY_GROUP_SCHEMA = "product_name string, week_end date, account_key bigint, responses bigint, converted bigint"


WEEKLY_RESULT_SCHEMA = "product_name string, week_end date, responses bigint, accounts bigint, converted bigint"


def stream_weekly_counts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Per product and week: distinct responses, accounts and conversions, updated per batch.

    Distinct responses are counted per (product, week, account) by a streaming aggregation in
    update mode; each batch stores its changed groups under the batch id. The batch then
    recomputes the result rows of just the (product, week) pairs it touched and stores them under
    the same batch id, so the result table is current after every batch: a pair's value is its
    row from the latest batch that touched it. A replayed batch overwrites its own folders.
    """
    updates_out = os.path.join(root, "group_updates")
    result_out = os.path.join(root, "weekly_counts")
    deduped = dedupe_responses(stream)
    groups = deduped.groupBy(
        "product_name", week_end_sunday(F.to_date("launch_ts")).alias("week_end"), "account_key"
    ).agg(F.count(F.lit(1)).alias("responses"), F.count_if(F.col("conversion") == CONVERTED).alias("converted"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates_out, f"batch_id={batch_id}"))
        touched = batch.select("product_name", "week_end").distinct()
        history = read_batches(spark, updates_out, WEEKLY_GROUP_SCHEMA).filter(F.col("batch_id") <= batch_id)
        cond = history["product_name"].eqNullSafe(touched["product_name"]) & (history["week_end"] == touched["week_end"])
        rolled = weekly_counts_from_updates(history.join(touched, cond, "left_semi"))
        rolled.write.mode("overwrite").parquet(os.path.join(result_out, f"batch_id={batch_id}"))

    run_to_end(groups.writeStream.outputMode("update").foreachBatch(write), os.path.join(root, "_checkpoint"))
    return current_weekly_counts(read_batches(spark, result_out, WEEKLY_RESULT_SCHEMA))


def weekly_counts_from_updates(updates: DataFrame) -> DataFrame:
    """Latest value of each (product, week, account) group, rolled up per product and week."""
    keys = ["product_name", "week_end", "account_key"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct("responses", "converted"), "batch_id").alias("__v"))
    return latest.groupBy("product_name", "week_end").agg(
        F.sum("__v.responses").cast("long").alias("responses"),
        F.count("account_key").alias("accounts"),
        F.sum("__v.converted").cast("long").alias("converted"),
    )


def current_weekly_counts(results: DataFrame) -> DataFrame:
    """The result table as of the last batch: each pair's row from the latest batch touching it."""
    latest = results.groupBy("product_name", "week_end").agg(
        F.max_by(F.struct("responses", "accounts", "converted"), "batch_id").alias("__v")
    )
    return latest.select("product_name", "week_end", "__v.responses", "__v.accounts", "__v.converted")


LATE_COUNT_SCHEMA = "week_end date, on_time bigint, late bigint"


def is_late(launch_ts, load_ts):
    """Loaded on or after midnight starting the day after the launch week's Sunday."""
    closes = F.date_add(week_end_sunday(F.to_date(launch_ts)), 1).cast("timestamp_ntz")
    return load_ts >= closes


def stream_late_side_output(spark: SparkSession, stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Count on-time and late distinct responses per launch week; late rows also go to a side table.

    Returns (counts per week, side table of late rows).
    """
    counts_out = os.path.join(root, "week_counts")
    side_out = os.path.join(root, "late_responses")

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("__late", is_late(F.col("launch_ts"), F.col("load_ts"))).cache()
        marked.filter("__late").drop("__late").write.mode("overwrite").parquet(
            os.path.join(side_out, f"batch_id={batch_id}")
        )
        marked.groupBy(week_end_sunday(F.to_date("launch_ts")).alias("week_end")).agg(
            F.count_if(~F.col("__late")).alias("on_time"), F.count_if("__late").alias("late")
        ).write.mode("overwrite").parquet(os.path.join(counts_out, f"batch_id={batch_id}"))
        marked.unpersist()

    run_to_end(dedupe_responses(stream).writeStream.foreachBatch(write), os.path.join(root, "_checkpoint"))
    counts = read_batches(spark, counts_out, LATE_COUNT_SCHEMA).groupBy("week_end").agg(
        F.sum("on_time").cast("long").alias("on_time"), F.sum("late").cast("long").alias("late")
    )
    side = spark.read.schema(StructType.fromDDL(RESPONSE_SCHEMA)).parquet(side_out) if path_exists(spark, side_out) else None
    return counts, side


# -- consent -----------------------------------------------------------------------------------


def stream_consent_feed(spark: SparkSession, stream: DataFrame, root: str, outcome: str = DEFAULT_OUTCOME) -> DataFrame:
    """Append each batch's consent responses with ``outcome`` to the feed table, in the feed layout.

    Both timestamps are the batch's processing time.
    """
    out = os.path.join(root, "feed")
    rows = consent_extract(stream, outcome, None)
    rows = rows.withColumn("update_ts", F.localtimestamp()).withColumn("created_ts", F.col("update_ts"))
    run_to_end(rows.writeStream.format("parquet").option("path", out), os.path.join(root, "_checkpoint"))
    return spark.read.schema(StructType.fromDDL(FEED_LAYOUT)).parquet(out)


STATE_COLUMNS = ["contact_key", "address_key", "telephone_no", "validate_flag", "outcome_code", "response_ts"]


def latest_per_contact(rows: DataFrame) -> DataFrame:
    """One row per contact: greatest response time, then outcome code, then telephone number.

    NULLs sort lowest; the remaining columns break any further tie so the choice never depends
    on the order rows arrive in.
    """
    order = F.struct("response_ts", "outcome_code", "telephone_no", "address_key", "validate_flag")
    picked = rows.groupBy("contact_key").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), order).alias("__r"))
    return picked.select("contact_key", *[F.col(f"__r.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def merge_latest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """The state after merging a batch: a contact's row changes only if the batch has a later one."""
    return latest_per_contact(state.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS)))


def stream_consent_state(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep the latest consent outcome per contact, publishing a new state version per batch.

    Re-merging a replayed batch gives the same state, so a restart never double-applies one.
    """
    table = VersionedTable(spark, os.path.join(root, "consent_state"))
    empty = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(STATE_COLUMNS, _STATE_TYPES)))
    current = {"df": table.read() if table.published() else empty}

    def merge(batch: DataFrame, batch_id: int) -> None:
        current["df"] = table.publish(merge_latest(current["df"], batch))

    run_to_end(stream.writeStream.foreachBatch(merge), os.path.join(root, "_checkpoint"))
    return current["df"]


_STATE_TYPES = ["bigint", "bigint", "string", "string", "string", "timestamp_ntz"]


# -- tiers -------------------------------------------------------------------------------------


def stream_tier_backfill(spark: SparkSession, stream: DataFrame, promotions: DataFrame, root: str) -> DataFrame:
    """Fill in tiers for archive rows as they arrive, against the static promotion dimension."""
    out = os.path.join(root, "tiers")
    dim = checked_broadcast(promotions.select("promotion_key", "product_line", "group_l1", "group_l4"))
    tiers = promo_tier_backfill(stream, dim, MOBILE_LINE)
    run_to_end(tiers.writeStream.format("parquet").option("path", out), os.path.join(root, "_checkpoint"))
    return spark.read.parquet(out).select(*tiers.columns)


# -- jobs over the warehouse tables ------------------------------------------------------------


def _responses_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    return warehouse_stream(spark, warehouse, "campaign_response", RESPONSE_SCHEMA)


def response_stream_dedupe_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Responses read as a stream, each passed once."""
    return stream_dedupe(spark, _responses_stream(spark, warehouse), new_run_dir(spark, "response_stream_dedupe"))


def response_stream_weekly_counts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Weekly response, reach and conversion counts maintained from the response stream."""
    return stream_weekly_counts(spark, _responses_stream(spark, warehouse), new_run_dir(spark, "response_stream_weekly_counts"))


def late_response_side_output_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """On-time and late responses per week from the stream; late rows are kept in a side table."""
    counts, _ = stream_late_side_output(
        spark, _responses_stream(spark, warehouse), new_run_dir(spark, "late_response_side_output")
    )
    return counts


def consent_feed_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Consent responses with outcome OC080 fed continuously into the feed layout."""
    stream = warehouse_stream(spark, warehouse, "consent_response", CONSENT_SCHEMA)
    return stream_consent_feed(spark, stream, new_run_dir(spark, "consent_feed_stream"))


def consent_state_upsert_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Latest consent outcome per contact, merged batch by batch."""
    stream = warehouse_stream(spark, warehouse, "consent_response", CONSENT_SCHEMA)
    return stream_consent_state(spark, stream, new_run_dir(spark, "consent_state_upsert"))


def tier_backfill_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Tiers filled in for archive rows as they stream in."""
    stream = warehouse_stream(spark, warehouse, "account_snapshots", SNAPSHOT_SCHEMA)
    return stream_tier_backfill(
        spark, stream, read_table(spark, warehouse, "promotion_dim"), new_run_dir(spark, "tier_backfill_stream")
    )


# DuckDB statements of the streams' final results.
LATE_RESPONSE_SIDE_OUTPUT_SQL = """
WITH d AS (SELECT DISTINCT * FROM campaign_response),
w AS (SELECT CAST(CAST(launch_ts AS DATE) + CAST((7 - dayofweek(CAST(launch_ts AS DATE))) % 7 AS INTEGER) AS DATE) AS week_end,
             load_ts FROM d)
SELECT week_end, count(*) FILTER (WHERE load_ts < CAST(week_end + INTERVAL 1 DAY AS TIMESTAMP)) AS on_time,
       count(*) FILTER (WHERE load_ts >= CAST(week_end + INTERVAL 1 DAY AS TIMESTAMP)) AS late
FROM w GROUP BY 1
"""

CONSENT_STATE_UPSERT_SQL = """
SELECT contact_key, address_key, telephone_no, validate_flag, outcome_code, response_ts
FROM (SELECT *, row_number() OVER (
        PARTITION BY contact_key
        ORDER BY response_ts DESC NULLS LAST, outcome_code DESC NULLS LAST, telephone_no DESC NULLS LAST,
                 address_key DESC NULLS LAST, validate_flag DESC NULLS LAST) AS rn
      FROM consent_response) t
WHERE rn = 1
"""
