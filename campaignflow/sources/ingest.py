"""Ingest checks: schema first, then cleaning, with counts reported alongside the data.

Both jobs check the stored schema before reading any row, so a changed upstream table fails the
load before anything is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignflow.functions.dates import archive_date_from_name
from campaignflow.operators.joins import split_by_keys
from campaignflow.session import new_run_dir
from campaignflow.sinks.tables import replace_table
from campaignflow.sources.tables import SNAPSHOT_SCHEMA, column_names, read_table

REPORT_SCHEMA = "table_name string, input_rows bigint, output_rows bigint, removed bigint"


def collapse_repeats(responses: DataFrame, key: str = "response_id") -> DataFrame:
    """One row per ``key``: repeated deliveries are identical copies, so any one of them is kept.

    Only the keys of all rows are shuffled, and the whole rows of those that were delivered repeatedly.
    """
    repeated = responses.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies, single = split_by_keys(responses, repeated, [key])
    return copies.dropDuplicates([key]).unionByName(single)


def ingest_responses(spark: SparkSession, warehouse: str, out_root: str) -> tuple[DataFrame, int]:
    """Load the response table with its schema checked, collapse repeats and write it cleaned.

    Returns the cleaned table as written and the number of repeated copies removed. Both row
    counts come from Parquet footers, so they cost no pass over the rows.
    """
    raw = read_table(spark, warehouse, "campaign_response")
    input_rows = raw.count()
    cleaned = replace_table(collapse_repeats(raw), os.path.join(out_root, "campaign_response"))
    output_rows = cleaned.count()
    removed = input_rows - output_rows
    spark.createDataFrame(
        [("campaign_response", input_rows, output_rows, removed)], REPORT_SCHEMA
    ).coalesce(1).write.mode("append").parquet(os.path.join(out_root, "ingest_report"))
    return cleaned, removed


def response_ingest_validate_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The cleaned response table: one row per response id, values as stored."""
    return ingest_responses(spark, warehouse, new_run_dir(spark, "response_ingest"))[0]


SNAPSHOT_COLUMNS = column_names(SNAPSHOT_SCHEMA)


def ingest_snapshots(spark: SparkSession, warehouse: str, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Read the weekly archives as one table with each row's archive date from its name.

    Rows whose name carries no valid date are kept (with a NULL date) and also written, unchanged,
    to a quarantine table. Returns (all rows, quarantined rows).
    """
    raw = read_table(spark, warehouse, "account_snapshots").select(*SNAPSHOT_COLUMNS)
    dated = raw.withColumn("snapshot_date", archive_date_from_name(F.col("snapshot_name")))
    written = replace_table(dated, os.path.join(out_root, "account_snapshots"), ["snapshot_date"])
    quarantine = replace_table(
        written.filter(F.col("snapshot_date").isNull()).select(*SNAPSHOT_COLUMNS),
        os.path.join(out_root, "account_snapshots_quarantine"),
    )
    return written, quarantine


def scan_snapshot_family(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Weekly archives stored as one table per week, read as one table.

    ``paths`` maps each archive name (ending in its date as ``ddMMyy``) to its location; each
    table gets its name as ``snapshot_name``, and tables missing a column get NULLs for it.
    """
    frames = [
        spark.read.parquet(path).withColumn("snapshot_name", F.lit(name)) for name, path in sorted(paths.items())
    ]
    if not frames:
        raise ValueError("no archive tables given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.withColumn("snapshot_date", archive_date_from_name(F.col("snapshot_name")))


def read_archive_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly archive table under ``folder`` in one scan, with its name as ``snapshot_name``.

    Each table is a folder named after its archive, percent-encoded where the name needs it. All tables
    are found by the scan itself; a column that a table lacks is NULL.
    """
    fields = [f for f in StructType.fromDDL(SNAPSHOT_SCHEMA) if f.name != "snapshot_name"]
    rows = spark.read.schema(StructType(fields)).option("recursiveFileLookup", "true").parquet(folder)
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    for _ in range(2):  # once for the path's own encoding, once for the name's
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return rows.select(name.alias("snapshot_name"), *(f.name for f in fields))


def snapshot_family_ingest_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """All archive rows with their archive date."""
    return ingest_snapshots(spark, warehouse, new_run_dir(spark, "snapshot_ingest"))[0]


# DuckDB statement of the cleaned response table.
RESPONSE_INGEST_VALIDATE_SQL = "SELECT DISTINCT * FROM campaign_response"

# DuckDB statement of the dated archive rows.
SNAPSHOT_FAMILY_INGEST_SQL = """
SELECT snapshot_name, account_key, campaign_id, wave_id, mob_promotion_key, launch_ts, product_name,
       x_attr_13, mob_status,
       CASE WHEN length(right(snapshot_name, 6)) = 6 THEN CAST(try_strptime(right(snapshot_name, 6), '%d%m%y') AS DATE) END
         AS snapshot_date
FROM account_snapshots
"""
