"""Warehouse tables: their expected columns, and reading them with the schema checked first.

A job names the columns it needs; the check runs against the Parquet footer schema before any row
is read, so a wrong or missing column fails the job before it writes anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ATTR_SLOTS = [f"x_attr_{i}" for i in range(1, 26)]

# Column types of the campaign response fact table, in stored order.
RESPONSE_SCHEMA = (
    "response_id bigint, account_key bigint, product_name string, campaign_id bigint, "
    "treatment_id bigint, wave_id bigint, launch_ts timestamp_ntz, load_ts timestamp_ntz, "
    "channel string, conversion string, campaign_name string, treatment_name string, "
    "offer_name string, offer_description string, "
    + ", ".join(f"{c} string" for c in ATTR_SLOTS)
)

ACCOUNT_EXTRACT_SCHEMA = (
    "ext_account_key bigint, customer_id bigint, mob_status string, mob_promotion_key bigint, "
    "bb_status string, bb_group_curr string, region_code string, tenure_months int, arpu double, "
    "st_score double, status string, status_note string, is_paid string, contract_end date, "
    "extract_ts timestamp_ntz"
)

SNAPSHOT_SCHEMA = (
    "snapshot_name string, account_key bigint, campaign_id bigint, wave_id bigint, "
    "mob_promotion_key bigint, launch_ts timestamp_ntz, product_name string, x_attr_13 string, "
    "mob_status string"
)

PROMOTION_SCHEMA = (
    "promotion_key bigint, product_line string, group_l1 string, group_l2 string, group_l3 string, "
    "group_l4 string, promotion_name string, valid_from date"
)

CALENDAR_SCHEMA = "day date, week_start date, week_no int, month_name string"
CATALOG_SCHEMA = "table_name string, created_date date"
RULES_SCHEMA = "rule_key bigint, product string, channel string, conversion string, rate decimal(18,6)"
CONSENT_SCHEMA = (
    "contact_key bigint, address_key bigint, telephone_no string, validate_flag string, "
    "outcome_code string, campaign_id bigint, response_ts timestamp_ntz"
)
SAMPLED_SCHEMA = "account_key bigint"
CURSOR_SCHEMA = "cursor_key string, last_run_date date"

TABLE_SCHEMAS = {
    "campaign_response": RESPONSE_SCHEMA,
    "account_extract": ACCOUNT_EXTRACT_SCHEMA,
    "account_snapshots": SNAPSHOT_SCHEMA,
    "promotion_dim": PROMOTION_SCHEMA,
    "day_calendar": CALENDAR_SCHEMA,
    "snapshot_catalog": CATALOG_SCHEMA,
    "sampling_rules": RULES_SCHEMA,
    "consent_response": CONSENT_SCHEMA,
    "sampled_accounts": SAMPLED_SCHEMA,
    "run_cursor": CURSOR_SCHEMA,
}

# Warehouse tables in the order the column catalog lists them.
WAREHOUSE_TABLES = list(TABLE_SCHEMAS)


def column_names(ddl: str) -> list[str]:
    """Column names of a ``name type, ...`` schema text, in order (no Spark session needed)."""
    names = []
    depth = 0
    token = ""
    for ch in ddl + ",":
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(token.strip().split()[0].strip("`"))
            token = ""
        else:
            token += ch
    return names


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def table_path(warehouse: str, name: str) -> str:
    """Location of a warehouse table: ``<warehouse>/<name>.parquet``."""
    return os.path.join(warehouse, f"{name}.parquet")


def check_schema(df: DataFrame, required: str | StructType, table: str = "table") -> None:
    """Fail unless ``df`` has every required column with the required type; extras are allowed."""
    want = StructType.fromDDL(required) if isinstance(required, str) else required
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in want.fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, warehouse: str, name: str, required: str | None = None) -> DataFrame:
    """Read a warehouse table, checking its columns against ``required`` (default: its full schema)."""
    df = spark.read.parquet(table_path(warehouse, name))
    check_schema(df, required if required is not None else TABLE_SCHEMAS[name], name)
    return df


def read_tables(spark: SparkSession, warehouse: str, *names: str) -> list[DataFrame]:
    """Read several warehouse tables with their schemas checked."""
    return [read_table(spark, warehouse, n) for n in names]
