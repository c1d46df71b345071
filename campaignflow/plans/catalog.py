"""Column catalog of the warehouse tables, and pattern-based attribute selection.

The catalog is built from the tables' stored schemas (Parquet footers), not from their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignflow.operators.columns import select_by_pattern
from campaignflow.plans.weekly_snapshot import ATTRIBUTE_EXCLUDE
from campaignflow.sources.tables import WAREHOUSE_TABLES, read_table, table_path

CATALOG_COLUMNS = "table_name string, column_name string, position int, data_type string, column_list string"


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): 1-based position, Spark type name and the table's column list."""
    rows = []
    for name, df in tables.items():
        fields = df.schema.fields
        column_list = ",".join(f.name for f in fields)
        rows.extend((name, f.name, i + 1, f.dataType.simpleString(), column_list) for i, f in enumerate(fields))
    return spark.createDataFrame(rows, CATALOG_COLUMNS)


def table_column_catalog_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every column of the ten warehouse tables."""
    return column_catalog(spark, {t: spark.read.parquet(table_path(warehouse, t)) for t in WAREHOUSE_TABLES})


def extract_column_prune_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The account extract without columns named like ``%ID`` or ``ST_%``."""
    return select_by_pattern(read_table(spark, warehouse, "account_extract"), ATTRIBUTE_EXCLUDE)


# DuckDB statement of the column catalog (types spelled as Spark names them).
TABLE_COLUMN_CATALOG_SQL = """
WITH c AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
         CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'VARCHAR' THEN 'string'
              WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'DOUBLE' THEN 'double'
              WHEN data_type = 'DATE' THEN 'date' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
              ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('campaign_response', 'account_extract', 'account_snapshots', 'promotion_dim',
                       'day_calendar', 'snapshot_catalog', 'sampling_rules', 'consent_response',
                       'sampled_accounts', 'run_cursor'))
SELECT table_name, column_name, position, data_type,
       string_agg(column_name, ',' ORDER BY position) OVER (PARTITION BY table_name) AS column_list
FROM c
"""

# DuckDB statement of the pruned account extract.
EXTRACT_COLUMN_PRUNE_SQL = """
SELECT ext_account_key, mob_status, mob_promotion_key, bb_status, bb_group_curr, region_code,
       tenure_months, arpu, contract_end, extract_ts
FROM account_extract
"""
