"""Writing tables.

Parquet tables cannot be changed in place, and overwriting a path from its own scan destroys the
data. So every change is written to a path the job does not read from in the same plan: a new
table or a new version.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignflow.sinks.state import PublishedState

_TABLE = "table"


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`replace_table`, with the writer's column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Create or replace the table at ``path`` from ``df`` (its schema may change).

    Returns the table as written, read back, so later steps see the stored rows and the plan's
    lineage is cut at this point.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def reload_table(df: DataFrame, path: str, target_schema: StructType | str) -> DataFrame:
    """Empty the table at ``path`` and refill it from ``df``, keeping the table's own schema.

    Columns are bound by name and cast to the target types; a column the target has and ``df``
    lacks is filled with typed NULLs, and extra columns of ``df`` are dropped.
    """
    schema = StructType.fromDDL(target_schema) if isinstance(target_schema, str) else target_schema
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return replace_table(df.select(*cols), path)


class UnlistedPartitionValue(ValueError):
    """A row carries a partition value outside the table's declared list."""


_NOT_LISTED = "is not one of the listed partitions"


def write_list_partitioned(df: DataFrame, path: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Replace a table split by ``column`` into a fixed list of values; returns it read back.

    As in a list-partitioned table without a default partition, any other value (NULL included) is an
    error. The write itself checks every row. Versions are kept under ``path`` and published once they
    are complete, so after an error :func:`read_list_partitioned` still gives the old table.
    """
    value = F.col(column)
    said = F.concat(F.lit(f"{column} value "), F.coalesce(value.cast("string"), F.lit("NULL")), F.lit(f" {_NOT_LISTED}"))
    listed = F.coalesce(value.isin(list(allowed)), F.lit(False))
    checked = df.withColumn(column, F.when(listed, value).otherwise(F.raise_error(said)))
    state, run_id = PublishedState(df.sparkSession, path), uuid.uuid4().hex
    try:
        checked.write.partitionBy(column).parquet(os.path.join(path, run_id))
    except PySparkException as error:
        found = re.search(rf"{re.escape(column)} value .*? {_NOT_LISTED}", str(error))
        if found:
            raise UnlistedPartitionValue(found[0]) from error
        raise
    state.publish(_TABLE, run_id, {_TABLE: run_id})
    return read_list_partitioned(df.sparkSession, path, df.schema)


def read_list_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete version written by :func:`write_list_partitioned`."""
    return read_back(spark, PublishedState(spark, path).paths(_TABLE)[_TABLE], schema)
