"""Intermediate tables of multi-step corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campaignflow.session import new_run_dir
from campaignflow.sources.tables import table_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared work folder and read it back.

    The written table cuts the lineage, so a lost executor costs at most the step that was running.
    Shuffle files of the finished step are released at once instead of at the next garbage
    collection, which keeps the disk need at that of the largest step.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus_table(spark: SparkSession, warehouse: str, name: str, columns: str) -> DataFrame:
    """Read the named columns (a DDL list) of a corpus table; other columns are never loaded."""
    wanted = T.StructType.fromDDL(columns)
    df = spark.read.parquet(table_path(warehouse, name))
    return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in wanted))
