"""The delimited feed file: a header line, then comma-separated fields per row.

Executors write the file's parts in parallel; nothing is collected to the driver. A NULL is an
empty field, and a value holding a comma, a double quote or a line break is enclosed in double
quotes with inner quotes doubled, so every line keeps its field count. Other values are written as
they are: leading zeros, spaces and Unicode are kept.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File name stamp; colons are left out because file systems and readers reject them.
STAMP_FORMAT = "%Y%m%d_%H%M%S"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def feed_name(prefix: str, run_ts: dt.datetime) -> str:
    """``prefix`` followed by the run time as ``yyyyMMdd_HHmmss``."""
    return f"{prefix}{run_ts.strftime(STAMP_FORMAT)}"


def export_feed(
    df: DataFrame, directory: str, prefix: str, run_ts: dt.datetime, columns: Sequence[str], single_file: bool = False
) -> str:
    """Write ``columns`` of ``df`` as the feed named for ``run_ts``; returns its path.

    The feed is a folder of part files, each starting with the header line. ``single_file``
    writes one part, for feeds small enough to go through one task.
    """
    path = os.path.join(directory, feed_name(prefix, run_ts))
    out = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def export_daily_feeds(df: DataFrame, directory: str, day: str) -> str:
    """Write one feed per value of the date column ``day``, each in a folder named for its day; returns ``directory``.

    All days are written at once. A day without rows has no folder.
    """
    df.write.partitionBy(day).options(**_CSV_OPTIONS).csv(directory)
    return directory


def read_feed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The feed read back: one row per data line, every field a string, empty fields NULL."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
