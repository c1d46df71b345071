"""Seeded hash keys that give samples a fixed, partition-independent order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(seed: int, group: Column, item: Column) -> Column:
    """Lower-case md5 hex of the text ``seed|group|item``.

    The same seed gives the same order on any cluster layout, which ``rand(seed)`` does not.
    """
    return F.md5(F.concat_ws("|", F.lit(str(seed)), group.cast("string"), item.cast("string")))


def hex_bucket(hex_hash: Column, digits: int = 4) -> Column:
    """The first ``digits`` hex characters as an integer bucket; ordered like the full hash."""
    return F.conv(F.substring(hex_hash, 1, digits), 16, 10).cast("int")
