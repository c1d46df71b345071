"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every linked node, as (node, component).

    ``links`` has the bigint columns ``src`` and ``dst``; direction, repeats and self-links do not
    matter. Nodes without a link to another node are absent from the result: each is its own
    component. An empty table gives an empty result.

    Large-star and small-star steps alternate until the links no longer change. Each step takes a
    grouped minimum, which combines before the shuffle, so a node with very many links is no
    hot spot, and each round's links are a written table.
    """
    pairs = links.where("src <> dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component")
    )
    current = staged(pairs.distinct(), "links")
    seen = None
    while True:
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
        ).first()
        if state == seen or state[0] == 0:
            return current
        seen = state
        current = staged(_small_star(_large_star(current)), "links")


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (
        both.join(least, "node")
        .where("component > node")
        .select(F.col("component").alias("node"), F.least("least", "node").alias("component"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    moved = links.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.where("node <> component").unionByName(least.withColumnRenamed("least", "component")).distinct()
