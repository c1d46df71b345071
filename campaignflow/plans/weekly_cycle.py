"""One whole weekly cycle: snapshot, broadband-group merge, samples from the merged responses, cursor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campaignflow.plans.weekly_sample import SampleState, run_weekly_sample
from campaignflow.plans.weekly_snapshot import LISTED_PRODUCTS, response_table, run_weekly_snapshot
from campaignflow.session import new_run_dir
from campaignflow.sources.tables import read_table


def run_weekly_cycle(spark: SparkSession, warehouse: str, root: str) -> dict:
    """Run every step for the cursor's week and all products; each step is audited.

    The samples, exclusion lists and cursor are published together at the end, so a cycle that fails
    leaves them as they were.
    """
    merged = run_weekly_snapshot(spark, warehouse, root, response_table(spark, warehouse, root), products=LISTED_PRODUCTS)
    products = sorted(r[0] for r in read_table(spark, warehouse, "sampling_rules").select("product").distinct().collect())
    state = SampleState(spark, os.path.join(root, "sample_state"), warehouse)
    return run_weekly_sample(
        spark, warehouse, state, products=products, run_date=merged["run_date"], responses=merged["responses"]
    )


def weekly_cycle_run_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The samples of one weekly cycle, with the merged broadband groups."""
    return run_weekly_cycle(spark, warehouse, new_run_dir(spark, "weekly_cycle"))["sample"]
