"""Account erasure: remove accounts from every table that holds them, and keep a record of it.

The accounts are stored as a request before anything changes. Each table then gets a new version without them,
after its rows were counted. A run that stops midway leaves the request open; the next run takes its accounts
up again, so all tables lose the same ones, and the counts are those of one uninterrupted run.

Besides warehouse tables, any published table can be held to it: stored snapshots, samples, exclusion lists.
Old versions keep their files, which :meth:`AccountErasure.old_files` lists for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.operators.joins import exclude_keys
from campaignflow.session import new_run_dir
from campaignflow.sinks.state import PublishedState, VersionedTable
from campaignflow.sinks.storage import path_exists
from campaignflow.sources.tables import read_table, table_path

CLOSED_STATUS = "CEASED"
CLOSED_BEFORE = dt.date(2024, 1, 1)

#: Warehouse tables with account data, and the column that names the account.
ACCOUNT_COLUMNS = {
    "campaign_response": "account_key",
    "account_extract": "ext_account_key",
    "account_snapshots": "account_key",
    "sampled_accounts": "account_key",
}
ERASED = "table_name string, account_key bigint, rows_erased bigint"


@dataclass(frozen=True)
class HeldTable:
    """A published table with account data: part ``part`` of ``state`` under ``key``."""

    name: str
    state: PublishedState
    key: str
    part: str
    column: str = "account_key"

    def read(self) -> DataFrame:
        return self.state.read(self.key, self.part)

    def publish(self, rows: DataFrame) -> None:
        run_id, _ = self.state.stage({self.part: rows})
        self.state.publish(self.key, run_id, [self.part])

    def old_paths(self) -> list[str]:
        """Folders of all versions before the current one that still exist."""
        log = self.state.log(self.key)
        versions = [log.read(n)["parts"].get(self.part) for n in range(1, log.last() + 1)]
        paths = {os.path.join(self.state.root, path) for path in versions if path} | {self.state.initial.get(self.part)}
        return sorted(p for p in paths - {None, self.state.paths(self.key)[self.part]} if path_exists(self.state.spark, p))


def warehouse_tables(spark: SparkSession, warehouse: str, root: str) -> list[HeldTable]:
    """The warehouse's tables with account data; their new versions are kept under ``root``."""
    held = []
    for name, column in ACCOUNT_COLUMNS.items():
        table = VersionedTable(spark, os.path.join(root, name), table_path(warehouse, name))
        held.append(HeldTable(name, table.state, table.key, table.PART, column))
    return held


def closed_accounts(extract: DataFrame, before: dt.date = CLOSED_BEFORE) -> DataFrame:
    """Accounts that have ceased and whose contract ended before a day."""
    closed = (F.col("status") == CLOSED_STATUS) & (F.col("contract_end") < F.lit(before))
    return extract.where(closed).select(F.col("ext_account_key").alias("account_key"))


class AccountErasure:
    """Requests to erase accounts from ``tables``, and the record of those done, under ``root``."""

    KEY = "erasure"
    _REQUEST = "requested accounts"

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[HeldTable]):
        self.spark = spark
        self.tables = list(tables)
        self.state = PublishedState(spark, root)

    def is_open(self) -> bool:
        """True while a request has not been carried out in all tables."""
        return self._REQUEST in self.state.paths(self.KEY)

    def request(self, accounts: DataFrame) -> None:
        """Store the accounts (column ``account_key``) that the next run erases."""
        if self.is_open():
            raise RuntimeError("finish the open request first")
        run_id, _ = self.state.stage({self._REQUEST: accounts.select("account_key").where("account_key is not null").distinct()})
        self.state.publish(self.KEY, run_id, [self._REQUEST])

    def _count(self, table: HeldTable, accounts: DataFrame) -> DataFrame:
        keys = table.read().select(F.col(table.column).alias("account_key"))
        counts = keys.groupBy("account_key").agg(F.count(F.lit(1)).alias("rows_erased"))
        return counts.join(accounts, "account_key", "left_semi").select(F.lit(table.name).alias("table_name"), "account_key", "rows_erased")

    def run(self, after_step: Callable[[str], None] | None = None) -> DataFrame:
        """Carry out the open request; returns the rows erased per table and account."""
        if not self.is_open():
            raise RuntimeError("no request is open")
        accounts = self.state.read(self.KEY, self._REQUEST, "account_key bigint")
        counted = {table.name: f"rows in {table.name}" for table in self.tables}
        for table in self.tables:
            part = counted[table.name]
            run_id, written = self.state.stage({part: self._count(table, accounts)})
            found = not written[part].isEmpty()
            # A table that holds none of them any more may have been done by a run that stopped later on.
            if found or part not in self.state.paths(self.KEY):
                self.state.publish(self.KEY, run_id, [part])
            if found:
                if after_step:
                    after_step(f"counted {table.name}")
                table.publish(exclude_keys(table.read(), accounts, table.column, "account_key"))
            if after_step:
                after_step(f"erased {table.name}")
        record = f"erased {sum(name.startswith('erased ') for name in self.state.paths(self.KEY)) + 1}"
        rows = reduce(DataFrame.unionByName, (self.state.read(self.KEY, part, ERASED) for part in counted.values()))
        run_id, written = self.state.stage({record: rows})
        self.state.publish(self.KEY, run_id, [record], dropped=[self._REQUEST, *counted.values()])
        return written[record]

    def record(self) -> DataFrame:
        """What all finished requests have erased."""
        parts = [self.state.read(self.KEY, name, ERASED) for name in self.state.paths(self.KEY) if name.startswith("erased ")]
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], ERASED))

    def old_files(self) -> DataFrame:
        """(table_name, file_path, row_count): files of earlier versions with rows of erased accounts."""
        erased = self.record().select("account_key").distinct()
        found = [self.spark.createDataFrame([], "table_name string, file_path string, row_count bigint")]
        for table in self.tables:
            if paths := table.old_paths():
                keys = self.spark.read.parquet(*paths).select(F.col(table.column).alias("account_key"), "_metadata.file_path")
                held = keys.join(erased, "account_key", "left_semi").groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))
                found.append(held.select(F.lit(table.name).alias("table_name"), "file_path", "row_count"))
        return reduce(DataFrame.unionByName, found)


def account_erasure_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows erased per table and closed account."""
    root = new_run_dir(spark, "account_erasure")
    erasure = AccountErasure(spark, os.path.join(root, "requests"), warehouse_tables(spark, warehouse, root))
    erasure.request(closed_accounts(read_table(spark, warehouse, "account_extract")))
    return erasure.run()


# DuckDB statement of the record: the closed accounts' rows in each table.
ACCOUNT_ERASURE_SQL = """
WITH closed AS (SELECT DISTINCT ext_account_key AS k FROM account_extract WHERE status = 'CEASED' AND contract_end < DATE '2024-01-01'),
held AS (""" + " UNION ALL ".join(f"SELECT '{name}' AS table_name, {column} AS account_key FROM {name}" for name, column in ACCOUNT_COLUMNS.items()) + """)
SELECT table_name, account_key, count(*) AS rows_erased FROM held WHERE account_key IN (SELECT k FROM closed) GROUP BY 1, 2
"""
