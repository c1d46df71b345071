"""Append-only audit log: one row per job step, for success and for failure.

A failed step is recorded with its error text and the error is raised again, so the caller sees
it; rows already written are never rewritten. Rows are small log entries, gathered into one Parquet
table after every ``CHECKPOINT`` of them, so that reading a long log opens few files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campaignflow.sinks.entries import EntryLog
from campaignflow.sinks.storage import path_exists

AUDIT_SCHEMA = (
    "run_id string, seq int, step string, table_name string, procedure_name string, status string, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, row_count bigint, message string"
)
AUDIT_COLUMNS = ["step", "table_name", "procedure_name", "status", "start_ts", "end_ts", "row_count", "message"]
SUCCESS, FAILED = "SUCCESS", "FAILED"
CHECKPOINT = 100


@dataclass
class StepResult:
    """What a step reports: rows it handled and a short message."""

    row_count: int | None = None
    message: str = ""


class AuditLog:
    """Audit table at ``path`` for one procedure; each instance is one run."""

    def __init__(self, spark: SparkSession, path: str, procedure: str):
        self.spark = spark
        self.path = path
        self.procedure = procedure
        self.run_id = uuid.uuid4().hex
        self._seq = 0
        self._last = 0

    def record(self, step: str, table_name: str, status: str, start: dt.datetime, end: dt.datetime,
               row_count: int | None, message: str) -> None:
        self._seq += 1
        row = {
            "run_id": self.run_id, "seq": self._seq, "step": step, "table_name": table_name,
            "procedure_name": self.procedure, "status": status, "start_ts": start.isoformat(timespec="microseconds"),
            "end_ts": end.isoformat(timespec="microseconds"), "row_count": row_count, "message": message or "",
        }
        log = EntryLog(self.spark, self.path)
        while True:
            self._last = log.last(self._last) + 1
            if log.create(self._last, row):
                break
        if self._last % CHECKPOINT == 0:
            _rows(self.spark, self.path, self._last).coalesce(1).write.parquet(_checkpoint(self.path, self._last))

    @contextmanager
    def step(self, step: str, table_name: str):
        """Run a step; record SUCCESS with the step's own count, or FAILED and re-raise."""
        result = StepResult()
        start = dt.datetime.now()
        try:
            yield result
        except BaseException as exc:
            self.record(step, table_name, FAILED, start, dt.datetime.now(), result.row_count,
                        f"{type(exc).__name__}: {exc}")
            raise
        self.record(step, table_name, SUCCESS, start, dt.datetime.now(), result.row_count, result.message)

    def read(self) -> DataFrame:
        """Every audit row of every run at this path, oldest first."""
        return read_audit(self.spark, self.path)


def _checkpoint(path: str, number: int) -> str:
    return os.path.join(path, "checkpoints", str(number))


def _rows(spark: SparkSession, path: str, last: int) -> DataFrame:
    """The rows 1 to ``last``: the newest complete checkpoint below, and the entries since."""
    log = EntryLog(spark, path)
    done = (last - 1) // CHECKPOINT * CHECKPOINT
    while done > 0 and not path_exists(spark, os.path.join(_checkpoint(path, done), "_SUCCESS")):
        done -= CHECKPOINT
    reader = spark.read.schema(AUDIT_SCHEMA)
    since = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json([log.file(n) for n in range(done + 1, last + 1)])
    return since.unionByName(reader.parquet(_checkpoint(path, done))) if done > 0 else since


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The audit table at ``path`` in write order (run start, then step order)."""
    last = EntryLog(spark, path).last()
    rows = _rows(spark, path, last) if last else spark.createDataFrame([], AUDIT_SCHEMA)
    return rows.orderBy("start_ts", "run_id", "seq")
