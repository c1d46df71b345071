"""Published run state: tables that change as one unit, with the publication written last.

Each run writes its tables to a folder of its own, then adds one entry to a small log. An entry names
every current table, so readers open the newest one only. A run that stops before publishing leaves the
previous state readable and unchanged, and a rerun simply writes a new folder. Nothing is overwritten in
place.

Runs may overlap. When another run has published since this one read the state, the two are merged table
by table: if they wrote different tables, both stay; if they wrote or read the same one, the later run
fails with :class:`PublishConflict` and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignflow.sinks.entries import EntryLog


class PublishConflict(RuntimeError):
    """Another run has published a table that this run wrote or built on."""


def folder_name(name: str) -> str:
    """``name`` with every character but letters, digits and ``_.-`` spelled as its code."""
    return "".join(ch if ch.isascii() and (ch.isalnum() or ch in "_.-") else f"_{ord(ch):x}_" for ch in name)


class PublishedState:
    """A set of named tables under ``root``, published together per state key."""

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.initial = dict(initial or {})
        self._seen: dict[str, dict] = {}

    def log(self, state_key: str) -> EntryLog:
        """Every publication of ``state_key``."""
        return EntryLog(self.spark, os.path.join(self.root, "_published", folder_name(state_key)))

    def _latest(self, state_key: str) -> dict:
        """The newest entry of ``state_key``; remembered until this object publishes."""
        if state_key not in self._seen:
            log = self.log(state_key)
            last = log.last()
            self._seen[state_key] = log.read(last) if last else {"seq": 0, "parts": {}, "run_date": None}
        return self._seen[state_key]

    def paths(self, state_key: str) -> dict[str, str]:
        """Location of each table in the current state (the initial tables before any run)."""
        found = {name: os.path.join(self.root, path) for name, path in self._latest(state_key)["parts"].items()}
        return {**self.initial, **found}

    def read(self, state_key: str, part: str, schema=None) -> DataFrame:
        path = self.paths(state_key)[part]
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def run_date(self, state_key: str) -> dt.date | None:
        day = self._latest(state_key)["run_date"]
        return None if day is None else dt.date.fromisoformat(day)

    def stage(self, parts: dict[str, DataFrame], run_id: str | None = None) -> tuple[str, dict[str, DataFrame]]:
        """Write each table to a run folder (not yet visible) and return them read back.

        Without ``run_id`` a fresh folder is used; passing an earlier ``run_id`` adds tables to it.
        """
        run_id = run_id or uuid.uuid4().hex
        written = {}
        for name, df in parts.items():
            path = os.path.join(self.root, run_id, folder_name(name))
            df.write.mode("errorifexists").parquet(path)
            written[name] = self.spark.read.schema(df.schema).parquet(path)
        return run_id, written

    def publish(self, state_key: str, run_id: str, parts: Iterable[str] | Mapping[str, str], run_date: dt.date | None = None,
                dropped: Sequence[str] = (), reads: Sequence[str] | None = ()) -> int:
        """Make a staged run the current state: one entry, written last. Returns the entry's number.

        ``parts`` names the staged tables, or gives each one's folder under ``root``. Tables that this run
        did not write stay as they are, except those in ``dropped``. ``reads`` names further tables that
        the run built on; None stands for all. A publication of any of these since this object read the
        state is a conflict.
        """
        own = dict(parts) if isinstance(parts, Mapping) else {p: f"{run_id}/{folder_name(p)}" for p in parts}
        seen = self._latest(state_key)
        log, current = self.log(state_key), seen
        self._seen.pop(state_key)
        while True:
            last = log.last(current["seq"])
            if last > current["seq"]:
                current = log.read(last)
                changed = {
                    name for name in {*seen["parts"], *current["parts"]}
                    if seen["parts"].get(name) != current["parts"].get(name)
                }
                clash = changed if reads is None else changed & {*own, *dropped, *reads}
                if clash:
                    raise PublishConflict(f"{sorted(clash)} of {state_key} changed in publication {last} while this run was working")
            kept = {name: path for name, path in current["parts"].items() if name not in dropped}
            entry = {
                "seq": last + 1,
                "run_id": run_id,
                "run_date": None if run_date is None else run_date.isoformat(),
                "published_ts": dt.datetime.now().isoformat(),
                "parts": {**kept, **own},
            }
            if log.create(last + 1, entry):
                return last + 1


class VersionedTable:
    """One table whose versions are published through a :class:`PublishedState`."""

    PART = "table"

    def __init__(self, spark: SparkSession, root: str, initial_path: str | None = None, key: str = "current"):
        self.state = PublishedState(spark, root, {self.PART: initial_path} if initial_path else None)
        self.key = key

    def read(self, schema=None) -> DataFrame:
        return self.state.read(self.key, self.PART, schema)

    def published(self) -> bool:
        """True once there is a version to read."""
        return self.PART in self.state.paths(self.key)

    def path(self) -> str:
        return self.state.paths(self.key)[self.PART]

    def publish(self, df: DataFrame) -> DataFrame:
        run_id, written = self.state.stage({self.PART: df})
        self.state.publish(self.key, run_id, [self.PART])
        return written[self.PART]


class SplitTable:
    """A table whose versions are made of parts, each with the rows of one or more values of ``column``.

    The initial table stays where it is. A change writes the rows of the changed values only, as one part;
    all other rows are carried over into the next version from where they are. Parts are not split by value
    on disk, as that would sort all their rows. Rows whose ``column`` is NULL always come from the initial
    table.
    """

    def __init__(self, spark: SparkSession, root: str, initial_path: str, column: str, schema: StructType | str, key: str = "current"):
        self.state = PublishedState(spark, root)
        self.key = key
        self.column = column
        self.initial_path = initial_path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, values: Sequence[str] | None = None) -> DataFrame:
        """The current version, or only its rows of ``values``."""
        paths = self.state.paths(self.key)
        reader = self.state.spark.read.schema(self.schema)
        value = F.col(self.column)
        frames = []
        if values is None or not set(values) <= set(paths):
            kept = F.coalesce(~value.isin(list(paths)), F.lit(True)) if paths else F.lit(True)
            frames.append(reader.parquet(self.initial_path).filter(kept if values is None else kept & value.isin(list(values))))
        wanted = {name: path for name, path in paths.items() if values is None or name in values}
        for part in sorted(set(wanted.values())):
            frames.append(reader.parquet(part).filter(value.isin([name for name, path in wanted.items() if path == part])))
        return reduce(DataFrame.unionByName, frames)

    def stage(self, rows: DataFrame, values: Sequence[str]) -> tuple[str, dict[str, str], DataFrame]:
        """Write the new rows of ``values`` (not yet visible), with any further columns that they carry.

        Returns the run's id, each value's folder, and the rows read back.
        """
        run_id = uuid.uuid4().hex
        rows.write.parquet(os.path.join(self.state.root, run_id))
        parts = dict.fromkeys(values, run_id)
        return run_id, parts, self._written(parts, rows.schema)

    def _written(self, parts: Mapping[str, str], schema: StructType) -> DataFrame:
        paths = sorted({os.path.join(self.state.root, path) for path in parts.values()})
        reader = self.state.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else self.state.spark.createDataFrame([], schema)

    def publications(self) -> int:
        """How many versions have been published."""
        return self.state.log(self.key).last()

    def written_by(self, publication: int, schema: StructType) -> tuple[list[str], DataFrame]:
        """The values that a publication wrote, and their rows as it left them, read with ``schema``."""
        log = self.state.log(self.key)
        before = log.read(publication - 1)["parts"] if publication > 1 else {}
        parts = {v: path for v, path in log.read(publication)["parts"].items() if before.get(v) != path}
        return sorted(parts), self._written(parts, schema)

    def publish(self, run_id: str, parts: Mapping[str, str], run_date: dt.date | None = None) -> int:
        """Make staged parts the current ones of their values."""
        return self.state.publish(self.key, run_id, parts, run_date)


class HistoryTable:
    """A table of loads, one per value of ``partition``, kept under ``root``.

    The list of live loads is published with the data, so every session sees the same history and an
    expired load cannot come back. The files of replaced and expired loads are no longer read;
    :meth:`unused_loads` lists them for the storage's own clean-up.
    """

    KEY = "history"
    UNUSED = "load_no int, load string, reason string, row_count bigint, file_paths array<string>"

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition: str):
        self.spark = spark
        self.root = root
        self.schema = StructType([f for f in schema if f.name != partition]).add(schema[partition])
        self.partition = partition

    def _state(self) -> PublishedState:
        return PublishedState(self.spark, self.root)

    def values(self) -> list[str]:
        """The live loads in ascending order."""
        return sorted(self._state().paths(self.KEY))

    def read(self) -> DataFrame:
        """All rows of the live loads."""
        paths = list(self._state().paths(self.KEY).values())
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def load(self, df: DataFrame, value: dt.date) -> int:
        """Store ``df`` as the load ``value``, replacing an earlier load of that value; returns its rows."""
        field = self.schema[self.partition]
        rows = df.withColumn(field.name, F.lit(value).cast(field.dataType)).select(*self.schema.fieldNames())
        state = self._state()
        run_id, written = state.stage({str(value): rows})
        state.publish(self.KEY, run_id, [str(value)])
        return written[str(value)].count()

    def expire(self, max_loads: int = 3, position: int = 2) -> tuple[str | None, int]:
        """With more than ``max_loads`` loads, drop the one at ``position`` in ascending order.

        Earlier positions stay, and one call drops at most one load. Returns it with its number of rows.
        """
        state = self._state()
        values = sorted(state.paths(self.KEY))
        if len(values) <= max_loads:
            return None, 0
        value = values[position - 1]
        removed = state.read(self.KEY, value, self.schema).count()
        # The choice rests on all live loads, so none of them may have changed meanwhile.
        state.publish(self.KEY, uuid.uuid4().hex, [], dropped=[value], reads=None)
        return value, removed

    def unused_loads(self) -> DataFrame:
        """(load_no, load, reason, row_count, file_paths) of the loads that the history no longer reads.

        ``load_no`` counts all loads in their order. A load is ``REPLACED`` by a later one of the same value,
        or ``EXPIRED``. Nothing is deleted, and folders of runs that stopped before publishing are not listed.
        """
        log = self._state().log(self.KEY)
        last = log.last()
        if not last:
            return self.spark.createDataFrame([], self.UNUSED)
        entries = self.spark.read.schema("seq bigint, parts map<string, string>").json([log.file(n) for n in range(1, last + 1)])
        named = entries.select("seq", F.explode("parts").alias("load", "path"))
        loads = named.groupBy("load", "path").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
        by_load = Window.partitionBy("load").orderBy("first")
        replaced = F.coalesce(F.lead("first").over(by_load) == F.col("last") + 1, F.lit(False))
        dated = loads.select(
            F.row_number().over(Window.orderBy("first")).alias("load_no"),  # one row per load
            "load",
            F.when(replaced, "REPLACED").otherwise("EXPIRED").alias("reason"),
            "path",
            "last",
        )
        unused = dated.where(F.col("last") < last).orderBy("load_no").collect()
        rows = []
        for load in unused:
            stored = self.spark.read.schema(self.schema).parquet(os.path.join(self.root, load["path"]))
            rows.append((load["load_no"], load["load"], load["reason"], stored.count(), stored.inputFiles()))
        return self.spark.createDataFrame(rows, self.UNUSED)
