"""Numbered log entries, each written once: what tells concurrent runs apart.

An entry is one small JSON file. It is written under a temporary name and then renamed to its number,
which fails if that number is taken: of two runs that both saw the same last entry, only one can add the
next. HDFS renames atomically; for threads of one session a lock does the same on a local disk.
"""

from __future__ import annotations

import json
import os
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from campaignflow.sinks.storage import file_system, path_exists

_RENAMING = threading.Lock()


class EntryLog:
    """JSON entries 1, 2, ... without gaps in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def file(self, number: int) -> str:
        return os.path.join(self.path, f"{number:012d}.json")

    def _taken(self, number: int) -> bool:
        return path_exists(self.spark, self.file(number))

    def last(self, known: int = 0) -> int:
        """The highest number in use, or 0; ``known`` is one that is. Looks at few files, however long the log."""
        step = 1
        while self._taken(known + step):
            known += step
            step *= 2
        while step > 1:
            step //= 2
            if self._taken(known + step):
                known += step
        return known

    def read(self, number: int) -> dict:
        fs, path = file_system(self.spark, self.file(number))
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create(self, number: int, entry: dict) -> bool:
        """Write the entry ``number``; False, with nothing changed, if another run has written it before."""
        jvm = self.spark.sparkContext._jvm
        # The leading point hides the file from readers of the folder.
        fs, draft = file_system(self.spark, os.path.join(self.path, f".{uuid.uuid4().hex}"))
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(entry, ensure_ascii=False).encode()))
        stream.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        plain = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        with _RENAMING:
            try:
                files.rename(fs.makeQualified(draft), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(self.file(number))), plain)
            except Py4JJavaError as error:
                fs.delete(draft, False)
                if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                    return False
                raise
        return True
