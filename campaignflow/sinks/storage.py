"""File-system checks through the Hadoop client that Spark itself uses for the path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and the path as its object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, such as a table of several part files."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store...)."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))
