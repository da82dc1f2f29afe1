"""Files on whichever file system a path names, seen through Hadoop as Spark itself sees them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return fs.exists(where)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern such as ``folder/day=*/_SUCCESS``; none if the folder is missing."""
    fs, where = _at(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(where) or []]


def state(spark: SparkSession, path: str) -> frozenset[tuple]:
    """Name, size and modification time of a file or of a folder's files: equal states mean unchanged files."""
    fs, where = _at(spark, path)
    return frozenset((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(where))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    fs, where = _at(spark, path)
    fs.delete(where, True)
