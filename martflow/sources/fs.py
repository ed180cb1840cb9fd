"""File-system checks through the session's Hadoop configuration, so they
work for any store the cluster uses (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete the folder ``path`` with all it holds, if it exists."""
    hpath, fs = _path(spark, path)
    fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker
    exists); a write interrupted midway leaves no marker."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers N of the folders ``vN`` under ``path`` whose write committed, rising."""
    hpath, fs = _path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    numbers = sorted(int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdigit())
    return [n for n in numbers if is_complete(spark, f"{path.rstrip('/')}/v{n}")]
