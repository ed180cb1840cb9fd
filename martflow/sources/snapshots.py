"""Dated snapshots: a full copy of a table under its run date.

Layout: ``{root}/{table}/run_date={YYYY-MM-DD}/part-*.parquet``. Writing a date
overwrites only that date's folder, so a rerun replaces its own snapshot and
leaves other dates alone; the folder of a table reads as a Hive-partitioned
dataset, where a filter on ``run_date`` prunes to one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.fs import is_complete


def snapshot_path(root: str, table: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/{table}/run_date={run_date}"


def write_snapshot(df: DataFrame, root: str, table: str, run_date: str) -> str:
    """Write ``df`` in full as ``table``'s snapshot for ``run_date``."""
    path = snapshot_path(root, table, run_date)
    df.write.mode("overwrite").parquet(path)
    return path


class IncompleteSnapshotError(RuntimeError):
    """The snapshot's write never committed; stage the date again."""


def read_snapshot(spark: SparkSession, root: str, table: str, run_date: str) -> DataFrame:
    """Read ``table``'s snapshot of ``run_date`` only (no other date is listed).
    A snapshot whose write never committed is refused, so a step never
    builds on half a table."""
    path = snapshot_path(root, table, run_date)
    if not is_complete(spark, path):
        raise IncompleteSnapshotError(f"no committed snapshot of {table} for {run_date} at {path}")
    return spark.read.parquet(path)
