"""Dated JSON reports of quality scores, nested by table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("metrics", MapType(StringType(), DoubleType(), True), True),
    ]
)


def report_path(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/dq_report/run_date={run_date}"


def write_report(report: DataFrame, root: str, run_date: str) -> str:
    """One JSON record per table under the run date (rerun replaces it)."""
    path = report_path(root, run_date)
    report.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_report(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(report_path(root, run_date))
