"""Reading the star tables from a folder of Parquet files.

A table named ``t`` lives at ``{tables_dir}/t.parquet`` (a file or a folder of
part files). The schema comes from the Parquet metadata, as the source
declares it, so that quality checks see the columns actually delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, lazily; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    """Every table of a manifest, keyed by name (one lazy scan each)."""
    return {name: read_table(spark, tables_dir, name) for name in names}
