"""Seed loading: the six star tables through headed CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow import schemas
from martflow.session import new_work_dir
from martflow.sources.csv_seed import load_seed_csv, null_cells, write_seed_csv
from martflow.sources.tables import read_table


def seed_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each star table as headed CSV, bulk-load it into a typed table,
    and report rows loaded and NULL cells per table."""
    root = new_work_dir(spark, "seed")
    parts = []
    for name, schema in schemas.STAR_TABLES.items():
        csv_path, typed_path = f"{root}/csv/{name}", f"{root}/typed/{name}"
        write_seed_csv(read_table(spark, tables_dir, name), csv_path)
        load_seed_csv(spark, csv_path, schema).write.mode("overwrite").parquet(typed_path)
        typed = spark.read.parquet(typed_path)
        parts.append(
            typed.agg(F.count(F.lit(1)).alias("rows"), null_cells(typed).alias("null_cells")).select(
                F.lit(name).alias("table_name"), "rows", "null_cells"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _counts_sql(name: str) -> str:
    cols = schemas.STAR_TABLES[name].names
    nulls = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)
    return f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows, ({nulls})::BIGINT AS null_cells FROM {name}"


SEED_LOAD_COUNTS_SQL = "\nUNION ALL\n".join(_counts_sql(n) for n in schemas.STAR_TABLES)
