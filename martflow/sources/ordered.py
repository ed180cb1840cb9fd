"""Reading a table back in storage order (files by name, rows by position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.session import bounded_broadcast


def read_in_storage_order(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Rows of the Parquet folder ``path`` with ``ordinal``: 1-based position
    when files are taken in name order and rows in file order.

    The position is computed without a global sort: per-file row counts (one
    row per file) give each file's offset, which is added to the row's index
    inside its file.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(path).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_offset"
        ),
    ).fillna(0, subset=["_offset"])
    data_cols = [c for c in rows.columns if c not in ("_file", "_row")]
    return rows.join(bounded_broadcast(offsets), "_file").select(
        *data_cols, (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint").alias("ordinal")
    )
