"""Storing a table so that a filter on any one of several columns skips most files.

Each column is divided at the values that part its rows evenly. The ranges of all
columns form a grid, and every file holds rows of one cell, so it covers a narrow
range of each column at once. The grid gets finer with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.session import new_work_dir, staged

MIN_FILES = 64
FILE_ROWS = 5_000_000
# Rows from which the borders of the grid are taken.
SAMPLE_ROWS = 20_000


def _borders(rows: DataFrame, columns: list[str], count: int, ranges: int) -> dict[str, list]:
    """Per column, the values at which the next range begins, from a bounded sample."""
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    chosen = F.pmod(F.xxhash64("_row"), F.lit(1_000_000)) < 1_000_000 * share
    sample = rows.where(chosen).select(*columns).toArrow()
    borders = {}
    for column in columns:
        values = sorted(v for v in sample[column].to_pylist() if v is not None)
        borders[column] = sorted({values[len(values) * i // ranges] for i in range(1, ranges)} if values else ())
    return borders


def write_clustered(df: DataFrame, columns: list[str], min_files: int = MIN_FILES, file_rows: int = FILE_ROWS) -> str:
    """Store every row of ``df`` once, clustered by ``columns``, in at least
    ``min_files`` files (or one a row, if there are fewer), and return the folder.

    NULLs are stored with the smallest values. Only the borders come from a sample;
    cells with many rows, as those of a best-selling item, are split evenly."""
    spark = df.sparkSession
    rows = staged(df.withColumn("_row", F.monotonically_increasing_id()), "unclustered")
    count = rows.count()
    files = max(2 * min_files, -(-count // file_rows))
    ranges = 2
    while ranges ** len(columns) < files:
        ranges += 1
    cell = F.lit(0)
    for column, borders in _borders(rows, columns, count, ranges).items():
        below = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col(column))) if borders else F.lit(0)
        cell = cell * ranges + F.coalesce(below, F.lit(0))
    placed = rows.withColumn("_cell", F.when(F.greatest(*[F.col(c).isNotNull().cast("int") for c in columns]) == 1, cell).otherwise(0))
    if count <= 100 * min_files:  # too few for an even spread by chance
        order = F.row_number().over(Window.orderBy("_cell", *columns, "_row")) - 1
        part = F.floor(order * F.lit(min(count, files)) / max(count, 1))
    else:
        sizes = F.broadcast(staged(placed.groupBy("_cell").agg(F.count(F.lit(1)).alias("_rows")), "cell-sizes"))  # one row a cell
        placed = placed.join(sizes, "_cell")
        split = F.pmod(F.xxhash64("_row"), F.ceil(F.col("_rows") * files / count))
        part = F.concat_ws("-", "_cell", split)
    path = f"{new_work_dir(spark, 'clustered')}/table"
    placed.withColumn("part", part.cast("string")).drop("_row", "_cell", "_rows").repartition("part").write.partitionBy("part").parquet(path)
    return path


def file_ranges(stored: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file: its name, ``lines``, and the smallest and largest value of each column.

    Rows are first counted per file and value, so that only the few distinct values are compared."""
    named = stored.select(F.input_file_name().alias("path"), *columns)
    first = F.grouping(columns[0]) == 0
    values = named.groupingSets([["path", c] for c in columns], "path", *columns).agg(
        F.when(first, F.count(F.lit(1))).alias("rows")
    )
    bounds = [f(c).alias(f"{c}_{name}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    ranges = values.groupBy("path").agg(F.sum("rows").alias("lines"), *bounds)
    return ranges.withColumn("path", F.regexp_extract("path", "[^/]+/[^/]+$", 0)).withColumnRenamed("path", "file")
