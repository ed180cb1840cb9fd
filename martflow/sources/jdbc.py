"""Relational sources and sinks over JDBC.

Reads are split into parallel, disjoint slices. The star tables' keys are
text, and Spark's built-in range split needs a numeric, date or timestamp
column, so text keys are split with explicit predicates over key ranges;
the first slice also takes the NULL keys, so together the slices cover every
row exactly once. Writes append in batches with a bounded number of writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 50_000
DEFAULT_MAX_WRITERS = 8


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """``len(boundaries) + 1`` disjoint WHERE clauses over ``column`` that
    together cover every row. A slice takes what lies below its boundary and
    not below any earlier one, so each row falls into exactly one slice in
    whatever order the database's collation puts the boundaries. The first
    slice also takes the NULL keys."""
    bounds = sorted(set(boundaries))
    if not bounds:
        return ["1 = 1"]
    below = [f"{column} < {_quote(b)}" for b in bounds]
    preds = [f"({below[0]} OR {column} IS NULL)"]
    for i in range(1, len(below) + 1):
        earlier = [f"NOT {column} < {_quote(b)}" for b in bounds[:i]]
        preds.append(f"({' AND '.join([*earlier, *below[i : i + 1]])})")
    return preds


def sample_boundaries(
    df: DataFrame, column: str, slices: int, sample_rows: int = 10_000, seed: int = 11
) -> list[str]:
    """``slices - 1`` text boundaries that split ``column``'s values into
    slices of similar size, read off a random sample of about
    ``sample_rows`` values (the only rows that reach the driver). ``df`` can
    be the table itself or a sample of it."""
    if slices <= 1:
        return []
    values = df.where(F.col(column).isNotNull()).select(column)
    total = values.count()
    if total == 0:
        return []
    picked = sorted(r[0] for r in values.sample(fraction=min(1.0, sample_rows / total), seed=seed).collect())
    if not picked:
        return []
    cuts = {picked[min(len(picked) - 1, (i * len(picked)) // slices)] for i in range(1, slices)}
    return sorted(cuts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    predicates: list[str] | None = None,
) -> DataFrame:
    """A database table; one partition per predicate when given."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_split(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str,
    boundaries: list[str],
) -> DataFrame:
    """A database table read in parallel slices over text key ranges."""
    return read_jdbc(spark, url, table, properties, range_predicates(column, boundaries))


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_writers: int = DEFAULT_MAX_WRITERS,
) -> None:
    """Append rows to a database table in batches of ``batch_size`` rows
    with at most ``max_writers`` concurrent connections; never replaces rows."""
    options = dict(properties)
    options.update({"batchsize": str(batch_size), "numPartitions": str(max_writers)})
    df.write.jdbc(url, table, mode="append", properties=options)
