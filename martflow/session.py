"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.fs import remove

# A dimension side is broadcast only when it has at most this many rows and its
# data (measured, not estimated) is at most this many bytes. Larger sides fall
# back to a shuffled (sort-merge) join, so the broadcast never grows with the data.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir``, so every
    executor sees it and it survives executor loss. A local session without the
    setting uses a fresh folder under its warehouse location; a cluster session
    without it is an error, because that location may not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/martflow-work/{uuid.uuid4().hex[:12]}")
    return sc.getCheckpointDir()


# Folders that this process has made for its own work.
_work_dirs: list[str] = []


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _work_dirs.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> None:
    """Remove the folders that :func:`new_work_dir` has made in this process.

    Results that still read from them are lost, so write those elsewhere first.
    """
    while _work_dirs:
        remove(spark, _work_dirs.pop())


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps reuse the rows without recomputing them, a lost executor costs
    only a re-read, and joins see a plain scan, whose skewed partitions Spark
    can split. An empty table keeps its schema.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Width in bytes of fixed-width column types.
_FIXED_WIDTH = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
    "long": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "decimal": 16,
}


def _row_bytes(df: DataFrame) -> F.Column:
    """Bytes of one row: text and binary by their encoded length, nested
    values by the length of their JSON form, other types by their width."""
    sizes = []
    for field in df.schema.fields:
        name, col = field.dataType.typeName(), F.col(field.name)
        if name in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(8))
        elif name in ("array", "map", "struct"):
            sizes.append(F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)) + F.lit(8))
        else:
            sizes.append(F.lit(_FIXED_WIDTH.get(name, 16)))
    return sum(sizes, F.lit(0)).cast("bigint")


def bounded_broadcast(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and
    at most ``max_bytes`` bytes of data (defaults ``BROADCAST_MAX_ROWS`` and
    ``BROADCAST_MAX_BYTES``).

    One aggregate measures both: every partition sends a single partial row.
    Beyond either bound the frame is returned unmarked and Spark plans a
    shuffled join, with AQE free to split skewed partitions.
    """
    if max_rows is None:
        max_rows = BROADCAST_MAX_ROWS
    if max_bytes is None:
        max_bytes = BROADCAST_MAX_BYTES
    rows, size = df.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))
    ).first()
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df
