"""Purchase sessions kept current while sale lines arrive, however late.

A session is a run of a customer's purchases with less than ``GAP`` between one
and the next. Each micro-batch reduces its lines to sessions of their own and
stores them. Stored sessions merge like lines do: two that are less than the gap
apart are one, so a late line can extend a session or join two of them, and no
line has to wait for a watermark or is dropped by one. Replayed batches overwrite
their own folder, so a restart gives the same sessions.

``compact`` merges the batches stored so far, so that reads don't slow down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators.prices import with_moments
from martflow.sources.fs import committed_versions, exists

GAP = 24 * 3600
SESSION_SCHEMA = (
    "customer_key string, session_start timestamp, session_end timestamp, lines bigint, "
    "total_transaction_value bigint, total_goods_sold bigint"
)


def merged_sessions(parts: DataFrame, gap: int = GAP) -> DataFrame:
    """Sessions of which no two of a customer are less than ``gap`` seconds apart.

    Parts of the same hours are summed first, so one customer's order holds at
    most one row for each start, however many lines there are."""
    sums = [F.sum(c).alias(c) for c in ("lines", "total_transaction_value", "total_goods_sold")]
    parts = parts.groupBy("customer_key", "session_start").agg(F.max("session_end").alias("session_end"), *sums)
    order = Window.partitionBy("customer_key").orderBy("session_start")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_seconds("session_start") - F.unix_seconds("reached") >= gap
    numbered = parts.withColumn("reached", reached).withColumn(
        "session", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order)
    )
    return (
        numbered.groupBy("customer_key", "session")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *sums)
        .drop("session")
    )


def line_sessions(lines: DataFrame) -> DataFrame:
    """Each line with a customer and a moment as a session of its own."""
    return lines.where(F.col("customer_key").isNotNull() & F.col("moment").isNotNull()).select(
        "customer_key",
        F.col("moment").alias("session_start"),
        F.col("moment").alias("session_end"),
        F.lit(1).cast("long").alias("lines"),
        F.col("total_price").cast("long").alias("total_transaction_value"),
        F.col("quantity").cast("long").alias("total_goods_sold"),
    )


class StreamingSessions:
    """A restartable job that keeps purchase sessions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches = f"{self.root}/batches"
        self.compacted = f"{self.root}/compacted"
        self.checkpoint = f"{self.root}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        merged_sessions(batch).write.mode("overwrite").parquet(f"{self.batches}/batch_id={batch_id}")

    def start(self, lines: DataFrame, dim_time: DataFrame, **trigger) -> StreamingQuery:
        """Start, or resume from the checkpoint, over the stream ``lines``.
        ``trigger`` is Spark's; by default all that has arrived is processed."""
        return (
            line_sessions(with_moments(lines, dim_time))
            .writeStream.foreachBatch(self._write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _parts(self) -> DataFrame:
        """The newest compaction and the batches after it."""
        parts, done = self.spark.createDataFrame([], SESSION_SCHEMA), committed_versions(self.spark, self.compacted)
        if done:
            parts = self.spark.read.schema(SESSION_SCHEMA).parquet(f"{self.compacted}/v{done[-1]}")
        if exists(self.spark, self.batches):
            batches = self.spark.read.schema(f"{SESSION_SCHEMA}, batch_id bigint").parquet(self.batches)
            parts = parts.union(batches.where(F.col("batch_id") > (done[-1] if done else -1)).drop("batch_id"))
        return parts

    def compact(self) -> None:
        """Merge all stored batches, while the stream is stopped."""
        if exists(self.spark, self.batches):
            last = self.spark.read.schema("batch_id bigint").parquet(self.batches).agg(F.max("batch_id")).first()[0]
            if last is not None and last not in committed_versions(self.spark, self.compacted):
                self.current().write.mode("overwrite").parquet(f"{self.compacted}/v{last}")

    def current(self) -> DataFrame:
        """All sessions of the lines processed so far."""
        return merged_sessions(self._parts())
