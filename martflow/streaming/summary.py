"""The daily summary kept current while sale lines arrive.

Each micro-batch is joined to the static item and hour dimensions and
combined to one row per (day, category, customer) with partial sums; that
partial is written under ``partials/batch_id=N``. The current summary is the
aggregate of all partials: sums of partial sums (NULL when every value is
NULL) and the exact count of distinct customers. Replays overwrite their own
batch folder, so the result is exact after any restart.

``compact`` folds every batch up to the last one into a single
(day, category, customer) table under ``compacted/upto=N``; later reads use
that table plus only the batches after N, so reading the summary does not
slow down as batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators.star import distinct_customers, project_sales
from martflow.sources.fs import exists, is_complete

GROUP = ("transaction_date", "item_category")
PARTIAL_SCHEMA = (
    "transaction_date date, item_category string, customer_key string, value bigint, goods bigint"
)


class StreamingSummary:
    """A restartable streaming daily summary rooted at one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partials = f"{self.root}/partials"
        self.compacted = f"{self.root}/compacted"
        self.checkpoint = f"{self.root}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*GROUP, "customer_key").agg(
            F.sum("total_price").alias("value"), F.sum("quantity").alias("goods")
        )
        partial.write.mode("overwrite").parquet(f"{self.partials}/batch_id={batch_id}")

    def start(
        self,
        lines: DataFrame,
        dim_item: DataFrame,
        dim_time: DataFrame,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start (or resume from the checkpoint) over the stream ``lines``."""
        sales = project_sales(lines, dim_item, dim_time)
        writer = sales.writeStream.foreachBatch(self._write_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _latest_compaction(self) -> int | None:
        if not exists(self.spark, self.compacted):
            return None
        marks = self.spark.read.parquet(self.compacted).select("upto").distinct().collect()
        done = [m[0] for m in marks if is_complete(self.spark, f"{self.compacted}/upto={m[0]}")]
        return max(done) if done else None

    def _live_partials(self) -> DataFrame:
        """Per (day, category, customer) partial sums still to be combined:
        the latest compaction plus the batches after it."""
        if not exists(self.spark, self.partials):
            return self.spark.createDataFrame([], PARTIAL_SCHEMA)
        partials = self.spark.read.parquet(self.partials)
        upto = self._latest_compaction()
        if upto is None:
            return partials.drop("batch_id")
        newer = partials.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
        folded = self.spark.read.parquet(f"{self.compacted}/upto={upto}")
        return folded.unionByName(newer)

    def compact(self) -> int:
        """Fold all batches written so far into one partial table. Run it
        while the stream is stopped (between triggers of an available-now
        job); returns the last batch id folded in."""
        if not exists(self.spark, self.partials):
            return -1
        last = self.spark.read.parquet(self.partials).agg(F.max("batch_id")).first()[0]
        if last == self._latest_compaction():
            return int(last)
        folded = self._live_partials().groupBy(*GROUP, "customer_key").agg(
            F.sum("value").alias("value"), F.sum("goods").alias("goods")
        )
        folded.write.mode("overwrite").parquet(f"{self.compacted}/upto={last}")
        return int(last)

    def current(self) -> DataFrame:
        """The summary over every line processed so far."""
        return self._live_partials().groupBy(*GROUP).agg(
            F.sum("value").alias("total_transaction_value"),
            F.sum("goods").alias("total_goods_sold"),
            distinct_customers(),
        )
