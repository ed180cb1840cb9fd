"""Staged summary loads applied to production as they arrive.

Each micro-batch writes a production version of its own, ``vN`` for batch N: the
newest row per key of the version before it and the batch, in key order. A
replayed batch starts from the same earlier version and writes the same state
again, and readers take the newest version whose write committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martflow import schemas
from martflow.operators.latest import latest_per_key
from martflow.sources.fs import committed_versions
from martflow.sources.warehouse import conform, key_ordered


class StreamingUpsert:
    """A production table kept current from a stream of staged loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.production = f"{self.root}/production"
        self.checkpoint = f"{self.root}/checkpoint"

    def _version_before(self, batch_id: int | None) -> DataFrame:
        versions = committed_versions(self.spark, self.production)
        versions = [v for v in versions if batch_id is None or v < batch_id]
        if not versions:
            return self.spark.createDataFrame([], schemas.SINK_SUMMARY)
        return self.spark.read.schema(schemas.SINK_SUMMARY).parquet(f"{self.production}/v{versions[-1]}")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_key(self._version_before(batch_id).unionByName(conform(batch, schemas.SINK_SUMMARY)))
        key_ordered(rows, schemas.SUMMARY_KEYS).write.mode("overwrite").parquet(f"{self.production}/v{batch_id}")

    def start(self, loads: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = loads.writeStream.foreachBatch(self._write_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def current(self) -> DataFrame:
        return self._version_before(None)
