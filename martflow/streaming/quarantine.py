"""Arriving sale lines routed to the clean table or the quarantine.

Each micro-batch writes its clean lines under ``clean/batch_id=N`` and the
others, with their reasons, under ``quarantine/batch_id=N``; a replay overwrites
its own folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from martflow import schemas
from martflow.operators import integrity
from martflow.sources.fs import exists


class StreamingQuarantine:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        integrity.clean(batch).write.mode("overwrite").parquet(f"{self.root}/clean/batch_id={batch_id}")
        integrity.quarantined(batch).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self._write_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").select(*schema.names)

    def quarantined(self) -> DataFrame:
        reasons = StructField("reasons", ArrayType(StringType()))
        return self._read("quarantine", StructType([*schemas.FCT_TRANSACTIONS.fields, reasons]))

    def clean(self) -> DataFrame:
        return self._read("clean", schemas.FCT_TRANSACTIONS)
