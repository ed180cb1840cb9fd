"""The sales fact's row-level quality scores kept current as lines arrive.

One global streaming aggregate holds the counts (a single row of state) and
emits the current scores in complete mode; each trigger overwrites the
score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martflow import schemas
from martflow.operators import quality
from martflow.sources.fs import exists

FACT_ROW_RULES = quality.TableRules(
    columns=quality.RETAIL_RULES["fct_transactions"].columns,
    not_null=quality.RETAIL_RULES["fct_transactions"].not_null,
    positive=quality.RETAIL_RULES["fct_transactions"].positive,
    check_schema=False,
)


class StreamingScores:
    """Restartable streaming scores rooted at one folder."""

    def __init__(self, spark: SparkSession, root: str, table: str = "fct_transactions"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table
        self.scores = f"{self.root}/scores"
        self.checkpoint = f"{self.root}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.scores)

    def start(
        self, lines: DataFrame, rules: quality.TableRules = FACT_ROW_RULES, available_now: bool = True
    ) -> StreamingQuery:
        scores = quality.profile_table(lines, self.table, rules)
        writer = (
            scores.writeStream.outputMode("complete")
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def current(self) -> DataFrame:
        """The latest scores; before any line arrives, the scores of no rows (0)."""
        if not exists(self.spark, self.scores):
            empty = self.spark.createDataFrame([], schemas.FCT_TRANSACTIONS)
            return quality.profile_table(empty, self.table, FACT_ROW_RULES)
        return self.spark.read.parquet(self.scores)
