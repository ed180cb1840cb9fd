"""Streaming jobs over a folder of star tables: the table of arriving rows is
read as a file stream, processed to completion (available-now trigger), and
the job's current result is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.integrity import QUARANTINED_LINES_SQL
from martflow.plans.quality import QUALITY_PROFILE_SQL
from martflow.plans.summary import DAILY_SUMMARY_SQL
from martflow.plans.warehouse import NEWEST_PER_KEY_SQL
from martflow.session import new_work_dir
from martflow.sources.tables import read_table
from martflow.streaming.quality import StreamingScores
from martflow.streaming.quarantine import StreamingQuarantine
from martflow.streaming.sources import stream_table
from martflow.streaming.summary import StreamingSummary
from martflow.streaming.upsert import StreamingUpsert


def streamed_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary maintained from a stream of sale lines."""
    job = StreamingSummary(spark, new_work_dir(spark, "stream-summary"))
    query = job.start(
        stream_table(spark, tables_dir, "fct_transactions"),
        read_table(spark, tables_dir, "dim_item"),
        read_table(spark, tables_dir, "dim_time"),
    )
    query.awaitTermination()
    return job.current()


def streamed_fact_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's nine row-level quality scores maintained from a stream."""
    job = StreamingScores(spark, new_work_dir(spark, "stream-scores"))
    job.start(stream_table(spark, tables_dir, "fct_transactions")).awaitTermination()
    return job.current()


def streamed_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production maintained from a stream of staged loads."""
    job = StreamingUpsert(spark, new_work_dir(spark, "stream-upsert"))
    job.start(stream_table(spark, tables_dir, "summary_staging")).awaitTermination()
    return job.current()


def streamed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined sale lines, routed as they arrive, with reasons."""
    job = StreamingQuarantine(spark, new_work_dir(spark, "stream-quarantine"))
    job.start(stream_table(spark, tables_dir, "fct_transactions")).awaitTermination()
    return job.quarantined()


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

STREAMED_DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL
STREAMED_QUARANTINE_SQL = QUARANTINED_LINES_SQL
STREAMED_PRODUCTION_SQL = NEWEST_PER_KEY_SQL
STREAMED_FACT_SCORES_SQL = (
    f"SELECT * FROM ({QUALITY_PROFILE_SQL}) WHERE table_name = 'fct_transactions' "
    "AND metric <> 'fct_transactions_schema_validity'"
)
