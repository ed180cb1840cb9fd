"""Streaming jobs: results equal the batch jobs; restarts neither lose nor
double count; replayed batches change nothing."""

import datetime
import os

from martflow import schemas
from martflow.operators import integrity, quality, star
from martflow.plans import history, streams
from martflow.streaming.sessions import SESSION_SCHEMA, StreamingSessions, merged_sessions
from martflow.streaming.quality import FACT_ROW_RULES
from martflow.streaming.sources import stream_folder
from martflow.streaming.summary import StreamingSummary
from martflow.streaming.upsert import StreamingUpsert
from tests.oracle import assert_same_rows


def _tables(spark, tables_dir):
    return {n: spark.read.parquet(os.path.join(tables_dir, f"{n}.parquet")) for n in schemas.EXTRACTED_TABLES}


def test_stream_summary_equals_batch(spark, sf0001):
    t = _tables(spark, sf0001)
    want = star.daily_summary(t["fct_transactions"], t["dim_item"], t["dim_time"]).collect()
    assert_same_rows(streams.streamed_daily_summary(spark, sf0001), want)


def test_stream_scores_equal_batch(spark, sf0001):
    fact = _tables(spark, sf0001)["fct_transactions"]
    want = quality.profile_table(fact, "fct_transactions", FACT_ROW_RULES).collect()
    assert_same_rows(streams.streamed_fact_scores(spark, sf0001), want)


def test_stream_quarantine_equals_batch(spark, sf0001):
    fact = _tables(spark, sf0001)["fct_transactions"]
    assert_same_rows(streams.streamed_quarantine(spark, sf0001), integrity.quarantined(fact).collect())


def _land(spark, fact, folder, files):
    fact.repartition(files).write.mode("overwrite").parquet(folder)


def test_summary_stopped_mid_stream_and_restarted(spark, sf0001, scratch):
    t = _tables(spark, sf0001)
    fact = t["fct_transactions"]
    landing = f"{scratch}/landing"
    _land(spark, fact, landing, 6)
    job = StreamingSummary(spark, f"{scratch}/job")
    query = job.start(
        stream_folder(spark, landing, fact.schema, 1), t["dim_item"], t["dim_time"], processing_time="100 milliseconds"
    )
    while query.isActive and len(query.recentProgress) < 2:
        query.awaitTermination(0.1)
    query.stop()
    partial = spark.read.parquet(job.partials).select("batch_id").distinct().count()
    assert 1 <= partial < 6
    again = StreamingSummary(spark, f"{scratch}/job")
    again.start(stream_folder(spark, landing, fact.schema, 1), t["dim_item"], t["dim_time"]).awaitTermination()
    want = star.daily_summary(fact, t["dim_item"], t["dim_time"]).collect()
    assert_same_rows(again.current(), want)


def test_replayed_batch_overwrites_itself(spark, sf0001, scratch):
    t = _tables(spark, sf0001)
    fact = t["fct_transactions"]
    job = StreamingSummary(spark, f"{scratch}/job")
    sales = star.project_sales(fact, t["dim_item"], t["dim_time"])
    job._write_batch(sales, 0)
    job._write_batch(sales, 0)
    assert_same_rows(job.current(), star.summarize(sales).collect())


def test_upsert_stream_keeps_newer_rows_against_late_loads(spark, scratch):
    import datetime

    d = datetime.date(2024, 1, 1)
    folder = f"{scratch}/loads"
    first = spark.createDataFrame([(d, "A", 10.0, 1, 1, 200, 1)], schemas.SINK_SUMMARY)
    late = spark.createDataFrame([(d, "A", 99.0, 1, 1, 100, 2)], schemas.SINK_SUMMARY)
    first.write.parquet(f"{folder}/a")
    job = StreamingUpsert(spark, f"{scratch}/job")
    job.start(stream_folder(spark, f"{folder}/*", schemas.SINK_SUMMARY)).awaitTermination()
    late.write.parquet(f"{folder}/b")
    job.start(stream_folder(spark, f"{folder}/*", schemas.SINK_SUMMARY)).awaitTermination()
    assert [r["total_transaction_value"] for r in job.current().collect()] == [10.0]


def test_compaction_keeps_the_summary(spark, sf0001, scratch):
    t = _tables(spark, sf0001)
    fact = t["fct_transactions"]
    landing = f"{scratch}/landing"
    fact.repartition(4).write.parquet(f"{landing}/first")
    job = StreamingSummary(spark, f"{scratch}/job")
    def source():
        return stream_folder(spark, f"{landing}/*", fact.schema, 1)

    job.start(source(), t["dim_item"], t["dim_time"]).awaitTermination()
    assert job.compact() == 3
    fact.repartition(2).write.parquet(f"{landing}/second")
    job.start(source(), t["dim_item"], t["dim_time"]).awaitTermination()
    want = star.daily_summary(fact.unionByName(fact), t["dim_item"], t["dim_time"]).collect()
    assert_same_rows(job.current(), want)
    job.compact()
    job.compact()
    assert_same_rows(job.current(), want)


STREAM_SQL_CASES = [
    (streams.streamed_daily_summary, streams.STREAMED_DAILY_SUMMARY_SQL),
    (streams.streamed_fact_scores, streams.STREAMED_FACT_SCORES_SQL),
    (streams.streamed_production, streams.STREAMED_PRODUCTION_SQL),
    (streams.streamed_quarantine, streams.STREAMED_QUARANTINE_SQL),
]


def test_streaming_jobs_match_sql(spark, sf001):
    from tests.oracle import duckdb_rows

    for job, sql in STREAM_SQL_CASES:
        assert_same_rows(job(spark, sf001), duckdb_rows(sql, sf001))


def test_streams_before_any_line_arrives(spark, sf0001, scratch):
    from martflow.streaming.quarantine import StreamingQuarantine
    from martflow.streaming.quality import StreamingScores

    t = _tables(spark, sf0001)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    source = stream_folder(spark, landing, schemas.FCT_TRANSACTIONS)
    summary_job = StreamingSummary(spark, f"{scratch}/summary")
    summary_job.start(source, t["dim_item"], t["dim_time"]).awaitTermination()
    assert summary_job.current().count() == 0
    assert summary_job.compact() == -1
    quarantine_job = StreamingQuarantine(spark, f"{scratch}/quarantine")
    quarantine_job.start(source).awaitTermination()
    assert quarantine_job.quarantined().count() == 0
    assert "reasons" in quarantine_job.quarantined().columns
    scores_job = StreamingScores(spark, f"{scratch}/scores")
    scores_job.start(source).awaitTermination()
    assert {r["value"] for r in scores_job.current().collect()} == {0.0}


def test_upsert_stream_resumes_after_interrupted_write(spark, scratch):
    import datetime

    d = datetime.date(2024, 1, 1)
    folder = f"{scratch}/loads"
    spark.createDataFrame([(d, "A", 10.0, 1, 1, 200, 1)], schemas.SINK_SUMMARY).write.parquet(f"{folder}/a")
    job = StreamingUpsert(spark, f"{scratch}/job")
    assert job.current().count() == 0
    job.start(stream_folder(spark, f"{folder}/*", schemas.SINK_SUMMARY)).awaitTermination()
    # Simulate a later write that died midway: it has files but no commit marker.
    os.makedirs(f"{job.production}/v7")
    spark.createDataFrame([(d, "B", 5.0, 1, 1, 300, 2)], schemas.SINK_SUMMARY).write.parquet(f"{folder}/b")
    job.start(stream_folder(spark, f"{folder}/*", schemas.SINK_SUMMARY)).awaitTermination()
    assert sorted(r["item_category"] for r in job.current().collect()) == ["A", "B"]


def test_quarantine_stream_of_an_empty_file(spark, scratch):
    from martflow.streaming.quarantine import StreamingQuarantine

    spark.createDataFrame([], schemas.FCT_TRANSACTIONS).write.parquet(f"{scratch}/lines/a")
    job = StreamingQuarantine(spark, f"{scratch}/job")
    job.start(stream_folder(spark, f"{scratch}/lines/*", schemas.FCT_TRANSACTIONS)).awaitTermination()
    assert job.clean().count() == job.quarantined().count() == 0
    assert job.quarantined().columns == [*schemas.FCT_TRANSACTIONS.names, "reasons"]


def test_sessions_stopped_restarted_and_compacted(spark, sf0001, scratch):
    t = _tables(spark, sf0001)
    fact, landing = t["fct_transactions"], f"{scratch}/landing"
    _land(spark, fact, landing, 5)  # rows in random order, so many lines are late
    query = StreamingSessions(spark, f"{scratch}/job").start(
        stream_folder(spark, landing, fact.schema, 1), t["dim_time"], processingTime="100 milliseconds"
    )
    while query.isActive and len(query.recentProgress) < 2:
        query.awaitTermination(0.1)
    query.stop()
    StreamingSessions(spark, f"{scratch}/job").compact()
    again = StreamingSessions(spark, f"{scratch}/job")
    again.start(stream_folder(spark, landing, fact.schema, 1), t["dim_time"]).awaitTermination()
    want = history.purchase_sessions(spark, sf0001).collect()
    assert_same_rows(again.current(), want)
    again.compact()
    again.compact()
    assert_same_rows(again.current(), want)


def test_a_late_line_joins_two_sessions(spark):
    def at(hours):
        return datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hours)

    def merged(*moments):
        rows = [("c", at(h), at(h), 1, None, h) for h in moments]
        return sorted((r[1], r[2], r[3], r[5]) for r in merged_sessions(spark.createDataFrame(rows, SESSION_SCHEMA)).collect())

    assert merged(0, 30) == [(at(0), at(0), 1, 0), (at(30), at(30), 1, 30)]
    assert merged(0, 30, 10) == [(at(0), at(30), 3, 40)]
    assert merged(0, 24) == [(at(0), at(0), 1, 0), (at(24), at(24), 1, 24)]
