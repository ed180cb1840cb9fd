"""Latest-per-key, promotion, the warehouse load, snapshots and reruns."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from martflow import schemas
from martflow.plans import daily
from martflow.plans.pipeline import load_step, restore_warehouse
from martflow.sources.snapshots import read_snapshot, write_snapshot
from martflow.sources.warehouse import PRODUCTION, STAGING, Warehouse
from tests.oracle import assert_same_rows, duckdb_rows

D1, D2 = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)


def _loads(spark, rows):
    return spark.createDataFrame(
        [(d, c, float(v), 1, 1, u, s) for d, c, v, u, s in rows], schemas.SINK_SUMMARY
    )


def test_warehouse_load_promotes_only_the_batch(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    restore_warehouse(wh, _loads(spark, [(D1, "A", 10, 100, 1), (D1, "B", 20, 100, 1)]))
    summary = spark.createDataFrame(
        [(D1, "A", 11, 3, 2)],
        "transaction_date date, item_category string, total_transaction_value bigint, "
        "total_goods_sold bigint, count_transacting_customer bigint",
    )
    prod = load_step(wh, summary, 500)
    got = {(r[1], r[2], r[5], r[6]) for r in prod.collect()}
    assert got == {("A", 11.0, 500, 2), ("B", 20.0, 100, 1)}
    assert wh.read(STAGING).count() == 3
    again = load_step(wh, summary, 600)
    assert {(r[1], r[2]) for r in again.collect()} == {("A", 11.0), ("B", 20.0)}


def test_snapshot_rerun_replaces_only_its_date(spark, scratch):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    write_snapshot(a, scratch, "t", "2025-01-01")
    write_snapshot(a, scratch, "t", "2025-01-02")
    write_snapshot(b, scratch, "t", "2025-01-02")
    assert read_snapshot(spark, scratch, "t", "2025-01-01").count() == 2
    assert [r[0] for r in read_snapshot(spark, scratch, "t", "2025-01-02").collect()] == [3]
    whole = spark.read.parquet(f"{scratch}/t").where(F.col("run_date") == "2025-01-01")
    assert "PartitionFilters" in whole._jdf.queryExecution().executedPlan().toString() or whole.count() == 2


def test_ensure_tables_keeps_rows(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.ensure()
    wh.append(STAGING, _loads(spark, [(D1, "A", 10, 100, 1)]))
    wh.ensure()
    assert wh.read(STAGING).count() == 1


ORACLE_CASES = [
    (daily.scored_extract, daily.SCORED_EXTRACT_SQL),
    (daily.end_to_end_run, daily.END_TO_END_RUN_SQL),
    (daily.rerun_after_stop, daily.RERUN_AFTER_STOP_SQL),
    (daily.resumed_summary, daily.RESUMED_SUMMARY_SQL),
    (daily.staged_snapshot_sizes, daily.STAGED_SNAPSHOT_SIZES_SQL),
    (daily.fact_snapshot, daily.FACT_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sql, sf001))


SUMMARY = (
    "transaction_date date, item_category string, total_transaction_value bigint, "
    "total_goods_sold bigint, count_transacting_customer bigint"
)


def test_attempt_stopped_while_writing_production_leaves_no_trace(spark, scratch):
    """Attempt 1 stages a key that the source no longer has at the rerun."""
    wh = Warehouse(spark, f"{scratch}/wh")
    restore_warehouse(wh, _loads(spark, [(D1, "A", 10, 100, 1), (D1, "B", 20, 100, 1)]))
    load_step(wh, spark.createDataFrame([(D1, "B", 21, 1, 1), (D2, "gone", 7, 1, 1)], SUMMARY), 400)
    # Simulate a production write that died midway: its commit marker is gone.
    os.remove(f"{wh.path(PRODUCTION)}/v2/_SUCCESS")
    got = {(r[1], r[2]) for r in load_step(wh, spark.createDataFrame([(D2, "C", 5, 1, 1)], SUMMARY), 500).collect()}
    assert got == {("A", 10.0), ("B", 20.0), ("C", 5.0)}


def test_uncommitted_snapshot_is_refused(spark, scratch):
    from martflow.sources.snapshots import IncompleteSnapshotError, snapshot_path

    write_snapshot(spark.createDataFrame([(1,)], "x int"), scratch, "t", "2025-01-01")
    os.remove(f"{snapshot_path(scratch, 't', '2025-01-01')}/_SUCCESS")
    with pytest.raises(IncompleteSnapshotError):
        read_snapshot(spark, scratch, "t", "2025-01-01")


def test_scored_extract_returns_scores_when_the_gate_fails(spark, scratch):
    from martflow.operators import quality
    from martflow.plans.pipeline import RunSettings, extract_step

    items = spark.createDataFrame([("i1", "n", None, 1.0, "x", "s", "ct")] * 3 + [("i2", "n", "d", 1.0, "x", "s", "ct")], schemas.DIM_ITEM)
    hours = spark.createDataFrame([("t1", "d", 1, 1, "w", 1, "Q1", 2021)], schemas.DIM_TIME)
    fact = spark.createDataFrame([("p", "c", "t1", "i1", "s", 1, "u", 1, 1)], schemas.FCT_TRANSACTIONS)
    tables = {"fct_transactions": fact, "dim_item": items, "dim_time": hours}
    with pytest.raises(quality.QualityGateError) as failure:
        extract_step(spark, tables, Warehouse(spark, f"{scratch}/wh"), RunSettings("2026-01-01", 1, f"{scratch}/s"))
    scores = {r["metric"]: r["value"] for r in failure.value.metrics.collect()}
    assert scores["dim_item_null_desc"] == 25.0 and len(scores) == 18


def test_tables_have_names_in_the_catalog(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.ensure()
    wh.append(STAGING, _loads(spark, [(D1, "A", 10, 100, 1)]))
    wh.ensure()
    namespaces = {"data_quality", "intermediate", "datamart"}
    assert namespaces <= {d.name for d in spark.catalog.listDatabases()}
    assert spark.sql("SELECT count(*) FROM intermediate.daily_transaction_summary_stg").first()[0] == 1
    cols = [c.name for c in spark.catalog.listColumns("datamart.daily_transaction_summary")]
    assert cols == list(schemas.SINK_SUMMARY.names)
    load_step(wh, spark.createDataFrame([(D2, "C", 5, 1, 1)], SUMMARY), 500)
    assert spark.table("datamart.daily_transaction_summary").first()["item_category"] == "C"


def test_wrongly_stored_table_shows_in_its_columns(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wrong = _loads(spark, [(D1, "A", 10, 100, 1)]).withColumn("updated_at", F.col("updated_at").cast("string"))
    wrong.write.parquet(wh.path(STAGING))
    wh.ensure()
    assert wh.stored_columns(STAGING)["updated_at"].dataType.simpleString() == "string"


def test_incremental_summary_keeps_untouched_days(spark):
    from martflow.operators.incremental import refresh_summary

    items = spark.createDataFrame([("i1", "n", "Food", 1.0, "x", "s", "ct")], schemas.DIM_ITEM)
    hours = spark.createDataFrame(
        [("t1", "d", 1, 1, "w", 1, "Q1", 2024), ("t2", "d", 1, 2, "w", 1, "Q1", 2024)], schemas.DIM_TIME
    )
    line = lambda hour, price: ("p", "c", hour, "i1", "s", 1, "u", price, price)
    fact = spark.createDataFrame([line("t1", 5), line("t2", 7), line("t2", 8), line(None, 3)], schemas.FCT_TRANSACTIONS)
    # The first day's stored value differs from what the fact gives: it must survive.
    day = datetime.date
    now = spark.createDataFrame(
        [(day(2024, 1, 1), "Food", 999.0, 1, 1), (day(2024, 1, 2), "Food", 7.0, 1, 1), (None, "Food", 1.0, 1, 1)],
        "transaction_date date, item_category string, total_transaction_value double, total_goods_sold int, "
        "count_transacting_customer int",
    )
    arrivals = fact.where("time_key = 't2'")
    got = {r[0]: r[2] for r in refresh_summary(now, fact, arrivals, items, hours).collect()}
    assert got == {day(2024, 1, 1): 999.0, day(2024, 1, 2): 15.0, None: 1.0}
    undated = fact.where("time_key IS NULL")
    got = {r[0]: r[2] for r in refresh_summary(now, fact, undated, items, hours).collect()}
    assert got == {day(2024, 1, 1): 999.0, day(2024, 1, 2): 7.0, None: 3.0}


def test_rerun_after_stop_equals_one_clean_run(spark, sf0001, scratch):
    from martflow.operators import quality
    from martflow.plans.pipeline import RunSettings, extract_step, run_daily, stage_batch, transform_step
    from martflow.sources.warehouse import METRICS

    tables = {n: spark.read.parquet(os.path.join(sf0001, f"{n}.parquet")) for n in schemas.EXTRACTED_TABLES}
    loads = spark.read.parquet(os.path.join(sf0001, "summary_staging.parquet"))

    clean = Warehouse(spark, f"{scratch}/clean")
    restore_warehouse(clean, loads)
    run_daily(spark, tables, clean, RunSettings("2026-01-01", 1000, f"{scratch}/clean-staging"))
    want = clean.read(PRODUCTION).drop("updated_at", "load_seq").collect()

    wh = Warehouse(spark, f"{scratch}/wh")
    restore_warehouse(wh, loads)
    first = RunSettings("2026-01-01", 1000, f"{scratch}/staging")
    extract_step(spark, tables, wh, first)
    stage_batch(wh, transform_step(spark, first), first.run_time_epoch)
    second = RunSettings("2026-01-01", 2000, f"{scratch}/staging")
    run_daily(spark, tables, wh, second)

    assert_same_rows(wh.read(PRODUCTION).drop("updated_at", "load_seq"), want)
    assert wh.read(METRICS).count() == 36
    assert os.listdir(f"{scratch}/staging/fct_transactions") == ["run_date=2026-01-01"]
    staged = wh.read(STAGING).groupBy("load_seq").count().count()
    assert staged == loads.select("load_seq").distinct().count() + 2

    failing = dict(tables)
    failing["dim_time"] = tables["dim_time"].withColumn("time_key", F.lit(None).cast("string"))
    before = wh.read(STAGING).count()
    with pytest.raises(quality.QualityGateError):
        run_daily(spark, failing, wh, RunSettings("2026-01-02", 3000, f"{scratch}/staging"))
    assert wh.read(STAGING).count() == before
    assert not os.path.exists(f"{scratch}/staging/fct_transactions/run_date=2026-01-02")
    assert wh.read(METRICS).count() == 54
