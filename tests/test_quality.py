"""Quality scores, the gate, and the score-history jobs."""

import pytest
from pyspark.sql import functions as F

from martflow import schemas
from martflow.operators import quality
from martflow.plans import quality as quality_jobs
from martflow.plans.pipeline import RunSettings, extract_step
from martflow.sources.warehouse import METRICS, Warehouse
from tests.oracle import assert_same_rows, duckdb_rows


def _scores(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_completeness_and_positivity_of_mixed_values(spark):
    df = spark.createDataFrame([(5,), (0,), (-1,), (None,)], "v int")
    rules = quality.TableRules(columns=("v",), not_null=("v",), positive=("v",))
    got = _scores(quality.profile_table(df, "t", rules))
    assert got == {"t_schema_validity": 100.0, "t_null_v": 75.0, "t_negative_v": 25.0}


def test_nan_counts_as_positive(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (-2.0,), (None,)], "v double")
    rules = quality.TableRules(columns=("v",), not_null=("v",), positive=("v",))
    assert _scores(quality.profile_table(df, "t", rules))["t_negative_v"] == 50.0


def test_empty_table_scores_zero_and_fails(spark):
    empty = spark.createDataFrame([], schemas.DIM_TIME)
    metrics = quality.profile({"dim_time": empty}, {"dim_time": quality.RETAIL_RULES["dim_time"]})
    assert _scores(metrics) == {"dim_time_schema_validity": 100.0, "dim_time_null_time_key": 0.0}
    with pytest.raises(quality.QualityGateError) as failure:
        quality.gate(metrics)
    assert [m for _, m, _ in failure.value.failures] == ["dim_time_null_time_key"]


def test_schema_score_ignores_order_and_types_but_not_names(spark):
    rules = quality.RETAIL_RULES["dim_time"]
    cols = list(reversed(schemas.DIM_TIME.names))
    reordered = spark.createDataFrame([], ", ".join(f"{c} string" for c in cols))
    assert quality.schema_validity(reordered, rules) == 100.0
    renamed = spark.createDataFrame([], schemas.DIM_TIME).withColumnRenamed("year", "Year")
    assert quality.schema_validity(renamed, rules) == 0.0
    extra = spark.createDataFrame([], schemas.DIM_TIME).withColumn("x", F.lit(1))
    assert quality.schema_validity(extra, rules) == 0.0


def test_missing_ruled_column_scores_zero(spark):
    items = spark.createDataFrame([("i1", "n")], "item_key string, item_name string")
    got = _scores(quality.profile_table(items, "dim_item", quality.RETAIL_RULES["dim_item"]))
    assert got["dim_item_schema_validity"] == 0.0
    assert got["dim_item_null_desc"] == 0.0
    assert got["dim_item_null_item_key"] == 100.0


def test_unknown_table_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError):
        quality.profile({"mystery": df}, quality.RETAIL_RULES)


def test_exactly_threshold_passes(spark):
    df = spark.createDataFrame([(1,)] * 9 + [(None,)], "v int")
    rules = quality.TableRules(columns=("v",), not_null=("v",))
    metrics = quality.profile_table(df, "t", rules)
    assert _scores(metrics)["t_null_v"] == 90.0
    quality.gate(metrics)


def test_one_scan_per_table(spark, sf001):
    plan = quality_jobs.quality_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 3


def test_failed_gate_records_scores_and_stages_nothing(spark, scratch):
    items = spark.createDataFrame(
        [("i1", "n", None, 1.0, "x", "s", "ct"), ("i2", "n", "a", 1.0, "x", "s", "ct")], schemas.DIM_ITEM
    )
    hours = spark.createDataFrame([("t1", "d", 1, 1, "w", 1, "Q1", 2021)], schemas.DIM_TIME)
    fact = spark.createDataFrame(
        [("p", "c", "t1", "i1", "s", 1, "u", 1, 1)], schemas.FCT_TRANSACTIONS
    )
    warehouse = Warehouse(spark, f"{scratch}/wh")
    run = RunSettings("2026-01-01", 1767225600, f"{scratch}/staging")
    tables = {"fct_transactions": fact, "dim_item": items, "dim_time": hours}
    with pytest.raises(quality.QualityGateError) as failure:
        extract_step(spark, tables, warehouse, run)
    assert [m for _, m, _ in failure.value.failures] == ["dim_item_null_desc"]
    assert warehouse.read(METRICS).count() == 18
    import os

    assert not os.path.exists(f"{scratch}/staging")


def test_history_day_and_month_are_utc(spark):
    hist = spark.createDataFrame(
        [("d", "t", "t_m", 95.0, "2024-01-31 23:30:00"), ("d", "t", "t_m", 80.0, "2024-02-01 00:10:00")],
        "dag_id string, table_name string, metric string, value float, processed_at string",
    ).withColumn("processed_at", F.to_timestamp("processed_at"))
    per_day = {str(r["run_date"]): r for r in quality_jobs.attempts_per_day(hist, expected_metrics=1).collect()}
    assert per_day["2024-01-31"]["last_passed"] is True
    assert per_day["2024-02-01"]["failed_attempts"] == 1
    trend = {str(r["month"]): r["min_value"] for r in quality_jobs.monthly_trend(hist).collect()}
    assert trend == {"2024-01-01": 95.0, "2024-02-01": 80.0}


def test_sampled_profile_is_within_three_points(spark, data_root):
    import os

    tables_dir = os.path.join(data_root, "sf0.1")
    exact = _scores(quality_jobs.quality_profile(spark, tables_dir))
    sampled = _scores(quality_jobs.sampled_quality_profile(spark, tables_dir))
    sizes = {"fct_transactions": 804000, "dim_item": 1206, "dim_time": 17547}
    for metric, value in exact.items():
        table = next(t for t in sizes if metric.startswith(t))
        if metric.endswith("schema_validity"):
            assert sampled[metric] == value
        elif sizes[table] >= 10_000:
            assert abs(sampled[metric] - value) <= 3.0, metric


ORACLE_CASES = [
    (quality_jobs.schema_scores, quality_jobs.SCHEMA_SCORES_SQL),
    (quality_jobs.completeness_scores, quality_jobs.COMPLETENESS_SCORES_SQL),
    (quality_jobs.positivity_scores, quality_jobs.POSITIVITY_SCORES_SQL),
    (quality_jobs.quality_profile, quality_jobs.QUALITY_PROFILE_SQL),
    (quality_jobs.recorded_failures, quality_jobs.RECORDED_FAILURES_SQL),
    (quality_jobs.latest_recorded_scores, quality_jobs.LATEST_RECORDED_SCORES_SQL),
    (quality_jobs.gate_history, quality_jobs.GATE_HISTORY_SQL),
    (quality_jobs.score_trend, quality_jobs.SCORE_TREND_SQL),
    (quality_jobs.full_star_profile, quality_jobs.FULL_STAR_PROFILE_SQL),
    (quality_jobs.gate_verdict, quality_jobs.GATE_VERDICT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sql, sf001))


def test_gate_verdict_on_the_tables(spark, sf001):
    rows = {r["table_name"]: r for r in quality_jobs.gate_verdict(spark, sf001).collect()}
    exact = _scores(quality_jobs.quality_profile(spark, sf001))
    failing = sorted(m for m, v in exact.items() if v < 90)
    verdict = "fail" if failing else "pass"
    counts = duckdb_rows(
        "SELECT (SELECT count(*) FROM fct_transactions), (SELECT count(*) FROM dim_item), "
        "(SELECT count(*) FROM dim_time)",
        sf001,
    )[0]
    for name, n in zip(schemas.EXTRACTED_TABLES, counts):
        assert rows[name]["verdict"] == verdict
        assert list(rows[name]["failed_metrics"]) == failing
        assert rows[name]["published_rows"] == (n if verdict == "pass" else 0)


def test_narrow_scores_read_only_what_they_need(spark, sf001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan(quality_jobs.schema_scores(spark, sf001))
    positivity = quality_jobs.positivity_scores(spark, sf001)
    assert not any("dim_time" in f for f in positivity.inputFiles())
    assert "customer_key" not in plan(positivity)


def test_a_metric_recorded_for_two_tables_counts_once(spark):
    rows = [("d", "t", "m", 95.0), ("d", "u", "m", 95.0)]
    hist = spark.createDataFrame(rows, "dag_id string, table_name string, metric string, value float").withColumn(
        "processed_at", F.to_timestamp(F.lit("2024-01-31 12:00:00"))
    )
    assert quality_jobs.attempts_per_day(hist, expected_metrics=2).first()["last_passed"] is False
    assert quality_jobs.attempts_per_day(hist, expected_metrics=1).first()["last_passed"] is True
