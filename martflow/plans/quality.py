"""Quality jobs: scores, the publish gate, and analysis of the score history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow import schemas
from martflow.functions.dates import utc_date
from martflow.operators import quality
from martflow.plans.pipeline import RunSettings, extract_step
from martflow.session import new_work_dir
from martflow.sources.snapshots import read_snapshot
from martflow.sources.tables import read_table, read_tables
from martflow.sources.warehouse import METRICS, Warehouse

GATE_RUN_DATE = "2026-01-01"
GATE_RUN_TIME = 1767225600


def _extracted(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, schemas.EXTRACTED_TABLES)


def _scores_of(spark: SparkSession, tables_dir: str, **kinds: bool) -> DataFrame:
    rules = quality.only(quality.RETAIL_RULES, **kinds)
    return quality.profile(read_tables(spark, tables_dir, rules), rules)


def schema_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each source table has exactly the expected column names."""
    return quality.schema_scores(_extracted(spark, tables_dir), quality.RETAIL_RULES)


def completeness_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of rows with a value in each required column."""
    return _scores_of(spark, tables_dir, not_null=True)


def positivity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of rows whose measure is strictly above zero."""
    return _scores_of(spark, tables_dir, positive=True)


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 18 scores of the three source tables in one long table."""
    return quality.profile(_extracted(spark, tables_dir), quality.RETAIL_RULES)


def sampled_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 scores estimated from a 10% Bernoulli sample of each table."""
    return quality.sampled_profile(_extracted(spark, tables_dir), quality.RETAIL_RULES, fraction=0.1)


def full_star_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of every column of the six star tables, plus positivity
    of every price and quantity."""
    tables = read_tables(spark, tables_dir, schemas.STAR_TABLES)
    return quality.profile(tables, quality.all_column_rules(tables, quality.RETAIL_POSITIVE))


def recorded_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded scores below the passing threshold of 90."""
    return quality.failed_metrics(read_table(spark, tables_dir, "dq_metrics"))


def gate_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the publish gate on the three source tables.

    One row per table: the verdict (same on all rows), the sorted failing
    metrics, and the rows published (the full table on pass, 0 on fail).
    Publishing is all or nothing: on fail no snapshot is written."""
    tables = _extracted(spark, tables_dir)
    work = new_work_dir(spark, "quality-gate")
    warehouse = Warehouse(spark, f"{work}/warehouse")
    run = RunSettings(GATE_RUN_DATE, GATE_RUN_TIME, f"{work}/staging")
    try:
        extract_step(spark, tables, warehouse, run)
    except quality.QualityGateError as failure:
        failing = sorted(m for _, m, _ in failure.failures)
        recorded = warehouse.read(METRICS).where(F.col("processed_at") == F.timestamp_seconds(F.lit(GATE_RUN_TIME)))
        return recorded.select("table_name").distinct().select(
            "table_name",
            F.lit("fail").alias("verdict"),
            F.array(*[F.lit(m) for m in failing]).cast("array<string>").alias("failed_metrics"),
            F.lit(0).cast("bigint").alias("published_rows"),
        )
    parts = [
        read_snapshot(spark, run.snapshot_root, name, run.run_date).agg(
            F.count(F.lit(1)).alias("published_rows")
        ).select(
            F.lit(name).alias("table_name"),
            F.lit("pass").alias("verdict"),
            F.array().cast("array<string>").alias("failed_metrics"),
            "published_rows",
        )
        for name in schemas.EXTRACTED_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# The recorded score history.

HISTORY_KEYS = ("dag_id", "table_name", "metric")
EXPECTED_METRICS = sum(
    int(r.check_schema) + len(r.not_null) + len(r.positive) for r in quality.RETAIL_RULES.values()
)


def latest_scores(history: DataFrame) -> DataFrame:
    """Per (job, table, metric): value and time of the latest record; the
    highest value when several share that time."""
    newest = F.max(F.struct("processed_at", "value")).alias("_newest")
    return history.groupBy(*HISTORY_KEYS).agg(newest).select(
        *HISTORY_KEYS, F.col("_newest.value").alias("value"), F.col("_newest.processed_at").alias("processed_at")
    )


def attempts_per_day(
    history: DataFrame,
    threshold: float = quality.DEFAULT_THRESHOLD,
    expected_metrics: int = EXPECTED_METRICS,
) -> DataFrame:
    """Per (job, UTC day): attempts, failed attempts, and whether the last
    attempt recorded every metric with none below the threshold. An attempt
    is a distinct (job, write time); exact repeats do not change any count."""
    attempts = history.groupBy("dag_id", "processed_at").agg(
        F.count_distinct("metric").alias("_metrics"),
        F.count_if(F.col("value") < F.lit(threshold)).alias("_failing"),
    )
    passed = (F.col("_metrics") == F.lit(expected_metrics)) & (F.col("_failing") == 0)
    per_day = attempts.groupBy("dag_id", utc_date("processed_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("_failing") > 0).alias("failed_attempts"),
        F.max(F.struct("processed_at", passed.alias("passed"))).alias("_last"),
    )
    return per_day.select(
        "dag_id", "run_date", "attempts", "failed_attempts", F.col("_last.passed").alias("last_passed")
    )


def monthly_trend(history: DataFrame) -> DataFrame:
    """Per (table, metric, UTC month): lowest and mean score over distinct rows."""
    month = F.trunc(utc_date("processed_at"), "month").alias("month")
    return (
        history.dropDuplicates()
        .groupBy("table_name", "metric", month)
        .agg(
            F.min("value").cast("double").alias("min_value"),
            F.avg(F.col("value").cast("double")).alias("mean_value"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def latest_recorded_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest recorded score of each metric for each job."""
    return latest_scores(read_table(spark, tables_dir, "dq_metrics"))


def gate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and day, attempts and whether the last attempt passed."""
    return attempts_per_day(read_table(spark, tables_dir, "dq_metrics"))


def score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lowest and mean score of every quality metric."""
    return monthly_trend(read_table(spark, tables_dir, "dq_metrics"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

def _row_rule_sql(table: str, rules: quality.TableRules) -> str:
    parts = []
    if rules.check_schema:
        parts.append(f"SELECT '{table}' AS table_name, '{table}_schema_validity' AS metric, 100.0::DOUBLE AS value")
    for c in rules.not_null:
        parts.append(
            f"SELECT '{table}', '{table}_null_{c}', coalesce(count(\"{c}\")::DOUBLE / nullif(count(*), 0) * 100, 0.0) FROM {table}"
        )
    for c in rules.positive:
        parts.append(
            f"SELECT '{table}', '{table}_negative_{c}', coalesce((count(*) FILTER (WHERE \"{c}\" > 0))::DOUBLE / nullif(count(*), 0) * 100, 0.0) FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_row_rule_sql(t, r) for t, r in quality.RETAIL_RULES.items())

SCHEMA_SCORES_SQL = f"SELECT * FROM ({QUALITY_PROFILE_SQL}) WHERE metric LIKE '%_schema_validity'"
COMPLETENESS_SCORES_SQL = f"SELECT * FROM ({QUALITY_PROFILE_SQL}) WHERE metric LIKE '%\\_null\\_%' ESCAPE '\\'"
POSITIVITY_SCORES_SQL = f"SELECT * FROM ({QUALITY_PROFILE_SQL}) WHERE metric LIKE '%\\_negative\\_%' ESCAPE '\\'"

RECORDED_FAILURES_SQL = "SELECT * FROM dq_metrics WHERE value < 90"

LATEST_RECORDED_SCORES_SQL = """
SELECT dag_id, table_name, metric, max(value) AS value, processed_at
FROM dq_metrics m
WHERE processed_at = (SELECT max(processed_at) FROM dq_metrics x
                      WHERE x.dag_id = m.dag_id AND x.table_name = m.table_name AND x.metric = m.metric)
GROUP BY dag_id, table_name, metric, processed_at
"""

GATE_HISTORY_SQL = """
WITH attempts AS (
  SELECT dag_id, processed_at,
         count(DISTINCT metric) AS n_metrics,
         count(*) FILTER (WHERE value < 90) AS failing
  FROM dq_metrics GROUP BY dag_id, processed_at
), ranked AS (
  SELECT *, CAST(timezone('UTC', processed_at) AS DATE) AS run_date,
         row_number() OVER (PARTITION BY dag_id, CAST(timezone('UTC', processed_at) AS DATE)
                            ORDER BY processed_at DESC) AS rn
  FROM attempts
)
SELECT dag_id, run_date, count(*)::BIGINT AS attempts,
       (count(*) FILTER (WHERE failing > 0))::BIGINT AS failed_attempts,
       bool_or(rn = 1 AND n_metrics = 18 AND failing = 0) AS last_passed
FROM ranked GROUP BY dag_id, run_date
"""

SCORE_TREND_SQL = """
SELECT table_name, metric,
       CAST(date_trunc('month', CAST(timezone('UTC', processed_at) AS DATE)) AS DATE) AS month,
       min(value)::DOUBLE AS min_value, avg(value::DOUBLE) AS mean_value, count(*)::BIGINT AS rows
FROM (SELECT DISTINCT * FROM dq_metrics) d
GROUP BY ALL
"""


def _all_columns_sql() -> str:
    parts = []
    for table, schema in schemas.STAR_TABLES.items():
        rules = quality.TableRules(
            columns=tuple(schema.names),
            not_null=tuple(schema.names),
            positive=quality.RETAIL_POSITIVE.get(table, ()),
            check_schema=False,
        )
        parts.append(_row_rule_sql(table, rules))
    return "\nUNION ALL\n".join(parts)


FULL_STAR_PROFILE_SQL = _all_columns_sql()

GATE_VERDICT_SQL = f"""
WITH scores AS ({QUALITY_PROFILE_SQL}),
failing AS (SELECT coalesce(list(metric ORDER BY metric) FILTER (WHERE value < 90), []) AS names FROM scores),
sizes AS (
  SELECT 'fct_transactions' AS table_name, count(*) AS n FROM fct_transactions
  UNION ALL SELECT 'dim_item', count(*) FROM dim_item
  UNION ALL SELECT 'dim_time', count(*) FROM dim_time
)
SELECT s.table_name,
       CASE WHEN len(f.names) = 0 THEN 'pass' ELSE 'fail' END AS verdict,
       f.names AS failed_metrics,
       (CASE WHEN len(f.names) = 0 THEN s.n ELSE 0 END)::BIGINT AS published_rows
FROM sizes s, failing f
"""
