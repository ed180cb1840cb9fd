"""Daily-run jobs over a folder of star tables: the validated extract, the
whole run, a rerun after a stop, a resume from snapshots, and the snapshot
store itself. Each run writes into a fresh folder under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow import schemas
from martflow.operators import quality
from martflow.plans.quality import QUALITY_PROFILE_SQL
from martflow.plans.summary import DAILY_SUMMARY_SQL
from martflow.plans.warehouse import NEWEST_PER_KEY_SQL, PUBLISHED_PRODUCTION_SQL
from martflow.plans.pipeline import (
    RunSettings,
    extract_step,
    restore_warehouse,
    run_daily,
    stage_batch,
    transform_step,
)
from martflow.session import new_work_dir
from martflow.sources.snapshots import read_snapshot, write_snapshot
from martflow.sources.tables import read_table, read_tables
from martflow.sources.warehouse import PRODUCTION, Warehouse

RUN_DATE = "2026-01-01"
RUN_TIME = 1767225600  # 2026-01-01 00:00:00 UTC
SNAPSHOT_DATE = "2025-01-01"


def _extracted(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, schemas.EXTRACTED_TABLES)


def _fresh_run(spark: SparkSession, name: str, run_date: str = RUN_DATE, run_time: int = RUN_TIME):
    work = new_work_dir(spark, name)
    return Warehouse(spark, f"{work}/warehouse"), RunSettings(run_date, run_time, f"{work}/staging")


def scored_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the three source tables, record the scores, and stage snapshots
    under the run date only if every score is at least 90. Returns the 18
    scores whether or not the gate passed (a failure stages nothing)."""
    warehouse, run = _fresh_run(spark, "extract")
    try:
        return extract_step(spark, _extracted(spark, tables_dir), warehouse, run)
    except quality.QualityGateError as failure:
        return failure.metrics


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract with gate, summary and upsert for one run date, on a warehouse
    whose staging already holds the given loads. Returns production after the
    run; if the gate fails, production is the existing loads' newest rows."""
    warehouse, run = _fresh_run(spark, "daily-run")
    restore_warehouse(warehouse, read_table(spark, tables_dir, "summary_staging"))
    try:
        run_daily(spark, _extracted(spark, tables_dir), warehouse, run)
    except quality.QualityGateError:
        pass
    return warehouse.read(PRODUCTION)


def rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first attempt stops after staging its batch (before promotion); a
    full rerun of the same date an hour later completes. Production values
    equal those of one clean run."""
    warehouse, run = _fresh_run(spark, "rerun")
    restore_warehouse(warehouse, read_table(spark, tables_dir, "summary_staging"))
    tables = _extracted(spark, tables_dir)
    try:
        extract_step(spark, tables, warehouse, run)
        stage_batch(warehouse, transform_step(spark, run), run.run_time_epoch)
    except quality.QualityGateError:
        pass
    rerun = RunSettings(run.run_date, run.run_time_epoch + 3600, run.snapshot_root)
    try:
        run_daily(spark, tables, warehouse, rerun)
    except quality.QualityGateError:
        pass
    return warehouse.read(PRODUCTION).drop("updated_at", "load_seq")


def resumed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary built from the run date's staged snapshots alone, and staged
    under that date, as a run does that resumes after its extract."""
    _, run = _fresh_run(spark, "resume")
    for name, df in _extracted(spark, tables_dir).items():
        write_snapshot(df, run.snapshot_root, name, run.run_date)
    return transform_step(spark, run)


def staged_snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write full snapshots of the three tables under 2025-01-01, and report
    rows and columns read back."""
    root = new_work_dir(spark, "snapshots")
    for name, df in _extracted(spark, tables_dir).items():
        write_snapshot(df, root, name, SNAPSHOT_DATE)
    parts = []
    for name in schemas.EXTRACTED_TABLES:
        snap = read_snapshot(spark, root, name, SNAPSHOT_DATE)
        parts.append(
            snap.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(snap.columns)).alias("columns")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact as staged under 2025-01-01, read back from that date's
    folder alone."""
    root = new_work_dir(spark, "fact-snapshot")
    write_snapshot(read_table(spark, tables_dir, "fct_transactions"), root, "fct_transactions", SNAPSHOT_DATE)
    return read_snapshot(spark, root, "fct_transactions", SNAPSHOT_DATE)


# ---------------------------------------------------------------------------
# SQL for the jobs whose result is fixed by the tables.

SCORED_EXTRACT_SQL = QUALITY_PROFILE_SQL
RESUMED_SUMMARY_SQL = DAILY_SUMMARY_SQL

_GATE_PASSES_SQL = f"(SELECT min(value) >= 90 FROM ({QUALITY_PROFILE_SQL}))"

END_TO_END_RUN_SQL = f"""
SELECT * FROM ({PUBLISHED_PRODUCTION_SQL}) WHERE {_GATE_PASSES_SQL}
UNION ALL
SELECT * FROM ({NEWEST_PER_KEY_SQL}) WHERE NOT {_GATE_PASSES_SQL}
"""

RERUN_AFTER_STOP_SQL = f"""
SELECT transaction_date, item_category, total_transaction_value, total_goods_sold,
       count_transacting_customer
FROM ({END_TO_END_RUN_SQL})
"""

STAGED_SNAPSHOT_SIZES_SQL = """
SELECT 'fct_transactions' AS table_name, count(*)::BIGINT AS rows, 9 AS columns FROM fct_transactions
UNION ALL SELECT 'dim_item', count(*)::BIGINT, 7 FROM dim_item
UNION ALL SELECT 'dim_time', count(*)::BIGINT, 8 FROM dim_time
"""

FACT_SNAPSHOT_SQL = "SELECT * FROM fct_transactions"
