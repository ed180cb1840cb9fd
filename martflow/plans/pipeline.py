"""The daily job: extract with quality gate, summary, warehouse load.

Three steps, run in order for one run date; a failed step stops the rest:

1. ``extract_step``: score the source tables (one scan each), append the
   scores to the metric history *before* the gate, then stage a full
   snapshot of every table under the run date only if every score passes.
2. ``transform_step``: build the daily summary from the staged snapshots of
   the run date alone (the sources are not read again) and stage it too.
3. ``load_step``: stamp the summary, append it to the staging log, promote
   only this batch into production, and store production in key order.

Every write is keyed by run date or load, so rerunning a date after a stop at
any step replaces that date's snapshots and publishes the same values.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow import schemas
from martflow.functions.sink import conform_to_sink, stamp_rows
from martflow.operators import latest, quality, star
from martflow.session import shared_dir
from martflow.sources.snapshots import read_snapshot, write_snapshot
from martflow.sources.warehouse import METRICS, PRODUCTION, STAGING, Warehouse

SUMMARY_TABLE = "daily_transaction_summary"
DEFAULT_DAG_ID = "retail_daily_summary"


@dataclass(frozen=True)
class RunSettings:
    """Where and when one daily run writes."""

    run_date: str
    run_time_epoch: int
    snapshot_root: str
    dag_id: str = DEFAULT_DAG_ID
    threshold: float = quality.DEFAULT_THRESHOLD


def processed_at(run_time_epoch: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(run_time_epoch, tz=datetime.timezone.utc)


def record_metrics(
    warehouse: Warehouse, metrics: DataFrame, dag_id: str, run_time_epoch: int
) -> None:
    """Append one history row per score with job id and write time."""
    stamped = metrics.withColumns(
        {
            "dag_id": F.lit(dag_id),
            "processed_at": F.timestamp_seconds(F.lit(run_time_epoch)),
        }
    )
    warehouse.append(METRICS, stamped)


def extract_step(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: Warehouse,
    run: RunSettings,
    rules: dict[str, quality.TableRules] = quality.RETAIL_RULES,
) -> DataFrame:
    """Score, record, gate, stage. Returns the scores; raises
    ``QualityGateError`` (after recording) if any score is below the threshold,
    in which case no table is staged."""
    shared_dir(spark)
    metrics = quality.profile(tables, rules).checkpoint(eager=True)
    warehouse.ensure()
    record_metrics(warehouse, metrics, run.dag_id, run.run_time_epoch)
    quality.gate(metrics, run.threshold)
    for name in rules:
        write_snapshot(tables[name], run.snapshot_root, name, run.run_date)
    return metrics


def transform_step(spark: SparkSession, run: RunSettings) -> DataFrame:
    """The daily summary from the run date's snapshots, staged under the run date."""
    fact, items, hours = (
        read_snapshot(spark, run.snapshot_root, name, run.run_date)
        for name in schemas.EXTRACTED_TABLES
    )
    write_snapshot(star.daily_summary(fact, items, hours), run.snapshot_root, SUMMARY_TABLE, run.run_date)
    return read_snapshot(spark, run.snapshot_root, SUMMARY_TABLE, run.run_date)


def stage_batch(warehouse: Warehouse, summary: DataFrame, run_time_epoch: int) -> int:
    """Append the stamped, sink-typed summary to the staging log; returns its
    ``load_seq``. Appends never replace existing rows."""
    warehouse.ensure()
    load_seq = warehouse.next_load_seq()
    batch = stamp_rows(conform_to_sink(summary), run_time_epoch).withColumn(
        "load_seq", F.lit(load_seq).cast("bigint")
    )
    warehouse.append(STAGING, batch)
    return load_seq


def promote_batch(warehouse: Warehouse, load_seq: int) -> DataFrame:
    """Merge only the staged batch ``load_seq`` into production. Rows staged by
    an attempt that stopped before this point never take part."""
    batch = warehouse.read(STAGING).where(F.col("load_seq") == F.lit(load_seq))
    warehouse.publish(latest.upsert(warehouse.read(PRODUCTION), batch), load_seq)
    return warehouse.read(PRODUCTION)


def load_step(warehouse: Warehouse, summary: DataFrame, run_time_epoch: int) -> DataFrame:
    """Stage the batch, then promote it; returns production."""
    return promote_batch(warehouse, stage_batch(warehouse, summary, run_time_epoch))


def restore_warehouse(warehouse: Warehouse, staged_loads: DataFrame) -> None:
    """Start a warehouse from an existing staging extract: the loads become
    the staging log, and production the newest row per key of them all."""
    warehouse.ensure()
    warehouse.append(STAGING, staged_loads)
    warehouse.publish(latest.latest_per_key(warehouse.read(STAGING)), warehouse.next_load_seq() - 1)


def run_daily(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: Warehouse,
    run: RunSettings,
) -> DataFrame:
    """Extract, transform and load for one run date; returns production.
    A failed quality gate raises after the scores are recorded, and nothing
    later runs."""
    extract_step(spark, tables, warehouse, run)
    summary = transform_step(spark, run)
    return load_step(warehouse, summary, run.run_time_epoch)
