"""Warehouse tables on Parquet folders.

Three tables in three namespaces, as folders ``{root}/{namespace}/{table}``:

* ``data_quality.dq_metrics``: append-only history of quality scores.
* ``intermediate.daily_transaction_summary_stg``: append-only log of every
  summary load, stamped with ``updated_at`` (epoch seconds) and ``load_seq``.
* ``datamart.daily_transaction_summary``: production, one row per
  ``(transaction_date, item_category)``, the newest version winning.

Each load writes the production state that follows from it as a version of its
own, ``vN`` for ``load_seq`` N, in key order: the previous version plus the
load's batch. Readers take the newest version whose write committed, so they
never see a partial state, and a load that stops while writing leaves no trace.

The tables also have names in the session's catalog
(``datamart.daily_transaction_summary`` and so on) that point to these folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow import schemas
from martflow.sources.fs import committed_versions

METRICS = ("data_quality", "dq_metrics")
STAGING = ("intermediate", "daily_transaction_summary_stg")
PRODUCTION = ("datamart", "daily_transaction_summary")

WAREHOUSE_TABLES: dict[tuple[str, str], StructType] = {
    METRICS: schemas.DQ_METRICS,
    STAGING: schemas.SINK_SUMMARY,
    PRODUCTION: schemas.SINK_SUMMARY,
}

# Storage order of each table: readers can skip row groups by key range.
SORT_KEYS: dict[tuple[str, str], tuple[str, ...]] = {
    METRICS: ("dag_id", "table_name", "processed_at"),
    STAGING: schemas.SUMMARY_KEYS,
    PRODUCTION: schemas.SUMMARY_KEYS,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; missing columns are an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for sink: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def key_ordered(df: DataFrame, keys) -> DataFrame:
    """Rows range-partitioned and sorted by ``keys``: partition i holds the
    i-th key range, so files written in partition order are in key order."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


class Warehouse:
    """The warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: tuple[str, str]) -> str:
        namespace, name = table
        return f"{self.root}/{namespace}/{name}"

    def _stored_at(self, table: tuple[str, str]) -> str:
        if table != PRODUCTION:
            return self.path(table)
        return f"{self.path(table)}/v{committed_versions(self.spark, self.path(table))[-1]}"

    def ensure(self) -> None:
        """Create every namespace and table that is absent, the tables empty and
        typed; an existing table and its rows are left as they are."""
        for table, schema in WAREHOUSE_TABLES.items():
            empty = self.spark.createDataFrame([], schema)
            if table != PRODUCTION:
                empty.write.mode("ignore").parquet(self.path(table))
            elif not committed_versions(self.spark, self.path(table)):
                empty.write.mode("overwrite").parquet(f"{self.path(table)}/v0")
            self._name(table)

    def _name(self, table: tuple[str, str]) -> None:
        """Point the table's name in the catalog to its folder, with the columns stored there."""
        namespace, name = table
        place = self._stored_at(table).replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` USING parquet LOCATION '{place}'")
        self.spark.sql(f"ALTER TABLE `{namespace}`.`{name}` SET LOCATION '{place}'")
        self.spark.catalog.refreshTable(f"`{namespace}`.`{name}`")

    def stored_columns(self, table: tuple[str, str]) -> StructType:
        """The table's columns as its files hold them."""
        return self.spark.read.parquet(self._stored_at(table)).schema

    def read(self, table: tuple[str, str]) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_TABLES[table]).parquet(self._stored_at(table))

    def append(self, table: tuple[str, str], df: DataFrame) -> None:
        """Append rows (never replacing any), sorted by the table's keys."""
        rows = conform(df, WAREHOUSE_TABLES[table]).sortWithinPartitions(*SORT_KEYS[table])
        rows.write.mode("append").parquet(self.path(table))

    def next_load_seq(self) -> int:
        """1 + the highest ``load_seq`` in staging (1 for an empty staging)."""
        top = self.read(STAGING).agg(F.max("load_seq")).first()[0]
        return 1 if top is None else int(top) + 1

    def publish(self, rows: DataFrame, load_seq: int) -> None:
        """Store ``rows`` in key order as the production state after ``load_seq``."""
        ordered = key_ordered(conform(rows, schemas.SINK_SUMMARY), SORT_KEYS[PRODUCTION])
        ordered.write.mode("overwrite").parquet(f"{self.path(PRODUCTION)}/v{load_seq}")
        self._name(PRODUCTION)
