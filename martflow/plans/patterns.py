"""Jobs that look for structure in the mart: columns that determine others, items
and categories bought together or in order, and a storage layout that follows
the filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import dependencies, itemsets, sequences
from martflow.operators.star import hour_dates, project_sales
from martflow.plans.summary import DATE_OF_PARTS_SQL_EXPR
from martflow.session import bounded_broadcast
from martflow.sources import layout
from martflow.sources.tables import read_table, read_tables

DIMENSIONS = ("dim_item", "dim_time", "dim_customer", "dim_payment", "dim_store")
# The key under which all customers without an account buy.
WALK_IN = "C000000000000"
CLUSTER_COLUMNS = ["store_key", "item_key", "transaction_date"]


def dimension_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of a dimension determine others, and how many rows break the rule."""
    return dependencies.table_dependencies(read_tables(spark, tables_dir, DIMENSIONS))[0]


def categories_bought_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item categories that a quarter of the customers buy in the same order."""
    star = [read_table(spark, tables_dir, t) for t in ("fct_transactions", "dim_item", "dim_time")]
    return sequences.frequent_sequences(project_sales(*star))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more items that known customers repeatedly buy on one day."""
    fact, hours, customers = (read_table(spark, tables_dir, t) for t in ("fct_transactions", "dim_time", "dim_customer"))
    known = customers.where(F.col("customer_key") != WALK_IN).select("customer_key").distinct()
    lines = fact.select("customer_key", "time_key", "item_key").where(F.col("customer_key") != WALK_IN)
    dated = lines.join(bounded_broadcast(hour_dates(hours)), "time_key")
    return itemsets.frequent_item_sets(dated.join(bounded_broadcast(known), "customer_key", "left_semi"))


def clustered_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sales so that a filter on store, item or day skips most files, and
    list the files with the range of each column."""
    fact, hours = (read_table(spark, tables_dir, t) for t in ("fct_transactions", "dim_time"))
    days = hour_dates(hours).dropna().groupBy("time_key").agg(F.min("transaction_date").alias("transaction_date"))
    lines = fact.join(bounded_broadcast(days), "time_key", "left").select(*fact.columns, "transaction_date")
    path = layout.write_clustered(lines, CLUSTER_COLUMNS)
    return layout.file_ranges(spark.read.schema(lines.schema).parquet(path), CLUSTER_COLUMNS)


# ---------------------------------------------------------------------------
# What the item sets are made of, in SQL (DuckDB dialect).

BASKET_ITEMS_SQL = f"""
SELECT DISTINCT customer_key, {DATE_OF_PARTS_SQL_EXPR} AS transaction_date, item_key
FROM fct_transactions JOIN dim_time USING (time_key)
WHERE item_key IS NOT NULL AND {DATE_OF_PARTS_SQL_EXPR} IS NOT NULL AND customer_key <> '{WALK_IN}'
  AND customer_key IN (SELECT customer_key FROM dim_customer)
"""
