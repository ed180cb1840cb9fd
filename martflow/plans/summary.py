"""The daily transaction summary and its building steps, as jobs over a
folder of star tables.

The SQL constants state the same results in plain SQL over views named after
the tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import date_from_parts as date_of_parts
from martflow.functions.labels import (
    clean_category,
    collapse_separator,
    strip_list_marker,
    trim_spaces,
)
from martflow.operators import star
from martflow.sources.tables import read_table


def _star(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "fct_transactions"),
        read_table(spark, tables_dir, "dim_item"),
        read_table(spark, tables_dir, "dim_time"),
    )


def daily_transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, units sold and distinct customers per day and cleaned
    item category, from the sales star."""
    return star.daily_summary(*_star(spark, tables_dir))


def sales_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined star reduced to the summary's five input columns."""
    return star.project_sales(*_star(spark, tables_dir))


def revenue_and_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue and units per day and cleaned category."""
    return star.grouped_sums(star.project_sales(*_star(spark, tables_dir)))


def customers_per_day_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct customers per day and cleaned category."""
    return star.grouped_distinct_customers(star.project_sales(*_star(spark, tables_dir)))


def lines_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines with item attributes (left join)."""
    fact, items, _ = _star(spark, tables_dir)
    return star.join_item(fact, items)


def lines_with_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines with calendar attributes (left join)."""
    fact, _, hours = _star(spark, tables_dir)
    return star.join_time(fact, hours)


def lines_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines whose customer key has a value (empty strings count)."""
    fact = read_table(spark, tables_dir, "fct_transactions")
    return fact.where(F.col("customer_key").isNotNull())


def lines_with_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines whose quantity is strictly above zero."""
    fact = read_table(spark, tables_dir, "fct_transactions")
    return fact.where(F.col("quantity") > 0)


def item_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned category of every item row, beside its raw label."""
    items = read_table(spark, tables_dir, "dim_item")
    return items.select("item_key", "desc", clean_category("desc").alias("item_category"))


def _label_step(spark: SparkSession, tables_dir: str, step) -> DataFrame:
    items = read_table(spark, tables_dir, "dim_item")
    return items.select("item_key", "desc", step("desc").alias("label"))


def labels_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw labels without outer ASCII spaces."""
    return _label_step(spark, tables_dir, trim_spaces)


def labels_without_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw labels without one leading list marker."""
    return _label_step(spark, tables_dir, strip_list_marker)


def labels_with_collapsed_separator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw labels with each space-hyphen-space made one space."""
    return _label_step(spark, tables_dir, collapse_separator)


def hour_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date of each hour row, from its year, month and day."""
    hours = read_table(spark, tables_dir, "dim_time")
    return hours.select("time_key", date_of_parts("year", "month", "day").alias("transaction_date"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over views named after the tables.

CLEAN_CATEGORY_SQL_EXPR = (
    "replace(regexp_replace(trim(\"desc\", ' '), '(?s)^[a-z]. ', ''), ' - ', ' ')"
)
DATE_OF_PARTS_SQL_EXPR = "try(make_date(year, month, day))"

SALES_PROJECTION_SQL = f"""
SELECT {DATE_OF_PARTS_SQL_EXPR} AS transaction_date, f.quantity, f.total_price,
       f.customer_key, {CLEAN_CATEGORY_SQL_EXPR} AS item_category
FROM fct_transactions f
LEFT JOIN dim_item i ON f.item_key = i.item_key
LEFT JOIN dim_time t ON f.time_key = t.time_key
"""

DAILY_SUMMARY_SQL = f"""
SELECT transaction_date, item_category,
       CAST(sum(total_price) AS BIGINT) AS total_transaction_value,
       CAST(sum(quantity) AS BIGINT) AS total_goods_sold,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS count_transacting_customer
FROM ({SALES_PROJECTION_SQL}) s
GROUP BY transaction_date, item_category
"""

REVENUE_AND_UNITS_SQL = f"""
SELECT transaction_date, item_category,
       CAST(sum(total_price) AS BIGINT) AS total_transaction_value,
       CAST(sum(quantity) AS BIGINT) AS total_goods_sold
FROM ({SALES_PROJECTION_SQL}) s
GROUP BY transaction_date, item_category
"""

CUSTOMERS_PER_DAY_CATEGORY_SQL = f"""
SELECT transaction_date, item_category,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS count_transacting_customer
FROM ({SALES_PROJECTION_SQL}) s
GROUP BY transaction_date, item_category
"""

LINES_WITH_ITEMS_SQL = """
SELECT f.payment_key, f.customer_key, f.time_key, f.item_key, f.store_key, f.quantity,
       f.unit, f.unit_price, f.total_price, i.item_name, i."desc",
       i.unit_price AS item_unit_price, i.man_country, i.supplier, i.unit AS item_unit
FROM fct_transactions f LEFT JOIN dim_item i ON f.item_key = i.item_key
"""

LINES_WITH_HOURS_SQL = """
SELECT f.*, t."date", t.hour, t.day, t.week, t.month, t.quarter, t.year
FROM fct_transactions f LEFT JOIN dim_time t ON f.time_key = t.time_key
"""

LINES_WITH_CUSTOMER_SQL = "SELECT * FROM fct_transactions WHERE customer_key IS NOT NULL"

LINES_WITH_POSITIVE_QUANTITY_SQL = "SELECT * FROM fct_transactions WHERE quantity > 0"

ITEM_CATEGORIES_SQL = (
    f'SELECT item_key, "desc", {CLEAN_CATEGORY_SQL_EXPR} AS item_category FROM dim_item'
)

LABELS_TRIMMED_SQL = "SELECT item_key, \"desc\", trim(\"desc\", ' ') AS label FROM dim_item"

LABELS_WITHOUT_MARKER_SQL = (
    "SELECT item_key, \"desc\", regexp_replace(\"desc\", '(?s)^[a-z]. ', '') AS label FROM dim_item"
)

LABELS_WITH_COLLAPSED_SEPARATOR_SQL = (
    "SELECT item_key, \"desc\", replace(\"desc\", ' - ', ' ') AS label FROM dim_item"
)

HOUR_DATES_SQL = f"SELECT time_key, {DATE_OF_PARTS_SQL_EXPR} AS transaction_date FROM dim_time"
