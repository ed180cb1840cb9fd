"""Analytic jobs: summaries by store division and payment type, customer
totals, leading items and categories, moving averages, monthly rollup,
outlier days, and approximate answers at lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow import schemas
from martflow.operators import analytics, star, together
from martflow.plans.summary import (
    CLEAN_CATEGORY_SQL_EXPR,
    DAILY_SUMMARY_SQL,
    SALES_PROJECTION_SQL,
)
from martflow.session import bounded_broadcast
from martflow.sources.tables import read_table, read_tables


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, schemas.EXTRACTED_TABLES)
    return star.daily_summary(t["fct_transactions"], t["dim_item"], t["dim_time"])


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, schemas.EXTRACTED_TABLES)
    return star.project_sales(t["fct_transactions"], t["dim_item"], t["dim_time"])


def daily_by_store_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, units and distinct customers per store division."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_time", "dim_store"))
    return analytics.summary_by_attribute(
        t["fct_transactions"], t["dim_time"], t["dim_store"], "store_key", "division"
    )


def daily_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, units and distinct customers per payment type."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_time", "dim_payment"))
    return analytics.summary_by_attribute(
        t["fct_transactions"], t["dim_time"], t["dim_payment"], "payment_key", "trans_type"
    )


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime lines, revenue, units and active days per customer."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_time"))
    return analytics.customer_totals(t["fct_transactions"], t["dim_time"])


def top_revenue_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 items with the highest total revenue."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_item"))
    return analytics.top_items_by_revenue(t["fct_transactions"], t["dim_item"], 20)


def top_unit_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 items with the most units sold."""
    return analytics.top_units(read_table(spark, tables_dir, "fct_transactions"), 20)


def leading_categories_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three leading categories by revenue on each day."""
    return analytics.leading_categories(_summary(spark, tables_dir), 3)


def category_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing average of daily revenue per category."""
    return analytics.trailing_average(_summary(spark, tables_dir), 7)


def category_outlier_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-days whose revenue departs sharply from the recent norm."""
    return analytics.outlier_days(_summary(spark, tables_dir))


def monthly_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and customers by year, month and category, with subtotals."""
    return analytics.monthly_rollup(_sales(spark, tables_dir))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per day and cleaned category."""
    return analytics.approx_customers(_sales(spark, tables_dir))


def line_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per category."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_item"))
    lines = t["fct_transactions"].select("item_key", "total_price").join(
        bounded_broadcast(star.item_categories(t["dim_item"])), "item_key", "left"
    )
    return analytics.line_value_quantiles(lines)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), where the result is exact.

_DATE = "try(make_date(t.year, t.month, t.day))"


def _by_attribute_sql(dim: str, key: str, attribute: str) -> str:
    return f"""
SELECT {_DATE} AS transaction_date, d.{attribute},
       CAST(sum(f.total_price) AS BIGINT) AS total_transaction_value,
       CAST(sum(f.quantity) AS BIGINT) AS total_goods_sold,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS count_transacting_customer
FROM fct_transactions f
LEFT JOIN dim_time t ON f.time_key = t.time_key
LEFT JOIN {dim} d ON f.{key} = d.{key}
GROUP BY 1, 2
"""


DAILY_BY_STORE_DIVISION_SQL = _by_attribute_sql("dim_store", "store_key", "division")
DAILY_BY_PAYMENT_TYPE_SQL = _by_attribute_sql("dim_payment", "payment_key", "trans_type")

CUSTOMER_TOTALS_SQL = f"""
WITH sums AS (
  SELECT customer_key, count(*)::BIGINT AS lines, sum(total_price)::BIGINT AS total_value,
         sum(quantity)::BIGINT AS total_goods
  FROM fct_transactions GROUP BY customer_key
), days AS (
  SELECT f.customer_key, count(DISTINCT {_DATE})::BIGINT AS active_days
  FROM fct_transactions f LEFT JOIN dim_time t ON f.time_key = t.time_key
  GROUP BY f.customer_key
)
SELECT s.customer_key, s.lines, s.total_value, s.total_goods, d.active_days
FROM sums s JOIN days d ON s.customer_key IS NOT DISTINCT FROM d.customer_key
"""

TOP_REVENUE_ITEMS_SQL = f"""
WITH rev AS (
  SELECT item_key, sum(total_price)::BIGINT AS revenue FROM fct_transactions
  WHERE item_key IS NOT NULL GROUP BY item_key HAVING sum(total_price) IS NOT NULL
), ranked AS (
  SELECT row_number() OVER (ORDER BY revenue DESC, item_key ASC)::INTEGER AS rank, item_key, revenue FROM rev
), labels AS (
  SELECT item_key, min("desc") AS "desc" FROM dim_item WHERE item_key IS NOT NULL GROUP BY item_key
)
SELECT r.rank, r.item_key, r.revenue, {CLEAN_CATEGORY_SQL_EXPR} AS item_category
FROM ranked r LEFT JOIN labels l ON r.item_key = l.item_key
WHERE r.rank <= 20
"""

LEADING_CATEGORIES_PER_DAY_SQL = f"""
SELECT transaction_date, rank, item_category, total_transaction_value FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_date
        ORDER BY total_transaction_value DESC NULLS LAST, item_category ASC NULLS LAST)::INTEGER AS rank
  FROM ({DAILY_SUMMARY_SQL}) WHERE transaction_date IS NOT NULL)
WHERE rank <= 3
"""

CATEGORY_MOVING_AVERAGE_SQL = f"""
SELECT a.item_category, a.transaction_date,
       (SELECT coalesce(sum(b.total_transaction_value), 0) FROM ({DAILY_SUMMARY_SQL}) b
        WHERE b.item_category IS NOT DISTINCT FROM a.item_category
          AND b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date)::DOUBLE / 7 AS avg_7d
FROM ({DAILY_SUMMARY_SQL}) a WHERE a.transaction_date IS NOT NULL
"""

MONTHLY_CATEGORY_ROLLUP_SQL = f"""
WITH s AS (SELECT year(transaction_date) AS year, month(transaction_date) AS month, * FROM ({SALES_PROJECTION_SQL}))
SELECT CASE grouping(year, month, item_category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       year::INTEGER AS year, month::INTEGER AS month, item_category,
       sum(total_price)::BIGINT AS total_transaction_value, sum(quantity)::BIGINT AS total_goods_sold,
       count(DISTINCT customer_key)::BIGINT AS count_transacting_customer
FROM s GROUP BY ROLLUP (year, month, item_category)
"""

CATEGORY_OUTLIER_DAYS_SQL = f"""
WITH s AS (SELECT * FROM ({DAILY_SUMMARY_SQL})
           WHERE transaction_date IS NOT NULL AND item_category IS NOT NULL
             AND total_transaction_value IS NOT NULL),
b AS (
  SELECT a.item_category, a.transaction_date, a.total_transaction_value AS value,
         count(p.total_transaction_value) AS n, sum(p.total_transaction_value) AS sx,
         sum(p.total_transaction_value::HUGEINT * p.total_transaction_value) AS sxx
  FROM s a LEFT JOIN s p ON p.item_category = a.item_category
   AND p.transaction_date BETWEEN a.transaction_date - 28 AND a.transaction_date - 1
  GROUP BY 1, 2, 3
), m AS (
  SELECT item_category, transaction_date, value,
         sx::DOUBLE / n::DOUBLE AS baseline_mean,
         sqrt((n::HUGEINT * sxx - sx::HUGEINT * sx)::DOUBLE / (n::DOUBLE * n::DOUBLE)) AS baseline_std
  FROM b WHERE n >= 14
)
SELECT item_category, transaction_date, value, baseline_mean, baseline_std,
       (value - baseline_mean) / baseline_std AS z
FROM m WHERE baseline_std > 0 AND abs((value - baseline_mean) / baseline_std) > 3
"""

# The unit totals are exact, so the result is the exact top 20 (ties by key).
TOP_UNIT_ITEMS_SQL = """
SELECT item_key, sum(quantity)::BIGINT AS units_estimate FROM fct_transactions
WHERE item_key IS NOT NULL GROUP BY item_key HAVING sum(quantity) IS NOT NULL
ORDER BY units_estimate DESC, item_key ASC LIMIT 20
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_time"))
    return analytics.retention_cohorts(t["fct_transactions"], t["dim_time"])


CUSTOMER_RETENTION_SQL = """
WITH lines AS (
  SELECT customer_key, date_trunc('month', try(make_date(year, month, day)))::DATE AS month, total_price
  FROM fct_transactions JOIN dim_time USING (time_key)
  WHERE customer_key IS NOT NULL AND try(make_date(year, month, day)) IS NOT NULL
), cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM lines GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT customer_key) / cohort_size AS retention, sum(total_price)::BIGINT AS revenue
FROM lines JOIN cohorts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def also_bought_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every item, the ten items whose buyers overlap most with its own."""
    return together.also_bought(read_table(spark, tables_dir, "fct_transactions"))


ALSO_BOUGHT_ITEMS_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_key, item_key FROM fct_transactions WHERE item_key IS NOT NULL AND customer_key IS NOT NULL
), buyers AS (SELECT item_key, count(*) AS n FROM bought GROUP BY 1),
shared AS (
  SELECT a.item_key, b.item_key AS other_item_key, count(*) AS shared_customers
  FROM bought a JOIN bought b ON a.customer_key = b.customer_key AND a.item_key <> b.item_key GROUP BY 1, 2
)
SELECT s.item_key, row_number() OVER (PARTITION BY s.item_key ORDER BY shared_customers / (x.n + y.n - shared_customers) DESC,
         shared_customers DESC, other_item_key)::INTEGER AS rank,
       other_item_key, shared_customers, shared_customers / (x.n + y.n - shared_customers) AS similarity
FROM shared s JOIN buyers x ON x.item_key = s.item_key JOIN buyers y ON y.item_key = s.other_item_key
QUALIFY rank <= 10
"""
