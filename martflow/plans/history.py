"""Jobs on what was known or in force when: customers of any period, prices at
a moment, purchase sessions and lasting shifts of revenue."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import fuzzy, prices, shifts, visits
from martflow.operators.star import grouped_sums, project_sales
from martflow.plans.summary import DATE_OF_PARTS_SQL_EXPR, SALES_PROJECTION_SQL
from martflow.session import new_work_dir, staged
from martflow.sources.tables import read_table
from martflow.streaming.sessions import StreamingSessions
from martflow.streaming.sources import stream_table

# The whole span of the mart, a winter season, and a leap day.
PERIODS = [
    (datetime.date(2023, 1, 1), datetime.date(2024, 12, 31)),
    (datetime.date(2023, 11, 15), datetime.date(2024, 2, 10)),
    (datetime.date(2024, 2, 29), datetime.date(2024, 2, 29)),
]


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_sales(*(read_table(spark, tables_dir, t) for t in ("fct_transactions", "dim_item", "dim_time")))


def customers_in_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per category for each of ``PERIODS``, all answered from
    one stored state of days and months."""
    return visits.customers_in(visits.customer_state(_sales(spark, tables_dir)), PERIODS)


def lines_with_price_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line beside the item's price in force when its hour began."""
    fact, hours = (read_table(spark, tables_dir, t) for t in ("fct_transactions", "dim_time"))
    return prices.with_price_in_force(fact, hours)[0]


def customers_with_near_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customer names that one or two typing errors tell apart."""
    return fuzzy.customer_name_matches(read_table(spark, tables_dir, "dim_customer"))[0]


def purchase_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's purchases grouped into sessions from a stream of sale lines."""
    job = StreamingSessions(spark, new_work_dir(spark, "stream-sessions"))
    lines = stream_table(spark, tables_dir, "fct_transactions")
    job.start(lines, read_table(spark, tables_dir, "dim_time")).awaitTermination()
    return job.current()


def revenue_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a category's daily revenue moves to another level for good."""
    return shifts.level_shifts(staged(grouped_sums(_sales(spark, tables_dir)), "daily-revenue"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

CUSTOMERS_IN_PERIODS_SQL = f"""
SELECT p.a AS period_start, p.b AS period_end, item_category, count(DISTINCT customer_key) AS count_transacting_customer
FROM (VALUES {', '.join(f"(DATE '{a}', DATE '{b}')" for a, b in PERIODS)}) p(a, b)
JOIN ({SALES_PROJECTION_SQL}) s ON transaction_date BETWEEN p.a AND p.b
GROUP BY ALL
"""

HOUR_MOMENTS_SQL = f"""
SELECT time_key, min({DATE_OF_PARTS_SQL_EXPR} + to_hours(hour)) AS moment
FROM dim_time WHERE hour BETWEEN 0 AND 23 GROUP BY time_key
"""

LINES_WITH_PRICE_IN_FORCE_SQL = f"""
WITH lines AS (SELECT f.*, moment FROM fct_transactions f LEFT JOIN ({HOUR_MOMENTS_SQL}) USING (time_key)),
counts AS (SELECT item_key, moment, unit_price, count(*) AS n FROM lines
           WHERE item_key IS NOT NULL AND moment IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
priced AS (SELECT item_key, moment, unit_price AS price FROM counts
           QUALIFY row_number() OVER (PARTITION BY item_key, moment ORDER BY n DESC, unit_price) = 1),
marked AS (SELECT *, price IS DISTINCT FROM lag(price) OVER w AS starts FROM priced
           WINDOW w AS (PARTITION BY item_key ORDER BY moment)),
dated AS (SELECT *, max(CASE WHEN starts THEN moment END) OVER (PARTITION BY item_key ORDER BY moment) AS since FROM marked)
SELECT l.payment_key, l.customer_key, l.time_key, l.item_key, l.store_key, l.quantity, l.unit, l.unit_price,
       l.total_price, d.price AS price_in_force, d.since AS price_since
FROM lines l ASOF LEFT JOIN dated d ON l.item_key = d.item_key AND l.moment > d.moment
"""

CUSTOMERS_WITH_NEAR_NAMES_SQL = """
WITH named AS (
    SELECT translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           count(DISTINCT customer_key) AS customers
    FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.name, b.name) AS INT) AS edits,
       a.customers AS customers_a, b.customers AS customers_b
FROM named a JOIN named b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
WHERE a.name <> '' AND levenshtein(a.name, b.name) <= 2
"""

PURCHASE_SESSIONS_SQL = f"""
WITH lines AS (SELECT customer_key, moment, total_price, quantity
               FROM fct_transactions JOIN ({HOUR_MOMENTS_SQL}) USING (time_key)
               WHERE customer_key IS NOT NULL AND moment IS NOT NULL),
marked AS (SELECT *, coalesce(moment - lag(moment) OVER w >= INTERVAL 24 HOURS, true) AS starts
           FROM lines WINDOW w AS (PARTITION BY customer_key ORDER BY moment)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_key ORDER BY moment) AS session FROM marked)
SELECT customer_key, min(moment) AS session_start, max(moment) AS session_end, count(*) AS lines,
       CAST(sum(total_price) AS BIGINT) AS total_transaction_value, CAST(sum(quantity) AS BIGINT) AS total_goods_sold
FROM numbered GROUP BY customer_key, session
"""
