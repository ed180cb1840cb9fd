"""Customer and forecasting jobs: identity groups, RFM segments, and the
daily revenue forecast per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow import schemas
from martflow.operators import forecast, identity, segments, star
from martflow.sources.tables import read_table, read_tables


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys grouped by shared contact number or national id."""
    return identity.connected_groups(read_table(spark, tables_dir, "dim_customer"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers segmented by recency, frequency and spend."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_time", "dim_customer"))
    return segments.rfm_segments(t["fct_transactions"], t["dim_time"], t["dim_customer"])


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's daily revenue for the 14 days after the data, with the
    model's held-out error and a seasonal-naive error beside it."""
    t = read_tables(spark, tables_dir, schemas.EXTRACTED_TABLES)
    summary = star.daily_summary(t["fct_transactions"], t["dim_item"], t["dim_time"])
    return forecast.forecast_with_accuracy(summary)


# ---------------------------------------------------------------------------
# Identity groups in SQL (DuckDB dialect): a transitive closure over pairs of
# keys sharing an identifier. Fine for checking; it grows with the square of
# a group's size, which the Spark job avoids.

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE ids AS (
  SELECT DISTINCT customer_key, 'contact_no:' || regexp_replace(contact_no, '[^0-9]', '', 'g') AS ident
  FROM dim_customer
  WHERE customer_key IS NOT NULL AND length(regexp_replace(contact_no, '[^0-9]', '', 'g')) > 0
  UNION
  SELECT DISTINCT customer_key, 'nid:' || regexp_replace(nid, '[^0-9]', '', 'g')
  FROM dim_customer
  WHERE customer_key IS NOT NULL AND length(regexp_replace(nid, '[^0-9]', '', 'g')) > 0
), pairs AS (
  SELECT DISTINCT a.customer_key AS a, b.customer_key AS b FROM ids a JOIN ids b USING (ident)
), reach(a, b) AS (
  SELECT DISTINCT customer_key, customer_key FROM dim_customer WHERE customer_key IS NOT NULL
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
)
SELECT a AS customer_key, min(b) AS group_key, count(DISTINCT b)::BIGINT AS group_size
FROM reach GROUP BY a
"""
