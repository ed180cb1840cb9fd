"""Integrity jobs over the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow import schemas
from martflow.operators import integrity, star
from martflow.plans.summary import DAILY_SUMMARY_SQL, SALES_PROJECTION_SQL
from martflow.session import new_work_dir, staged
from martflow.sources.tables import read_table, read_tables

DIMENSIONS = ("dim_item", "dim_time", "dim_customer", "dim_payment", "dim_store")

# Each fact key column and the dimension (and key) it refers to.
FACT_REFERENCES = (
    ("customer_key", "dim_customer", "customer_key"),
    ("item_key", "dim_item", "item_key"),
    ("time_key", "dim_time", "time_key"),
    ("payment_key", "dim_payment", "payment_key"),
    ("store_key", "dim_store", "store_key"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeated_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys found more than once, which multiply joined sale lines."""
    return _union(
        [integrity.duplicate_keys(read_table(spark, tables_dir, name), name) for name in DIMENSIONS]
    )


def repeated_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines loaded more than once, identical in every column."""
    return integrity.duplicate_rows(read_table(spark, tables_dir, "fct_transactions"))


def impossible_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour rows whose calendar parts give no usable date."""
    return integrity.impossible_hours(read_table(spark, tables_dir, "dim_time"))


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw labels fold into each cleaned category, with item counts."""
    return integrity.label_variants(read_table(spark, tables_dir, "dim_item"))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact key column: NULL lines, orphan lines and orphan keys."""
    tables = read_tables(spark, tables_dir, schemas.STAR_TABLES)
    fact = tables["fct_transactions"]
    return _union(
        [integrity.orphan_keys(fact, col, tables[dim], key) for col, dim, key in FACT_REFERENCES]
    )


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean sale lines to the staged table and the others, with
    their reasons, to a table of their own; return the latter."""
    root = new_work_dir(spark, "quarantine")
    fact = read_table(spark, tables_dir, "fct_transactions")
    integrity.clean(fact).write.parquet(f"{root}/fct_transactions")
    return staged(integrity.quarantined(fact), "quarantined-lines")


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary totals against fact totals, and the lines the joins add."""
    t = read_tables(spark, tables_dir, schemas.EXTRACTED_TABLES)
    star_tables = t["fct_transactions"], t["dim_item"], t["dim_time"]
    return integrity.reconcile(*star_tables, star.daily_summary(*star_tables))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

REPEATED_DIMENSION_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, k AS key_value, count(*)::BIGINT AS copies,
       count(DISTINCT r)::BIGINT AS versions
FROM (SELECT {schemas.STAR_TABLES[name].names[0]} AS k, t AS r FROM {name} t) s
WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2"""
    for name in DIMENSIONS
)

_FACT_COLS = ", ".join(schemas.FCT_TRANSACTIONS.names)

REPEATED_FACT_ROWS_SQL = f"""
SELECT {_FACT_COLS}, count(*)::BIGINT AS copies FROM fct_transactions
GROUP BY ALL HAVING count(*) >= 2
"""

IMPOSSIBLE_HOURS_SQL = """
SELECT time_key, year, month, day, "date" FROM dim_time
WHERE try(make_date(year, month, day)) IS NULL
"""

CATEGORY_VARIANTS_SQL = """
SELECT replace(regexp_replace(trim("desc", ' '), '(?s)^[a-z]. ', ''), ' - ', ' ') AS item_category,
       "desc", count(*)::BIGINT AS items
FROM dim_item GROUP BY ALL
"""

ORPHAN_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS key_column,
       (count(*) FILTER (WHERE f.{col} IS NULL))::BIGINT AS null_lines,
       (count(*) FILTER (WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)))::BIGINT AS orphan_lines,
       (count(DISTINCT f.{col}) FILTER (WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)))::BIGINT AS orphan_keys
FROM fct_transactions f"""
    for col, dim, key in FACT_REFERENCES
)

QUARANTINED_LINES_SQL = f"""
SELECT * FROM (
  SELECT {_FACT_COLS},
         list_filter([
           CASE WHEN customer_key IS NULL THEN 'null_customer_key' END,
           CASE WHEN item_key IS NULL THEN 'null_item_key' END,
           CASE WHEN time_key IS NULL THEN 'null_time_key' END,
           CASE WHEN quantity IS NULL THEN 'null_quantity' END,
           CASE WHEN unit_price IS NULL THEN 'null_unit_price' END,
           CASE WHEN total_price IS NULL THEN 'null_total_price' END,
           CASE WHEN coalesce(quantity, 0) <= 0 THEN 'negative_quantity' END,
           CASE WHEN coalesce(unit_price, 0) <= 0 THEN 'negative_unit_price' END,
           CASE WHEN coalesce(total_price, 0) <= 0 THEN 'negative_total_price' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM fct_transactions)
WHERE len(reasons) > 0
"""

SUMMARY_RECONCILIATION_SQL = f"""
SELECT (SELECT sum(total_price) FROM fct_transactions)::BIGINT AS fact_value,
       (SELECT sum(quantity) FROM fct_transactions)::BIGINT AS fact_goods,
       (SELECT sum(total_transaction_value) FROM ({DAILY_SUMMARY_SQL}))::BIGINT AS summary_value,
       (SELECT sum(total_goods_sold) FROM ({DAILY_SUMMARY_SQL}))::BIGINT AS summary_goods,
       ((SELECT count(*) FROM ({SALES_PROJECTION_SQL})) - (SELECT count(*) FROM fct_transactions))::BIGINT
         AS extra_lines
"""


def price_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, lines priced exactly, below or above quantity x unit price."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_item"))
    return integrity.price_mismatches(t["fct_transactions"], t["dim_item"])


PRICE_MISMATCH_LINES_SQL = """
WITH l AS (
  SELECT replace(regexp_replace(trim(i."desc", ' '), '(?s)^[a-z]. ', ''), ' - ', ' ') AS item_category,
         f.quantity::BIGINT * f.unit_price::BIGINT AS listed, f.total_price::BIGINT AS total
  FROM fct_transactions f LEFT JOIN dim_item i ON f.item_key = i.item_key
)
SELECT item_category, count(*)::BIGINT AS lines,
       (count(*) FILTER (WHERE total = listed))::BIGINT AS exact_lines,
       (count(*) FILTER (WHERE total < listed))::BIGINT AS discounted_lines,
       (count(*) FILTER (WHERE total > listed))::BIGINT AS overcharged_lines,
       (count(*) FILTER (WHERE total IS NULL OR listed IS NULL))::BIGINT AS incomplete_lines,
       coalesce(sum(listed - total) FILTER (WHERE total < listed), 0)::BIGINT AS discount_value
FROM l GROUP BY item_category
"""


def customer_contact_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of customer contact numbers and national ids, one row per check."""
    return integrity.contact_profile(read_table(spark, tables_dir, "dim_customer"))


CUSTOMER_CONTACT_PROFILE_SQL = """
WITH r AS (
  SELECT customer_key, contact_no, nid,
         nullif(regexp_replace(contact_no, '[^0-9]', '', 'g'), '') AS c,
         nullif(regexp_replace(nid, '[^0-9]', '', 'g'), '') AS n
  FROM dim_customer
), owners AS (
  SELECT c, count(DISTINCT customer_key) AS k FROM r
  WHERE c IS NOT NULL AND customer_key IS NOT NULL GROUP BY c
), f AS (SELECT r.*, o.k FROM r LEFT JOIN owners o USING (c)),
t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE c IS NULL) AS missing_contact,
  count(*) FILTER (WHERE contact_no LIKE '% / %') AS several_numbers,
  count(*) FILTER (WHERE k > 1) AS shared_contact,
  count(*) FILTER (WHERE n IS NULL) AS missing_nid,
  count(*) FILTER (WHERE nid LIKE '%-%') AS dashed_nid,
  count(*) FILTER (WHERE n IS NOT NULL AND length(n) <> 13) AS nid_not_13_digits
  FROM f)
SELECT name AS "check", cnt::BIGINT AS rows,
       coalesce(cnt::DOUBLE / nullif(total, 0) * 100, 0.0) AS share
FROM t, (VALUES ('missing_contact'), ('several_numbers'), ('shared_contact'), ('missing_nid'),
                ('dashed_nid'), ('nid_not_13_digits')) v(name),
     LATERAL (SELECT CASE name WHEN 'missing_contact' THEN t.missing_contact
                               WHEN 'several_numbers' THEN t.several_numbers
                               WHEN 'shared_contact' THEN t.shared_contact
                               WHEN 'missing_nid' THEN t.missing_nid
                               WHEN 'dashed_nid' THEN t.dashed_nid
                               ELSE t.nid_not_13_digits END AS cnt)
"""


def payment_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment types stored under several spellings, with methods and lines per spelling."""
    t = read_tables(spark, tables_dir, ("dim_payment", "fct_transactions"))
    return integrity.payment_type_variants(t["dim_payment"], t["fct_transactions"])


PAYMENT_TYPE_VARIANTS_SQL = """
WITH m AS (
  SELECT payment_key, trans_type, lower(trim(trans_type, ' ')) AS payment_type
  FROM dim_payment WHERE trans_type IS NOT NULL
), l AS (SELECT payment_key, count(*) AS n FROM fct_transactions GROUP BY payment_key),
s AS (
  SELECT payment_type, trans_type, count(*)::BIGINT AS methods, coalesce(sum(l.n), 0)::BIGINT AS lines
  FROM m LEFT JOIN l ON m.payment_key = l.payment_key
  GROUP BY payment_type, trans_type
)
SELECT * FROM s
WHERE payment_type IN (SELECT payment_type FROM s GROUP BY payment_type HAVING count(*) >= 2)
"""


def unit_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, sale lines whose unit text matches, differs from or lacks the item's unit."""
    t = read_tables(spark, tables_dir, ("fct_transactions", "dim_item"))
    return integrity.unit_mismatches(t["fct_transactions"], t["dim_item"])


UNIT_MISMATCH_LINES_SQL = """
WITH l AS (
  SELECT replace(regexp_replace(trim(i."desc", ' '), '(?s)^[a-z]. ', ''), ' - ', ' ') AS item_category,
         lower(trim(f.unit, ' ')) AS u, lower(trim(i.unit, ' ')) AS iu
  FROM fct_transactions f LEFT JOIN dim_item i ON f.item_key = i.item_key
)
SELECT item_category, count(*)::BIGINT AS lines,
       (count(*) FILTER (WHERE u IS NULL))::BIGINT AS missing_unit,
       (count(*) FILTER (WHERE u = iu))::BIGINT AS same_unit,
       (count(*) FILTER (WHERE u <> iu))::BIGINT AS other_unit,
       (count(*) FILTER (WHERE u IS NOT NULL AND iu IS NULL))::BIGINT AS no_item_unit
FROM l GROUP BY item_category
"""
