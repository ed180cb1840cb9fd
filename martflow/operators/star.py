"""The sales star: joins of sale lines to item and hour dimensions, and the
daily summary per day and cleaned category.

Each sale line joins every dimension row with an identical key (exact text),
so a duplicated dimension key repeats the line; a NULL or unmatched key keeps
the line with NULL attributes (left outer join).

Scale notes: the dimensions are projected to the two columns the summary needs
and cleaned *before* the join (a few thousand rows instead of every fact row),
then broadcast only behind a row-count bound; beyond it Spark shuffles. The
fact table is never shuffled for the joins. The summary is one aggregate with
map-side combine; the exact distinct count adds one shuffle keyed by
(day, category, customer), which spreads even a customer holding a large
share of all lines across many day/category keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import date_from_parts
from martflow.functions.labels import clean_category
from martflow.session import bounded_broadcast

FACT_COLUMNS = (
    "payment_key",
    "customer_key",
    "time_key",
    "item_key",
    "store_key",
    "quantity",
    "unit",
    "unit_price",
    "total_price",
)


def join_item(fact: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Sale lines with item attributes; unmatched lines keep NULL attributes.

    The item's ``unit_price`` and ``unit`` are renamed ``item_unit_price`` and
    ``item_unit`` so they do not clash with the fact's columns.
    """
    items = dim_item.select(
        "item_key",
        "item_name",
        "desc",
        F.col("unit_price").alias("item_unit_price"),
        "man_country",
        "supplier",
        F.col("unit").alias("item_unit"),
    )
    joined = fact.select(*FACT_COLUMNS).join(bounded_broadcast(items), "item_key", "left")
    return joined.select(
        *FACT_COLUMNS,
        "item_name",
        "desc",
        "item_unit_price",
        "man_country",
        "supplier",
        "item_unit",
    )


def join_time(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Sale lines with calendar attributes; unmatched lines keep NULL attributes."""
    hours = dim_time.select("time_key", "date", "hour", "day", "week", "month", "quarter", "year")
    joined = fact.select(*FACT_COLUMNS).join(bounded_broadcast(hours), "time_key", "left")
    return joined.select(
        *FACT_COLUMNS, "date", "hour", "day", "week", "month", "quarter", "year"
    )


def item_categories(dim_item: DataFrame) -> DataFrame:
    """``(item_key, item_category)`` for every dim_item row (repeats kept)."""
    return dim_item.select("item_key", clean_category("desc").alias("item_category"))


def hour_dates(dim_time: DataFrame) -> DataFrame:
    """``(time_key, transaction_date)`` for every dim_time row (repeats kept)."""
    return dim_time.select("time_key", date_from_parts("year", "month", "day").alias("transaction_date"))


def project_sales(fact: DataFrame, dim_item: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The joined star reduced to the five columns the summary needs:
    ``transaction_date, quantity, total_price, customer_key, item_category``.

    Category and date are derived on the dimensions before the join; both map
    NULL to NULL, so this equals deriving them per joined line.
    """
    lines = fact.select("item_key", "time_key", "customer_key", "quantity", "total_price")
    joined = lines.join(bounded_broadcast(item_categories(dim_item)), "item_key", "left").join(
        bounded_broadcast(hour_dates(dim_time)), "time_key", "left"
    )
    return joined.select("transaction_date", "quantity", "total_price", "customer_key", "item_category")


def sum_measures() -> list:
    """Revenue and units: sums that skip NULLs (NULL when every value is NULL)."""
    return [
        F.sum("total_price").alias("total_transaction_value"),
        F.sum("quantity").alias("total_goods_sold"),
    ]


def distinct_customers() -> F.Column:
    """Exact number of distinct non-NULL customers (0 when there are none)."""
    return F.count_distinct("customer_key").alias("count_transacting_customer")


def grouped_sums(sales: DataFrame, keys=("transaction_date", "item_category")) -> DataFrame:
    """Revenue and units per group; NULL keys form their own groups."""
    return sales.groupBy(*keys).agg(*sum_measures())


def grouped_distinct_customers(sales: DataFrame, keys=("transaction_date", "item_category")) -> DataFrame:
    """Exact distinct customers per group; NULL keys form their own groups."""
    return sales.groupBy(*keys).agg(distinct_customers())


def summarize(sales: DataFrame, keys=("transaction_date", "item_category")) -> DataFrame:
    """Revenue, units and exact distinct customers per group in one aggregate."""
    return sales.groupBy(*keys).agg(*sum_measures(), distinct_customers())


def daily_summary(fact: DataFrame, dim_item: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Daily revenue, units and distinct customers per day and cleaned category."""
    return summarize(project_sales(fact, dim_item, dim_time))
