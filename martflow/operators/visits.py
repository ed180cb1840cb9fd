"""Exact distinct customers for any range of days, from stored state.

Every customer gets a number once. The state keeps, for each day and category,
which numbers bought, as bitmaps of 32,768 customers each; whole months are kept
merged as well. A customer who buys on several days sets the same bit in each,
so the bitmaps of any days can be merged and counted without the sales. A range
of years reads one bitmap for each month in it and one for each day at its ends.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import bounded_broadcast, staged

DAY = datetime.timedelta(days=1)


def customer_state(sales: DataFrame) -> DataFrame:
    """The stored state of ``sales`` (transaction_date, item_category, customer_key):
    ``span`` (day or month), its first day ``since``, ``item_category``,
    ``bucket`` and ``bits``.

    Lines without a date are left out. Those without a customer set no bit, but
    their category is known on that day. A customer with very many lines weighs
    no more than the number of days and categories.
    """
    bought = staged(
        sales.where(F.col("transaction_date").isNotNull())
        .select("transaction_date", "item_category", "customer_key")
        .distinct(),
        "customer-days",
    )
    customers = bought.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    numbers = staged(customers.withColumn("number", F.monotonically_increasing_id()), "customer-numbers")
    days = staged(
        bought.join(numbers, "customer_key", "left")
        .groupBy(
            F.col("transaction_date").alias("since"), "item_category", F.bitmap_bucket_number("number").alias("bucket")
        )
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")),
        "customer-bitmaps",
    )
    months = days.groupBy(F.trunc("since", "month").alias("since"), "item_category", "bucket").agg(
        F.bitmap_or_agg("bits").alias("bits")
    )
    columns = ["since", "item_category", "bucket", "bits"]
    return staged(
        days.select(F.lit("day").alias("span"), *columns).union(months.select(F.lit("month"), *columns)),
        "customer-state",
    )


def _parts(first: datetime.date, last: datetime.date):
    """The whole months of a period, and its days outside them."""
    while first <= last:
        next_month = (first.replace(day=1) + 31 * DAY).replace(day=1)
        if first.day == 1 and next_month <= last + DAY:
            yield "month", first
            first = next_month
        else:
            yield "day", first
            first += DAY


def customers_in(state: DataFrame, periods: list[tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Distinct customers per period (both ends included) and category:
    ``period_start``, ``period_end``, ``item_category`` and
    ``count_transacting_customer``. Only categories with a line in the period
    have a row; a period that ends before it starts has none."""
    parts = [(first, last, span, since) for first, last in set(periods) for span, since in _parts(first, last)]
    wanted = state.sparkSession.createDataFrame(parts, "period_start date, period_end date, span string, since date")
    keys = ["period_start", "period_end", "item_category"]
    return (
        state.join(bounded_broadcast(wanted), ["span", "since"])
        .groupBy(*keys, "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("customers"))
        .groupBy(*keys)
        .agg(F.sum("customers").alias("count_transacting_customer"))
    )
