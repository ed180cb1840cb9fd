"""Analytics over the sales star and the daily summary.

Scale notes: per-group windows partition by category or day, whose sizes are
bounded by the number of days or categories, never by the number of lines;
line-level work is done by aggregates with map-side combine; top-N uses
Spark's per-partition top-k (``TakeOrderedAndProject``) instead of a sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import date_from_parts
from martflow.functions.labels import clean_category
from martflow.operators.star import hour_dates, summarize
from martflow.session import bounded_broadcast, staged


def summary_by_attribute(
    fact: DataFrame,
    dim_time: DataFrame,
    dimension: DataFrame,
    key: str,
    attribute: str,
) -> DataFrame:
    """Daily revenue, units and distinct customers per dimension attribute
    (as stored), from lines left-joined to the hours and the dimension."""
    lines = fact.select("customer_key", "time_key", key, "quantity", "total_price")
    attrs = dimension.select(key, attribute)
    joined = lines.join(bounded_broadcast(hour_dates(dim_time)), "time_key", "left").join(
        bounded_broadcast(attrs), key, "left"
    )
    return summarize(joined, keys=("transaction_date", attribute))


def customer_totals(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Per customer (NULL one group): lines, revenue, units and active days.

    Sums use fact rows only; active days are the distinct dates of the
    line's hour rows. Each hour key carries the array of its dates, so a
    line is exploded into one row per date and only the first of those rows
    carries the line's measures: one scan of the fact, no repeated lines."""
    dates = (
        dim_time.where(F.col("time_key").isNotNull())
        .select("time_key", date_from_parts("year", "month", "day").alias("_d"))
        .groupBy("time_key")
        .agg(F.array_distinct(F.collect_list("_d")).alias("_dates"))
    )
    lines = fact.select("customer_key", "time_key", "quantity", "total_price").join(
        bounded_broadcast(dates), "time_key", "left"
    )
    exploded = lines.select(
        "customer_key", "quantity", "total_price", F.posexplode_outer("_dates").alias("_pos", "_date")
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return exploded.groupBy("customer_key").agg(
        F.count_if(first).alias("lines"),
        F.sum(F.when(first, F.col("total_price"))).alias("total_value"),
        F.sum(F.when(first, F.col("quantity"))).alias("total_goods"),
        F.count_distinct("_date").alias("active_days"),
    )


def top_items_by_revenue(fact: DataFrame, dim_item: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items with the highest revenue (ties by key), with rank and
    the cleaned category of the item's lowest-sorting raw label."""
    revenue = (
        fact.where(F.col("item_key").isNotNull())
        .groupBy("item_key")
        .agg(F.sum("total_price").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    top = revenue.orderBy(F.col("revenue").desc(), F.col("item_key").asc()).limit(n)
    labels = (
        dim_item.where(F.col("item_key").isNotNull())
        .groupBy("item_key")
        .agg(F.min("desc").alias("_desc"))
        .select("item_key", clean_category("_desc").alias("item_category"))
    )
    ranked = top.join(labels, "item_key", "left")
    order = Window.orderBy(F.col("revenue").desc(), F.col("item_key").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "item_key", "revenue", "item_category"
    )


def top_units(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items with the most units sold (exact per-item sums with
    map-side combine, then a per-partition top-k)."""
    units = (
        fact.where(F.col("item_key").isNotNull())
        .groupBy("item_key")
        .agg(F.sum("quantity").alias("units_estimate"))
        .where(F.col("units_estimate").isNotNull())
    )
    return units.orderBy(F.col("units_estimate").desc(), F.col("item_key").asc()).limit(n)


def leading_categories(summary: DataFrame, n: int = 3) -> DataFrame:
    """Per day, the ``n`` leading categories by revenue (NULL last, ties by
    category, NULL last)."""
    order = Window.partitionBy("transaction_date").orderBy(
        F.col("total_transaction_value").desc_nulls_last(), F.col("item_category").asc_nulls_last()
    )
    ranked = summary.where(F.col("transaction_date").isNotNull()).withColumn(
        "rank", F.row_number().over(order).cast("int")
    )
    return ranked.where(F.col("rank") <= n).select(
        "transaction_date", "rank", "item_category", "total_transaction_value"
    )


def _day_number(c: str = "transaction_date") -> F.Column:
    return F.unix_date(F.col(c))


def trailing_average(summary: DataFrame, days: int = 7) -> DataFrame:
    """Per category and day, the mean revenue over the day and the ``days-1``
    calendar days before it; missing days and NULL values count 0."""
    frame = (
        Window.partitionBy("item_category").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    )
    rows = summary.where(F.col("transaction_date").isNotNull())
    total = F.sum(F.coalesce(F.col("total_transaction_value"), F.lit(0))).over(frame)
    return rows.select(
        "item_category", "transaction_date", (total.cast("double") / F.lit(float(days))).alias("avg_7d")
    )


def outlier_days(
    summary: DataFrame, lookback_days: int = 28, min_rows: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Category-days whose revenue is more than ``threshold`` population
    standard deviations from the mean of that category's rows on the
    ``lookback_days`` preceding calendar days (at least ``min_rows`` of them).

    The baseline comes from exact window sums: the mean is ``sum / n`` and
    the variance ``(n * sum of squares - sum ** 2) / n ** 2``, with the
    numerator in exact decimal arithmetic. The result does not depend on the
    order in which rows are added."""
    rows = summary.where(
        F.col("transaction_date").isNotNull()
        & F.col("item_category").isNotNull()
        & F.col("total_transaction_value").isNotNull()
    )
    frame = Window.partitionBy("item_category").orderBy(_day_number()).rangeBetween(-lookback_days, -1)
    value = F.col("total_transaction_value")
    exact = value.cast("decimal(38,0)")
    scored = rows.select(
        "item_category",
        "transaction_date",
        value.alias("value"),
        F.count(value).over(frame).alias("_n"),
        F.sum(value).over(frame).alias("_s"),
        F.sum(exact * exact).over(frame).alias("_ss"),
    )
    n = F.col("_n").cast("decimal(38,0)")
    spread = (n * F.col("_ss") - F.col("_s").cast("decimal(38,0)") * F.col("_s").cast("decimal(38,0)")).cast(
        "double"
    )
    mean = F.col("_s").cast("double") / F.col("_n").cast("double")
    std = F.sqrt(spread / (F.col("_n").cast("double") * F.col("_n").cast("double")))
    baseline = scored.where(F.col("_n") >= min_rows).select(
        "item_category", "transaction_date", "value", mean.alias("baseline_mean"), std.alias("baseline_std")
    )
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        baseline.where(F.col("baseline_std") > 0)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
    )


def monthly_rollup(sales: DataFrame) -> DataFrame:
    """Revenue, units and distinct customers by (year, month, category) with
    month, year and grand subtotals (``level`` 0-3), each recomputed exactly.

    Each level keeps one row per group and customer, made from the rows of the
    level below. So customers are counted without a distinct count, and no level
    is larger than the one before."""
    columns = ["year", "month", "item_category"]
    by_customer = sales.select(
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        "item_category",
        "customer_key",
        F.col("total_price").cast("bigint").alias("value"),
        F.col("quantity").cast("bigint").alias("goods"),
    )
    levels = []
    for level in range(4):
        kept = columns[: 3 - level]
        by_customer = by_customer.groupBy(*kept, "customer_key").agg(F.sum("value").alias("value"), F.sum("goods").alias("goods"))
        by_customer = staged(by_customer, f"customers-level-{level}")
        groups = by_customer.groupBy(*kept).agg(
            F.sum("value").alias("total_transaction_value"),
            F.sum("goods").alias("total_goods_sold"),
            F.count("customer_key").alias("count_transacting_customer"),
        )
        left_out = [F.lit(None).cast(kind).alias(c) for c, kind in zip(columns, ("int", "int", "string")) if c not in kept]
        levels.append(
            groups.select(F.lit(level).alias("level"), "*", *left_out).select(
                "level", *columns, "total_transaction_value", "total_goods_sold", "count_transacting_customer"
            )
        )
    # Without any line there is no grand total either.
    levels[-1] = levels[-1].where(F.lit(not by_customer.isEmpty()))
    return reduce(DataFrame.union, levels)


def approx_customers(sales: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct customers per day and category from mergeable
    HyperLogLog sketches: one aggregate, no (group, customer) shuffle.

    The sketch keeps an exact list while a group is small and switches to
    ``2**lg_config_k`` registers (about 1.6% standard error at 12) as it
    grows. Keys get a one-character prefix because the sketch skips empty
    strings, which are customer keys like any other here."""
    key = F.concat(F.lit("k"), F.col("customer_key"))
    estimate = F.round(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k))).cast("bigint")
    return sales.groupBy("transaction_date", "item_category").agg(
        estimate.alias("count_transacting_customer_approx")
    )


def line_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per
    category (mergeable quantile sketches), with the exact line count."""
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.where(F.col("total_price").isNotNull())
        .groupBy("item_category")
        .agg(q.alias("_q"), F.count("total_price").alias("lines"))
        .select(
            "item_category",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "lines",
        )
    )


def retention_cohorts(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many of them buy
    in each month from then on. Lines without customer or date are left out.

    Lines are summed per customer and month first, so a customer with very many
    lines weighs no more than the number of months."""
    lines = fact.where(F.col("customer_key").isNotNull()).select("customer_key", "time_key", "total_price")
    month = F.trunc("transaction_date", "month").alias("month")
    months = (
        lines.join(bounded_broadcast(hour_dates(dim_time)), "time_key")
        .where(F.col("transaction_date").isNotNull())
        .groupBy("customer_key", month)
        .agg(F.sum("total_price").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("customer_key"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cohorts = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )
