"""Incremental refresh of the daily summary after new sale lines arrive.

Distinct customer counts do not add up across batches, so affected days are
recomputed in full from the fact table, never merged from partial sums. The
affected days are the dates of the arriving lines' hours (NULL included when
an arriving line has no usable date); every other day keeps its row as is. Lines
of other days are filtered out by their hour keys before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.star import hour_dates, project_sales, summarize
from martflow.session import bounded_broadcast, staged


def affected_days(arrivals: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Distinct transaction dates (NULL a value) touched by arriving lines."""
    return (
        arrivals.select("time_key")
        .distinct()
        .join(bounded_broadcast(hour_dates(dim_time)), "time_key", "left")
        .select(F.col("transaction_date").alias("_day"))
        .distinct()
    )


def lines_of_days(facts: DataFrame, days: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Fact lines that can fall on one of ``days``, found by their hour keys.
    A NULL day adds the lines whose hour is missing or unknown."""
    hours = hour_dates(dim_time)
    on_day = hours["transaction_date"].eqNullSafe(days["_day"])
    touched = bounded_broadcast(hours.join(days, on_day, "left_semi").select("time_key").distinct())
    lines = facts.join(touched, "time_key", "left_semi")
    if days.where(F.col("_day").isNull()).isEmpty():
        return lines
    known = bounded_broadcast(hours.select("time_key").distinct())
    return lines.unionByName(facts.join(known, "time_key", "left_anti"))


def refresh_summary(
    summary: DataFrame,
    facts: DataFrame,
    arrivals: DataFrame,
    dim_item: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """``summary`` updated for ``arrivals``: rows of untouched days kept,
    touched days recomputed from ``facts`` (which already hold the arrivals)."""
    days = staged(affected_days(arrivals, dim_time), "affected-days")
    sales = project_sales(lines_of_days(facts, days, dim_time), dim_item, dim_time)
    days = bounded_broadcast(days)
    touched = sales.join(days, sales["transaction_date"].eqNullSafe(days["_day"]), "left_semi")
    kept = summary.join(days, summary["transaction_date"].eqNullSafe(days["_day"]), "left_anti")
    recomputed = summarize(touched)
    return kept.unionByName(recomputed.select(*[F.col(f.name).cast(f.dataType) for f in kept.schema.fields]))


def recomputed_days(facts: DataFrame, dim_item: DataFrame, dim_time: DataFrame, first, last) -> DataFrame:
    """The daily summary of the days from ``first`` to ``last``, read from their lines alone."""
    days = hour_dates(dim_time).select(F.col("transaction_date").alias("_day")).where(F.col("_day").between(first, last))
    sales = project_sales(lines_of_days(facts, days.distinct(), dim_time), dim_item, dim_time)
    return summarize(sales.where(F.col("transaction_date").between(first, last)))


def with_days_replaced(production: DataFrame, rows: DataFrame, first, last) -> DataFrame:
    """``production`` with all rows dated from ``first`` to ``last`` replaced by
    ``rows``, so that keys which no longer occur disappear."""
    inside = F.coalesce(F.col("transaction_date").between(first, last), F.lit(False))
    return production.where(~inside).unionByName(rows)
