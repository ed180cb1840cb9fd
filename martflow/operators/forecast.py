"""Daily revenue forecast per item category from the daily summary history.

Model, per category: a linear trend fitted by weighted least squares over the
whole gap-filled daily series (missing days are 0 revenue), plus a day-of-week
effect equal to the weighted mean residual of that weekday. A day's weight
halves every ``half_life_days`` days, so that recent days count more and older
ones still count. Every fit is a grouped aggregate of weighted sums, so the work
is spread by category and no series is gathered into one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import staged

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 42


def daily_series(summary: DataFrame, last_day=None) -> DataFrame:
    """Per (category, day) revenue from each category's first day to the
    last day of the data, with 0 on days without sales or with NULL value."""
    rows = summary.where(F.col("transaction_date").isNotNull()).select(
        "item_category", "transaction_date", F.coalesce("total_transaction_value", F.lit(0)).alias("y")
    )
    if last_day is None:
        last_day = rows.agg(F.max("transaction_date")).first()[0]
    spans = rows.groupBy("item_category").agg(F.min("transaction_date").alias("_first"))
    days = spans.select(
        "item_category",
        F.explode(F.sequence(F.col("_first"), F.lit(last_day).cast("date"))).alias("transaction_date"),
    )
    per_day = rows.groupBy("item_category", "transaction_date").agg(F.sum("y").alias("y"))
    keys = [
        days["item_category"].eqNullSafe(per_day["item_category"]),
        days["transaction_date"] == per_day["transaction_date"],
    ]
    return days.join(per_day, keys[0] & keys[1], "left").select(
        days["item_category"], days["transaction_date"], F.coalesce(per_day["y"], F.lit(0)).cast("double").alias("y")
    )


def _last_day(summary: DataFrame) -> datetime.date:
    """The latest date. Without dated rows nothing is forecast, so any day will do."""
    return summary.agg(F.max("transaction_date")).first()[0] or datetime.date(1970, 1, 1)


def forecast(
    summary: DataFrame, horizon_days: int = HORIZON_DAYS, half_life_days: int = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` days after the data:
    ``item_category, forecast_date, forecast_value, fitted_days``. A summary
    without dated rows gives none."""
    return _forecast(staged(summary, "forecast-summary"), horizon_days, half_life_days)


def _forecast(summary: DataFrame, horizon_days: int, half_life_days: int) -> DataFrame:
    last_day = _last_day(summary)
    # Days count from the last one, so the newest day has t = 0 and weight 1.
    t = F.date_diff("transaction_date", F.lit(last_day).cast("date")).cast("double")
    series = daily_series(summary, last_day).withColumn("t", t).withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life_days))
    w, y = F.col("w"), F.col("y")
    sums = series.groupBy("item_category").agg(
        F.sum(w).alias("sw"),
        F.sum(w * F.col("t")).alias("st"),
        F.sum(w * y).alias("sy"),
        F.sum(w * F.col("t") * F.col("t")).alias("stt"),
        F.sum(w * F.col("t") * y).alias("sty"),
        F.count(F.lit(1)).alias("fitted_days"),
    )
    spread = F.col("sw") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("fitted_days") > 1, (F.col("sw") * F.col("sty") - F.col("st") * F.col("sy")) / spread).otherwise(0.0)
    trend = sums.withColumn("slope", slope).select(
        "item_category",
        "slope",
        ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("sw")).alias("intercept"),
        "fitted_days",
    )
    fit = trend.withColumnRenamed("item_category", "_cat")
    residual = series.join(fit, series["item_category"].eqNullSafe(fit["_cat"])).select(
        "item_category",
        F.dayofweek("transaction_date").alias("dow"),
        "w",
        (y - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"),
    )
    weekday = (
        residual.groupBy("item_category", "dow")
        .agg((F.sum(w * F.col("r")) / F.sum(w)).alias("effect"))
        .withColumnRenamed("item_category", "_wcat")
        .withColumnRenamed("dow", "_wdow")
    )
    future = trend.select(
        "item_category",
        "slope",
        "intercept",
        "fitted_days",
        F.explode(
            F.sequence(
                F.date_add(F.lit(last_day).cast("date"), 1), F.date_add(F.lit(last_day).cast("date"), horizon_days)
            )
        ).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    joined = future.join(
        weekday,
        future["item_category"].eqNullSafe(weekday["_wcat"]) & (future["dow"] == weekday["_wdow"]),
        "left",
    )
    value = (
        F.col("intercept")
        + F.col("slope") * F.date_diff("forecast_date", F.lit(last_day).cast("date")).cast("double")
        + F.coalesce(F.col("effect"), F.lit(0.0))
    )
    return joined.select(
        "item_category",
        "forecast_date",
        F.greatest(value, F.lit(0.0)).alias("forecast_value"),
        "fitted_days",
    )


def backtest(summary: DataFrame, horizon_days: int = HORIZON_DAYS, half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """Held-out accuracy per category: the model is refitted without the last
    ``horizon_days`` days and scored on them. Returns ``item_category``,
    ``backtest_mae`` and ``naive_mae``, the error of repeating the value of
    the same weekday one week earlier."""
    return _backtest(staged(summary, "forecast-summary"), horizon_days, half_life_days)


def _backtest(summary: DataFrame, horizon_days: int, half_life_days: int) -> DataFrame:
    dated = summary.where(F.col("transaction_date").isNotNull())
    last_day = _last_day(dated)
    cutoff = F.date_sub(F.lit(last_day).cast("date"), horizon_days)
    predicted = _forecast(dated.where(F.col("transaction_date") <= cutoff), horizon_days, half_life_days)
    series = daily_series(dated, last_day)
    actual = series.where(F.col("transaction_date") > cutoff).select(
        F.col("item_category").alias("_cat"), F.col("transaction_date").alias("_day"), F.col("y")
    )
    week_before = series.select(
        F.col("item_category").alias("_ncat"),
        F.date_add("transaction_date", 7).alias("_nday"),
        F.col("y").alias("naive"),
    )
    scored = (
        predicted.join(
            actual,
            predicted["item_category"].eqNullSafe(actual["_cat"]) & (predicted["forecast_date"] == actual["_day"]),
        )
        .join(
            week_before,
            F.col("_cat").eqNullSafe(F.col("_ncat")) & (F.col("_day") == F.col("_nday")),
            "left",
        )
    )
    return scored.groupBy("item_category").agg(
        F.avg(F.abs(F.col("forecast_value") - F.col("y"))).alias("backtest_mae"),
        F.avg(F.abs(F.coalesce("naive", F.lit(0.0)) - F.col("y"))).alias("naive_mae"),
    )


def forecast_with_accuracy(
    summary: DataFrame, horizon_days: int = HORIZON_DAYS, half_life_days: int = HALF_LIFE_DAYS
) -> DataFrame:
    """The forecast with each category's held-out errors beside it."""
    summary = staged(summary, "forecast-summary")
    accuracy = _backtest(summary, horizon_days, half_life_days).withColumnRenamed("item_category", "_acat")
    future = _forecast(summary, horizon_days, half_life_days)
    return future.join(accuracy, future["item_category"].eqNullSafe(accuracy["_acat"]), "left").drop("_acat")
