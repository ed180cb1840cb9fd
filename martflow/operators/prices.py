"""Price periods rebuilt from the sales, and the price in force at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import date_from_parts
from martflow.session import bounded_broadcast, staged


def hour_moments(dim_time: DataFrame) -> DataFrame:
    """``time_key`` and its ``moment`` in UTC, the earliest if its rows give several.
    Keys without a real date and an hour from 0 to 23 are left out."""
    day = F.unix_date(date_from_parts("year", "month", "day"))
    moment = F.timestamp_seconds(day.cast("long") * 86400 + F.col("hour") * 3600)
    rows = dim_time.where(F.col("time_key").isNotNull() & F.col("hour").between(0, 23))
    return rows.groupBy("time_key").agg(F.min(moment).alias("moment")).where(F.col("moment").isNotNull())


def with_moments(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Sale lines with the ``moment`` of their hour, NULL if it has none."""
    return fact.join(bounded_broadcast(hour_moments(dim_time)), "time_key", "left")


def price_periods(lines: DataFrame) -> DataFrame:
    """``item_key``, ``price``, ``start`` and ``end`` of every price period.

    An item's price at a moment is the most frequent one on its lines then, the
    lowest on a tie. A period starts where that price differs from the one
    before and ends where the next starts; the last one has no end. ``lines``
    holds item_key, moment and unit_price; rows with a NULL among them are left out.
    """
    prices = (
        lines.dropna(subset=["item_key", "moment", "unit_price"])
        .groupBy("item_key", "moment", "unit_price")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("item_key", "moment")
        .agg((-F.max(F.struct("lines", (-F.col("unit_price")).alias("less")))["less"]).alias("price"))
    )
    # An item has at most one row an hour here, however many lines it has.
    order = Window.partitionBy("item_key").orderBy("moment")
    changed = ~F.col("price").eqNullSafe(F.lag("price").over(order))
    starts = prices.withColumn("changed", changed).where("changed")
    return starts.select("item_key", "price", F.col("moment").alias("start"), F.lead("moment").over(order).alias("end"))


def last_before(asked: DataFrame, known: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """As-of join: each distinct (``key``, ``at``) of ``asked`` with the row of
    ``known`` whose ``since`` is the latest strictly before ``at``.

    Both sides are put in one order per key, and each question takes the last row
    seen. No pairs of questions and rows are listed. Questions without an earlier
    row, or with a NULL, are left out; of rows with the same key and time any may be taken.
    """
    row = F.struct(*[F.col(c) for c in known.columns if c != key])
    questions = asked.select(key, at).dropna().distinct()
    both = questions.select(key, F.col(at).alias("_at"), F.lit(None).cast(known.select(row.alias("r")).schema["r"].dataType).alias("_row"), F.lit(0).alias("_known")).unionByName(
        known.select(key, F.col(since).alias("_at"), row.alias("_row"), F.lit(1).alias("_known"))
    )
    # At the same time the question comes first, so that it doesn't see that row.
    order = Window.partitionBy(key).orderBy("_at", "_known").rowsBetween(Window.unboundedPreceding, 0)
    answered = both.withColumn("_row", F.last("_row", ignorenulls=True).over(order)).where("_known = 0 and _row is not null")
    return answered.select(key, F.col("_at").alias(at), "_row.*")


def with_price_in_force(fact: DataFrame, dim_time: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every sale line with ``price_in_force`` and ``price_since``, and the stored price periods.

    The price is the one that the item had at its latest priced hour before the
    line's own, so a line's own price never counts. Repeated lines are kept."""
    lines = with_moments(fact, dim_time)
    periods = staged(price_periods(lines), "price-periods")
    prices = last_before(lines, periods, "item_key", "moment", "start").select(
        "item_key", "moment", F.col("price").alias("price_in_force"), F.col("start").alias("price_since")
    )
    priced = lines.join(bounded_broadcast(staged(prices, "prices-in-force")), ["item_key", "moment"], "left")
    return priced.select(*fact.columns, "price_in_force", "price_since"), periods
