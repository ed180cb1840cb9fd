"""From dated full snapshots to the periods in which a row's values held."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(snapshots: DataFrame, key: str, run_dates: list[datetime.date]) -> DataFrame:
    """One row per key and unbroken stretch of snapshots with the same values:
    the key, its values, ``valid_from`` (the stretch's first date) and
    ``valid_to`` (the first date after it; NULL if the last snapshot has them).

    ``snapshots`` has ``run_date``, the key and its values; ``run_dates`` lists all
    dates with a snapshot, those of empty ones too. Rows without key are left out.
    Of several rows with one key in a snapshot the lowest counts, column by column
    and NULL last. NULLs equal each other. A key that disappears and comes back
    starts a new period.
    """
    values = [c for c in snapshots.columns if c not in (key, "run_date")]
    dates = F.array(*[F.lit(d) for d in sorted(run_dates)])
    nulls_last = [part for c in values for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    # At most one row per key and date is left, so no key's window grows with its repeats.
    states = (
        snapshots.where(F.col(key).isNotNull())
        .groupBy(key, F.array_position(dates, F.col("run_date")).alias("nth"))
        .agg(F.min(F.struct(*nulls_last)).alias("state"))
    )
    in_time = Window.partitionBy(key).orderBy("nth")
    goes_on = (F.lag("nth").over(in_time) == F.col("nth") - 1) & F.lag("state").over(in_time).eqNullSafe(F.col("state"))
    periods = (
        states.withColumn("goes_on", goes_on)
        .withColumn("stretch", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(in_time))
        .groupBy(key, "stretch", "state")
        .agg(F.min("nth").alias("first"), F.max("nth").alias("last"))
    )
    return periods.select(
        key,
        *[F.col("state")[c].alias(c) for c in values],
        F.get(dates, F.col("first") - 1).alias("valid_from"),
        F.get(dates, F.col("last")).alias("valid_to"),
    )
