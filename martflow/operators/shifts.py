"""Days on which a series shifts to another level for good.

A series is cut into stretches of constant level. Each stretch costs the squared
deviations from its mean, each cut a penalty that grows with the noise of the
series, and dynamic programming finds the cheapest of all possible cuts. Series
are independent and as long as the calendar, so each is one small task.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 28
PENALTY = 3.0
# Costs that differ by less than this share of the series' own spread count as equal.
TIE = 1e-9


def best_cuts(values: np.ndarray, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> list[int]:
    """First positions of all stretches but the first. Of equal costs fewer
    cuts win, then earlier ones."""
    n = len(values)
    if n < 2 * min_days:
        return []
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values * values))
    price = penalty * math.log(n) * float(np.mean(np.diff(values) ** 2)) / 2
    equal = TIE * squares[-1]
    # For the days from each position on: least cost, its number of cuts, and where the first one is.
    cost, cuts, first = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - min_days, -1, -1):
        ends = np.append(np.arange(start + min_days, n - min_days + 1), n)
        level = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = level + np.where(ends < n, cost[ends] + price, 0.0)
        number = np.where(ends < n, cuts[ends] + 1, 0)
        near = np.flatnonzero(total <= total.min() + equal)
        best = near[np.argmin(number[near])]  # the earliest of those with the fewest cuts
        cost[start], cuts[start], first[start] = total[best], number[best], ends[best]
    found, at = [], first[0]
    while at < n:
        found.append(int(at))
        at = first[at]
    return found


def level_shifts(summary: DataFrame, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> DataFrame:
    """``item_category``, ``change_date`` (first day of the new level),
    ``level_before`` and ``level_after`` from a daily summary.

    Every category's series covers all days from the first to the last of any
    category; missing days and NULL values count 0, and NULL is a category. Rows
    without a date are left out, and a table without dated rows gives none."""
    rows = summary.where(F.col("transaction_date").isNotNull()).select("item_category", "transaction_date", "total_transaction_value")
    first, last = rows.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    schema = "item_category string, change_date date, level_before double, level_after double"

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros((last - first).days + 1)
        days = (pd.to_datetime(series["transaction_date"]) - pd.Timestamp(first)).dt.days
        np.add.at(values, days.to_numpy(), series["total_transaction_value"].astype("float64").fillna(0.0).to_numpy())
        cuts = best_cuts(values, min_days, penalty)
        levels = [part.mean() for part in np.split(values, cuts)]
        return pd.DataFrame(
            {
                "item_category": series["item_category"].iloc[0],
                "change_date": pd.Series([first + datetime.timedelta(days=cut) for cut in cuts], dtype="object"),
                "level_before": levels[:-1],
                "level_after": levels[1:],
            }
        )

    return rows.groupBy("item_category").applyInPandas(shifts, schema)
