"""Customer histories from snapshots, and customers erased from stored sales."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from martflow import schemas
from martflow.operators import erasure
from martflow.operators.periods import value_periods
from martflow.sources.snapshots import read_snapshot, write_snapshot


def plain_periods(rows, dates):
    """Day by day, what each key's lowest row says."""
    order = lambda values: [(v is None, v or "") for v in values]
    periods, open_periods = [], {}
    for date in [*dates, None]:
        today = {}
        for day, key, *values in rows:
            if date and day == date and key is not None:
                today[key] = min(today.get(key, values), values, key=order)
        for key, (values, since) in list(open_periods.items()):
            if date is None or today.get(key) != values:
                periods.append((key, *values, since, date))
                del open_periods[key]
        for key, values in today.items():
            open_periods.setdefault(key, (values, date))
    return periods


@pytest.mark.parametrize("seed", range(3))
def test_periods_match_a_day_by_day_reading(spark, seed):
    draw = random.Random(seed)
    dates = [datetime.date(2024, 2, d) for d in (1, 2, 5, 9, 10, 11)]
    filled = dates[:3] + dates[4:]  # one snapshot is empty
    rows = [(draw.choice(filled), draw.choice("abcde") if draw.random() < 0.9 else None, draw.choice(["x", "y", None]), draw.choice(["", None])) for _ in range(60)]
    snapshots = spark.createDataFrame(rows, "run_date date, k string, name string, no string")
    got = [tuple(r) for r in value_periods(snapshots, "k", dates).collect()]
    assert sorted(got, key=str) == sorted(plain_periods(rows, dates), key=str)
    assert value_periods(snapshots.limit(0), "k", dates).isEmpty()


def test_erased_customers_keep_their_lines_together(spark, scratch):
    keys = ["a", "a", "b", None, "c", "a ", "b"]
    fact = spark.createDataFrame([("p", k, "t", "i", "s", n, "u", 1, 1) for n, k in enumerate(keys)], schemas.FCT_TRANSACTIONS)
    customers = spark.createDataFrame([("a", None), ("a", "Ann"), ("b", "Bo"), (None, "No"), ("d", "Di")], "customer_key string, name string")
    requests = spark.createDataFrame([("a",), ("b",), ("a",), (None,), ("z",)], "customer_key string")
    write_snapshot(fact.where("quantity < 3"), scratch, "fct_transactions", "2024-02-01")
    done = erasure.erase_customers(requests, fact, customers, scratch, ["2024-02-01"])
    new = {r.quantity: r.customer_key for r in done.fact.collect()}
    assert len(new) == len(keys) and [new[i] for i in (3, 4, 5)] == [None, "c", "a "]
    assert new[0] == new[1] != new[2] == new[6] and not {new[0], new[2]} & {"a", "b", "c", "d", "z"}
    assert {tuple(r) for r in done.dim_customer.collect()} == {(None, "No"), ("d", "Di")}
    earlier = read_snapshot(spark, done.snapshots, "fct_transactions", "2024-02-01")
    assert {r.quantity: r.customer_key for r in earlier.collect()} == {i: new[i] for i in range(3)}
    assert done.fact.drop("customer_key").exceptAll(fact.drop("customer_key")).isEmpty()
    again = erasure.erase_customers(requests, fact, customers, scratch).fact
    assert again.where(F.col("customer_key").isin(new[0], new[2])).isEmpty()
