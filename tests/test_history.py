"""Customers of any period, prices in force and near names, against SQL and by hand."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from martflow.operators import fuzzy, prices, visits
from martflow.plans import history
from tests.oracle import assert_same_rows, duckdb_rows

JOBS = [
    (history.customers_in_periods, history.CUSTOMERS_IN_PERIODS_SQL),
    (history.lines_with_price_in_force, history.LINES_WITH_PRICE_IN_FORCE_SQL),
    (history.customers_with_near_names, history.CUSTOMERS_WITH_NEAR_NAMES_SQL),
    (history.purchase_sessions, history.PURCHASE_SESSIONS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_root, job, sql, tables):
    folder = os.path.join(data_root, tables)
    assert_same_rows(job(spark, folder), duckdb_rows(sql, folder))


def test_any_period_from_the_stored_state_alone(spark):
    rng = random.Random(8)
    first = datetime.date(2023, 12, 20)
    rows = [(first + datetime.timedelta(rng.randrange(90)), rng.choice(["a", None]), rng.choice([None, "", *"stuvwxyz"])) for _ in range(400)]
    rows += [(None, "a", "s"), (datetime.date(2024, 2, 29), "only", None)]
    state = visits.customer_state(spark.createDataFrame(rows, "transaction_date date, item_category string, customer_key string"))
    periods = []
    for _ in range(12):
        start = first + datetime.timedelta(rng.randrange(-20, 90))
        periods.append((start, start + datetime.timedelta(rng.randrange(-3, 80))))
    periods += [(datetime.date(2024, 1, 1), datetime.date(2024, 2, 29)), periods[0]]
    expected = {}
    for a, b in periods:
        for day, category, customer in rows:
            if day and a <= day <= b:
                expected.setdefault((a, b, category), set()).update({customer} - {None})
    got = {(r[0], r[1], r[2]): r[3] for r in visits.customers_in(state, periods).collect()}
    assert got == {k: len(v) for k, v in expected.items()} and 0 in got.values()
    assert all("/customer-state-" in file for file in visits.customers_in(state, periods).inputFiles())


def test_more_customers_than_one_bitmap_holds(spark):
    sales = spark.range(70_000).select(
        F.lit(datetime.date(2024, 1, 1)).alias("transaction_date"), F.lit("a").alias("item_category"), F.col("id").cast("string").alias("customer_key")
    )
    day = (datetime.date(2024, 1, 1),) * 2
    assert visits.customers_in(visits.customer_state(sales), [day]).first()[3] == 70_000


def test_price_periods(spark):
    def at(hour):
        return datetime.datetime(2024, 1, 1, hour)

    rows = [("i", at(1), 5), ("i", at(1), 7), ("i", at(2), 5), ("i", at(3), None), ("i", at(4), 6), ("i", at(4), 6), ("i", at(4), 5), ("i", at(5), 5), (None, at(1), 1), ("i", None, 1)]
    lines = spark.createDataFrame(rows, "item_key string, moment timestamp, unit_price int")
    periods = prices.price_periods(lines)
    got = [tuple(r) for r in periods.orderBy("start").collect()]
    assert got == [("i", 5, at(1), at(4)), ("i", 6, at(4), at(5)), ("i", 5, at(5), None)]
    got = prices.last_before(lines, periods, "item_key", "moment", "start")
    assert {r.moment: (r.price, r.start) for r in got.collect()} == {
        at(2): (5, at(1)), at(3): (5, at(1)), at(4): (5, at(1)), at(5): (6, at(4))
    }


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_of_any_length(spark):
    rng = random.Random(9)
    names = {"a", "b", "ab", "é", "𝄞b"}
    for length in (1, 3, 6, 15, 38, 40, 41, 42, 43, 44, 60):
        for _ in range(3):
            name = "".join(rng.choices("abé ", k=length))
            for _ in range(9):
                names.add(name)
                at = rng.randrange(len(name) + 1)
                name = rng.choice([name[:at] + "é" + name[at:], name[:at] + name[at + 1 :], name[:at] + "x" + name[at + 1 :]]) or "a"
    expected = {(a, b, _edits(a, b)) for a in names for b in names if a < b and _edits(a, b) <= 2}
    got = fuzzy.near_names(spark.createDataFrame([(n,) for n in names] + [(None,)], "name string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_names_compare_without_case_and_outer_spaces(spark):
    rows = [("k1", " Ann"), ("k1", "ann "), ("k2", "ANN"), ("k3", "Anna"), (None, "anne"), ("k4", "  "), ("k5", None)]
    pairs, keys = fuzzy.customer_name_matches(spark.createDataFrame(rows, "customer_key string, name string"))
    assert [tuple(r) for r in pairs.collect()] == [("ann", "anna", 1, 2, 1)]
    assert {tuple(r) for r in keys.collect()} == {("ann", "k1"), ("ann", "k2"), ("anna", "k3")}
