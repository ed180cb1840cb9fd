"""Star joins, label cleaning and the daily summary."""

import datetime

import pytest

from martflow import schemas
from martflow.functions.dates import date_from_parts
from martflow.functions.labels import clean_category
from martflow.operators import star
from martflow.plans import summary
from tests.oracle import assert_same_rows, duckdb_rows


def test_clean_category_cases(spark):
    cases = [
        ("a. Drinks - Fizzy", "Drinks Fizzy"),
        ("  Drinks - Fizzy ", "Drinks Fizzy"),
        ("Pods K-Type", "Pods K-Type"),
        ("X - Y - Z", "X Y Z"),
        ("an apple", "apple"),
        ("A. Tools", "A. Tools"),
        ("a. b. Tools", "b. Tools"),
        ("", ""),
        (None, None),
        ("Foil-Wrap - Roll ", "Foil-Wrap Roll "),
        ("b) Café - Crème Mix", "Café Crème Mix"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "desc string")
    got = [r[0] for r in df.select(clean_category("desc")).collect()]
    assert got == [c[1] for c in cases]


def test_date_from_parts_rejects_impossible_dates(spark):
    df = spark.createDataFrame(
        [(2021, 2, 30), (2021, 4, 31), (2024, 2, 29), (None, 1, 1), (2021, 13, 1)],
        "year int, month int, day int",
    )
    got = [r[0] for r in df.select(date_from_parts()).collect()]
    assert got == [None, None, datetime.date(2024, 2, 29), None, None]


def _small_star(spark):
    items = spark.createDataFrame(
        [
            ("i1", "n1", "a. Drinks - Fizzy", 1.0, "x", "s", "ct"),
            ("i2", "n2", "Drinks - Fizzy ", 1.0, "x", "s", "ct"),
            ("i3", "n3", "Pods K-Type", 1.0, "x", "s", "ct"),
            ("i4", "n4", None, 1.0, "x", "s", "ct"),
        ],
        schemas.DIM_ITEM,
    )
    hours = spark.createDataFrame(
        [
            ("t1", "01/03/2021", 9, 1, "Week 1", 3, "Q1", 2021),
            ("t2", "01/03/2021", 10, 1, "Week 1", 3, "Q1", 2021),
            ("t3", "02/03/2021", 9, 2, "Week 1", 3, "Q1", 2021),
            ("t4", "30/02/2021", 9, 30, "Week 5", 2, "Q1", 2021),
        ],
        schemas.DIM_TIME,
    )
    lines = [
        ("c1", "t1", "i1", 2, 20),
        ("c1", "t2", "i2", 1, 10),
        ("c2", "t2", "i1", 3, 30),
        (None, "t1", "i1", 1, 10),
        ("c1", "t3", "i3", 4, 8),
        ("c3", "t3", "i9", 1, 5),
        ("c3", "t3", "i4", 2, 6),
        ("c4", "t9", "i3", 1, 2),
        ("c5", "t4", "i3", 1, 2),
        ("c6", "t3", "i1", None, None),
    ]
    fact = spark.createDataFrame(
        [("P1", c, t, i, "S1", q, "ct", 1, p) for c, t, i, q, p in lines], schemas.FCT_TRANSACTIONS
    )
    return fact, items, hours


def test_daily_summary_small_star(spark):
    fact, items, hours = _small_star(spark)
    got = star.daily_summary(fact, items, hours)
    d1, d2 = datetime.date(2021, 3, 1), datetime.date(2021, 3, 2)
    assert_same_rows(
        got,
        [
            (d1, "Drinks Fizzy", 70, 7, 2),
            (d2, "Drinks Fizzy", None, None, 1),
            (d2, "Pods K-Type", 8, 4, 1),
            (d2, None, 11, 3, 1),
            (None, "Pods K-Type", 4, 2, 2),
        ],
    )
    assert [f.dataType.simpleString() for f in got.schema.fields] == [
        "date",
        "string",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_duplicate_dimension_key_repeats_lines(spark):
    fact, items, hours = _small_star(spark)
    extra = spark.createDataFrame([("i3", "n3b", "Pods K-Type", 1.0, "x", "s", "ct")], schemas.DIM_ITEM)
    got = {
        (r[0], r[1]): r[2:]
        for r in star.daily_summary(fact, items.unionByName(extra), hours).collect()
    }
    assert got[(datetime.date(2021, 3, 2), "Pods K-Type")] == (16, 8, 1)
    assert got[(None, "Pods K-Type")] == (8, 4, 2)


def test_summary_independent_of_partitioning(spark):
    fact, items, hours = _small_star(spark)
    a = star.daily_summary(fact.repartition(7), items, hours)
    b = star.daily_summary(fact.coalesce(1), items, hours)
    assert_same_rows(a, b.collect())


def test_summary_plan_prunes_columns_and_broadcasts(spark, sf001):
    df = summary.daily_transaction_summary(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    fact_scan = [line for line in plan.splitlines() if "fct_transactions" in line]
    assert fact_scan and "unit_price" not in " ".join(fact_scan)


ORACLE_CASES = [
    (summary.daily_transaction_summary, summary.DAILY_SUMMARY_SQL),
    (summary.sales_projection, summary.SALES_PROJECTION_SQL),
    (summary.revenue_and_units, summary.REVENUE_AND_UNITS_SQL),
    (summary.customers_per_day_category, summary.CUSTOMERS_PER_DAY_CATEGORY_SQL),
    (summary.lines_with_items, summary.LINES_WITH_ITEMS_SQL),
    (summary.lines_with_hours, summary.LINES_WITH_HOURS_SQL),
    (summary.lines_with_customer, summary.LINES_WITH_CUSTOMER_SQL),
    (summary.lines_with_positive_quantity, summary.LINES_WITH_POSITIVE_QUANTITY_SQL),
    (summary.item_categories, summary.ITEM_CATEGORIES_SQL),
    (summary.labels_trimmed, summary.LABELS_TRIMMED_SQL),
    (summary.labels_without_marker, summary.LABELS_WITHOUT_MARKER_SQL),
    (summary.labels_with_collapsed_separator, summary.LABELS_WITH_COLLAPSED_SEPARATOR_SQL),
    (summary.hour_dates, summary.HOUR_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sql, sf001))


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = summary.lines_with_positive_quantity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)]" in plan
    plan = summary.lines_with_customer(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_key)]" in plan
