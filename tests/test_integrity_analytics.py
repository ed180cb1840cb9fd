"""Integrity checks and analytics: SQL comparisons, laws and error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from martflow import schemas
from martflow.operators import analytics, integrity, star
from martflow.plans import analytics as analytics_jobs
from martflow.plans import integrity as integrity_jobs
from martflow.plans.summary import CUSTOMERS_PER_DAY_CATEGORY_SQL
from tests.oracle import assert_same_rows, duckdb_rows

ORACLE_CASES = [
    (integrity_jobs.repeated_dimension_keys, integrity_jobs.REPEATED_DIMENSION_KEYS_SQL),
    (integrity_jobs.repeated_fact_rows, integrity_jobs.REPEATED_FACT_ROWS_SQL),
    (integrity_jobs.impossible_hours, integrity_jobs.IMPOSSIBLE_HOURS_SQL),
    (integrity_jobs.category_variants, integrity_jobs.CATEGORY_VARIANTS_SQL),
    (integrity_jobs.orphan_fact_keys, integrity_jobs.ORPHAN_FACT_KEYS_SQL),
    (integrity_jobs.quarantined_lines, integrity_jobs.QUARANTINED_LINES_SQL),
    (integrity_jobs.summary_reconciliation, integrity_jobs.SUMMARY_RECONCILIATION_SQL),
    (analytics_jobs.daily_by_store_division, analytics_jobs.DAILY_BY_STORE_DIVISION_SQL),
    (analytics_jobs.daily_by_payment_type, analytics_jobs.DAILY_BY_PAYMENT_TYPE_SQL),
    (analytics_jobs.customer_totals, analytics_jobs.CUSTOMER_TOTALS_SQL),
    (analytics_jobs.top_revenue_items, analytics_jobs.TOP_REVENUE_ITEMS_SQL),
    (analytics_jobs.top_unit_items, analytics_jobs.TOP_UNIT_ITEMS_SQL),
    (analytics_jobs.leading_categories_per_day, analytics_jobs.LEADING_CATEGORIES_PER_DAY_SQL),
    (analytics_jobs.category_moving_average, analytics_jobs.CATEGORY_MOVING_AVERAGE_SQL),
    (analytics_jobs.monthly_category_rollup, analytics_jobs.MONTHLY_CATEGORY_ROLLUP_SQL),
    (analytics_jobs.category_outlier_days, analytics_jobs.CATEGORY_OUTLIER_DAYS_SQL),
    (integrity_jobs.price_mismatch_lines, integrity_jobs.PRICE_MISMATCH_LINES_SQL),
    (integrity_jobs.customer_contact_profile, integrity_jobs.CUSTOMER_CONTACT_PROFILE_SQL),
    (integrity_jobs.payment_type_variants, integrity_jobs.PAYMENT_TYPE_VARIANTS_SQL),
    (integrity_jobs.unit_mismatch_lines, integrity_jobs.UNIT_MISMATCH_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sql, sf001))


def test_odd_tables_match_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scales")
    for job, sql in ORACLE_CASES:
        assert_same_rows(job(spark, odd), duckdb_rows(sql, odd))


def test_quarantine_reasons_in_rule_order(spark):
    fact = spark.createDataFrame(
        [
            ("p", None, "t", "i", "s", None, "u", 0, -5),
            ("p", "c", "t", "i", "s", 2, "u", 3, 6),
        ],
        schemas.FCT_TRANSACTIONS,
    )
    rows = integrity.quarantined(fact).collect()
    assert len(rows) == 1
    assert list(rows[0]["reasons"]) == [
        "null_customer_key",
        "null_quantity",
        "negative_quantity",
        "negative_unit_price",
        "negative_total_price",
    ]


def test_reconciliation_law_with_unique_keys(spark, sf001):
    t = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in schemas.EXTRACTED_TABLES}
    items = t["dim_item"].dropDuplicates(["item_key"])
    hours = t["dim_time"].dropDuplicates(["time_key"])
    lines = t["fct_transactions"]
    row = integrity.reconcile(lines, items, hours, star.daily_summary(lines, items, hours)).first()
    assert row["extra_lines"] == 0
    assert (row["fact_value"], row["fact_goods"]) == (row["summary_value"], row["summary_goods"])


def test_orphan_keys_small(spark):
    fact = spark.createDataFrame(
        [("p", c, "t", "i", "s", 1, "u", 1, 1) for c in ["a", "a", "zz", None, "zz", "yy"]],
        schemas.FCT_TRANSACTIONS,
    )
    dim = spark.createDataFrame([("a", "n", "1", "2"), (None, "n", "1", "2")], schemas.DIM_CUSTOMER)
    r = integrity.orphan_keys(fact, "customer_key", dim, "customer_key").first()
    assert (r["null_lines"], r["orphan_lines"], r["orphan_keys"]) == (1, 3, 2)


def test_approx_distinct_customers_within_bounds(spark, sf001):
    approx = {
        (r[0], r[1]): r[2] for r in analytics_jobs.approx_daily_customers(spark, sf001).collect()
    }
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(CUSTOMERS_PER_DAY_CATEGORY_SQL, sf001)}
    assert approx.keys() == exact.keys()
    within5 = 0
    for key, n in exact.items():
        a = approx[key]
        if n == 0:
            assert a == 0
            within5 += 1
            continue
        err = abs(a - n) / n
        assert err <= 0.15, (key, a, n)
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_line_value_quantiles_rank_error(spark, sf001):
    got = {r["item_category"]: r for r in analytics_jobs.line_value_quantiles(spark, sf001).collect()}
    lines = spark.read.parquet(os.path.join(sf001, "fct_transactions.parquet")).select("item_key", "total_price")
    items = star.item_categories(spark.read.parquet(os.path.join(sf001, "dim_item.parquet")))
    groups = {}
    for r in lines.join(items, "item_key", "left").where(F.col("total_price").isNotNull()).collect():
        groups.setdefault(r["item_category"], []).append(r["total_price"])
    assert got.keys() == groups.keys()
    for cat, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["lines"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[cat][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (cat, name)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (cat, name)


def test_top_units_meets_rank_bounds(spark, sf001):
    got = {r[0]: r[1] for r in analytics_jobs.top_unit_items(spark, sf001).collect()}
    exact = duckdb_rows(
        "SELECT item_key, sum(quantity)::BIGINT AS u FROM fct_transactions WHERE item_key IS NOT NULL "
        "GROUP BY item_key HAVING sum(quantity) IS NOT NULL ORDER BY u DESC, item_key",
        sf001,
    )
    rank = {k: i + 1 for i, (k, _) in enumerate(exact)}
    units = dict(exact)
    assert len(got) <= 20
    for key, est in got.items():
        assert rank[key] <= 30
        assert abs(est - units[key]) <= 0.01 * abs(units[key])
    assert all(k in got for k, _ in exact[:10])


def test_trailing_average_counts_missing_days_as_zero(spark):
    import datetime

    d = datetime.date(2024, 1, 1)
    rows = [(d, "A", 70, 1, 1), (d + datetime.timedelta(days=3), "A", None, 1, 1), (d, None, 7, 1, 1)]
    summary = spark.createDataFrame(rows, schemas.SUMMARY)
    got = {(r[0], r[1]): r[2] for r in analytics.trailing_average(summary).collect()}
    assert got[("A", d)] == 10.0
    assert got[("A", d + datetime.timedelta(days=3))] == 10.0
    assert got[(None, d)] == 1.0


def test_approximate_jobs_on_small_odd_rows(spark):
    import datetime

    d = datetime.date(2024, 1, 1)
    # Made-up sales lines: NULL and empty customer keys, a group with no customer,
    # a category with only NULL prices, repeated lines and negative quantities.
    rows = [(d, 2, 10, "", "A")] * 3 + [(d, 1, 5, None, "A"), (d, 1, 7, "c1", "A"), (d, -1, -7, "c1", "A")]
    rows += [(d, 1, None, None, "B"), (None, 4, 12, "c2", None), (d, 3, 30, "c3", "A")]
    rows += [(d, 1, i, f"c{i}", "C") for i in range(200)]
    sales = spark.createDataFrame(
        rows,
        "transaction_date date, quantity int, total_price int, customer_key string, item_category string",
    )
    approx = {(r[0], r[1]): r[2] for r in analytics.approx_customers(sales).collect()}
    assert approx == {(d, "A"): 3, (d, "B"): 0, (None, None): 1, (d, "C"): 200}

    q = {r["item_category"]: r for r in analytics.line_value_quantiles(sales).collect()}
    assert "B" not in q
    assert q["A"]["lines"] == 7 and q["A"]["p50"] == 10 and q["A"]["p99"] == 30
    assert q["C"]["p50"] == 99 and q["C"]["p90"] == 179

    fact = spark.createDataFrame(
        [("p", "c", "t", k, "s", qty, "u", 1, 1) for k, qty in
         [("i1", 5), ("i1", 5), ("i2", 3), (None, 100), ("i3", None), ("i4", -2), ("i2", 8)]],
        schemas.FCT_TRANSACTIONS,
    )
    top = [tuple(r) for r in analytics.top_units(fact, 3).collect()]
    assert top == [("i2", 11), ("i1", 10), ("i4", -2)]


def test_quarantine_job_on_clean_lines(spark, scratch):
    clean = spark.createDataFrame([("p", "c", "t", "i", "s", 1, "u", 2, 2)], schemas.FCT_TRANSACTIONS)
    clean.write.parquet(os.path.join(scratch, "fct_transactions.parquet"))
    got = integrity_jobs.quarantined_lines(spark, scratch)
    assert got.count() == 0
    assert got.columns == list(schemas.FCT_TRANSACTIONS.names) + ["reasons"]


def test_reconciliation_shows_a_faulty_summary_and_an_empty_fact(spark):
    items = spark.createDataFrame([("i1", "n", "d", 1.0, "x", "s", "ct")] * 2, schemas.DIM_ITEM)
    hours = spark.createDataFrame([("t1", "d", 1, 1, "w", 1, "Q1", 2024)], schemas.DIM_TIME)
    fact = spark.createDataFrame([("p", "c", "t1", "i1", "s", 2, "u", 5, 10)], schemas.FCT_TRANSACTIONS)
    summary = spark.createDataFrame([(None, "A", 7, 1, 1)], schemas.SUMMARY)
    assert tuple(integrity.reconcile(fact, items, hours, summary).first()) == (10, 2, 7, 1, 1)
    assert tuple(integrity.reconcile(fact.limit(0), items, hours, summary.limit(0)).first()) == (None, None, None, None, 0)


def test_clean_and_quarantined_lines_make_up_the_input(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/fct_transactions.parquet")
    clean, broken = integrity.clean(fact), integrity.quarantined(fact)
    assert clean.columns == fact.columns and broken.columns == [*fact.columns, "reasons"]
    assert fact.exceptAll(clean.unionByName(broken.drop("reasons"))).isEmpty()
    assert clean.count() + broken.count() == fact.count()


def test_contact_profile_counts_rows_of_shared_numbers(spark):
    # Made-up customers: one number held by two keys and a row without key, one by a single key twice.
    rows = [("a", "n", "1", None), ("b", "n", "1", None), (None, "n", "1", None), ("c", "n", "2", None), ("c", "n", "2", None)]
    profile = integrity.contact_profile(spark.createDataFrame(rows, schemas.DIM_CUSTOMER))
    assert {r["check"]: r["rows"] for r in profile.collect()}["shared_contact"] == 3
