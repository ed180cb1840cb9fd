"""Identity groups, RFM segments and the revenue forecast, against
brute-force versions and held-out data."""

import datetime
import math
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from martflow import schemas
from martflow.operators import forecast, identity, segments
from martflow.plans import customers
from tests.oracle import assert_same_rows, duckdb_rows


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for key, contact, nid in rows:
        if key is None:
            continue
        parent.setdefault(key, key)
        for field, value in (("c", contact), ("n", nid)):
            digits = "".join(ch for ch in (value or "") if ch.isdigit())
            if digits:
                ident = (field, digits)
                if ident in owners:
                    union(owners[ident], key)
                else:
                    owners[ident] = key
    groups = {}
    for key in parent:
        groups.setdefault(find(key), set()).add(key)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_identity_groups_match_union_find(spark):
    rnd = random.Random(7)
    # Made-up customer records: a long chain, one number shared by many, and noise.
    rows = [(f"C{i:04d}", f"01-{i:04d}", f"{i + 1:013d}") for i in range(60)]
    rows += [(f"C{i:04d}", f"01-{i + 1:04d}", None) for i in range(0, 59, 2)]
    rows += [(f"C{i:04d}", "+99 1-555-0000", None) for i in range(100, 160)]
    rows += [(f"C{rnd.randint(200, 260):04d}", None, f"{rnd.randint(1, 9)}-{rnd.randint(0, 3)}") for _ in range(40)]
    rows += [(None, "01-0001", "0000000000001"), ("C0999", "", "--"), ("C0999", None, None)]
    df = spark.createDataFrame(rows, "customer_key string, contact_no string, nid string")
    got = {r[0]: (r[1], r[2]) for r in identity.connected_groups(df).collect()}
    assert got == _union_find_groups(rows)


def test_identity_groups_match_sql(spark, sf001):
    assert_same_rows(
        customers.customer_identity_groups(spark, sf001),
        duckdb_rows(customers.CUSTOMER_IDENTITY_GROUPS_SQL, sf001),
    )


def test_segments_against_pandas(spark, sf001):
    got = customers.customer_segments(spark, sf001).toPandas().set_index("customer_key")
    fact = pd.read_parquet(os.path.join(sf001, "fct_transactions.parquet"))
    hours = pd.read_parquet(os.path.join(sf001, "dim_time.parquet"))
    known = pd.read_parquet(os.path.join(sf001, "dim_customer.parquet"))["customer_key"].dropna().unique()

    def day(r):
        try:
            return datetime.date(int(r.year), int(r.month), int(r.day))
        except (TypeError, ValueError):
            return None

    hours["d"] = hours.apply(day, axis=1)
    hours = hours[hours.time_key.notna()]  # pandas would match NULL keys to each other
    lines = fact[fact.customer_key.notna()].merge(hours[["time_key", "d"]], on="time_key", how="left")
    last_day = lines["d"].dropna().max()
    for key, part in lines.groupby("customer_key"):
        row = got.loc[key]
        days = part["d"].dropna()
        assert row["frequency"] == days.nunique()
        assert row["monetary"] == int(part["total_price"].fillna(0).sum())
        if len(days):
            assert row["recency_days"] == (last_day - days.max()).days
    purchasing = set(lines.customer_key.unique())
    for key in set(known) - purchasing:
        assert got.loc[key]["segment"] == segments.NO_PURCHASE_SEGMENT
    scored = got[got["f_score"].notna()]
    assert scored["r_score"].dropna().between(1, 5).all()
    assert scored["f_score"].between(1, 5).all() and scored["m_score"].between(1, 5).all()
    ordered = scored.sort_values("monetary")
    assert ordered["m_score"].is_monotonic_increasing


def _synthetic_summary(spark, days, start=datetime.date(2024, 1, 1)):
    rnd = random.Random(3)
    rows = []
    for cat, base, slope, weekend in (("A", 500.0, 2.0, 300.0), ("B", 200.0, -0.5, 50.0), (None, 50.0, 0.0, 0.0)):
        for i in range(days):
            d = start + datetime.timedelta(days=i)
            y = base + slope * i + (weekend if d.weekday() >= 5 else 0.0) + rnd.gauss(0, 10)
            if rnd.random() < 0.03:
                continue
            rows.append((d, cat, int(y), 1, 1))
    return spark.createDataFrame(rows, schemas.SUMMARY)


def test_forecast_beats_mean_on_held_out_days(spark):
    full = _synthetic_summary(spark, 196)
    cutoff = datetime.date(2024, 1, 1) + datetime.timedelta(days=181)
    train = full.where(F.col("transaction_date") <= F.lit(cutoff))
    held = {
        (r[1], r[0]): r[2]
        for r in full.where(F.col("transaction_date") > F.lit(cutoff)).collect()
    }
    pred = {(r[0], r[1]): r[2] for r in forecast.forecast(train, horizon_days=14).collect()}
    means = {r[0]: r[1] for r in train.groupBy("item_category").agg(F.avg("total_transaction_value")).collect()}
    model_err = sum(abs(pred[k] - v) for k, v in held.items())
    mean_err = sum(abs(means[k[0]] - v) for k, v in held.items())
    assert len(pred) == 3 * 14
    assert model_err < 0.5 * mean_err


def test_forecast_on_tables(spark, sf001):
    rows = customers.revenue_forecast(spark, sf001).collect()
    last = duckdb_rows(
        "SELECT max(try(make_date(year, month, day))) FROM fct_transactions f JOIN dim_time t USING (time_key)",
        sf001,
    )[0][0]
    dates = {r["forecast_date"] for r in rows}
    assert min(dates) == last + datetime.timedelta(days=1)
    assert len(dates) == 14
    assert all(r["forecast_value"] >= 0 and not math.isnan(r["forecast_value"]) for r in rows)
    accuracy = {r["item_category"]: (r["backtest_mae"], r["naive_mae"]) for r in rows}
    assert sum(a for a, _ in accuracy.values()) < sum(n for _, n in accuracy.values())


def test_segments_on_small_odd_rows(spark):
    hours = spark.createDataFrame(
        [("t1", "d", 1, 1, "w", 1, "Q1", 2024), ("t2", "d", 1, 10, "w", 1, "Q1", 2024),
         ("t3", "d", 1, 1, "w", 3, "Q1", 2024), ("tx", "d", 1, 31, "w", 2, "Q1", 2024)],
        schemas.DIM_TIME,
    )
    # Made-up lines: repeat buyer, one-off buyer, a buyer on an impossible day,
    # a line without customer, and a customer known only to the dimension.
    lines = [("c1", "t1", 10), ("c1", "t2", 20), ("c1", "t2", 5), ("c2", "t3", 7), ("c3", "tx", 9), (None, "t1", 1)]
    fact = spark.createDataFrame(
        [("p", c, t, "i", "s", 1, "u", 1, v) for c, t, v in lines], schemas.FCT_TRANSACTIONS
    )
    known = spark.createDataFrame([("c1", "n", None, None), ("c9", "n", None, None)], schemas.DIM_CUSTOMER)
    got = {r["customer_key"]: r for r in segments.rfm_segments(fact, hours, known).collect()}
    assert set(got) == {"c1", "c2", "c3", "c9"}
    assert (got["c1"]["frequency"], got["c1"]["monetary"], got["c1"]["recency_days"]) == (2, 35, 51)
    assert (got["c2"]["frequency"], got["c2"]["recency_days"]) == (1, 0)
    assert got["c3"]["frequency"] == 0 and got["c3"]["recency_days"] is None and got["c3"]["monetary"] == 9
    assert got["c9"]["segment"] == segments.NO_PURCHASE_SEGMENT


def test_identity_groups_converge_on_a_long_chain(spark):
    # Made-up records: each customer shares a number with the next, and the
    # smallest key sits at the far end, so its label must cross the whole chain.
    n = 400
    rows = []
    for i in range(n):
        key = f"C{n - i:05d}"
        rows += [(key, f"{i:06d}", None), (key, f"{i + 1:06d}", None)]
    df = spark.createDataFrame(rows, "customer_key string, contact_no string, nid string")
    got = identity.connected_groups(df).collect()
    assert {(r["group_key"], r["group_size"]) for r in got} == {("C00001", n)}


def test_forecast_learns_from_days_long_past(spark):
    summary = _synthetic_summary(spark, 300)
    old = F.col("transaction_date") < F.lit(datetime.date(2024, 3, 1))
    changed = summary.withColumn("total_transaction_value", F.when(old, 5000).otherwise(F.col("total_transaction_value")))
    values = lambda df: sorted((str(r[0]), r[1], r[2]) for r in forecast.forecast(df).collect())
    assert all(abs(a[2] - b[2]) > 0.5 for a, b in zip(values(summary), values(changed)))


def test_no_dated_rows_give_no_forecast(spark):
    undated = spark.createDataFrame([(None, "a", 5)], "transaction_date date, item_category string, total_transaction_value long")
    for summary in (undated, undated.limit(0)):
        assert forecast.forecast_with_accuracy(summary).collect() == []
