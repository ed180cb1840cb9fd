"""Hot keys: one customer, one item and one staged key each holding a third
of all rows, with and without broadcast joins."""

import datetime
import random

import pytest

from martflow import schemas, session
from martflow.plans import analytics as analytics_jobs
from martflow.plans import summary as summary_jobs
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rnd = random.Random(5)
    root = str(tmp_path_factory.mktemp("skewed"))
    # Made-up star: a walk-in customer and a best-selling item each take a third of the lines.
    items = [(f"I{i:03d}", f"n{i}", f"{'a. ' if i % 3 == 0 else ''}G{i % 7} - S{i % 5}", 2.0, "x", "s", "ct") for i in range(40)]
    items.append(("I000", "dup", "Other - Label", 1.0, "x", "s", "ct"))
    hours = [
        (f"T{h:05d}", "d", h % 24, 1 + (h // 24) % 28, "Week 1", 1 + (h // 672) % 12, "Q1", 2024)
        for h in range(24 * 60)
    ]
    lines = []
    for n in range(6000):
        customer = "C000000000000" if n % 3 == 0 else rnd.choice([None, "", f"C{rnd.randint(1, 400):012d}"])
        item = "I007" if n % 3 == 1 else rnd.choice([None, "I999", f"I{rnd.randint(0, 39):03d}"])
        hour = rnd.choice([None, "T99999", f"T{rnd.randint(0, 24 * 60 - 1):05d}"])
        qty = rnd.choice([None, 0, -1, rnd.randint(1, 10)])
        lines.append(("P1", customer, hour, item, "S1", qty, "ct", 3, None if qty is None else qty * 3))
    spark.createDataFrame(lines, schemas.FCT_TRANSACTIONS).write.parquet(f"{root}/fct_transactions.parquet")
    spark.createDataFrame(items, schemas.DIM_ITEM).write.parquet(f"{root}/dim_item.parquet")
    spark.createDataFrame(hours, schemas.DIM_TIME).write.parquet(f"{root}/dim_time.parquet")
    return root


@pytest.mark.parametrize("broadcast", [True, False])
def test_hot_keys_summary_and_customer_totals(spark, skewed_dir, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = summary_jobs.daily_transaction_summary(spark, skewed_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == broadcast
        assert_same_rows(df, duckdb_rows(summary_jobs.DAILY_SUMMARY_SQL, skewed_dir))
        assert_same_rows(
            analytics_jobs.customer_totals(spark, skewed_dir),
            duckdb_rows(analytics_jobs.CUSTOMER_TOTALS_SQL, skewed_dir),
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
