"""How rows move in jobs over large tables, read from their plans."""

from pyspark.sql import functions as F
from martflow.operators import analytics, fuzzy, integrity, itemsets
from martflow.sources import layout


def _plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_texts_left_of_names_are_never_broadcast(spark):
    names = spark.createDataFrame([("ann",), ("anna",)], "name string")
    assert "BroadcastExchange" not in _plan(fuzzy.near_names(names))


def test_file_ranges_sort_no_lines(spark, scratch):
    spark.createDataFrame([("b", 1), (None, 2), ("a", None)], "k string, n int").coalesce(1).write.parquet(f"{scratch}/t/part=0")
    ranges = layout.file_ranges(spark.read.parquet(f"{scratch}/t"), ["k", "n"])
    lowest = [line for line in _plan(ranges).split("== Initial Plan ==")[-1].splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in lowest
    assert [tuple(r)[1:] for r in ranges.collect()] == [(3, "a", "b", 1, 2)]


def test_unique_rows_are_not_grouped_by_all_columns(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("a", 1), ("b", 2)], "k string, n int")
    repeated = integrity.duplicate_rows(rows)
    assert "LeftSemi" in _plan(repeated)
    assert [tuple(r) for r in repeated.collect()] == [("a", None, 2)]


def test_subtotals_repeat_no_lines(spark):
    sales = spark.createDataFrame(
        [("2024-01-31", "x", "c", 1, 2), ("2024-02-01", "x", "c", 3, None), (None, None, None, None, 5)],
        "day string, item_category string, customer_key string, total_price int, quantity int",
    ).withColumn("transaction_date", F.to_date("day"))
    rolled = analytics.monthly_rollup(sales)
    assert "Expand" not in _plan(rolled)
    assert {tuple(r) for r in rolled.where("level >= 2").collect()} == {
        (2, 2024, None, None, 4, 2, 1),
        (2, None, None, None, None, 5, 0),
        (3, None, None, None, 4, 7, 1),
    }
    assert analytics.monthly_rollup(sales.limit(0)).count() == 0


def test_large_baskets_need_no_join(spark, monkeypatch):
    plans = {}

    def staged(df, name, stage=itemsets.staged):
        plans[name] = _plan(df)
        return stage(df, name)

    monkeypatch.setattr(itemsets, "staged", staged)
    bought = [(c, "2024-01-01", i) for c in ("a", "b") for i in ("x", "y", "z")] + [("c", "2024-01-01", "x")]
    lines = spark.createDataFrame(bought, "customer_key string, transaction_date string, item_key string")
    assert [tuple(r) for r in itemsets.frequent_item_sets(lines).collect()] == [(["x", "y", "z"], 2)]
    assert "Join" not in plans["large-baskets"]
