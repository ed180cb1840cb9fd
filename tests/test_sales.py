"""Wide sales, repaired keys, snapshot changes, gated loads, cohorts and proposed categories."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from martflow import schemas
from martflow.operators import hashes, labelling, quality, together
from martflow.plans import analytics
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("masked, split_items", [(1, 3), (5, 1000), (0, 2)])
def test_broad_customers_lose_no_item_bought_along(spark, masked, split_items, tmp_path):
    draw = random.Random(masked)
    # The first customers buy nearly everything, the others two items each.
    bought = [(f"c{c}", f"i{i}") for c in range(5) for i in range(40) if draw.random() < 0.9 - c / 10]
    bought += [(f"d{c}", f"i{draw.randrange(40)}") for c in range(30) for _ in range(2)]
    rows = [("p", c, "t", i, "s", 1, "u", 1, 1) for c, i in bought]
    fact = spark.createDataFrame(rows, schemas.FCT_TRANSACTIONS)
    fact.toPandas().to_parquet(tmp_path / "fct_transactions.parquet")
    got = together.also_bought(fact, masked=masked, split_items=split_items)
    assert_same_rows(got, duckdb_rows(analytics.ALSO_BOUGHT_ITEMS_SQL, str(tmp_path)))


@pytest.mark.parametrize("bits", [1 << 10, 1 << 28])
def test_distinct_rows_with_any_filter(spark, monkeypatch, bits):
    monkeypatch.setattr(hashes, "FILTER_BITS", bits)
    rows = spark.range(6000).selectExpr("nullif(id % 4000, 5) x", "if(id % 2 = 0, null, 'b') y", "nullif(id % 5, 1) z")
    rows = rows.union(rows.limit(700))
    assert_same_rows(hashes.distinct_rows(rows), list({tuple(r) for r in rows.collect()}))
    assert hashes.distinct_rows(rows.limit(0)).collect() == []


def test_loads_before_the_days_first_pass_are_not_covered(spark):
    at = lambda hour: datetime.datetime(2024, 1, 1, hour, tzinfo=datetime.timezone.utc)
    history = [("j", "t", m, 95.0, at(6)) for m in "ab"] + [("j", "t", "a", 95.0, at(2)), ("k", "t", "a", 99.0, at(3)), ("k", "t", "b", 89.0, at(3))]
    history = spark.createDataFrame(history, "dag_id string, table_name string, metric string, value float, processed_at timestamp")
    hours = [2, 5, 6, 7, 30]
    loads = spark.createDataFrame([(int(at(0).timestamp()) + 3600 * h,) for h in hours], "updated_at long")
    got = quality.gated_loads(loads, history, 2).orderBy("updated_at").collect()
    assert [r.covered for r in got] == [False, False, True, True, False]


def test_proposals_do_not_see_the_own_keys_labels(spark):
    def item(key, name, label):
        return (key, name, label, 1.0, "x", "s", "u")

    rows = [item("a", "red pen", "Pens"), item("a", "red pen", "Pens"), item("b", "blue pen", "Ink"), item("c", "pen", None), item(None, None, " ")]
    got = labelling.predicted_categories(spark.createDataFrame(rows, schemas.DIM_ITEM)).collect()
    assert {r.predicted_category for r in got if r.item_key == "a"} == {"Ink"}
    assert {r.predicted_category for r in got if r.item_key == "b"} == {"Pens"}
    rows = [item("a", "red", "Pens"), item("a", "red", "Pens"), item("b", "blue", "Pens"), item("c", "x", "Ink"), item("d", "y", "Ink")]
    rows = [(*r[:-1], r[0]) for r in rows]  # no word or unit in common
    got = labelling.predicted_categories(spark.createDataFrame(rows, schemas.DIM_ITEM)).collect()
    assert {r.item_key: r.predicted_category for r in got} == {"a": "Ink", "b": "Pens", "c": "Pens", "d": "Pens"}
    nothing = spark.createDataFrame([item("a", "n", None)], schemas.DIM_ITEM)
    assert labelling.predicted_categories(nothing).select(F.col("predicted_category").isNull()).first()[0]
