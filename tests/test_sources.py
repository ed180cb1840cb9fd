"""CSV seeds, JDBC split predicates and session helpers."""

import os

import pytest
from pyspark.sql import functions as F

from martflow import schemas
from martflow.plans import seeds
from martflow.session import bounded_broadcast, new_work_dir, shared_dir
from martflow.sources.csv_seed import load_seed_csv, write_seed_csv
from martflow.sources.fs import exists
from martflow.sources.jdbc import range_predicates, sample_boundaries
from tests.oracle import assert_same_rows, duckdb_rows


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up item rows with awkward text: quotes, commas, line breaks,
    # outer and no-break spaces, the text None, replacement characters.
    rows = [
        ("i1", 'say "hi", ok', "", 1.25, None, "None", " ct "),
        ("i2", None, "a. Drinks - Juice ", -0.5, "BD", "x\ny", "�"),
        ("i3", "Café - Crème", None, None, "", "", ""),
    ]
    df = spark.createDataFrame(rows, schemas.DIM_ITEM)
    write_seed_csv(df, f"{scratch}/items")
    back = load_seed_csv(spark, f"{scratch}/items", schemas.DIM_ITEM)
    assert_same_rows(back, rows)


def test_csv_load_fails_on_mistyped_value(spark, scratch):
    path = f"{scratch}/bad"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("payment_key,trans_type,bank_name\nP1,cash,None\n")
    ok = load_seed_csv(spark, path, schemas.DIM_PAYMENT)
    assert ok.count() == 1
    with open(f"{path}/part-1.csv", "w") as f:
        f.write("a,b,c,d,e,f,g,h,i\np,c,t,i,s,notanumber,u,1,1\n")
    with pytest.raises(Exception):
        load_seed_csv(spark, f"{path}/part-1.csv", schemas.FCT_TRANSACTIONS).collect()


def test_seed_counts_match_sql(spark, sf0001):
    assert_same_rows(seeds.seed_load_counts(spark, sf0001), duckdb_rows(seeds.SEED_LOAD_COUNTS_SQL, sf0001))


def test_split_predicates_cover_every_row_once(spark, sf001):
    fact = spark.read.parquet(os.path.join(sf001, "fct_transactions.parquet"))
    bounds = sample_boundaries(fact, "customer_key", 8)
    preds = range_predicates("customer_key", bounds)
    assert len(preds) == 8
    tagged = fact.withColumn(
        "_hits", sum(F.when(F.expr(p), 1).otherwise(0) for p in preds)
    )
    assert tagged.where(F.col("_hits") != 1).count() == 0
    parts = [fact.where(F.expr(p)) for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert union.count() == fact.count()


def test_split_predicates_are_disjoint_under_a_language_collation(spark):
    """Such an order puts 'a1' between 'a' and 'B', unlike the order of code points."""
    keys = ["a", "a1", "B", "b2", "C", "Z", "é", "", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").selectExpr("k COLLATE UNICODE AS k")
    preds = range_predicates("k", ["B", "a", "é"])
    hits = rows.select("k", sum(F.when(F.expr(p), 1).otherwise(0) for p in preds).alias("hits")).collect()
    assert [r.hits for r in hits] == [1] * len(keys)


def test_range_predicates_quote_text():
    preds = range_predicates("k", ["O'Brien", "A"])
    assert preds[0] == "(k < 'A' OR k IS NULL)"
    assert preds[1] == "(NOT k < 'A' AND k < 'O''Brien')"


def test_bounded_broadcast_falls_back_beyond_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    unhinted = spark.range(1000).join(bounded_broadcast(big, max_rows=50), "id")
    assert "broadcast" not in unhinted._jdf.queryExecution().analyzed().toString().lower()
    hinted = spark.range(1000).join(bounded_broadcast(small, max_rows=50), "id")
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()


def test_bounded_broadcast_checks_bytes_too(spark):
    wide = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    unhinted = spark.range(1000).join(bounded_broadcast(wide, max_rows=1000, max_bytes=50_000), "id")
    assert "broadcast" not in unhinted._jdf.queryExecution().analyzed().toString().lower()
    hinted = spark.range(1000).join(bounded_broadcast(wide, max_rows=1000, max_bytes=200_000), "id")
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()


def test_work_dirs_live_under_the_checkpoint_dir(spark):
    root = shared_dir(spark)
    assert new_work_dir(spark, "x").startswith(root.rstrip("/"))


def test_only_own_work_folders_are_removed(spark, scratch):
    from martflow import session

    other = f"{session.shared_dir(spark)}/other"
    spark.range(3).write.parquet(other)
    rows = session.staged(spark.range(5), "own")
    folder = session._work_dirs[-1]
    assert rows.count() == 5 and exists(spark, folder)
    session.remove_work_dirs(spark)
    assert not exists(spark, folder) and exists(spark, other)
