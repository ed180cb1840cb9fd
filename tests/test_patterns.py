"""Dependencies, sequences and item sets against plain searches, and the files a clustered table skips."""

import datetime
import itertools
import os
import random
from collections import Counter

import pytest
from martflow.operators import dependencies, itemsets, sequences
from martflow.plans import patterns
from martflow.sources import layout
from tests.oracle import assert_same_rows, duckdb_rows

FIRST = datetime.date(2024, 1, 1)


def _day(i):
    return FIRST + datetime.timedelta(days=i)


# --- dependencies


def _broken(rows, x, a):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[c] for c in x), Counter())[row[a]] += 1
    return len(rows) - sum(max(c.values()) for c in groups.values())


def _rules(rows, names, tolerance=0.01):
    found = []
    for size in range(len(names)):
        for a in names:
            for x in itertools.combinations([n for n in names if n != a], size):
                n = _broken(rows, x, a)
                if n <= tolerance * len(rows) and not any(b == a and set(y) <= set(x) for y, b, _ in found):
                    found.append((x, a, n))
    return sorted(found)


def test_dependencies_equal_a_plain_search(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {}
    for r in patterns.dimension_dependencies(spark, folder).collect():
        got.setdefault(r.table_name, []).append((tuple(r.determinant), r.dependent, r.breaking_rows))
    for name in patterns.DIMENSIONS:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        rows = [r.asDict() for r in table.collect()]
        if len(rows) > 5000:  # the plain search takes too long
            rows = rows[::20]
            found = dependencies.dependencies(spark.createDataFrame([tuple(r.values()) for r in rows], table.schema))
        else:
            found = got[name]
        assert sorted(found) == _rules(rows, sorted(table.columns)), name


def test_breaking_rows_are_those_in_the_minority(spark):
    rows = [("a", "x", i) for i in range(150)] + [("a", "y", 150), ("b", "x", 151)] + [("b", None, i) for i in range(152, 160)]
    table = spark.createDataFrame(rows, "district string, division string, n int")
    assert (("district",), "division", 2) in dependencies.dependencies(table, 0.02)
    _, broken = dependencies.table_dependencies({"t": table}, 0.02)
    mine = [r.broken for r in broken.where("dependent = 'division'").collect() if r.determinant == ["district"]]
    assert sorted(mine) == ['{"district":"a","division":"y","n":150}', '{"district":"b","division":"x","n":151}']
    assert len(dependencies.dependencies(table.limit(0))) == 3


# --- sequences


def _followed(days, sequence):
    at = datetime.date.min
    for category in sequence:
        later = [d for d, c in days if c == category and d > at]
        if not later:
            return False
        at = min(later)
    return True


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(rng.choice("stuvw"), _day(rng.randrange(9)), rng.choice("abcd")) for _ in range(60)]
    sales = rows + rows[:9] + [(None, FIRST, "a"), ("s", None, "a"), ("s", FIRST, None)]
    table = spark.createDataFrame(sales, "customer_key string, transaction_date date, item_category string")
    by_customer = {c: [(d, k) for x, d, k in rows if x == c] for c in {r[0] for r in rows}}
    expected, size = {}, 2
    while True:
        counts = {s: sum(_followed(days, s) for days in by_customer.values()) for s in itertools.product("abcd", repeat=size)}
        level = {s: n for s, n in counts.items() if n >= 0.6 * len(by_customer)}
        if not level:
            break
        expected.update(level)
        size += 1
    got = sequences.frequent_sequences(table, 0.6).collect()
    assert size > 3 and {tuple(r.categories): r.customers for r in got} == expected
    assert all(r.share == r.customers / len(by_customer) for r in got)
    assert sequences.frequent_sequences(table.limit(0)).collect() == []


def test_sequences_keep_one_row_per_customer(spark, monkeypatch):
    written = []

    def staged(rows, name, write=sequences.staged):
        table = write(rows, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(sequences, "staged", staged)
    monkeypatch.setattr(sequences, "SEQUENCES_PER_PASS", 4, raising=False)
    lines = [(f"c{i}", _day(at), category) for i in range(200) for at, category in enumerate("abcde")]
    table = spark.createDataFrame(lines, "customer_key string, transaction_date date, item_category string")
    got = {"".join(r.categories): r.customers for r in sequences.frequent_sequences(table).collect()}
    assert got == {"".join(s): 200 for size in range(2, 6) for s in itertools.combinations("abcde", size)}
    assert max(written) == 200


# --- item sets


def _closed(baskets, least, smallest=3):
    found = {}
    for basket in baskets:
        for size in range(smallest, len(basket) + 1):
            for items in itertools.combinations(sorted(basket), size):
                found[items] = sum(set(items) <= b for b in baskets)
    frequent = {s: n for s, n in found.items() if n >= least}
    return {s: n for s, n in frequent.items() if not any(n == m and set(s) < set(t) for t, m in frequent.items())}


@pytest.mark.parametrize("least", [1, 2, 5])
def test_item_sets_equal_a_plain_search(spark, least):
    rng = random.Random(least)
    baskets = [set(rng.choices("abcdefghié", k=rng.randint(1, 8), weights=range(1, 11))) for _ in range(70)]
    baskets += [{"z", "a", "b", "y"}] * 5
    lines = [(f"c{i % 9}", _day(i), item) for i, basket in enumerate(baskets) for item in basket]
    table = spark.createDataFrame(lines + lines[:20] + [(None, FIRST, "a"), ("c", None, "a"), ("c1", FIRST, None)], "customer_key string, transaction_date date, item_key string")
    got = itemsets.frequent_item_sets(table, min_baskets=least).collect()
    assert {tuple(r.items): r.baskets for r in got} == _closed(baskets, least) and len(got) > 10
    assert itemsets.frequent_item_sets(table.limit(0)).collect() == []


def test_item_sets_of_the_sales(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    baskets = {}
    for customer, day, item in duckdb_rows(patterns.BASKET_ITEMS_SQL, folder):
        baskets.setdefault((customer, day), set()).add(item)
    large = [b for b in baskets.values() if len(b) >= 3]
    got = {tuple(r.items): r.baskets for r in patterns.items_bought_together(spark, folder).collect()}
    assert got == _closed(large, 2)


# --- clustered layout


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_filters_skip_most_files(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    files = patterns.clustered_sales(spark, folder).collect()
    fact = spark.read.parquet(f"{folder}/fct_transactions.parquet")
    assert len(files) >= 64 and sum(f.lines for f in files) == fact.count()
    for column in ("store_key", "item_key"):
        values = {r[0] for r in fact.select(column).distinct().collect()} - {None}
        ranges = [(f[f"{column}_min"], f[f"{column}_max"]) for f in files]
        read = sum(a is not None and a <= v <= b for v in values for a, b in ranges)
        assert read < 0.35 * len(values) * len(files), column
    days = [(f.transaction_date_min, f.transaction_date_max) for f in files if f.transaction_date_min]
    assert sum(a <= _day(i) <= b for i in range(-365, 366) for a, b in days) < 0.35 * 731 * len(files)


@pytest.mark.parametrize("count", [0, 5, 64, 100, 7000])
def test_small_tables_have_enough_files(spark, count):
    rows = spark.range(count).selectExpr("id as a", "nullif(id % 3, 0) as b", "'same' as c")
    path = layout.write_clustered(rows, ["a", "b"])
    stored = spark.read.schema(rows.schema).parquet(path).drop("part") if count else rows
    assert_same_rows(stored, rows.collect())
    assert layout.file_ranges(stored, ["a", "b"]).count() >= min(count, 64) if count else True


# --- backfill
