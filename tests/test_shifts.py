"""Lasting shifts of level: planted steps, ties, and a search through all cuts."""

import datetime
import itertools
import math
import os

import numpy as np
import pytest

from martflow.operators import shifts
from martflow.plans import history


def _cheapest(values, min_days, penalty):
    """The best cuts by trying all of them."""
    n, options = len(values), []
    price = penalty * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    for k in range(n // min_days):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= min_days:
                options.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price, 6), k, list(cuts)))
    return min(options)[2]


def test_same_cuts_as_trying_all():
    rng = np.random.default_rng(3)
    found = 0
    for _ in range(60):
        values = rng.choice([0.0, 1, 2, 6], 4).repeat(4)[: rng.integers(6, 17)] + rng.integers(0, 2, 1)
        values = values + rng.choice([0, 0, 1], len(values))
        cuts = shifts.best_cuts(values, 3, 0.3)
        assert cuts == _cheapest(values, 3, 0.3)
        found += len(cuts)
    assert found > 30


@pytest.mark.parametrize("at", [28, 100, 272])
def test_a_single_step_is_cut_there(at):
    values = np.full(300, 1e9)
    values[at:] += 1
    assert shifts.best_cuts(values) == [at]


def test_series_without_a_shift():
    assert shifts.best_cuts(np.full(300, 7.0)) == []
    assert shifts.best_cuts(np.arange(55.0)) == []
    assert shifts.best_cuts(np.array([1.0, 9.0] * 100)) == []


def test_planted_shifts_in_a_summary(spark):
    first = datetime.date(2023, 1, 1)
    rows = [(first + datetime.timedelta(i), None, 500 + 10 * (i % 7) if i < 120 else 900 + 10 * (i % 7)) for i in range(200) if i != 60]
    rows += [(first + datetime.timedelta(150), "rare", 5), (None, "rare", 5), (first, "rare", None)]
    got = shifts.level_shifts(spark.createDataFrame(rows, "transaction_date date, item_category string, total_transaction_value long"))
    assert [(r.item_category, r.change_date) for r in got.collect()] == [(None, first + datetime.timedelta(120))]
    assert got.first().level_before < 530 < 900 < got.first().level_after
    assert shifts.level_shifts(got.sparkSession.createDataFrame([], "transaction_date date, item_category string, total_transaction_value long")).collect() == []


def test_shifts_of_the_sales(spark, data_root):
    rows = history.revenue_shifts(spark, os.path.join(data_root, "sf0.01")).collect()
    by_category = {}
    for r in rows:
        by_category.setdefault(r.item_category, []).append(r)
    assert rows
    for found in by_category.values():
        found.sort(key=lambda r: r.change_date)
        for a, b in zip(found, found[1:]):
            assert (b.change_date - a.change_date).days >= 28 and math.isclose(a.level_after, b.level_before)
