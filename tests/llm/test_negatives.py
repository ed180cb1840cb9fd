"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from martflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def plainly(rows, is_anchor, n_pos=5, n_neg=3):
    usable = []
    for id_, vector, label, _ in rows:
        if None in (id_, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable.append((id_, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = []
    for a in usable:
        if not is_anchor(a[0]):
            continue
        scored = [(-sum(x * y for x, y in zip(a[2], b[2])), b[0], b[1]) for b in usable if b is not a]
        scored.sort()
        for s, p, _ in [x for x in scored if x[2] == a[1]][:n_pos]:
            fit = [x for x in scored if x[2] != a[1] and 50 * -s <= 100 * -x[0] <= 95 * -s][:n_neg]
            out += [(a[0], p, i + 1, x[1], -s, -x[0]) for i, x in enumerate(fit)]
    return sorted(out)


def test_product_of_odd_shapes():
    rng = np.random.default_rng(1)
    for m, k, n in [(1, 1, 1), (17, 33, 65), (40, 64, 101), (100, 7, 50), (70, 129, 35), (0, 20, 20)]:
        a, b = rng.integers(-(2**20), 2**20, (m, k)), rng.integers(-(2**20), 2**20, (n, k))
        assert (negatives.strassen(a, b) == a @ b.T).all()


def test_same_negatives_as_a_plain_search(spark):
    rng = random.Random(3)
    middle = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(400):
        vector = [round(0.3 * (m + rng.gauss(0, 0.8)), 1) for m in rng.choice(middle)]  # rounding makes ties
        rows.append((i - 40, vector, rng.randrange(3), 0))
    rows += [(1000 + i, rows[5][1], rows[5][2], 0) for i in range(9)]  # copies
    rows += [
        (2000, None, 1, 0), (2010, [1.0] * 20, None, 0), (None, [1.0] * 20, 1, 0), (2020, [0.0] * 20, 1, 0),
        (2030, [float("nan")] + [1.0] * 19, 1, 0), (2040, [None] + [1.0] * 19, 1, 0), (2050, [1.0] * 7, 2, 0),
        (2060, [float("inf")] * 20, 1, 0), (2070, [], 0, 0),
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = plainly(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    for block in (negatives.BLOCK_ANCHORS, 15):
        got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, block_anchors=block).collect()
        assert sorted(map(tuple, got)) == expected


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 0, 0), (1, [1.0, 0.0], 0, 0), (2, [0.75, 0.0], 1, 0)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, 2, 65536, 49152)] * 2
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).collect() == []
