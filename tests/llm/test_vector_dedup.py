"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from martflow.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, row int, node int"


def plainly(rows, threshold=0.9):
    """Links and smallest reachable id of each row, for rows whose ids differ."""
    links, least = {r[0]: set() for r in rows}, {r[0]: r[0] for r in rows}
    usable = [(i, np.float64(np.float32(v))) for i, v, *_ in rows if v is not None and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    for i, v in usable:
        for j, w in usable:
            if i != j and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                links[i].add(j)
    changed = True
    while changed:
        changed = False
        for i, others in links.items():
            low = min([least[i], *(least[j] for j in others)])
            changed, least[i] = changed or low != least[i], low
    return {i: (len(links[i]), least[i], least[i] == i) for i in links}


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(40, 24))
    rows = []
    for group, size in enumerate([250, 60] + [4] * 30 + [1] * 8):
        spread = rng.uniform(0.1, 0.4)
        for _ in range(size):
            rows.append(rng.normal(middles[group], spread).round(3).tolist())
    rows += [rows[3]] * 5 + [(np.array(rows[3]) * 1e30).tolist(), (np.array(rows[3]) * 1e-30).tolist()]
    rows += [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, rows[3][:12], rows[3][:12]]
    ids = rng.permutation(len(rows)) - 50
    return [(int(i), v, 0, 0) for i, v in zip(ids, rows)]


@pytest.mark.parametrize("block", [vector_dedup.BLOCK_ROWS, 37])
def test_same_links_as_all_pairs(spark, made, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "KEY_ROWS", 60)
    table = spark.createDataFrame(made, SCHEMA).repartition(6)
    rows = vector_dedup.near_duplicate_vectors(table, recall=0.999999, block_rows=block).collect()
    assert len(rows) == len(made)
    expected = plainly(made)
    assert max(links for links, *_ in expected.values()) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == expected


def test_recall_at_production_settings(spark):
    """Pairs just above the threshold are the hardest to bring together."""
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 1500, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = 0.901 * a + np.sqrt(1 - 0.901**2) * b
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(np.vstack((a, near)))]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert sum(r.n_links >= 1 for r in got) >= 0.97 * len(rows)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(7, [1.0, 0.0], 0, 0), (7, [0.0, 1.0], 0, 0), (None, [1.0, 0.1], 0, 0), (None, [-1.0, 0.0], 0, 0)]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(7, 1, 7, True), (7, 0, 7, True), (None, 1, 7, False), (None, 0, None, True)])
    )
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_forest_reaches_all_that_is_linked():
    linked = np.zeros((4, 5), bool)
    linked[0, 1] = linked[2, 1] = linked[2, 3] = linked[3, 4] = True
    rows, columns = vector_dedup.forest(linked)
    assert rows.tolist() == [0, -1, 0, 3] and columns.tolist() == [-1, 0, -1, 0, 3]
