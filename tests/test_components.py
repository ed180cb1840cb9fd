"""Connected components against a plain union-find, long chains and hubs."""

import random

from martflow.operators import components


def _brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None or a == b:
            continue
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in parent}


def _run(spark, pairs):
    rows = components.connected_components(spark.createDataFrame(pairs, "x long, y long"), "x", "y").collect()
    assert len(rows) == len({r.node for r in rows})
    return {(r.node, r.component) for r in rows}


def test_random_graph_with_odd_links(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    pairs += [(5, 5), (None, 7), (8, None), pairs[0], pairs[0][::-1]]
    assert _run(spark, pairs) == _brute(pairs)


def test_no_links(spark):
    assert _run(spark, []) == set()
    assert _run(spark, [(1, 1)]) == set()


def test_chain_with_keys_rising_to_the_middle_needs_few_rounds(spark, monkeypatch):
    n = 1000
    order = list(range(0, n, 2)) + list(range(n - 1, 0, -2))
    rounds = []
    original = components._large_step
    monkeypatch.setattr(components, "_large_step", lambda links: rounds.append(1) or original(links))
    got = _run(spark, list(zip(order, order[1:])))
    assert got == {(x, 0) for x in range(n)}
    assert len(rounds) <= 14


def test_hub(spark):
    pairs = [(10_000, x) for x in range(3000)]
    assert _run(spark, pairs) == {(x, 0) for x in [*range(3000), 10_000]}
