"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from martflow.llm import spelling


def edits(a, b):
    """Whether the edit distance is one, by trying every edit."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(texts, letters=6, least=5, times=5):
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in words if edits(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("aeimnoprstéß", k=rng.randint(5, 9))) for _ in range(60)]
    words += ["a" * 300, "a" * 301, "b" + "a" * 300, "z" * 60 + "ÿ", "z" * 60]
    known = list(words)
    for _ in range(700):  # misspellings, also of misspellings
        w = rng.choice(words)
        i, c = rng.randrange(len(w) + 1), rng.choice("aeimnéu")
        words.append(rng.choice([w[:i] + w[i + 1 :], w[:i] + c + w[i:], w[:i] + c + w[i + 1 :], w]))
    rows = []
    for w in words:
        n = rng.choice([2, 5, 6, 7, 30, 40]) * (30 if w in known else 1)
        rows.append(rng.choice([" ", ", ", "1", "\n"]).join(rng.choice([w, w.upper()]) if w.isascii() else w for _ in range(n)))
    return rows + [None, "", " Ж中 ", rows[0], "École école " * 7]


@pytest.mark.parametrize("shard", [spelling.SHARD_WORDS, 12, 1])
def test_same_variants_as_all_pairs(spark, texts, shard):
    expected = plainly(texts)
    assert sum(r[1] is not None for r in expected) > 50 and any(r[1] != r[2] and r[1] for r in expected)
    table = spark.createDataFrame([(t, 1, 1) for t in texts], "text string, word int, n int").repartition(5)
    assert sorted(map(tuple, spelling.spelling_variants(table, shard_words=shard).collect()), key=lambda r: r[0]) == expected


def test_long_texts_in_slices(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 7)
    text = "One two-three, fourteen\nfifteen" * 3
    assert [w for words in spelling.words_of(text) for w in words] == re.findall("[a-z]+", text.lower())


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
