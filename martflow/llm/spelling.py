"""Groups the spellings of a word: frequent forms and their rare near variants.

Two words are near if one inserted, deleted or replaced letter tells them apart.
Every word is described by how often it uses each of a few groups of letters.
One edit adds at most one letter to a group and takes at most one from another,
so near words are found in a trie over these counts: a depth-first search may
spend a surplus of one and a deficit of one on its way down, and the words of
the leaves that it reaches are verified letter by letter. A search spends the
surplus first, so each pair is found once, from one of its two words.

The uppermost levels of the trie divide the words into shards. A word is sent to
the few shards that its search can enter, so no task holds the whole trie.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from martflow.session import staged

# Letters whose code points leave the same remainder form a group.
GROUPS = 20
# Words of one shard, and levels that divide the words in any case.
SHARD_WORDS = 4000
FIRST_LEVELS = 3
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
# Characters of a text that are searched for words at a time.
SLICE = 1_000_000
# Pairs verified at a time; words of more letters are compared one by one.
PAIRS = 400_000
WIDE = 48

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LETTERS = "A-Za-zÀ-ÿ"
_RUNS, _BREAK = re.compile(f"[{_LETTERS}]+"), re.compile(f"[^{_LETTERS}]")


def words_of(text: str):
    """Lists of the text's runs of letters, with A to Z in lower case."""
    text = text.encode().translate(_LOWER).decode()
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + SLICE)
        end = cut.start() if cut else len(text)
        yield _RUNS.findall(text, start, end)
        start = end


def word_counts(docs: DataFrame, text_col: str, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words that are long and frequent enough."""

    def run(batches):
        counts: Counter = Counter()

        def counted():
            some = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            counts.clear()
            words, numbers = zip(*some) if some else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in words_of(text.as_py() or ""):
                    counts.update(words)
                    if len(counts) > COUNTED_WORDS:
                        yield counted()
        yield counted()

    found = docs.select(F.col(f"`{text_col}`")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


@F.pandas_udf(ArrayType(IntegerType()))
def _letter_counts(words: pd.Series) -> pd.Series:
    return pd.Series([np.bincount([ord(c) % GROUPS for c in w], minlength=GROUPS) for w in words])


def _levels(words: DataFrame) -> list[int]:
    """The letter groups in the order of the trie: those used most divide best."""
    used = words.agg(*[F.sum(F.col("counts")[g]) for g in range(GROUPS)]).first()
    return sorted(range(GROUPS), key=lambda g: (-(used[g] or 0), g))


def _shard_levels(words: DataFrame, shard_words: int) -> int:
    """How many levels it takes until no shard has more than ``shard_words``."""
    for levels in range(FIRST_LEVELS, GROUPS):
        sizes = words.groupBy(F.slice("counts", 1, levels)).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= shard_words:
            return levels
    return GROUPS


def _searches(levels: int):
    """The shards that each word's search enters, with what it has spent by
    then: 0 nothing, 1 the surplus, 2 the deficit as well."""
    moves = [(), *((i,) for i in range(levels)), *combinations(range(levels), 2)]

    def run(batches):
        for batch in batches:
            counts = batch.column(2).flatten().to_numpy().reshape(-1, GROUPS)
            for move in moves:
                shard = counts[:, :levels].astype("<i4")
                for at, step in zip(move, (1, -1)):
                    shard[:, at] += step
                some = np.flatnonzero((shard >= 0).all(axis=1))
                keys = pa.array([row.tobytes() for row in shard[some]], pa.binary())
                spent = pa.array(np.full(len(some), len(move), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(some)).columns, keys, spent], names=["word", "n", "counts", "shard", "spent"]
                )

    return run


def _reached(node, counts: tuple, level: int, spent: int, found: list) -> None:
    """Adds to ``found`` the leaves that a search from ``node`` reaches."""
    while level < len(counts):
        count = counts[level]
        level += 1
        if spent == 0 and count + 1 in node:
            _reached(node[count + 1], counts, level, 1, found)
        elif spent == 1 and count - 1 in node:
            _reached(node[count - 1], counts, level, 2, found)
        if count not in node:
            return
        node = node[count]
    found.append(node)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


class _Words:
    """Words as rows of letters, to verify many pairs at once."""

    def __init__(self, words: list[str]):
        self.words = words
        self.length = np.array([len(w) for w in words])
        width = min(int(self.length.max()), WIDE) + 1
        self.letters = np.array([w[: width - 1].encode("latin-1") for w in words], f"S{width}").view(np.uint8).reshape(-1, width)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of positions are one edit apart."""
        swap = self.length[a] > self.length[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        x, y = self.letters[a], self.letters[b]
        differ = x != y
        result = (self.length[a] == self.length[b]) & (np.count_nonzero(differ, axis=1) == 1)
        # With one letter more, the rest must agree from the first difference on.
        longer = np.flatnonzero(self.length[a] + 1 == self.length[b])
        shifted = (x[longer, :-1] != y[longer, 1:])[:, ::-1]
        last = np.where(shifted.any(axis=1), shifted.shape[1] - 1 - shifted.argmax(axis=1), -1)
        result[longer] = last < differ[longer].argmax(axis=1)
        for i in np.flatnonzero(self.length[b] > WIDE):
            result[i] = one_edit(self.words[a[i]], self.words[b[i]])
        return result


def _near_pairs(words: _Words, counts: list[tuple], spent: np.ndarray, levels: int):
    """Pairs of positions of near words; those with ``spent`` 0 are the shard's own."""
    trie: dict = {}
    alike = defaultdict(list)
    for i, key in enumerate(zip(counts, spent.tolist())):
        alike[key].append(i)
    alike = {key: np.array(members) for key, members in alike.items()}
    for (own, used), members in alike.items():
        if not used:
            node = trie
            for count in own[levels:-1]:
                node = node.setdefault(count, {})
            if levels < GROUPS:
                node[own[-1]] = members
            else:
                trie = members
    left, right, waiting = [], [], 0

    def verified():
        a, b = np.concatenate(left), np.concatenate(right)
        near = words.near(a, b)
        return a[near], b[near]

    for (own, used), members in alike.items():
        leaves: list[np.ndarray] = []
        if len(trie):
            _reached(trie, own, levels, used, leaves)
        for leaf in leaves:
            for i in range(0, len(members), rows := max(1, PAIRS // len(leaf))):
                some = members[i : i + rows]
                a, b = np.repeat(some, len(leaf)), np.tile(leaf, len(some))
                if leaf is members:  # words with the same counts meet each other once
                    a, b = a[a < b], b[a < b]
                left.append(a)
                right.append(b)
                waiting += len(a)
                if waiting >= PAIRS:
                    yield verified()
                    left, right, waiting = [], [], 0
    if waiting:
        yield verified()


def _variants(levels: int):
    """Per word that has near words in this shard: their number and the most frequent."""

    def run(group: pa.Table) -> pa.Table:
        names, n = group["word"].to_pylist(), group["n"].to_numpy()
        pairs = list(_near_pairs(_Words(names), [tuple(c) for c in group["counts"].to_pylist()], group["spent"].to_numpy(), levels))
        a = np.concatenate([np.empty(0, np.int64), *(x for x, _ in pairs), *(y for _, y in pairs)])
        b = np.concatenate([np.empty(0, np.int64), *(y for _, y in pairs), *(x for x, _ in pairs)])
        place = np.empty(len(names), np.int64)
        place[np.array(sorted(range(len(names)), key=names.__getitem__), np.int64)] = np.arange(len(names))
        order = np.lexsort((place[b], -n[b], a))
        word, first, near = np.unique(a[order], return_index=True, return_counts=True)
        form = b[order][first]
        return pa.table(
            {
                "word": pa.array([names[i] for i in word], pa.string()),
                "n_near": near.astype(np.int64),
                "form": pa.array([names[i] for i in form], pa.string()),
                "form_n": n[form],
            }
        )

    return run


def _roots(forms: DataFrame) -> DataFrame:
    """Follows each word's form to the last one, in steps that double in length."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if longer.where("moved").isEmpty():
            return roots
        roots = longer.drop("moved")


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = 6,
    min_count: int = 5,
    times: int = 5,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """One row per word with at least ``min_letters`` letters and ``min_count``
    occurrences ``n``: ``form``, its most frequent near word if that is at least
    ``times`` as frequent (of equals the first in code-point order), ``root``,
    where the forms lead to in the end, ``n_near``, the number of near words, and
    ``form_n``, the form's occurrences.

    Words are the longest runs of the letters A to Z and U+00C0 to U+00FF, with A to
    Z in lower case. NULL and empty texts have none, repeated rows count each,
    and very long texts are read in slices. An empty table gives no rows; other
    columns are ignored.
    """
    counted = staged(word_counts(docs, text_col, min_letters, min_count), "word-counts")
    words = counted.withColumn("counts", _letter_counts("word"))
    order = _levels(words)
    words = staged(words.withColumn("counts", F.array(*[F.col("counts")[g] for g in order])), "words")
    levels = _shard_levels(words, shard_words)
    found = (
        words.select("word", "n", "counts")
        .mapInArrow(_searches(levels), "word string, n long, counts array<int>, shard binary, spent int")
        .groupBy("shard")
        .applyInArrow(_variants(levels), "word string, n_near long, form string, form_n long")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = staged(
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .join(counted, "word", "right")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("form_n"), "best.form"),
        "near-words",
    )
    frequent = F.col("form_n") >= times * F.col("n")
    return near.join(_roots(near.where(frequent)), "word", "left").select(
        "word",
        F.when(frequent, F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        F.when(frequent, F.col("form_n")).alias("form_n"),
    )
