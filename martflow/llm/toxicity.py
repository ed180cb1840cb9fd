"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents off, look-alike letters and digits
replaced, everything else a space. A lexicon of word beginnings, whole words and
phrases, each with a weight, is then matched by an Aho-Corasick automaton, the
longest entry winning at each place. Exception phrases are entries of weight
zero: they contain a listed word but are harmless, and hide it. The sum of
weights, normalised by the text's length, gives a score between 0 and 1.

The lexicon is learned from labelled documents. Its entries are word beginnings
that are much more frequent in toxic documents than in others; a logistic
regression on their matches sets the weights, none of them negative.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import staged

# The lexicon is fitted on at most so many labelled documents, taken by the hash of their id.
MAX_EXAMPLES = 20_000
# Entries kept, and the toxic documents that an entry must occur in.
MAX_ENTRIES = 5_000
MIN_DOCS = 3
# Other documents that a phrase must occur in to become an exception.
MIN_EXCEPTION_DOCS = 10
# Shortest and longest word beginning that becomes an entry, in letters.
STEM_LETTERS = (4, 12)
# Least weight: the logarithm of how much likelier the entry is in toxic documents.
MIN_WEIGHT = 1.5
THRESHOLD = 0.7
# Strength of the prior that pulls weights towards zero.
PRIOR = 0.03

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
_LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}


class _Folds(dict):
    """What each character becomes. Those not listed stay if they are letters;
    accents and invisible signs inside words go, and all others become a space."""

    def __missing__(self, code: int) -> str | None:
        kind = unicodedata.category(chr(code))
        if 0x300 <= code < 0x370 or (kind == "Cf" and code != 0x200B):
            self[code] = None
        else:  # the marks of other scripts are parts of their letters
            self[code] = chr(code) if kind[0] in "LM" else " "
        return self[code]


def _folding() -> _Folds:
    table = _Folds()
    for c in range(0xC0, 0x250):
        base = unicodedata.normalize("NFKD", chr(c))[0].lower()
        if base.isascii():
            table[c] = base
    table.update({ord(k): v for k, v in _LOOKALIKES.items()})
    return table


_FOLDS = _folding()


def folded(text: str) -> str:
    """The text's letters in plain form. Every word has a space of its own on
    either side, so that neighbouring words can both match as a whole."""
    words = text.lower().translate(_FOLDS).split()
    return f" {'  '.join(words)} " if words else ""


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the log odds of a text without any."""

    weights: dict[str, float]
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        if self.weights:
            found.make_automaton()
        return found

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, density + self.offset))))


def _length_factor(plain: str) -> float:
    """What one match counts for: less in longer texts, by the logarithm of their words."""
    return 10 / math.log2(3 + plain.count("  "))


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """The weight of all matches, normalised by the text's length."""
    if not len(automaton):
        return 0.0
    plain = folded(text)
    total = sum(weight for _, weight in automaton.iter_long(plain))
    return total * _length_factor(plain) if total else 0.0


def _stems():
    """A function of a text: its words' beginnings, and its short words whole."""
    low, high = STEM_LETTERS

    def terms(text: str) -> set[str]:
        words = set(folded(text).split())
        return {f" {w[:n]}" if len(w) >= low else f" {w} " for w in words for n in range(low, max(low, min(high, len(w))) + 1)}

    return terms


def _phrases(listed: Lexicon):
    """A function of a text: its two-word phrases with a listed word in either place."""
    automaton, known = listed.automaton(), {}

    def is_listed(word: str) -> bool:
        if word not in known:
            known[word] = next(automaton.iter_long(f" {word} "), None) is not None
        return known[word]

    def terms(text: str) -> set[str]:
        words = folded(text).split()
        flags = [is_listed(w) for w in words]
        return {f" {a}  {b}" for a, b, x, y in zip(words, words[1:], flags, flags[1:]) if x or y}

    return terms


def _document_counts(examples: DataFrame, prepare) -> DataFrame:
    """Per term: toxic and other example documents that hold it. ``prepare``
    runs once in each task and returns the function from a text to its terms."""

    def count(batches):
        terms_of = prepare()
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for term in terms_of(text):
                    seen.setdefault(term, [0, 0])[0 if toxic == 1 else 1] += 1
            if seen:
                yield pd.DataFrame([(t, a, b) for t, (a, b) in seen.items()], columns=["term", "toxic", "other"])

    return (
        examples.mapInPandas(count, "term string, toxic long, other long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )


def _matches(examples: DataFrame, entries: list[str]) -> pd.DataFrame:
    """Per example and entry found in it: the entry's number and what its matches
    count for. An example without any has one row with the number -1."""
    numbered = Lexicon({entry: i for i, entry in enumerate(entries)})

    def run(batches):
        automaton = numbered.automaton()
        for batch in batches:
            rows = []
            for doc, text, toxic in zip(batch["doc"], batch["text"], batch["toxic"]):
                plain = folded(text)
                found = Counter(i for _, i in automaton.iter_long(plain)) or {-1: 0}
                rows += [(doc, int(toxic == 1), i, n * _length_factor(plain)) for i, n in found.items()]
            yield pd.DataFrame(rows, columns=["doc", "toxic", "entry", "value"])

    numbered_docs = examples.select(F.monotonically_increasing_id().alias("doc"), "text", "toxic")
    return numbered_docs.mapInPandas(run, "doc long, toxic long, entry long, value double").toPandas()


def _fitted(matches: pd.DataFrame, n_entries: int) -> tuple[np.ndarray, float]:
    """Non-negative weights and the offset of a logistic regression with a weak prior."""
    docs, doc = np.unique(matches["doc"], return_inverse=True)
    toxic = np.zeros(len(docs))
    toxic[doc] = matches["toxic"]
    entry, value = matches["entry"].to_numpy() % (n_entries + 1), matches["value"].to_numpy()
    weights = np.append(np.ones(n_entries), 0.0)
    offset, mean, square = -2.0, np.zeros(n_entries + 2), np.zeros(n_entries + 2)
    for step in range(1, 601):
        odds = np.bincount(doc, weights[entry] * value, len(docs)) + offset
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic
        slope = np.bincount(entry, error[doc] * value, n_entries + 1) + PRIOR * weights
        slope = np.append(slope, error.sum() + 0.01 * offset)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, offset = np.maximum(weights - move[:-1], 0.0), offset - move[-1]
    return weights[:-1], float(offset)


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Lexicon:
    """A lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows with a NULL id, text or label teach nothing. Without a toxic example
    the lexicon is empty and every text scores the same low value.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    total = known.count()
    chosen = known.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, max_examples / max(total, 1)))
    )
    examples = staged(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull()).select("text", "toxic"),
        "toxicity-examples",
    )
    sizes = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sum(n for label, n in sizes.items() if label != 1)
    weight = F.log(F.col("toxic") / (toxic + 1)) - F.log((F.col("other") + 2) / (other + 1))
    listed = (
        _document_counts(examples, _stems)
        .where((F.col("toxic") >= MIN_DOCS) & (weight >= MIN_WEIGHT))
        .select("term", weight.alias("weight"), "toxic")
        .orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term")
        .limit(MAX_ENTRIES)
        .collect()
    )
    # An entry adds little to a shorter one that is nearly as telling.
    weights: dict[str, float] = {}
    for term, value, _ in sorted(listed, key=lambda row: (len(row["term"]), row["term"])):
        if not any(1.5 * weights.get(term[:n], -1.0) >= value for n in range(2, len(term))):
            weights[term] = value
    if not weights or not other:
        return Lexicon(weights)
    exceptions = (
        _document_counts(examples, lambda: _phrases(Lexicon(weights)))
        .where((F.col("other") >= MIN_EXCEPTION_DOCS) & (F.col("other") > 20 * F.col("toxic")))
        .orderBy(F.desc("other"), "term")
        .limit(MAX_ENTRIES)
        .collect()
    )
    entries = [*weights, *(row["term"] for row in exceptions)]
    fitted, offset = _fitted(_matches(examples, entries), len(entries))
    fitted[len(weights) :] = 0.0
    return Lexicon(dict(zip(entries, fitted.tolist())), offset)


def toxicity_score(lexicon: Lexicon):
    """A function of a text column: the score from 0 to 1. NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        return pd.Series([lexicon.score(density(text or "", automaton)) for text in texts], dtype="float64")

    return score
