"""Removing passages that repeat an earlier document, found by doubling lengths.

A passage of ``min_words`` words can only repeat if the shorter windows in it
do. Of each passage, the first level looks at one window of half that length,
the one with the smallest hash, so that equal passages pick equal windows. Only
where such a window occurs in two documents is it extended to the full length
and compared again; when no candidates are left, nothing needs comparing.

Each comparison gathers equal hashes in a bucket. A task first settles the
repeats among its own documents and asks about a hash only once, however many of
them hold it, so that a passage found in a third of all documents sends one
entry a task. Hashes travel packed, thousands to a row. The number of buckets
follows the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.words import WordHashes, window_hashes
from martflow.session import bounded_broadcast, staged

MIN_WORDS = 13
# Characters of text for each bucket; about a million hashes at the first level.
CHARS_PER_BUCKET = 24_000_000

_ROW = "part long, asks boolean, docs binary, hashes binary, places binary"
_NAMES = ["part", "asks", "docs", "hashes", "places"]


def _packed(values: np.ndarray) -> bytes:
    """Rising or repeating numbers as compressed differences."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def _unpacked(data: bytes, kind) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=kind)


def _rows(parts: np.ndarray, asks: bool, docs: np.ndarray, hashes: np.ndarray, places: np.ndarray):
    """One row for each part, its entries in order of document and place."""
    order = np.lexsort((places, docs, parts))
    parts, docs, hashes, places = parts[order], docs[order], hashes[order], places[order]
    cuts = np.flatnonzero(np.diff(parts)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(parts)]):
        if b > a:
            yield {
                "part": int(parts[a]),
                "asks": asks,
                "docs": _packed(docs[a:b]),
                "hashes": hashes[a:b].tobytes() if asks else b"",
                "places": _packed(places[a:b]),
            }


def _grouped(docs: np.ndarray, hashes: np.ndarray):
    """Order by hash, then document; whether an entry is its hash's first, and
    whether another document has the hash too."""
    order = np.lexsort((docs, hashes))
    sorted_hashes, sorted_docs = hashes[order], docs[order]
    first = np.ones(len(order), bool)
    first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    start = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    earliest = sorted_docs[start][group] if len(start) else sorted_docs
    later = sorted_docs > earliest
    shared = np.bincount(group, weights=later, minlength=len(start))[group] > 0 if len(start) else later
    return order, first, later, shared


class _Reader:
    """Reads documents' words and the hashes that stand for their passages."""

    def __init__(self, min_words: int):
        self.words, self.min_words, self.half = WordHashes(), min_words, -(-min_words // 2)

    def anchors(self, hashes: np.ndarray) -> np.ndarray:
        """For each passage, the smallest hash of a half-length window in it."""
        least = window_hashes(hashes, self.half)
        span, size = self.min_words - self.half + 1, 1
        while size < span and len(least):
            step = min(size, span - size)
            least = np.minimum(least[: len(least) - step], least[step:])
            size += step
        return least


def _half_entries(reader: _Reader):
    def entries(text: bytes, _) -> tuple[np.ndarray, np.ndarray]:
        # The low half of the hash is the place: all that the next level needs.
        found = np.unique(reader.anchors(reader.words.of(text.split())))
        return found, (found & np.uint64(0xFFFFFFFF)).astype(np.int64)

    return entries


def _full_entries(reader: _Reader):
    def entries(text: bytes, wanted: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = reader.words.of(text.split())
        low = (reader.anchors(words) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        places = np.flatnonzero(np.isin(low, _unpacked(wanted, np.int64)))
        found, first = np.unique(window_hashes(words, reader.min_words)[places], return_index=True)
        return found, places[first]

    return entries


def _ask(min_words: int, make_entries, parts: int, keep_first: bool):
    """Per batch: what its own documents settle, and one question for each hash."""

    def run(batches):
        entries = make_entries(_Reader(min_words))
        for batch in batches:
            docs, hashes, places = [], [], []
            columns = [c.to_pylist() for c in batch.columns]
            for doc, text, wanted in zip(*columns):
                found, where = entries(text, wanted)
                docs.append(np.full(len(found), doc, np.int64))
                hashes.append(found)
                places.append(where)
            if not docs:
                continue
            docs, hashes, places = map(np.concatenate, (docs, hashes, places))
            order, first, later, shared = _grouped(docs, hashes)
            docs, hashes, places = docs[order], hashes[order], places[order]
            settled = shared if keep_first else later
            rows = [
                *_rows((hashes[first] % np.uint64(parts)).astype(np.int64), True, docs[first], hashes[first], places[first]),
                *_rows(docs[settled] % parts, False, docs[settled], hashes[settled], places[settled]),
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return run


_SCHEMA = pa.schema(
    [("part", pa.int64()), ("asks", pa.bool_()), ("docs", pa.binary()), ("hashes", pa.binary()), ("places", pa.binary())]
)


def _entries_of(rows: pa.Table, asks: bool):
    chosen = [r for r in rows.to_pylist() if r["asks"] == asks]
    docs = [_unpacked(r["docs"], np.int64) for r in chosen] or [np.empty(0, np.int64)]
    places = [_unpacked(r["places"], np.int64) for r in chosen] or [np.empty(0, np.int64)]
    hashes = [np.frombuffer(r["hashes"], np.uint64) for r in chosen] or [np.empty(0, np.uint64)]
    return np.concatenate(docs), np.concatenate(hashes), np.concatenate(places)


def _answer(parts: int, keep_first: bool):
    """Per bucket: the entries whose hash another document has, sent to their document's part."""

    def run(rows: pa.Table) -> pa.Table:
        docs, hashes, places = _entries_of(rows, True)
        order, _, later, shared = _grouped(docs, hashes)
        chosen = order[shared if keep_first else later]
        passed = _entries_of(rows, False)
        docs, places = np.concatenate((docs[chosen], passed[0])), np.concatenate((places[chosen], passed[2]))
        return pa.Table.from_pylist(list(_rows(docs % parts, False, docs, docs, places)), schema=_SCHEMA)

    return run


def _by_document(rows: pa.Table) -> pa.Table:
    docs, _, places = _entries_of(rows, False)
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    cuts = np.flatnonzero(np.diff(docs)) + 1
    starts = [0, *cuts.tolist()] if len(docs) else []
    return pa.table(
        {
            "doc": pa.array(docs[starts] if starts else docs, pa.int64()),
            "places": pa.array([_packed(np.unique(p)) for p in np.split(places, cuts)] if starts else [], pa.binary()),
        }
    )


def _compared(docs: DataFrame, min_words: int, make_entries, parts: int, keep_first: bool) -> DataFrame:
    """``doc`` and ``places``: where each document has what another, or with
    ``keep_first`` off an earlier one, has too."""
    return staged(
        docs.mapInArrow(_ask(min_words, make_entries, parts, keep_first), _ROW)
        .groupBy("part")
        .applyInArrow(_answer(parts, keep_first), _ROW)
        .groupBy("part")
        .applyInArrow(_by_document, "doc long, places binary"),
        "repeated-places",
    )


def _cleaned(min_words: int):
    def run(batches):
        hashes_of = WordHashes().of
        for batch in batches:
            rows = []
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").split()
                removed = np.zeros(len(words) + 1, np.int64)
                if places is not None:
                    windows = window_hashes(hashes_of(words), min_words)
                    where = _unpacked(places, np.int64)
                    at = np.flatnonzero(np.isin(windows, windows[where[where < len(windows)]]))
                    np.add.at(removed, at, 1)
                    np.add.at(removed, at + min_words, -1)
                gone = np.cumsum(removed[:-1]) > 0
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n_words", "n_removed", "kept"]
                )

    return run


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces.

    A word goes if a window of ``min_words`` words that covers it also starts in
    a document with a smaller id. Windows are judged on the input. NULL and
    empty texts have no words. A document with a NULL id neither loses words nor
    takes any from others. Identical rows give identical results; ids must not
    be shared by different texts.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    known = rows.where(F.col("doc").isNotNull() & F.col("text").isNotNull())
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // CHARS_PER_BUCKET))
    nothing = F.lit(None).cast("binary").alias("places")
    halves = _compared(known.select("doc", "text", nothing), min_words, _half_entries, parts, True)
    candidates = known.join(bounded_broadcast(halves), "doc").select("doc", "text", "places")
    repeats = _compared(candidates, min_words, _full_entries, parts, False)
    joined = rows.join(bounded_broadcast(repeats), "doc", "left").select("doc", "text", "places")
    return joined.mapInArrow(_cleaned(min_words), "doc_id long, n_words long, n_removed long, kept string")


