"""Sampled subword segmentations that decode back to the exact text.

A text is cut into units, a run of spaces with the word after it, since no piece
reaches over that border. All ways to build a unit from the vocabulary's pieces
form a lattice. A forward pass sums the weight of all ways to reach each
position; walking back from the end then samples one way, each in proportion to
its weight. The random numbers come from the row's key and the position, so a
row gets the same segmentation in every run and on every machine.

All units of a batch advance together: one array step for each position of the
forward pass and one for each piece of the backward pass. A character that no
piece covers becomes its UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import mixed

# Spaces are written as this sign, so the sign itself is always written as bytes.
SPACE = "▁"
# Exponent of the pieces' weights: lower samples more varied segmentations.
ALPHA = 0.8
MAX_PIECE = 16
# Longer runs without a space are cut into units of this many characters.
MAX_UNIT = 48
# Characters that are segmented together.
CHUNK = 125_000
# Weight of writing a character that no piece covers as bytes.
BYTES_WEIGHT = 1e-5
_BYTES = -2
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """A vocabulary as arrays: two hash tables from a piece's text to its id, each
    piece's weight, the ids of the 256 bytes, and each id's bytes for decoding. The
    tables also hold the beginnings of pieces, with id 0 if they are none themselves."""

    keys: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    texts: tuple[bytes, ...]


def read_pieces(spark: SparkSession, path: str) -> Pieces:
    """The pieces of a SentencePiece model with byte pieces. Their scores are
    merge ranks, so a piece of rank r weighs (r + 10) to the power -ALPHA."""
    model = spark.read.format("binaryFile").load(path).select("content").first()[0]
    processor = sentencepiece.SentencePieceProcessor(model_proto=bytes(model))
    size = processor.get_piece_size()
    keys, ids = np.zeros((2, _SLOTS), np.uint64), np.full((2, _SLOTS), -1, np.int64)
    weights, byte_ids, texts = np.zeros(size), np.zeros(256, np.int64), [b""] * size
    known: dict[int, int] = {}
    for i in range(size):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts[i] = bytes([int(piece[3:5], 16)])
        elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
            texts[i] = piece.replace(SPACE, " ").encode()
            if len(piece) > MAX_PIECE or SPACE in piece.lstrip(SPACE):
                continue
            weights[i] = (10.0 - processor.get_score(i)) ** -ALPHA
            key = 0
            for c in piece:
                key = (key * int(_BASE) + ord(c)) % (1 << 64)
                known.setdefault(key, 0)
            known[key] = i
    for key, i in known.items():
        _insert(keys, ids, np.array([key], np.uint64), i)
    return Pieces(keys, ids, weights, byte_ids, tuple(texts))


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    one, two = keys * np.uint64(0xD6E8FEB86659FD93), keys * np.uint64(0xA0761D6478BD642F)
    return (one >> np.uint64(44)).astype(np.int64), (two >> np.uint64(44)).astype(np.int64)


def _insert(keys: np.ndarray, ids: np.ndarray, key: np.ndarray, i: int) -> None:
    """Puts a piece into its slot of one table; whatever was there moves to the other."""
    table = 0
    while i >= 0:
        slot = _slots(key)[table][0]
        key, keys[table, slot] = keys[table, slot : slot + 1].copy(), key[0]
        i, ids[table, slot] = int(ids[table, slot]), i
        table = 1 - table


def _lattice(codes: np.ndarray, room: np.ndarray, pieces: Pieces):
    """All edges: start, length and id. ``room`` is each position's distance to its unit's end."""
    starts, lengths, ids = [], [], []
    at, keys = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    for length in range(1, MAX_PIECE + 1):
        fits = room[at] >= length
        at, keys = at[fits], keys[fits]
        if not len(at):
            break
        keys = keys * _BASE + codes[at + length - 1]
        found = np.full(len(at), -1, np.int64)
        for table, slots in enumerate(_slots(keys)):
            same = (pieces.keys[table][slots] == keys) & (pieces.ids[table][slots] >= 0)
            found[same] = pieces.ids[table][slots[same]]
        alone = (found <= 0) if length == 1 else False
        hit = (found > 0) | alone
        starts.append(at[hit])
        lengths.append(np.full(int(hit.sum()), length))
        ids.append(np.where(alone, _BYTES, found)[hit])
        at, keys = at[found >= 0], keys[found >= 0]  # some piece begins like this
    return map(np.concatenate, (starts, lengths, ids))


def _ways(codes: np.ndarray, begins: np.ndarray, pieces: Pieces):
    """The forward pass. Per place (the position after each character): its first
    edge and the one after its last. Per edge, grouped by the place it ends at:
    its start, its id, and the share of the place's weight up to and with it."""
    n = len(codes)
    ends = np.append(begins[1:], n)
    unit = np.repeat(np.arange(len(begins)), ends - begins)
    start, length, ids = _lattice(codes, ends[unit] - np.arange(n), pieces)
    end = start + length
    order = np.argsort(end, kind="stable")
    start, end, ids = start[order], end[order], ids[order]
    flow = np.where(ids == _BYTES, BYTES_WEIGHT, pieces.weights[ids])
    offset = end - begins[unit[start]]
    order = np.argsort(offset.astype(np.int16), kind="stable")
    reach = np.zeros(n + 1)  # of each place, the summed weight of all ways from its unit's begin
    for edges in np.split(order, np.cumsum(np.bincount(offset))[:-1]):
        flow[edges] *= np.where(start[edges] == begins[unit[start[edges]]], 1.0, reach[start[edges]])
        np.add.at(reach, end[edges], flow[edges])
    first = np.searchsorted(end, np.arange(1, n + 2))
    share = flow / reach[end]
    rank = np.arange(len(end)) - first[end - 1]
    for r in range(1, int(rank.max()) + 1):
        at = np.flatnonzero(rank == r)
        share[at] += share[at - 1]
    return first, start, ids, share


def sample(codes: np.ndarray, begins: np.ndarray, uniform: np.ndarray, pieces: Pieces) -> np.ndarray:
    """For each position the id of the sampled piece that starts there, or -1.

    ``codes`` are code points with spaces replaced, ``begins`` the positions at
    which units begin, and ``uniform`` one random number for each position. The
    forward pass runs once for each distinct unit, the walk back for every unit.
    """
    sizes = np.diff(np.append(begins, len(codes)))
    offset = np.arange(len(codes), dtype=np.uint64) - np.repeat(begins, sizes).astype(np.uint64)
    _, known, which = np.unique(np.add.reduceat(mixed(codes, offset + np.uint64(1)), begins), return_index=True, return_inverse=True)
    known_sizes = sizes[known]
    known_begins = np.cumsum(known_sizes) - known_sizes
    text = np.repeat(begins[known] - known_begins, known_sizes) + np.arange(known_sizes.sum())
    first, start, ids, share = _ways(codes[text], known_begins, pieces)
    chosen = np.full(len(codes), -1, np.int64)
    shift, low = begins - known_begins[which], known_begins[which]
    place = low + sizes
    while len(place):
        edge, luck = first[place - 1], uniform[place - 1 + shift]
        more = np.flatnonzero((luck >= share[edge]) & (edge + 1 < first[place]))
        while len(more):
            edge[more] += 1
            more = more[(luck[more] >= share[edge[more]]) & (edge[more] + 1 < first[place[more]])]
        place = start[edge]
        chosen[place + shift] = ids[edge]
        on = place > low
        place, shift, low = place[on], shift[on], low[on]
    return chosen


def _with_bytes(chosen: np.ndarray, codes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids in order, and how many each position gives."""
    counts = (chosen != -1).astype(np.int64)
    raw = np.flatnonzero(chosen == _BYTES)
    if len(raw):
        counts[raw] = 1 + (codes[raw] >= 0x80) + (codes[raw] >= 0x800) + (codes[raw] >= 0x10000)
    ids = np.repeat(chosen, counts)
    if len(raw):
        encoded = np.frombuffer(codes[raw].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[ids == _BYTES] = pieces.byte_ids[encoded]
    return ids, counts


def _parts(text: str) -> list[tuple[int, str]]:
    """A long text in parts of about ``CHUNK`` characters with their offsets, cut where a unit begins."""
    low, parts = 0, []
    while len(text) - low > CHUNK:
        high = low + CHUNK
        begin = max(low, text.rfind(" ", low, high))
        while begin > low and text[begin - 1] == " ":
            begin -= 1
        cut = begin + (high - begin) // MAX_UNIT * MAX_UNIT
        cut = cut if cut > low else high
        parts.append((low, text[low:cut]))
        low = cut
    return [*parts, (low, text[low:])]


def segment(texts: list[str], keys: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """Sampled ids of each text; ``keys`` seed them. About ``CHUNK`` characters
    are worked on at a time, which bounds the memory for long texts too."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    group: list[tuple[int, int, str]] = []
    size = 0

    def flush() -> None:
        owners, offsets, parts = zip(*group)
        for owner, ids in zip(owners, _segment(parts, keys[list(owners)], np.array(offsets), pieces)):
            found[owner].append(ids)
        group.clear()

    for owner, text in enumerate(texts):
        for offset, part in _parts(text):
            if group and size + len(part) > CHUNK:
                flush()
                size = 0
            group.append((owner, offset, part))
            size += len(part)
    if group:
        flush()
    return [np.concatenate(ids) for ids in found]


def _segment(texts, keys: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(t) for t in texts])
    if not len(codes):
        return [np.empty(0, np.int64) for _ in texts]
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(codes)) - first
    in_text = (place + np.repeat(offsets, sizes)).astype(np.uint64)
    uniform = (mixed(np.repeat(keys, sizes), in_text) >> np.uint64(11)) / float(1 << 53)
    space = codes == 32
    # The sign for spaces and NUL match no piece when they stand in the text.
    unmatched = (codes == ord(SPACE)) | (codes == 0)
    matched = np.where(space, np.uint64(ord(SPACE)), np.where(unmatched, np.uint64(0x110000), codes))
    begins = np.flatnonzero((place == 0) | (space & ~np.concatenate(([False], space[:-1]))))
    sizes_of_units = np.diff(np.append(begins, len(codes)))
    long = np.flatnonzero(sizes_of_units > MAX_UNIT)
    extra = [np.arange(begins[i] + MAX_UNIT, begins[i] + sizes_of_units[i], MAX_UNIT) for i in long]
    begins = np.sort(np.concatenate((begins, *extra)))
    ids, counts = _with_bytes(sample(matched, begins, uniform, pieces), codes, pieces)
    return np.split(ids, np.concatenate(([0], np.cumsum(counts)))[np.cumsum(sizes)[:-1]])


def decode(ids, pieces: Pieces) -> str:
    """The exact text that was segmented."""
    return b"".join([pieces.texts[i] for i in ids]).decode()


def encode(docs: DataFrame, pieces: Pieces, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_pieces``, ``ids`` and ``lossless``,
    whether decoding the ids gives the text back.

    NULL and empty texts have no pieces. The row's key is its id, so rows that
    repeat an id and text get equal segmentations; NULL ids share one key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        known = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            if not texts:
                continue
            found = segment(texts, np.asarray(batch.column(1)).view(np.uint64), known)
            sizes = [len(f) for f in found]
            values = pa.array(np.concatenate(found).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)
            same = [decode(f.tolist(), known) == t for f, t in zip(found, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), lists, pa.array(same)],
                names=["doc_id", "n_pieces", "ids", "lossless"],
            )

    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.xxhash64(F.col(f"`{id_col}`"), F.lit(seed)), F.col(f"`{text_col}`")
    )
    return rows.mapInArrow(run, "doc_id long, n_pieces long, ids array<int>, lossless boolean")
