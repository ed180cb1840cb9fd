"""Packing documents into fixed-length token sequences with little padding.

Documents become token ids with an end mark. Those longer than a sequence are
cut into full sequences and a shorter first piece. The rest is bin packing:
pieces are spread over partitions of bounded size, each packed by best-fit
decreasing, and lower bounds from dual feasible functions certify a partition
whose number of sequences cannot be reduced. Partitions with a gap keep their
full sequences, exchange the documents of the others, and are packed again, as
long as that saves sequences.
"""

from __future__ import annotations

import base64
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import staged

SEQUENCE_TOKENS = 2048
PARTITION_PIECES = 20_000
END_ID = 0

# Contractions, words, numbers and other signs with one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space as Unicode defines it, in runs that are too long for the pattern above.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}")

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = f"{_PIECE}, part long, sequence long, offset long, filled boolean, certified boolean"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A byte-level vocabulary: one base64 token and its id per line."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines if row[0])}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(text: str, encoder: tiktoken.Encoding) -> list[int]:
    """The text's ids. In a long run of white space the pattern would try every
    end from the last on, so such runs are taken out first. They are one word for
    the encoder, but for the last sign if other text follows, which may join that."""
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() - (not ends)
        ids += encoder.encode(text[start : run.start()], allowed_special="all")
        ids += encoder._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoder.encode(text[start:], allowed_special="all")


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece; only the first may be shorter than ``size``."""
    first = len(ids) % size or size
    bounds = [0, *range(min(first, len(ids)), len(ids) + 1, size)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], size: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece, with the CRC-32 of its ids as little-endian 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoder = encoding(shared.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*token_ids(text or "", encoder), END_ID], "<u4")
                for i, (start, length) in enumerate(cut(ids, size)):
                    rows.append((doc, i, start, length, zlib.crc32(ids[start : start + length].tobytes())))
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(run, _PIECE)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length. A bit set in ``free`` at r says that
    some open sequence has r tokens left, so the best fit is the lowest such bit."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, open_by_rest, count = 0, [[] for _ in range(size + 1)], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = free >> need
        if fits:
            rest = need + (fits & -fits).bit_length() - 1
            own = open_by_rest[rest].pop()
            if not open_by_rest[rest]:
                free ^= 1 << rest
        else:
            rest, own, count = size, count, count + 1
        sequence[i], offset[i] = own, size - rest
        if rest > need:
            open_by_rest[rest - need].append(own)
            free |= 1 << (rest - need)
    return sequence, offset


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Sequences that any packing needs, by two families of dual feasible functions.

    The first rounds pieces above ``size - t`` up to a full sequence and drops
    those below t. The second rounds each length to multiples of size / k.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    totals = np.concatenate(([0], np.cumsum(counts * np.arange(size + 1))))
    number = np.concatenate(([0], np.cumsum(counts)))
    t = np.arange(0, size // 2 + 1)
    middle = totals[size - t + 1] - totals[t]
    best = int((-(-middle // size) + number[-1] - number[size - t + 1]).max())
    x = np.arange(size + 1)
    for k in range(1, 33):
        whole = (k + 1) * x % size == 0
        value = np.where(whole, x * k, (k + 1) * x // size * size)
        best = max(best, int(-(-(counts * value).sum() // (k * size))))
    return best


def _pack_partition(size: int):
    def run(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, size)
        used = np.bincount(sequence, weights=lengths).astype(np.int64)
        certified = len(used) <= lower_bound(lengths, size)
        columns = {
            "sequence": sequence,
            "offset": offset,
            "filled": used[sequence] == size,
            "certified": np.full(len(lengths), certified),
        }
        kept = rows.select(["doc_id", "piece", "start", "length", "ids_crc32", "part"])
        for name, values in columns.items():
            kept = kept.append_column(name, pa.array(values))
        return kept

    return run


def pack(
    docs: DataFrame,
    ranks: dict[bytes, int],
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    partition_pieces: int = PARTITION_PIECES,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, its
    ``sequence_id`` and ``offset`` there, and whether its partition's number of
    sequences is ``certified`` as the least possible.

    A NULL or empty text is its end mark alone. Rows with repeated or NULL ids
    are packed like any other; an empty table gives no rows.
    """
    pieces = staged(token_pieces(docs, ranks, size, id_col, text_col), "token-pieces")
    names = pieces.columns

    def finished(rows: DataFrame, turn: int) -> DataFrame:
        # Turn, partition and number within the partition make a sequence's id.
        number = F.lit(turn << 56) + F.col("part") * (1 << 32) + F.col("sequence")
        return rows.select(*names, number.alias("sequence_id"), "offset", "certified")

    alone = pieces.where(F.col("length") == size).withColumns(
        {"part": F.lit(0), "sequence": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "certified": F.lit(True)}
    )
    result = finished(alone, 0)
    loose, turn, kept, kept_sequences = pieces.where(F.col("length") < size), 0, None, 0
    count = loose.count()
    while count:
        parts = -(-count // partition_pieces)
        spread = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(parts))
        packed = staged(
            loose.select(*names, spread.alias("part")).groupBy("part").applyInArrow(_pack_partition(size), _PACKED),
            "packed-pieces",
        )
        gap, begins = ~F.col("certified") & ~F.col("filled"), F.col("offset") == 0
        total, open_sequences, count = packed.agg(
            F.count_if(begins), F.count_if(begins & gap), F.count_if(gap)
        ).first()
        if kept is not None and total >= kept_sequences:
            return result.unionByName(finished(kept, turn - 1))
        result = result.unionByName(finished(packed.where(~gap), turn))
        loose = kept = packed.where(gap)
        kept_sequences, turn = open_sequences, turn + 1
        if parts == 1:  # nobody to exchange with
            return result.unionByName(finished(kept, turn - 1))
    return result
