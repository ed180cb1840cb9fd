"""Exact deduplication that shuffles only rows which may have a copy.

Texts are equal when they are identical without white space. The first pass
adds every text's hash to a Bloom filter that remembers which bits were set by
more than one row. The second pass tests each row against those bits: a row
with a bit of its own has no copy and passes straight through; only the others
are grouped by the hash of their whole text, which decides exactly.

A filter has at most ``FILTER_BYTES`` bytes. Larger corpora are filtered in
several sections of the hash space, one filter after the other, so neither the
broadcast nor the share of needlessly shuffled rows grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from martflow.session import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Two bits are set for each hash; eight bits a row let about one unique row in twenty through.
BITS_PER_ROW = 8
FILTER_BYTES = 64 * 1024 * 1024
BLOCK_BYTES = 32 * 1024


def normalised_sha256(text) -> F.Column:
    """SHA-256 of the text without white space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The two bits of each hash, as a (2, n) array."""
    h = hashes.view(np.uint64)
    return np.stack([h & np.uint64(0xFFFFFFFF), h >> np.uint64(32)]).astype(np.int64) % (size * 8)


def _filter_blocks(size: int):
    """Per task: one filter over all its rows, sent as blocks that hold a bit."""

    def build(batches):
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for bits in _bits(np.asarray(batch.column(0)), size):
                bits, counts = np.unique(bits, return_counts=True)
                at, mask = bits >> 3, (1 << (bits & 7)).astype(np.uint8)
                repeated = (counts > 1) | ((once[at] & mask) > 0)
                np.bitwise_or.at(again, at[repeated], mask[repeated])
                np.bitwise_or.at(once, at, mask)
        for start in range(0, size, BLOCK_BYTES):
            block = once[start : start + BLOCK_BYTES]
            if block.any():
                yield pa.RecordBatch.from_pydict(
                    {"block": [start // BLOCK_BYTES], "once": [block.tobytes()], "again": [again[start : start + BLOCK_BYTES].tobytes()]}
                )

    return build


def _merge_blocks(rows: pa.Table) -> pa.Table:
    once = again = None
    for o, a in zip(rows["once"].to_pylist(), rows["again"].to_pylist()):
        o, a = np.frombuffer(o, np.uint8), np.frombuffer(a, np.uint8)
        once, again = (o, a) if once is None else (once | o, again | a | (once & o))
    return pa.table({"block": [rows["block"][0].as_py()], "again": [again.tobytes()]})


def _bit_test(shared, size: int):
    @F.pandas_udf(BooleanType())
    def may_repeat(h):
        import pandas as pd

        low, high = _bits(h.to_numpy(np.int64), size)
        bits = shared.value
        return pd.Series(((bits[low >> 3] >> (low & 7)) & (bits[high >> 3] >> (high & 7)) & 1) > 0)

    return may_repeat


def repeat_test(hashes: DataFrame, filter_bytes: int = FILTER_BYTES):
    """From a table with one column of 64-bit hashes, a function of such a hash
    column that is false only where no other row has the same hash."""
    spark = hashes.sparkSession
    name = hashes.columns[0]
    rows = hashes.count()
    sections = max(1, -(-rows * BITS_PER_ROW // (8 * filter_bytes)))
    size = BLOCK_BYTES * max(1, -(-rows * BITS_PER_ROW // (8 * sections * BLOCK_BYTES)))
    tests = []
    for section in range(sections):
        own = F.pmod(F.xxhash64(F.col(name)), F.lit(sections)) == section
        blocks = (
            hashes.where(own)
            .mapInArrow(_filter_blocks(size), "block long, once binary, again binary")
            .groupBy("block")
            .applyInArrow(_merge_blocks, "block long, again binary")
            .collect()
        )
        again = np.zeros(size, np.uint8)
        for row in blocks:
            part = np.frombuffer(row["again"], np.uint8)
            again[row["block"] * BLOCK_BYTES :][: len(part)] = part
        tests.append((section, _bit_test(spark.sparkContext.broadcast(again), size)))

    def test(column) -> F.Column:
        result = F.lit(False)
        for section, udf in tests:
            own = F.pmod(F.xxhash64(column), F.lit(sections)) == section
            result = result | (own & udf(column)) if sections > 1 else udf(column)
        return result

    return test


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id as ``doc_id``, ``keep_id`` (the id of the
    row that stays), ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the most characters in the original text stays,
    then the one with the smallest id; a NULL id loses to any other. NULL texts
    equal empty ones. Of rows repeated with the same id, one stays. An empty
    table gives an empty result; other columns are ignored.
    """
    text = F.col(text_col)
    rows = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.length(F.coalesce(text, F.lit(""))).alias("n_points"),
            normalised_sha256(text).alias("text_sha256"),
        ).select(F.monotonically_increasing_id().alias("row"), "*"),
        "text-hashes",
    )
    short = F.xxhash64("text_sha256")
    tested = rows.withColumn("repeats", repeat_test(rows.select(short.alias("h")))(short))
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row")))
    groups = staged(
        tested.where("repeats").groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")),
        "copy-groups",
    )
    passed = tested.where(~F.col("repeats")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    grouped = tested.where("repeats").join(groups, "text_sha256").select(
        "doc_id",
        (-F.col("best.id")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        "text_sha256",
    )
    return passed.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in
    :func:`copy_groups`. All columns stay as they are, whatever their names.

    Rows without a possible copy are never shuffled. The others are reduced to
    the best row of their text within each task before they move.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), normalised_sha256(F.col(f"`{text_col}`")).alias("sha"))
    short = F.xxhash64("sha")
    hashes = staged(rows.select(short.alias("h")), "text-hashes")
    tested = rows.withColumn("repeats", repeat_test(hashes)(short))
    text, key = F.col("row").getField(text_col), F.col("row").getField(id_col)
    order = F.struct(F.length(F.coalesce(text, F.lit(""))).alias("n_points"), (-key).alias("id"))
    best = tested.where("repeats").groupBy("sha").agg(F.max_by("row", order).alias("row"))
    return tested.where(~F.col("repeats")).select("row.*").union(best.select("row.*"))
