"""Near-duplicate documents by SimHash fingerprints within a few bits.

A vantage-point tree divides the distinct fingerprints by their Hamming
distance to chosen points: nearer ones go to the inner branch, the others to the
outer. By the triangle inequality, two fingerprints within ``max_bits`` of each
other lie on the same side unless the inner one is within ``max_bits`` of the
border, so only those are sent to the outer branch as well. Every leaf is a
shard that holds all its close pairs. Only the tree's points come from a sample;
every fingerprint is routed through it. Since each level copies some fingerprints
to both sides, the tree has few levels, and shards that are still too large are
divided once more, by the blocks of bits below.

Inside a shard, two fingerprints within ``max_bits`` agree on one of
``max_bits + 1`` blocks of bits. Those that share a block's value are compared
around pivots: all that lie within reach of a pivot join its group at once, so
that a large group of near copies costs one comparison a member, and never a
list of pairs. What a shard returns is one link per fingerprint; connected
components join the links of all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.components import connected_components
from martflow.session import bounded_broadcast, staged

SHARD_FINGERPRINTS = 100_000
# With four levels there are about four copies of each fingerprint.
MAX_LEVELS = 4
# Fingerprints from which the tree's points and distances are taken.
TREE_SAMPLE = 20_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes. A
    text shorter than a shingle is one shingle; a text without words gives 0."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    last = (ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist()))


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key``, a hash of the text as it is, and ``bits``, the
    fingerprint as a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(text or b"", shingle_words) for text in batch.column(1).to_pylist()]
            bits = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(bits)], names=["doc_id", "text_key", "bits"]
            )

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("long"), text.cast("binary").alias("text"), F.xxhash64(text))
    return rows.mapInArrow(run, "doc_id long, text_key long, bits long")


def _tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage point and border of each node, the children of node i at 2i+1 and 2i+2."""
    nodes, parts = [], [sample]
    for _ in range(depth):
        split = []
        for part in parts:
            point = part[0] if len(part) else np.uint64(0)
            distance = np.bitwise_count(part ^ point)
            border = int(np.median(distance)) if len(part) else 32
            nodes.append((int(point), border))
            split += [part[distance <= border], part[distance > border]]
        parts = split
    return nodes


def _routed(nodes: list[tuple[int, int]], depth: int, max_bits: int):
    """Sends each fingerprint to every shard in which it can have a close pair."""

    def run(batches):
        for batch in batches:
            bits = np.asarray(batch.column(0)).view(np.uint64)
            where = np.zeros(len(bits), np.int64)
            for _ in range(depth):
                point = np.array([p for p, _ in nodes], np.uint64)[where]
                border = np.array([b for _, b in nodes])[where]
                distance = np.bitwise_count(bits ^ point).astype(np.int64)
                inner, outer = distance <= border, distance > border - max_bits
                where = np.concatenate((2 * where[inner] + 1, 2 * where[outer] + 2))
                bits = np.concatenate((bits[inner], bits[outer]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(where), pa.array(bits.view(np.int64))], names=["shard", "bits"]
            )

    return run


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return int(i)


def _block_edges(max_bits: int) -> list[int]:
    """Borders of ``max_bits + 1`` blocks of bits; close fingerprints agree on one."""
    return [64 * i // (max_bits + 1) for i in range(max_bits + 2)]


def shards(distinct: DataFrame, max_bits: int, shard_fingerprints: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Deals the fingerprints in ``bits`` to groups that together hold each close
    pair: ``shard``, ``block``, ``part`` and ``bits``.

    A shard of more than ``shard_fingerprints`` is entered once for each block of
    bits and parted by the block's value, so that groups keep about that size
    however many fingerprints there are. In a group with ``block`` -1 all blocks
    count, in others only that one. Fingerprints with the same value in a block
    stay together, however many they are.
    """
    total = distinct.count()
    depth = min(MAX_LEVELS, max(0, int(np.ceil(np.log2(max(1, total / shard_fingerprints))))))
    routed = distinct.select(F.lit(0).cast("long").alias("shard"), "bits")
    if depth:
        share = min(1.0, TREE_SAMPLE / total)
        sample = distinct.where(F.pmod(F.xxhash64("bits"), F.lit(1_000_000)) < 1_000_000 * share).select("bits")
        points = np.array(sorted(row[0] for row in sample.collect()), np.int64).view(np.uint64)
        nodes = _tree(np.random.default_rng(7).permutation(points), depth)
        routed = staged(distinct.select("bits").mapInArrow(_routed(nodes, depth, max_bits), "shard long, bits long"), "shards")
    parts = F.lit(1)
    if depth:
        for shard, n in routed.groupBy("shard").count().collect():  # one row a leaf
            if n > shard_fingerprints:
                parts = F.when(F.col("shard") == shard, -(-n // shard_fingerprints)).otherwise(parts)
    whole = F.array(F.struct(F.lit(-1).alias("block"), F.lit(0).cast("long").alias("part")))
    edges = _block_edges(max_bits)
    blocks = [
        F.struct(F.lit(i).alias("block"), F.pmod(F.xxhash64(_block(F.col("bits"), low, high)), "parts").alias("part"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    return (
        routed.withColumn("parts", parts)
        .select("shard", F.explode(F.when(F.col("parts") == 1, whole).otherwise(F.array(*blocks))).alias("at"), "bits")
        .select("shard", "at.*", "bits")
    )


def _block(bits, low: int, high: int) -> F.Column:
    """The value of bits ``low`` up to ``high`` of a 64-bit column."""
    return F.shiftrightunsigned(F.shiftleft(bits, 64 - high), 64 - high + low)


def close_groups(bits: np.ndarray, max_bits: int, only_block: int = -1) -> np.ndarray:
    """For distinct fingerprints, the index of each one's group: those that are
    connected by steps of at most ``max_bits`` differing bits. With ``only_block``
    only steps between fingerprints that agree on that block count."""
    parent = np.arange(len(bits))
    edges = _block_edges(max_bits)
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        if only_block not in (-1, i):
            continue
        block = (bits >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        order = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[order])) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(bits)]))
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            _join_close(bits, order[a:b], max_bits, parent)
    return np.array([_root(parent, i) for i in range(len(bits))], np.int64)


def _join_close(bits: np.ndarray, members: np.ndarray, max_bits: int, parent: np.ndarray) -> None:
    """Joins the groups of all close pairs among ``members``. Those near a pivot
    are joined through it. A pair with one side near the pivot has its other
    side within twice the reach, so only that ring is compared with them."""
    while len(members) > 1:
        distance = np.bitwise_count(bits[members] ^ bits[members[0]])
        near, ring = members[distance <= max_bits], members[(distance > max_bits) & (distance <= 2 * max_bits)]
        root = _root(parent, near[0])
        for i in near[1:]:
            parent[_root(parent, i)] = root
        if len(near) > 1:
            for i in ring:
                if _root(parent, i) != root and (np.bitwise_count(bits[near] ^ bits[i]) <= max_bits).any():
                    parent[_root(parent, i)] = root
        members = members[distance > max_bits]


def _shard_links(max_bits: int):
    def run(rows: pa.Table) -> pa.Table:
        bits = np.unique(rows["bits"].to_numpy()).view(np.uint64)
        group = close_groups(bits, max_bits, rows["block"][0].as_py())
        linked = group != np.arange(len(bits))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[group[linked]].view(np.int64)})

    return run


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_fingerprints: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest id among all documents that it reaches by
    steps of at most ``max_bits`` differing bits, and ``text_key``, a hash of
    its text.

    NULL and empty texts have fingerprint zero and are linked like any other.
    Rows that repeat an id appear once each; a NULL id takes part but is never
    a component's id unless all its ids are NULL. An empty table gives no rows.
    """
    rows = staged(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = staged(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    dealt = shards(distinct, max_bits, shard_fingerprints)
    links = dealt.groupBy("shard", "block", "part").applyInArrow(_shard_links(max_bits), "a long, b long")
    groups = connected_components(links, "a", "b")
    # The component's smallest id, not its smallest fingerprint, names it.
    tied = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    tied = staged(tied, "fingerprint-groups")
    names = staged(tied.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-names")
    named = staged(tied.join(names, "component").select("bits", "component_id"), "named-fingerprints")
    return rows.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "text_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates.

    Documents are matched by id and text, so ids shared by different texts are
    judged apart. Rows that repeat both stay or go together, and rows with a
    NULL id stay. All columns stay as they are, whatever their names.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"))
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("id"), "text_key").distinct()
    gone = bounded_broadcast(staged(gone, "near-duplicates"))
    return rows.join(gone, ["id", "text_key"], "left_anti").select("row.*")
