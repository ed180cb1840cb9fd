"""Near-duplicate embeddings: vectors whose cosine reaches a threshold.

Random hyperplanes turn every vector into one short key of signs for each of
several tables; close vectors agree on at least one key with high probability.
Vectors that share a key are compared exactly, in double precision. A pair that
shares keys in several tables counts in the first of them only, so the numbers
of links add up without a list of pairs. Each comparison returns one row per
linked vector: how many links it found, and one link of a spanning forest.
Connected components join the forests of all tables.

A key that very many vectors share is divided into blocks, and every two blocks
meet in a task of their own. Equal vectors are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.components import connected_components
from martflow.session import bounded_broadcast, staged

THRESHOLD = 0.9
# Share of the pairs just at the threshold that some table brings together; closer pairs are surer.
RECALL = 0.99
# Vectors that share a key, on average, and those of one block.
KEY_ROWS = 1000
BLOCK_ROWS = 1000
SEED = 20


def tables_for(count: int, threshold: float, recall: float) -> tuple[int, int]:
    """The number of tables, and of hyperplanes in each, for ``count`` vectors."""
    planes = max(1, min(30, round(math.log2(max(2, count / KEY_ROWS)))))
    agree = (1 - math.acos(min(1.0, threshold)) / math.pi) ** planes
    return (1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))), planes


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision, also for very large or small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _kind(vectors: DataFrame, name: str) -> str:
    """How components travel: as they are stored, so that no bytes are added."""
    return "<f4" if vectors.schema[name].dataType.simpleString() == "array<float>" else "<f8"


def _doubles(raw: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1).astype(np.float64)


def _usable(rows: DataFrame, kind: str) -> DataFrame:
    """``row``, ``id`` and the components as bytes, NULL for a vector that links with nothing."""

    def run(batches):
        for batch in batches:
            out = []
            for values in batch.column(2):
                vector = np.array(values.as_py() or [], np.float64) + 0.0  # NULL becomes NaN, -0 becomes 0
                out.append(vector.astype(kind).tobytes() if np.isfinite(vector).all() and vector.any() else None)
            vectors = pa.array(out, pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], vectors], names=["row", "id", "vector"])

    return rows.mapInArrow(run, "row long, id long, vector binary")


def _signed(tables: int, planes: int, kind: str):
    """Per vector, its key in every table as 32-bit numbers."""

    def run(batches):
        known: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(planes)
        for batch in batches:
            keys = []
            for raw in batch.column(2).to_pylist():
                vector = _unit(_doubles([raw], kind))[0]
                if len(vector) not in known:
                    shape = (tables * planes, len(vector))
                    known[len(vector)] = np.random.default_rng(SEED).standard_normal(shape)
                signs = (known[len(vector)] @ vector > 0).reshape(tables, planes)
                keys.append((signs @ weights).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["node", "copies", "vector", "keys"])

    return run


def _placed(tables: int, narrow: bool):
    """Per vector and table, the vector under its key there."""

    def run(batches):
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<i4").reshape(-1, tables)
            for table in range(tables):
                own = [pa.array(np.full(len(keys), table, np.int32)), pa.array(keys[:, table].astype(np.int32))]
                names = ["table", "key"]
                if not narrow:
                    own, names = own + batch.columns, names + ["node", "copies", "vector", "keys"]
                yield pa.RecordBatch.from_arrays(own, names=names)

    return run


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links, the first row that it
    reaches over links, or -1 if it has none."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        new = np.array([start]) if rows[start] < 0 else np.empty(0, int)
        while len(new):
            rows[new] = start
            reached = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[reached] = start
            new = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _compared(threshold: float, kind: str):
    """Links between two blocks of a key, or within one: per vector and block
    ``node``, its number of ``links`` and a node ``tied`` to it."""

    def run(group: pa.Table) -> pa.Table:
        table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        raw = group["vector"].to_pylist()
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), "<i4").reshape(len(node), -1)
        widths = np.array([len(v) for v in raw])
        parts = []
        for width in np.unique(widths):
            a = np.flatnonzero((block == low) & (widths == width))
            b = a if low == high else np.flatnonzero((block == high) & (widths == width))
            if not len(a) or not len(b):
                continue
            units = [_unit(_doubles([raw[i] for i in side], kind)) for side in (a, b)]
            linked = units[0] @ units[1].T >= threshold
            if low == high:
                np.fill_diagonal(linked, False)
            # Few vectors have links at all, so the rest is done on those.
            some_a, some_b = linked.any(axis=1), linked.any(axis=0)
            a, b, linked = a[some_a], b[some_b], linked[some_a][:, some_b]
            for earlier in range(table):
                linked &= keys[a, earlier, None] != keys[None, b, earlier]
            root_a, root_b = forest(linked)
            parts.append((node[a], linked @ copies[b], root_a, node[a]))
            parts.append((node[b], (low != high) * (copies[a] @ linked), root_b, node[a]))
        found = [(n[r >= 0], k[r >= 0], names[r[r >= 0]]) for n, k, r, names in parts]
        columns = [np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in range(3)]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["node", "links", "tied"])

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per row of ``vectors``: its id as ``vec_id``, ``n_links`` (other
    vectors with a cosine of at least ``threshold``), ``component_id`` (the
    smallest id reachable by links) and ``kept``, true where the two ids agree.

    At least ``recall`` of the links are expected to be found, and none below
    the threshold. Vectors that are NULL, empty or zero, or hold a component that
    is NULL or not finite, link with nothing, nor do vectors of different
    lengths. Rows that repeat an id or a vector count each. A NULL id takes part
    but names a component only if all its ids are NULL. An empty table gives no
    rows; other columns are ignored.
    """
    numbered = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{vector_col}`").alias("vector"),
    )
    kind = _kind(numbered, "vector")
    # Equal vectors are told by 128 bits of a digest.
    rows = staged(_usable(numbered, kind).withColumn("digest", F.unhex(F.md5("vector"))), "vectors")
    distinct = staged(
        rows.where("vector is not null")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    tables, planes = tables_for(distinct.count(), threshold, recall)
    signed = staged(
        distinct.select("node", "copies", "vector").mapInArrow(
            _signed(tables, planes, kind), "node long, copies long, vector binary, keys binary"
        ),
        "signed-vectors",
    )
    crowded = staged(
        signed.mapInArrow(_placed(tables, True), "table int, key int")
        .groupBy("table", "key")
        .count()
        .where(F.col("count") > block_rows)
        .select("table", "key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")),
        "crowded-keys",
    )
    placed = signed.mapInArrow(
        _placed(tables, False), "table int, key int, node long, copies long, vector binary, keys binary"
    ).join(bounded_broadcast(crowded), ["table", "key"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    met = (
        placed.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", "blocks")
    )
    found = staged(
        met.groupBy("table", "key", "low", "high").applyInArrow(_compared(threshold, kind), "node long, links long, tied long"),
        "vector-links",
    )
    groups = connected_components(found, "node", "tied")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = staged(
        distinct.select("digest", "node", "copies", "first_id")
        .join(linked, "node", "left")
        .join(groups, "node", "left")
        .select("digest", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")),
        "vector-groups",
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = named.join(least, "component").select("digest", "n_links", "component_id", F.lit(True).alias("usable"))
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id"))
    return rows.join(known, "digest", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
