"""Hard negatives for contrastive training: near vectors with another label.

Vectors become 64-bit integers, so scores are exact and ties are real ties.
Anchors and candidates meet tile by tile, and each pair of tiles is multiplied
by Strassen's method: seven recursive products in place of eight, on halves that
are padded with zeros where a side is odd. Integer additions are exact, so the
result equals that of the plain product.

A first pass keeps the best rows of the anchor's own label in a bounded heap
for each anchor, a second one the best rows of other labels inside the score
window of each positive. Heaps of different tasks merge, so no scores are kept.

The anchors are taken in blocks of bounded size. Each pass sends one block to
all tasks and reads the candidates once; these are never shuffled or collected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.session import staged

SCALE = 256
# Anchors sent to all tasks at a time, and rows of one tile.
BLOCK_ANCHORS = 32_768
TILE_ROWS = 1024
# Candidates for one task.
TASK_ROWS = 32_768
# Halves are no longer split when a side has at most so many rows or columns.
LEAF = 16
# The longest vector, after scaling: a score and its place in a tile then share 64 bits.
MAX_LENGTH = 2.0**26

_NONE = np.iinfo(np.int64).min
_SCORED = "anchor long, slot int, score long, id long, row long"


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` for two matrices of 64-bit integers."""
    (m, k), n = left.shape, len(right)
    if min(m, k, n) <= LEAF:
        return left @ right.T
    if m % 2 or k % 2:
        left = np.pad(left, ((0, m % 2), (0, k % 2)))
    if n % 2 or k % 2:
        right = np.pad(right, ((0, n % 2), (0, k % 2)))
    i, j, h = len(left) // 2, len(right) // 2, left.shape[1] // 2
    a, b, c, d = left[:i, :h], left[:i, h:], left[i:, :h], left[i:, h:]
    # The right side is stored by columns of the product, so its lower left quarter comes second.
    e, g, f, q = right[:j, :h], right[:j, h:], right[j:, :h], right[j:, h:]
    both, low, high = strassen(a + d, e + q), strassen(c + d, e), strassen(a + b, q)
    upper, lower = strassen(a, f - q), strassen(d, g - e)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = both + lower - high + strassen(b - d, g + q)
    out[:i, j:] = upper + high
    out[i:, :j] = low + lower
    out[i:, j:] = both - low + upper + strassen(c - a, e + f)
    return out[:m, :n]


def _whole_numbers(rows: DataFrame, width: int) -> DataFrame:
    """``row``, ``id``, ``label`` and ``vector``, the scaled components as bytes.
    Rows with a component that is NULL or not finite are left out."""

    def run(batches):
        for batch in batches:
            keep, vectors = [], []
            for i, values in enumerate(batch.column(3)):
                vector = np.array(values.as_py(), np.float64)  # NULL becomes NaN
                vector = np.floor(SCALE * np.pad(vector, (0, width - len(vector))))
                if np.isfinite(vector).all() and np.linalg.norm(vector) <= MAX_LENGTH:
                    keep.append(i)
                    vectors.append(vector.astype(np.int64).tobytes())
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[:3], pa.array(vectors, pa.binary())], names=["row", "id", "label", "vector"]
            )

    kind = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, id long, label {kind}, vector binary")


class _Tile:
    """Rows in the order in which equal scores count."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int):
        ids, numbers = rows["id"].to_numpy(zero_copy_only=False), rows["row"].to_numpy(zero_copy_only=False)
        order = np.lexsort((numbers, ids))
        self.ids, self.rows = ids[order], numbers[order]
        self.labels = np.array(rows["label"].to_pylist())[order]
        self.vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.int64).reshape(-1, width)[order]


def _tiles(rows: pa.Table | pa.RecordBatch, width: int) -> list[_Tile]:
    return [_Tile(rows.slice(i, TILE_ROWS), width) for i in range(0, rows.num_rows, TILE_ROWS)]


class _Heaps:
    """The ``size`` best candidates of each of ``n`` slots, ready to be merged."""

    def __init__(self, n: int, size: int):
        self.size = size
        self.scores, self.ids, self.rows = (np.full((n, size), v, np.int64) for v in (_NONE, 0, 0))

    def add(self, slots: np.ndarray, scores: np.ndarray, tile: _Tile, places: np.ndarray) -> None:
        """Offers the tile's rows at ``places`` to ``slots``; a score of ``_NONE`` is none."""
        n = scores.shape[1]
        back = np.arange(n - 1, -1, -1)
        keys = np.where(scores == _NONE, _NONE, scores * n + back)
        if n > self.size:
            keys = np.partition(keys, n - self.size, axis=1)[:, n - self.size :]
        if not (some := (keys > _NONE).any(axis=1)).any():
            return
        keys, slots = keys[some], slots[some]
        at = places[n - 1 - keys % n]
        new = (np.where(keys == _NONE, _NONE, keys // n), tile.ids[at], tile.rows[at])
        scores, ids, rows = (np.hstack((old[slots], more)) for old, more in zip((self.scores, self.ids, self.rows), new))
        best = np.lexsort((rows, ids, np.where(scores == _NONE, np.iinfo(np.int64).max, -scores)), axis=1)[:, : self.size]
        for own, values in ((self.scores, scores), (self.ids, ids), (self.rows, rows)):
            own[slots] = np.take_along_axis(values, best, axis=1)

    def batch(self, anchors: np.ndarray, slots_each: int) -> pa.RecordBatch:
        slot, at = np.nonzero(self.scores > _NONE)
        columns = [
            anchors[slot // slots_each],
            (slot % slots_each).astype(np.int32),
            self.scores[slot, at],
            self.ids[slot, at],
            self.rows[slot, at],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "slot", "score", "id", "row"])


def _positives(shared, width: int, size: int):
    """Per task: the best candidates with the anchor's label, one slot an anchor."""

    def run(batches):
        tiles = _tiles(shared.value, width)
        heaps = [_Heaps(len(tile.rows), size) for tile in tiles]
        for batch in batches:
            for tile in _tiles(batch, width):
                for label in np.unique(tile.labels):
                    places = np.flatnonzero(tile.labels == label)
                    for anchors, heap in zip(tiles, heaps):
                        own = np.flatnonzero(anchors.labels == label)
                        if len(own):
                            scores = strassen(anchors.vectors[own], tile.vectors[places])
                            scores[anchors.rows[own, None] == tile.rows[places]] = _NONE
                            heap.add(own, scores, tile, places)
        for anchors, heap in zip(tiles, heaps):
            yield heap.batch(anchors.rows, 1)

    return run


def _negatives(shared, limits, width: int, size: int):
    """Per task: the best candidates with another label whose score lies within
    the limits, one slot for each positive of an anchor."""

    def run(batches):
        tiles, bounds = _tiles(shared.value, width), limits.value
        count = bounds["low"].shape[1]
        bounds = [{k: v[np.searchsorted(bounds["row"], tile.rows)] for k, v in bounds.items()} for tile in tiles]
        heaps = [_Heaps(len(tile.rows) * count, size) for tile in tiles]
        for batch in batches:
            for tile in _tiles(batch, width):
                places = np.arange(len(tile.rows))
                for anchors, heap, bound in zip(tiles, heaps, bounds):
                    scores = strassen(anchors.vectors, tile.vectors)
                    scores[anchors.labels[:, None] == tile.labels] = _NONE
                    for i in range(count):
                        inside = (scores >= bound["low"][:, i, None]) & (scores <= bound["high"][:, i, None])
                        some = np.flatnonzero(inside.any(axis=1))
                        if len(some):
                            heap.add(some * count + i, np.where(inside[some], scores[some], _NONE), tile, places)
        for anchors, heap in zip(tiles, heaps):
            yield heap.batch(anchors.rows, count)

    return run


def _merged(heaps: DataFrame, size: int) -> DataFrame:
    """The best ``size`` of each slot over all tasks, numbered from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _limits(positives: pd.DataFrame, anchors: np.ndarray, size: int, window: tuple[int, int]) -> dict[str, np.ndarray]:
    """For each anchor and positive, the least and greatest score of its negatives."""
    rows = np.sort(anchors)
    low, high = np.ones((len(rows), size), np.int64), np.zeros((len(rows), size), np.int64)  # nothing lies within
    at, rank, score = np.searchsorted(rows, positives["anchor"]), positives["rank"] - 1, positives["score"].to_numpy()
    low[at, rank], high[at, rank] = -(-window[0] * score // 100), window[1] * score // 100
    return {"row": rows, "low": low, "high": high}


def hard_negatives(
    vectors: DataFrame,
    is_anchor,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``
    whose score is within ``window`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``is_anchor`` is a condition on ``vectors``. A score is the inner product of
    the components times 256, rounded down; of equal scores the smaller id comes
    first. Rows take no part if their id, label, vector or a component is NULL,
    if a component is not finite, or if the vector is longer than 262,144.
    Shorter vectors are filled up with zeros. Rows that repeat an id are rows of
    their own, also as each other's positives. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vector = F.col(f"`{vector_col}`")
    usable = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{label_col}`").alias("label"),
        vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null")
    count, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    tasks = max(spark.sparkContext.defaultParallelism, -(-count // TASK_ROWS))
    # The anchor flag travels in the row's number, which stays unique.
    numbered = usable.withColumn("row", F.col("row") * 2 + F.col("is_anchor").cast("int")).drop("is_anchor")
    rows = staged(_whole_numbers(numbered, width).repartition(tasks), "whole-vectors")
    anchors = rows.where("row % 2 = 1")
    blocks = -(-anchors.count() // block_anchors)
    found = None
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(own)
        best = staged(_merged(rows.mapInArrow(_positives(shared, width, positives), _SCORED), positives), "positives")
        limits = _limits(
            best.select("anchor", "rank", "score").toPandas(), own["row"].to_numpy(), positives, window
        )
        near = rows.mapInArrow(_negatives(shared, spark.sparkContext.broadcast(limits), width, negatives), _SCORED)
        names = spark.createDataFrame(own.select(["row", "id"]).rename_columns(["anchor", "anchor_id"]))
        pairs = best.select(
            "anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        ).join(names, "anchor")
        one = staged(
            _merged(near, negatives)
            .join(pairs, ["anchor", "slot"])
            .select(
                "anchor_id",
                "positive_id",
                "rank",
                F.col("id").alias("negative_id"),
                "positive_score",
                F.col("score").alias("negative_score"),
            ),
            "hard-negatives",
        )
        found = one if found is None else found.unionByName(one)
    if found is None:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], columns)
    return found
