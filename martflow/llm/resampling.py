"""Choosing documents that read like good ones, by importance resampling.

Words and word pairs are hashed into buckets. Bucket frequencies make two
generative models: one of the target text, one of the whole corpus. A document's
weight is the mean logarithm of how much likelier the target model makes its
n-grams, so that long and short documents compare. Adding Gumbel noise to the
scaled weights and taking the k largest draws k documents without replacement,
with odds that follow the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.words import WordHashes, mixed
from martflow.session import staged

BUCKETS = 16_384
# The weights' scale against the noise: higher draws closer to a plain ranking.
SHARPNESS = 80.0
# Counts added to every bucket of both models.
SMOOTHING = 1.0
# The target model is fitted on at most about so many target documents, taken by
# the hash of their id, so that their ids can be broadcast. The corpus model and
# the weights cover every document.
MAX_TARGETS = 100_000
# Bins of each pass that looks for the k-th largest key.
BINS = 4096


def ngram_buckets(text: bytes, hashes: WordHashes) -> np.ndarray:
    words = hashes.of(text.lower().split())
    return (np.concatenate((words, mixed(words[:-1], words[1:]))) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches):
    hashes = WordHashes()
    corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, is_target in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = np.bincount(ngram_buckets(text or b"", hashes), minlength=BUCKETS)
            corpus += counts
            if is_target:
                target += counts
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(corpus[used]), pa.array(target[used])], names=["bucket", "corpus", "target"]
    )


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per bucket, the log of target over corpus frequency. ``docs`` has text
    (binary) and is_target. Only one sum per bucket reaches the driver."""
    rows = (
        docs.mapInArrow(_count, "bucket long, corpus long, target long")
        .groupBy("bucket")
        .agg(F.sum("corpus"), F.sum("target"))
        .collect()
    )
    corpus, target = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    for bucket, c, t in rows:
        corpus[bucket] += c
        target[bucket] += t
    return np.log(target / target.sum()) - np.log(corpus / corpus.sum())


def _weigh(ratios: np.ndarray):
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            weights = []
            for text in batch.column(1).to_pylist():
                buckets = ngram_buckets(text or b"", hashes)
                weights.append(float(ratios[buckets].mean()) if len(buckets) else float(ratios.min()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], names=["doc_id", "weight"])

    return run


def largest(rows: DataFrame, key: str, tie: str, k: int) -> DataFrame:
    """The k rows with the largest ``key``, equal keys by the smallest ``tie``.

    Counts in bins narrow down where the k-th largest lies, so the rows are
    never sorted nor gathered; only equal keys at the border are ranked.
    """
    low, high, total = rows.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    if k >= total:
        return rows
    above = 0
    while high > low:
        width = (high - low) / BINS
        if width == 0 or low + width == low:
            break
        bin_of = F.least(F.floor((F.col(key) - low) / width), F.lit(BINS - 1))
        counts = dict(
            (b, (n, least, most))
            for b, n, least, most in rows.where(F.col(key).between(low, high))
            .groupBy(bin_of.alias("bin"))
            .agg(F.count(F.lit(1)), F.min(key), F.max(key))
            .collect()
        )
        for b in sorted(counts, reverse=True):
            n, least, most = counts[b]
            if above + n >= k:
                low, high = least, most
                break
            above += n
    border = rows.where(F.col(key) == high).orderBy(tie).limit(max(0, k - above))
    return rows.where(F.col(key) > high).unionByName(border)


def resample(
    docs: DataFrame, target_ids: DataFrame, keep_share: float, sharpness: float = SHARPNESS, seed: int = 1
) -> DataFrame:
    """The drawn documents, ``keep_share`` of all: ``doc_id``, ``weight`` and
    ``key``, the noisy weight.

    ``docs`` has doc_id and text; ``target_ids`` lists the doc_id of target
    documents. The draw is the same for the same seed and ids. NULL and empty
    texts get the least weight. A NULL id is never a target. An empty table gives
    no rows, rows that repeat an id are drawn each for itself, and without targets all documents weigh the same n-grams alike.
    """
    targets = target_ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    share = min(1.0, MAX_TARGETS / max(1, targets.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * share
    marks = F.broadcast(targets.where(chosen).withColumn("is_target", F.lit(True)))
    text = F.col("text").cast("binary").alias("text")
    ratios = log_ratios(docs.select("doc_id", text).join(marks, "doc_id", "left").select("text", "is_target"))
    weighed = docs.select(F.col("doc_id").cast("long"), text).mapInArrow(_weigh(ratios), "doc_id long, weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = staged(weighed.withColumn("key", sharpness * F.col("weight") - F.log(-F.log(uniform))), "resampling-keys")
    return largest(keyed, "key", "doc_id", round(keep_share * keyed.count()))
