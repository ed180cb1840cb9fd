"""The corpus operators applied to a folder of tables, with production settings.

Each job takes ``(spark, tables_dir)`` and returns one row per document, or per
piece of a document. Texts and spans are summed up as digests and counts, so
that results stay small next to the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (
    compression,
    exact_dedup,
    packing,
    pii,
    resampling,
    secrets,
    segmentation,
    simhash,
    spans,
    substrings,
    toxicity,
    vector_dedup,
)
from martflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(folder or os.environ['TOKENIZER_DIR'])}/{name}"


def target_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of documents that reads like those labelled as good. Its share
    of all documents is the share of good ones among the labelled."""
    labels = read_table(spark, tables_dir, "labels")
    share = labels.agg(F.avg(F.when(F.col("quality") == 1, 1.0).when(F.col("quality").isNotNull(), 0.0))).first()[0]
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), labels.where("quality = 1"), share or 0.0)
    return drawn.select("doc_id", "weight", "key")


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words left after removing passages of earlier documents."""
    cleaned = substrings.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in packed sequences."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    ranks = packing.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(docs, ranks)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of equal texts and the one that stays."""
    return exact_dedup.copy_groups(read_table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, one sampled subword segmentation that decodes to its text."""
    pieces = segmentation.read_pieces(spark, tokenizer_file("piece_bpe_32k.model"))
    return segmentation.encode(read_table(spark, tables_dir, "documents"), pieces)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its secrets and the weak candidates linked to them."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [spans.count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spans.joined(F.col("secrets")).cast("binary"), 256).alias("base_sha256"),
        spans.joined(F.concat("secrets", "linked")).alias("spans"),
    )


def _held_out(doc_id) -> F.Column:
    """One third of the ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _toxicity(spark: SparkSession, tables_dir: str):
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    return toxicity.toxicity_score(toxicity.learn_lexicon(read_table(spark, tables_dir, "documents"), labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely its text is toxic."""
    score = _toxicity(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS).drop(
        "text_key"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the personal data in its text, with how sure each span is."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"), out_col="found").select(
        "doc_id",
        F.transform("found", lambda one: one["span"]).alias("found"),
        F.transform(F.array_sort("found"), lambda one: F.format_number(one["score"], 1)).alias("scores"),
    )
    base = F.filter("found", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    counts = [spans.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(spans.joined(base).cast("binary"), 256).alias("base_sha256"),
        spans.joined(F.col("found")).alias("spans"),
        F.array_join("scores", ",").alias("scores"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of words, symbols and repeats, and whether it is kept."""
    found = compression.compression_quality(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("in_band")).alias("kept"),
        "zstd_ratio",
        "bad_chunks",
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many others are close to it and the group they form."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that score as toxic."""
    return docs.where(_toxicity(spark, tables_dir)("text") < toxicity.THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with personal data replaced by its kind, and ``n_chars``, where given, brought up to date."""
    masked = pii.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token pieces of ``docs`` with their places in packed sequences."""
    return pack_documents(spark, docs)
