"""Every operator and pipeline stage on empty tables, repeated rows, NULL ids and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martflow.llm import jobs

JOBS = [
    jobs.target_like_sample,
    jobs.unrepeated_text,
    jobs.packed_sequences,
    jobs.exact_copies,
    jobs.sampled_segmentations,
    jobs.secret_spans,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.personal_data_spans,
    jobs.quality_verdicts,
]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
# Names that the operators use for columns of their own.
CLASHES = ["row", "part", "bits", "sha", "found", "places", "repeats", "score", "id", "text_key", "DOC"]


def _write(spark, folder, rows, labels):
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({c: F.lit(1) for c in CLASHES})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    text = "some words that are a passage of more than thirteen words so that it can repeat a@b.co"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None), (3, None), (4, ""), (5, "word"), (5, "word")]
    rows = [(d, t, None, None, None if t is None else len(t)) for d, t in rows]
    labels = [(1, 1, 0), (2, None, None), (None, 1, 1), (3, 0, 1), (5, 1, 1), (5, 1, 1)]
    return _write(spark, str(tmp_path_factory.mktemp("odd")), rows, labels), len(rows)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("empty")), [], [])


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_odd_rows_each_get_a_result(spark, odd, job):
    folder, n = odd
    got = job(spark, folder).count()
    # Four of the five labels are good.
    assert got == (round(0.8 * n) if job is jobs.target_like_sample else n)


def test_pipeline_on_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_stages_keep_the_columns_of_documents(spark, odd):
    folder, _ = odd
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage-test")
        assert docs.dtypes == columns
        left.append(docs.count())
    texts = {r.text for r in docs.collect()}
    assert any("[EMAIL]" in (t or "") for t in texts) and not any("a@b.co" in (t or "") for t in texts)
    assert left == [9, 3, 3, 3]
