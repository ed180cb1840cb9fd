"""Packing, segmentation, toxicity and resampling: round trips, bounds and held-out accuracy."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martflow.llm import jobs, packing, resampling, segmentation, toxicity

SCHEMA = "doc_id long, text string"
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(spark):
    return packing.read_ranks(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def pieces(spark):
    return segmentation.read_pieces(spark, jobs.tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(ranks):
    return packing.encoding(ranks)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@given(st.text(max_size=60))
@settings(max_examples=400, deadline=None)
def test_same_ids_as_the_published_tokenizer(encoder, tokenizer, text):
    for t in (text, f"it's {text}<|endoftext|> 12 {text}"):
        assert encoder.encode(t, allowed_special="all") == tokenizer.encode(t, add_special_tokens=False).ids


def test_lower_bound_never_exceeds_the_best_packing():
    def fewest(lengths, size):
        best = [len(lengths)]

        def place(i, rest):
            if len(rest) >= best[0]:
                return
            if i == len(lengths):
                best[0] = len(rest)
                return
            for k in {r: k for k, r in enumerate(rest)}.values():
                if rest[k] >= lengths[i]:
                    place(i + 1, rest[:k] + [rest[k] - lengths[i]] + rest[k + 1 :])
            place(i + 1, rest + [size - lengths[i]])

        place(0, [])
        return best[0]

    rng, tight = random.Random(4), 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 8))), reverse=True)
        bound, best = packing.lower_bound(np.array(lengths), 20), fewest(lengths, 20)
        assert bound <= best
        tight += bound == best
    assert tight > 120


@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" ▁ab\n"), st.characters(exclude_categories=["Cs"])), max_size=80), max_size=4))
@settings(max_examples=200, deadline=None)
def test_any_text_survives_segmentation(pieces, texts):
    found = segmentation.segment(texts, np.arange(len(texts), dtype=np.uint64), pieces)
    assert [segmentation.decode(f.tolist(), pieces) for f in found] == texts


def test_long_texts_are_worked_on_in_parts(pieces, monkeypatch):
    """The parts' borders leave no trace, in prose, in runs of spaces and in runs without."""
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab é", k=3000)), " " * 700 + "x", "abc" * 500, "a b" + " " * 130 + "c" * 130 + " d e", ""]
    keys = np.arange(len(texts), dtype=np.uint64)
    whole = segmentation.segment(texts, keys, pieces)
    monkeypatch.setattr(segmentation, "CHUNK", 100)
    parts = segmentation.segment(texts, keys, pieces)
    assert [f.tolist() for f in parts] == [f.tolist() for f in whole]


def test_segmentations_follow_their_weights(pieces):
    """Every way to build a word is sampled in proportion to its weight."""
    word, weight = "cats", {}
    ids = {t: i for i, t in enumerate(pieces.texts) if pieces.weights[i] > 0}

    def ways(at, path, w):
        if at == len(word):
            weight[tuple(path)] = w
        for end in range(at + 1, len(word) + 1):
            i = ids.get(word[at:end].encode())
            if i is not None:
                ways(end, [*path, i], w * pieces.weights[i])

    ways(0, [], 1.0)
    n = 40_000
    found = segmentation.segment([word] * n, np.arange(n, dtype=np.uint64) * np.uint64(104729), pieces)
    counts = {}
    for f in found:
        counts[tuple(f.tolist())] = counts.get(tuple(f.tolist()), 0) + 1
    total = sum(weight.values())
    for path, w in weight.items():
        assert abs(counts.get(path, 0) / n - w / total) < 0.012


def _labelled(seed, n):
    """Made-up comments: rude stems with varied endings, and a harmless phrase with one of them."""
    rng = random.Random(seed)
    plain_words = ["".join(rng.choices("aeioulmnprst", k=rng.randint(3, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(n):
        words = rng.choices(plain_words, k=rng.randint(5, 60))
        toxic = int(rng.random() < 0.25)
        if toxic:
            for _ in range(rng.randint(1, 3)):
                stem = rng.choice(["zorgh", "blekk", "vudge"])
                word = stem + rng.choice(["", "er", "ing", "s"])
                if i % 2:  # half of them disguised, in letters and digits that look alike
                    word = word.replace("o", "0").replace("e", "е").upper()
                words.insert(rng.randrange(len(words)), word)
        elif rng.random() < 0.2:
            words[2:2] = ["garden", "blekk"]
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    return rows, labels


def test_toxicity_on_held_out_documents(spark):
    rows, labels = _labelled(5, 900)
    odd = [(None, "zorgh"), (5000, None), (5001, ""), (5002, "no label")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    train = spark.createDataFrame(
        [(i, y) for i, y in labels if i % 3] + [(5000, 1), (5001, None), (None, 1)], "doc_id long, toxic int"
    )
    lexicon = toxicity.learn_lexicon(docs, train)
    scored = docs.select("doc_id", toxicity.toxicity_score(lexicon)("text").alias("score")).collect()
    score = {r.doc_id: r.score for r in scored}
    assert all(0 <= s <= 1 for s in score.values()) and score[5000] == score[5001] < toxicity.THRESHOLD
    held = [(y, score[i] >= toxicity.THRESHOLD) for i, y in labels if i % 3 == 0]
    assert sum(y == p for y, p in held) / len(held) > 0.97


@pytest.mark.parametrize("sign", ["¡", "¿", "«", "“", "‘", "—", "…", "\u00a0", "\u200b", "。"])
def test_listed_words_after_any_sign(sign):
    listed = toxicity.Lexicon({" idiot": 1.0}).automaton()
    assert toxicity.density(f"so{sign}idiot", listed) > 0
    assert toxicity.folded("Cafe\u0301 i\u00addiot при हिन्दी") == " cafe  idiot  пpи  हिन्दी "


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a text")], SCHEMA)
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert docs.select(toxicity.toxicity_score(toxicity.learn_lexicon(docs, empty))("text")).first()[0] < 0.5


def test_resampling_prefers_target_like_text(spark):
    rng = random.Random(6)
    good, bad = ["river", "stone", "light", "under", "green"], ["click", "win", "free", "$$$", "now"]
    kinds = {i: i % 2 for i in range(600)}
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choices(good if k else bad, k=rng.randint(5, 80)))) for i, k in kinds.items()]
        + [(9000, None), (9001, "")],
        SCHEMA,
    )
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,)], "doc_id long")
    drawn = [r.doc_id for r in resampling.resample(docs, target, keep_share=0.4).collect()]
    assert len(drawn) == len(set(drawn)) == round(0.4 * 602)
    assert sum(kinds.get(d, 0) for d in drawn) / len(drawn) > 0.97
    assert sorted(drawn) == sorted(r.doc_id for r in resampling.resample(docs.repartition(7), target, 0.4).collect())


def test_sample_is_small_where_few_documents_are_good(spark, tmp_path):
    rng = random.Random(8)
    good, bad = ["river", "stone", "light", "under", "green"], ["click", "win", "free", "$$$", "now"]
    rows = [(i, " ".join(rng.choices(bad if i % 5 else good, k=40))) for i in range(1000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [(400, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    drawn = [r.doc_id for r in jobs.target_like_sample(spark, str(tmp_path)).collect()]
    assert len(drawn) == 200 and sum(d % 5 == 0 for d in drawn) > 190


def test_draw_without_replacement_follows_the_odds(spark):
    """With equal texts the draw is even; no region of ids is preferred."""
    docs = spark.range(4000).selectExpr("id as doc_id", "'same words' as text")
    drawn = [r.doc_id for r in resampling.resample(docs, docs.limit(0), 0.5).collect()]
    assert len(drawn) == 2000 and 900 < sum(d < 2000 for d in drawn) < 1100


@pytest.mark.parametrize("k", [0, 1, 7, 500, 999, 1000, 5000])
def test_largest_with_ties(spark, k):
    rng = random.Random(7)
    rows = [(i, float(rng.choice([1, 2, 2, 3, 1e-9, -5e6]))) for i in range(1000)]
    got = resampling.largest(spark.createDataFrame(rows, "id long, key double"), "key", "id", k).collect()
    assert sorted(r.id for r in got) == sorted(i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:k])
