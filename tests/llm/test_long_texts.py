"""Texts with very many matches or very long runs, and toxic words side by side."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm import jobs, packing, pii, secrets, spans, toxicity


@pytest.mark.parametrize("run", [" ", "\n", " \t\n", "　"])
def test_long_white_space_has_the_published_ids(spark, run):
    encoder = packing.encoding(packing.read_ranks(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken")))
    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = run * (1_000_000 // len(run))
    for text in (long, f"word{long}", f"{long}word", f"a {long}.{long}<|endoftext|>{long}\n1"):
        assert packing.token_ids(text, encoder) == published.encode(text, add_special_tokens=False).ids


def test_running_totals(spark):
    rng = random.Random(1)
    lists = [[rng.randrange(50) for _ in range(n)] for n in (0, 1, 511, 512, 513, 3000)]
    table = spark.createDataFrame([(x,) for x in lists], "x array<int>")
    got = table.select(spans.running(F.col("x"), lambda a, b: a + b).alias("sum"), spans.running(F.col("x"), F.greatest).alias("most"))
    for values, row in zip(lists, got.collect()):
        assert row["sum"] == [sum(values[: i + 1]) for i in range(len(values))]
        assert row["most"] == [max(values[: i + 1]) for i in range(len(values))]


def test_a_hundred_thousand_matches_in_one_text(spark):
    # A made-up log of addresses, logins and mails.
    parts = [f"é10.0.{i % 256}.{i // 256} user{i}@example.org" for i in range(50_000)]
    docs = spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string")
    started = time.time()
    found = pii.find_personal_data(docs).select(F.explode("personal_data.span").alias("s")).groupBy("s.kind").count()
    assert {r[0]: r[1] for r in found.collect()} == {"ip": 50_000, "email": 50_000}
    masked = pii.mask_personal_data(docs).first().text
    assert masked == " ".join(["é[IP] [EMAIL]"] * 50_000)
    hidden = spark.createDataFrame([(1, " ".join(f"password=abcdefghijkl{i}" for i in range(50_000)))], "doc_id long, text string")
    assert secrets.find_secrets(hidden).select(F.size("secrets")).first()[0] == 50_000
    assert time.time() - started < 90


def test_masks_keep_every_other_sign(spark):
    # Made-up addresses between signs of one to four bytes and an invisible mark.
    text = "﻿𝄞 a@b.co﻿é 1.2.3.4,a@b.co 𝄞"
    docs = spark.createDataFrame([(text,), ("a@b.co",), ("𝄞﻿",), (None,), ("",)], "text string")
    got = [r.text for r in pii.mask_personal_data(docs).collect()]
    assert got == ["﻿𝄞 [EMAIL]﻿é [IP],[EMAIL] 𝄞", "[EMAIL]", "𝄞﻿", None, ""]


def test_context_counts_as_whole_words(spark):
    number = "123-45-6789"  # made up
    texts = {f"see the syntax of part {number}": 0, f"taxi {number}": 0, f"tax id {number}": 1, f"{number} (taxes)": 1}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: len(r.personal_data) for r in pii.find_personal_data(docs).collect()} == texts


def _matches(words, entries):
    """The entries found in ``words``, the longest at each place, by trying every one.
    Entries are beginnings of words, whole words (ending in a space) or phrases."""
    text, at, found = "".join(f" {w} " for w in words), 0, []
    while at < len(text):
        fit = [e for e in entries if text.startswith(e, at)]
        found += [max(fit, key=len)] if fit else []
        at += len(max(fit, key=len)) if fit else 1
    return sorted(found)


def test_every_listed_word_counts():
    rng = random.Random(2)
    entries = [" ass ", " idio", " id ", " bad  id", " b ", " hass", " bad  ass"]
    automaton = toxicity.Lexicon(dict.fromkeys(entries, 1.0)).automaton()
    for _ in range(3000):
        words = rng.choices(["ass", "idiot", "id", "bad", "b", "hassle", "as", "x"], k=rng.randint(0, 7))
        text = toxicity.folded(rng.choice([" ", ", ", "—"]).join(words))
        ends = [text[: end + 1] for end, _ in automaton.iter_long(text)]
        assert len(ends) == len(_matches(words, entries)), words
        assert sorted(max((e for e in entries if t.endswith(e)), key=len) for t in ends) == _matches(words, entries)
