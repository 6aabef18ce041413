"""Scans that judge each text by itself, on small made-up texts, against plain versions."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickledger.llm import language, licenses, tokencounts, toxicity
from tickledger.llm.quality import score_quality, train_quality

LONG = "word " * 30_000 + "mit license"
TEXTS = [None, "", " \n", "MIT License, GNU General Public License; mit  license", "Released under the Apache\nLicense", "gnu general license public", LONG, LONG]


@pytest.fixture()
def texts(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, matches string, n_words bigint")


def test_license_phrases_match_a_plain_search(spark, texts):
    found = texts.select("text", licenses.find_notices(texts, "text").alias("found")).collect()
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        wanted = sorted((p.label, i) for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.text.split())] == p.text.split())
        assert row.found.n_words == len(words)
        assert sorted((m.label, m.word) for m in row.found.matches if m.phrase) == wanted


def test_license_notice_with_a_changed_word(spark):
    text = "intro " * 100 + "permission is hereby granted free of charge to any individual obtaining a copy of this software"
    docs = spark.createDataFrame([(text,), ("a copy of this software is free",)], "text string")
    labels = [{m.label for m in r.found.matches} for r in docs.select(licenses.find_notices(docs, "text").alias("found")).collect()]
    assert labels == [{"mit"}, set()]


def test_language_of_held_out_texts(spark):
    samples = {"en": "the house and the garden of the children", "de": "das Haus und der Garten der Kinder", "fr": "la maison et le jardin des enfants"}
    rows = [(t, k) for k, t in samples.items()] + [("nothing", None), (None, "en"), ("12 34", "de")]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    asked = spark.createDataFrame([("the children and the house",), ("der Garten und das Haus",), ("123 !",), (None,), ("",)], "text string")
    found = [r.found.language for r in asked.select(language.identify_language(F.col("text"), profiles).alias("found")).collect()]
    assert found == ["en", "de", "und", "und", "und"]


def test_language_without_any_profile(spark):
    profiles = language.learn_profiles(spark.createDataFrame([], "text string, lang string"), "text", "lang")
    assert language.predict("some text", profiles) == ("und", 0.0)


def test_token_counts_match_a_plain_search(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -2.2, "▁ab": -4.0, "ba": -3.0, "aba": -9.0}

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        options = []
        for n in range(1, len(text) + 1):
            if text[:n] in scores:
                score, count = best(text[n:])
                options.append((scores[text[:n]] + score, -count - 1))
        if text[0] not in scores:
            score, count = best(text[1:])
            n = len(text[0].encode())
            options.append((-10.0 * n + score, -count - n))
        score, count = max(options)
        return score, -count

    words = sorted({"a", "ab", "aba", "abab", "bab", "é", "abé", "baba"})
    assert tokencounts.count_tokens(words, tokencounts.index_pieces(scores)) == [best("▁" + w)[1] for w in words]


def test_token_counts_of_odd_texts(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.VOCABULARY)
    rows = texts.select(tokencounts.token_counts(F.col("text"), path).alias("n")).collect()
    assert [(r.n.n_words, r.n.n_tokens > 0) for r in rows] == [(len((t or "").split()), bool((t or "").split())) for t in TEXTS]
    assert rows[-1] == rows[-2]


# Made-up labels: the stem "blarg" stands for an insult.
def _labelled(n: int) -> list[tuple]:
    calm = ["the quiet river flows on", "green hills and a small town", "we read books at night"]
    return [(i, calm[i % 3] + f" number{i}" + (f" you blarg{'aeiou'[i % 5]}n" if i % 2 else ""), "en", "s", i % 2, 1 - i % 2) for i in range(n)]


def test_toxicity_finds_unseen_forms_of_a_stem(spark):
    rows = spark.createDataFrame(_labelled(300), "doc_id bigint, text string, lang string, source string, toxic int, quality int")
    net = toxicity.train_toxicity(rows, rows)
    asked = spark.createDataFrame([("you blarging fool",), ("we read at the river",), (None,), ("",), ("calm " * 50_000,)], "text string")
    scores = [r[0] for r in asked.select(toxicity.score_toxicity(F.col("text"), net)).collect()]
    assert [s >= toxicity.CUT for s in scores] == [True, False, False, False, False]


def test_each_language_gets_the_threshold_with_fewest_errors():
    counts = np.zeros((3, 2, 40))
    counts[0, 0, 5], counts[0, 1, 15] = 900, 100
    counts[1, 0, 18], counts[1, 0, 5], counts[1, 1, 29] = 90, 900, 100
    counts[2, 0, 0] = 1
    found = toxicity.thresholds_of(counts)
    for language, threshold in enumerate(found[:2]):
        errors = [counts[language, 1, :cut].sum() + 3 * counts[language, 0, cut:].sum() for cut in range(41)]
        assert errors[int(threshold)] == min(errors) == 0
    # Without texts of its own, a language follows all the others.
    assert 18 < found[2] <= 29 or 5 < found[2] <= 15


def test_classifiers_without_labels_reject_nothing(spark):
    rows = spark.createDataFrame(_labelled(10), "doc_id bigint, text string, lang string, source string, toxic int, quality int")
    net = toxicity.train_toxicity(rows, rows.limit(0))
    assert rows.where(toxicity.score_toxicity(F.col("text"), net) >= toxicity.CUT).isEmpty()
    model = train_quality(rows, rows.limit(0))
    assert {r[0] for r in rows.select(score_quality(F.col("text"), F.col("lang"), F.col("source"), model)).collect()} == {0.5}


def test_quality_tells_junk_from_prose(spark):
    rows = [(i, ("a line of prose about rivers, hills and towns. " if i % 3 else "buy### now### %%% ") * (1 + i % 7), "en", f"s{i % 4}", int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, quality int")
    model = train_quality(docs, docs.where("doc_id % 2 = 0"))
    scored = docs.where("doc_id % 2 = 1").select("quality", score_quality(F.col("text"), F.col("lang"), F.col("source"), model).alias("s")).collect()
    assert sum((r.s >= 0.5) == bool(r.quality) for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(None, None, None), ("", "en", "s1")], "text string, lang string, source string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score_quality(F.col("text"), F.col("lang"), F.col("source"), model)).collect())
