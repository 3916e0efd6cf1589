"""Quality rules, language and toxicity on small tables made for the test."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.llm.language import fit_languages, gram_counts, ranked
from meterflow.llm.quality import clean_documents, document_quality, text_statistics
from meterflow.llm.tables import id_share
from meterflow.llm.toxicity import fit_toxicity, text_features

WORDS = [f"word{i}" for i in range(400)]


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {
        i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(inside),
    )


@pytest.mark.parametrize(
    "text",
    [None, "", "one", "a a a a a", "a b c a b c d", "x\n\n x\nx\n \t\nx", "é ü #*$% <|> z", "a b c " * 500],
)
def test_statistics_match_a_plain_count(text):
    assert text_statistics(text)[:5] == plain_statistics(text)


def test_common_lines_are_removed_from_all_but_the_first_document(spark):
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    notice = "Accept all cookies to go on " + " ".join(WORDS[:80])
    rows = [(i, f"{own(i, 60)}\n{notice}", "a") for i in range(8)]
    rows += [(20, f"{notice}\nmore", "a"), (21, f"{own(21, 60)}\n{notice}", "b"), (22, None, None), (23, "few words", "a")]
    rows += [(40 + i, own(1000, 90), "a") for i in range(9)]  # exact copies count once
    rows.append(rows[3])
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, n_chars long")
    verdict = {r["doc_id"]: r["kept"] for r in document_quality(docs, max_line_documents=5, min_left_percent=20).collect()}
    assert [i for i, kept in sorted(verdict.items()) if not kept] == [20, 22, 23]
    removed = {r["doc_id"]: r["removed_words"] for r in document_quality(docs, max_line_documents=5).collect()}
    assert removed[0] == removed[21] == 0 and removed[3] == removed[20] == 86
    from unittest.mock import patch

    with patch.object(document_quality, "__defaults__", ("source", 5, 20)):
        cleaned = clean_documents(docs)
        texts = {r["doc_id"]: r for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and cleaned.count() >= 18
    assert notice in texts[0]["text"] and notice in texts[21]["text"]
    assert texts[3]["text"] == own(3, 60) and texts[3]["n_chars"] == len(own(3, 60))
    assert document_quality(docs.limit(0)).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = id_share("doc_id", 4) == 2
    profiles = fit_languages(docs.where(~held_out))
    found = docs.where(held_out).select("lang", profiles.predict("text").alias("p")).where("lang is not null")
    right = found.where("lang = p.lang").count()
    assert right >= 0.95 * found.count()


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([("der die das und", "de"), ("the of and to", "en"), ("x", None), (None, "fr")], "text string, lang string")
    profiles = fit_languages(known)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "½ ² 123 !?"), (4, "The AND"), (5, "und der " * 50_000)], "i int, text string")
    found = {r["i"]: r["p"] for r in odd.select("i", profiles.predict("text").alias("p")).collect()}
    assert [found[i]["lang"] for i in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= p["score"] <= 1 for p in found.values())
    nothing = fit_languages(known.limit(0))
    assert {r["p"]["lang"] for r in odd.select(nothing.predict("text").alias("p")).collect()} == {"und"}


def test_distance_matches_a_plain_count(spark):
    texts = {"de": "der die das und ist nicht ein eine", "en": "the of and to in is that it for", "th": "\u0e01\u0e32\u0e23 \u0e17\u0e35\u0e48"}
    profiles = fit_languages(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"), length=30)

    def grams(text):
        letters = " " + re.sub(r"[^\w]+", " ", text.lower()).strip() + " "
        return Counter(letters[i : i + n] for n in (1, 2, 3, 4) for i in range(len(letters) - n + 1))

    text = "und the die in"
    counts = gram_counts(text)
    assert sorted(counts[counts > 0]) == sorted(grams(text).values())
    own = ranked(counts, 30).tolist()
    apart = {}
    for lang, profile in profiles.grams.items():
        place = {gram: i for i, gram in enumerate(profile.tolist())}
        apart[lang] = sum(min(abs(place[g] - i), 30) if g in place else 30 for i, g in enumerate(own))
    found = spark.createDataFrame([(text,)], "text string").select(profiles.predict("text").alias("p")).first()["p"]
    assert found["lang"] == min(apart, key=apart.get) and found["score"] == pytest.approx(1 - min(apart.values()) / (30 * len(own)))


def test_toxicity_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = id_share("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", model.score("text").alias("score")).join(labels.where(held_out & F.col("toxic").isNotNull()), "doc_id")
    table = {(r["toxic"], r["p"]): r["count"] for r in scored.groupBy("toxic", (F.col("score") >= 0.5).alias("p")).count().collect()}
    caught, missed, false = table.get((1, True), 0), table.get((1, False), 0), table.get((0, True), 0)
    assert caught >= 0.7 * (caught + missed) and false <= 0.02 * table[(0, False)]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["s"] for r in docs.select(model.score("text").alias("s")).collect()] == [0.5] * 3


def test_toxicity_features_span_as_many_letters_in_every_script():
    latin = "the quick brown fox jumps over the lazy dog"
    expected = len({latin[i : i + n] for n in (3, 4, 5) for i in range(len(latin) - n + 1)})
    for first in "aа\u0e01一":  # Latin, Cyrillic, Thai, Chinese
        other = "".join(chr(ord(c) - ord("a") + ord(first)) if c != " " else c for c in latin)
        assert len(text_features(other)) == expected
    assert len(text_features("é")) == len(text_features("\u0e01\u0e02")) == 0
