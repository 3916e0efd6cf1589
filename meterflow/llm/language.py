"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent n-grams in order. A document's own list is
compared with each profile: every n-gram adds how far out of place it is, and one that
the profile lacks adds the greatest distance. The nearest profile names the language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.ngrams import hashed_character_ngrams

SIZES = (1, 2, 3, 4)
HASH_BITS = 16
PROFILE_LENGTH = 400
UNKNOWN = "und"
#: Languages counted at once in a task before their counts are passed on.
OPEN_LANGUAGES = 64
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the words of a text; None without a letter."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not regex.search(r"\p{L}", letters):
        return None
    counts = np.zeros(1 << HASH_BITS, np.int64)
    blocks = hashed_character_ngrams(f" {letters} ", SIZES, HASH_BITS)
    while some := list(islice(blocks, len(SIZES))):
        counts += np.bincount(np.concatenate(some), minlength=1 << HASH_BITS)
    return counts


def ranked(counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, equal counts by hash."""
    seen = np.flatnonzero(counts)
    order = (counts[seen] << HASH_BITS) | ((1 << HASH_BITS) - 1 - seen)
    if len(seen) > length:
        top = np.argpartition(order, len(seen) - length)[len(seen) - length :]
        seen, order = seen[top], order[top]
    return seen[np.argsort(-order)]


@dataclass
class LanguageProfiles:
    """Ranked n-grams per language."""

    grams: dict[str, np.ndarray]
    length: int = PROFILE_LENGTH

    def predict(self, text: str | Column) -> Column:
        """struct<lang, score>: the nearest language and 1 minus its share of the greatest
        distance. ``und`` with score 0 when the text is null or has no letter, or when no
        profile is known. Equally near languages: the first in alphabetical order."""
        names, length = sorted(self.grams), self.length
        grams = [self.grams[name] for name in names]

        @F.pandas_udf("lang string, score double")
        def predicted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            place = np.full((len(names), 1 << HASH_BITS), 2 * length, np.int32)
            for i, profile in enumerate(grams):
                place[i, profile] = np.arange(len(profile))
            for texts in parts:
                found = []
                for text in texts:
                    counts = gram_counts(text) if names else None
                    if counts is None:
                        found.append((UNKNOWN, 0.0))
                        continue
                    own = ranked(counts, length)
                    apart = np.minimum(np.abs(place[:, own] - np.arange(len(own))), length).sum(axis=1)
                    best = int(apart.argmin())
                    found.append((names[best], 1 - apart[best] / (length * len(own))))
                yield pd.DataFrame(found, columns=["lang", "score"])

        return predicted(text)


def _language_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts per language of a partition."""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << HASH_BITS, np.int64))

    def rows() -> Iterator[pd.DataFrame]:
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})
        totals.clear()

    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts = gram_counts(text)
            if counts is not None:
                totals[lang] += counts
        if len(totals) > OPEN_LANGUAGES:
            yield from rows()
    yield from rows()


def fit_languages(texts: DataFrame, length: int = PROFILE_LENGTH) -> LanguageProfiles:
    """Profiles from all texts (text, lang) with a language; others are ignored.

    Each task adds up its counts per language, so a language that most documents share
    moves no more rows than a rare one. Only ``length`` n-grams per language reach the
    driver.
    """
    counts = texts.where("lang is not null").select("text", "lang")
    counts = counts.mapInPandas(_language_counts, "lang string, gram int, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = top.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length)
    rows = top.select("lang", "gram", "place").toPandas().sort_values("place")
    return LanguageProfiles({lang: part["gram"].to_numpy() for lang, part in rows.groupby("lang")}, length)
