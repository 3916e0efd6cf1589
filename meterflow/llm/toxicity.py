"""Toxicity scores: a linear classifier over character n-grams scaled by log-count ratios.

Every text is described by which hashed character n-grams occur in it. A feature's
value is its naive Bayes log-count ratio: how much likelier it is in toxic than in
clean texts. A logistic regression over those values, trained on labelled texts, gives
the weights. Features whose ratio could be chance are left out, so long texts are not
drowned in noise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from meterflow.llm.ngrams import hashed_character_ngrams
from meterflow.llm.tables import stored

SIZES = (3, 4, 5)
HASH_BITS = 20
#: About how many labelled texts a model is trained on; further labels are left unused.
TRAINING_TEXTS = 12_000
#: Standard errors by which a log-count ratio must differ from zero.
MIN_DEVIATION = 4.0


def text_features(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct hashed n-grams of a lower-cased text, only those ``wanted`` marks if given."""
    found = [np.zeros(0, np.uint32)]
    for hashes in hashed_character_ngrams((text or "").lower(), SIZES, HASH_BITS):
        found.append(np.unique(hashes if wanted is None else hashes[wanted[hashes]]))
    return np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    """The hashed n-grams that count, the weight of each, and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """The probability, 0 to 1, that a text is toxic. A null or empty text has no
        n-grams and gets the score of the intercept alone."""
        features, weights, intercept = self.features, self.weights, self.intercept

        @F.pandas_udf(DoubleType())
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weight = np.zeros(1 << HASH_BITS)
            weight[features] = weights
            wanted = weight != 0
            for texts in parts:
                sums = np.fromiter((weight[text_features(t, wanted)].sum() for t in texts), float, len(texts))
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -500, 500))))

        return scored(text)


def _class_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and clean texts of a partition hold each feature."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int64)
    for rows in batches:
        for text, toxic in zip(rows["text"], rows["toxic"]):
            counts[toxic, text_features(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})


def fit_toxicity(texts: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on the texts (doc_id, text) that ``labels`` (doc_id, toxic 0/1) marks.

    Of more than ``training_texts`` labels a fixed pseudo-random share of about that
    size is used, so training takes the same time at every size of the corpus. Labels
    that are null or belong to no text are ignored. Without labels of both classes there
    is nothing to learn: every text then gets the share of toxic labels as its score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, training_texts / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < int(share * 1_000_000)
    chosen = known.where(drawn).limit(2 * training_texts)  # bounds what is broadcast
    sample = stored(texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(16), "toxic-sample")

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    nothing = np.zeros(0)
    base = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    counts = sample.select("text", "toxic").mapInPandas(_class_counts, "feature int, clean long, toxic long")
    toxic, clean = F.sum("toxic") + 1.0, F.sum("clean") + 1.0
    ratio = F.log(toxic / (n_toxic + 2.0)) - F.log(clean / (n_clean + 2.0))
    error = F.sqrt(1 / toxic + 1 / clean)
    ratios = (
        counts.groupBy("feature")
        .agg(ratio.alias("ratio"), error.alias("error"))
        .where(F.abs("ratio") > MIN_DEVIATION * F.col("error"))
        .toPandas()  # at most one row per hash value
        .sort_values("feature")
    )
    if not (n_clean and n_toxic and len(ratios)):
        return ToxicityModel(nothing.astype(int), nothing, base)
    features, ratio_of = ratios["feature"].to_numpy(), ratios["ratio"].to_numpy()

    wanted = np.zeros(1 << HASH_BITS, bool)
    wanted[features] = True

    @F.udf(VectorUDT())
    def vector(text):
        at = np.searchsorted(features, text_features(text, wanted))
        return SparseVector(len(features), at, ratio_of[at])

    rows = stored(sample.select(vector("text").alias("features"), F.col("toxic").alias("label")), "toxic-vectors")
    fitted = LogisticRegression(regParam=0.001, standardization=False, maxIter=60).fit(rows)
    weights = fitted.coefficients.toArray() * ratio_of
    return ToxicityModel(features, weights, float(fitted.intercept))
