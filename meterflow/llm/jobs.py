"""The corpus operators applied to whole tables with production settings.

Each job is a function of (spark, data_dir), where data_dir holds the Parquet tables
``documents``, ``embeddings``, ``labels`` and ``pages``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import warc
from meterflow.llm.alignment import align_tokenizers
from meterflow.llm.language import fit_languages
from meterflow.llm.licenses import scan_licenses
from meterflow.llm.mixing import mix_sources
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import document_quality
from meterflow.llm.simhash import near_duplicate_groups
from meterflow.llm.tables import id_share
from meterflow.llm.toxicity import ToxicityModel, fit_toxicity
from meterflow.llm.url_filter import Rule, filter_urls
from meterflow.llm.whitening import whiten

#: Documents of at least so many characters count as long ones.
LONG_TEXT = 5_000
MIXING_LEVELS = ("domain", "lang", "source")
#: Weights of the mixture; siblings that are not named weigh 1.
MIXING_WEIGHTS = {
    ("long",): 2.0,
    ("short",): 3.0,
    ("long", "en"): 3.0,
    ("short", "en"): 3.0,
}
#: The share of labelled and of all documents held out to measure the two classifiers.
TOXIC_FOLDS, LANGUAGE_FOLDS = (5, 0), (4, 2)

#: The urls that are allowed and blocked by name; links decide on the others.
URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_ranks(folder: str | None = None) -> str:
    """The ranks of the tokenizer's vocabulary, from ``folder`` or else ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as ranks:
        return ranks.read()


def piece_model(folder: str | None = None) -> bytes:
    """The sentence-piece model in ``folder`` or else in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "fingerprint", "component_id")


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with the domain they are mixed by: long or short texts."""
    length = F.length(F.coalesce("text", F.lit("")))
    return docs.withColumn("domain", F.when(length >= LONG_TEXT, "long").otherwise("short"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture, once for each epoch that takes them."""
    mixed = mix_sources(with_domain(read_documents(spark, data_dir)), MIXING_LEVELS, MIXING_WEIGHTS)
    return mixed.select("doc_id", "epoch", "tokens", *MIXING_LEVELS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read_documents(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The classifier trained on all labels but those held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    folds, held_out = TOXIC_FOLDS
    return fit_toxicity(read_documents(spark, data_dir), labels.where(id_share("doc_id", folds) != held_out))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and the verdict at one half."""
    model, (folds, held_out) = toxicity_model(spark, data_dir), TOXIC_FOLDS
    scored = read_documents(spark, data_dir).select(
        "doc_id", (id_share("doc_id", folds) == held_out).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(read_documents(spark, data_dir), token_ranks())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return document_quality(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = warc.write_archives(pages, warc.archive_folder(spark), "2026-01-01T00:00:00Z")
    return warc.read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from profiles of the documents not held out."""
    docs, (folds, held_out) = read_documents(spark, data_dir), LANGUAGE_FOLDS
    profiles = fit_languages(docs.where(id_share("doc_id", folds) != held_out))
    found = docs.select(
        "doc_id", (id_share("doc_id", folds) == held_out).alias("held_out"), profiles.predict("text").alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the four largest principal components, whitened."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    return align_tokenizers(read_documents(spark, data_dir), token_ranks(), piece_model())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, by rule or by the links of its host."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)
