"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order; each is a function of (spark, docs, data_dir) that
works on what the stage before it kept. All but the last return documents with their
columns; every result is written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.jobs import MIXING_LEVELS, MIXING_WEIGHTS, read_documents, token_ranks, toxicity_model, with_domain
from meterflow.llm.mixing import mix_sources
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import clean_documents
from meterflow.llm.simhash import drop_near_duplicates
from meterflow.llm.tables import carried, given, scratch_tables, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that a host repeats; drop documents that the quality rules reject."""
    return clean_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier finds likelier toxic than not."""
    return docs.where(toxicity_model(spark, data_dir).score("text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights; a document may come twice."""
    rows = with_domain(docs.select(*carried(docs), "doc_id", "text", "lang", "source"))
    return mix_sources(rows, MIXING_LEVELS, MIXING_WEIGHTS).select(*given(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into tokens and place them in training sequences."""
    return pack_documents(docs, token_ranks())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; only the last result stays on disk."""
    docs = read_documents(spark, data_dir)
    with scratch_tables(spark) as keep_last:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
            keep_last()
    return docs
