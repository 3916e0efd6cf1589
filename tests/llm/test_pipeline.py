"""The corpus pipeline, stage by stage and as a whole, on small tables made for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline as cp
from meterflow.llm.tables import scratch_tables, stored
from meterflow.workspace import path_exists

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start: int, count: int) -> str:
    return " ".join(f"w{(start * 7919 + i * i * 31) % 100_003}" for i in range(count))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Documents with copies, near copies, nulls, a hot source and two toxic kinds of text."""
    rows = [(i, words(i, 80), "en", "hot" if i % 3 else f"s{i}") for i in range(100)]
    rows += [(100 + i, words(1, 80), "en", "hot") for i in range(5)]  # copies of document 1
    rows += [(200, None, None, None), (201, "", "de", "hot"), (202, "few words", None, "hot")]
    rows += [(300 + i, "vile slur " * 3 + words(300 + i, 80), "en", "hot") for i in range(20)]
    rows.append((400, words(400, 3000), "de", None))
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i in (*range(100), *range(300, 316))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def stage(name):
    return dict(cp.STAGES)[name]


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_each_stage_takes_effect(spark, data):
    docs = cp.read_documents(spark, data)
    good = stage("quality rules")(spark, docs, data)
    assert good.columns == docs.columns and set(ids(docs)) - set(ids(good)) == {200, 201, 202}
    clean = stage("toxicity")(spark, docs, data)
    assert clean.columns == docs.columns and set(range(100)) <= set(ids(clean))
    assert not set(range(300, 320)) & set(ids(clean))  # the last four have no label
    single = stage("near duplicates")(spark, docs, data)
    assert single.columns == docs.columns and len({1, 100, 101, 102, 103, 104} & set(ids(single))) == 1
    mixed = stage("source mixture")(spark, docs, data)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs))
    packed = stage("packing")(spark, docs, data)
    assert set(ids(packed)) == set(ids(docs))


@pytest.mark.parametrize("share", [1.0, 0.0])
def test_whole_pipeline(spark, data, share, tmp_path):
    docs = cp.read_documents(spark, data)
    if not share:
        docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
        spark.read.parquet(f"{data}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
        assert cp.run(spark, str(tmp_path)).count() == 0
        return
    found = cp.run(spark, data)
    assert {"doc_id", "piece", "length", "sequence_id", "offset"} <= set(found.columns)
    kept = set(ids(found))
    assert not kept & {200, 201, 202} and len(kept & {1, 100, 101, 102, 103, 104}) <= 1 and len(kept) > 30


def test_only_the_result_stays_on_disk(spark, data):
    with scratch_tables(spark) as keep_last:
        first = stored(spark.range(5), "first")
        second = stored(first.where("id > 2"), "second")
        keep_last()
    outside = stored(spark.range(2), "outside")
    assert not path_exists(spark, first.inputFiles()[0]) and second.count() == 2 and outside.count() == 2
