"""Operators that return the rows they were given keep every column, whatever its name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.llm.mixing import mix_sources
from meterflow.llm.quality import clean_documents
from meterflow.llm.simhash import drop_near_duplicates

#: Names that the operators use for columns of their own.
TAKEN = ["row", "_row", "removed", "kept", "left", "host", "keeper", "_leaf", "_tokens", "_times", "epochs", "rest", "last", "a.b"]


@pytest.mark.parametrize(
    "operator", [clean_documents, drop_near_duplicates, lambda docs: mix_sources(docs, ["source"], {}).drop("epoch", "tokens")]
)
def test_columns_with_taken_names_stay(spark, operator):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(4)]
    docs = spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    wide = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in TAKEN})
    result = operator(wide)
    assert result.columns == wide.columns
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, wide.collect()))
