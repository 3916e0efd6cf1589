"""Combining batches of readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Append DataFrames by column name, keeping duplicates; a column missing from one
    side is null there. Row count is the sum of the inputs'."""
    if not dfs:
        raise ValueError("no DataFrame to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
