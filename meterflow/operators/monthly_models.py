"""Ridge models of every month from one scan of the readings.

A month's model depends on its rows only through the sums of the products of every two
columns. Each task adds those up per month, Spark adds up the tasks, and a small system of
equations per month gives the coefficients.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.model import usable_rows
from meterflow.schema import FEATURES, LABEL


def monthly_products(rows: DataFrame, columns: Sequence[str], ts: str, origin: Sequence[float]) -> DataFrame:
    """Sums of products of every two of (1, columns - origin) per month: month, i, j, total,
    and the lowest and highest value of column j where i is 0."""
    origin = np.array(origin)

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        months: dict = {}
        for batch in batches:
            for month, part in batch.groupby("month"):
                x = np.column_stack([np.ones(len(part)), part[list(columns)].to_numpy() - origin])
                found = (x.T @ x, x.min(axis=0), x.max(axis=0))
                if month in months:
                    total, low, high = months[month]
                    found = (total + found[0], np.minimum(low, found[1]), np.maximum(high, found[2]))
                months[month] = found
        i, j = np.triu_indices(len(origin) + 1)
        for month, (total, low, high) in months.items():
            yield pd.DataFrame({"month": month, "i": i, "j": j, "total": total[i, j], "low": low[j], "high": high[j]})

    values = rows.select(F.trunc(ts, "month").alias("month"), *[F.col(c).cast("double").alias(c) for c in columns])
    parts = values.mapInPandas(add_up, "month date, i int, j int, total double, low double, high double")
    return parts.groupBy("month", "i", "j").agg(F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))


def solve_ridge(products: np.ndarray, varies: np.ndarray, reg_param: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients from the products of (1, features, label).

    Features that do not vary get 0; with equal labels all do.
    """
    n = products[0, 0]
    mean = products[0, 1:] / n
    cov = products[1:, 1:] / n - np.outer(mean, mean)
    weights, used = np.zeros(len(mean) - 1), np.flatnonzero(varies[:-1])
    if varies[-1] and len(used):
        penalty = reg_param / np.sqrt(cov[-1, -1]) * np.diag(np.diag(cov)[used])
        weights[used] = np.linalg.solve(cov[np.ix_(used, used)] + penalty, cov[used, -1])
    return mean[-1] - weights @ mean[:-1], weights


def fit_monthly_models(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, ts: str = "ts", reg_param: float = 0.1
) -> DataFrame:
    """One ridge model per calendar month: month, term ('intercept' or a feature), coefficient.

    Fitted on the rows that have a time, the label and every feature, as
    :func:`meterflow.operators.model.fit_load_model` does. No usable row gives no model.
    """
    schema = "month date, term string, coefficient double"
    columns = [*features, label]
    rows = usable_rows(df, features, label).where(F.col(ts).isNotNull())
    # Any row serves as the origin: near the values, it keeps the sums free of rounding.
    first = rows.select(*[F.col(c).cast("double") for c in columns]).first()
    if first is None:
        return df.sparkSession.createDataFrame([], schema)
    found = monthly_products(rows, columns, ts, list(first)).toPandas()  # some 100 rows per month
    models = []
    for month, part in found.groupby("month"):
        products = np.zeros((len(columns) + 1,) * 2)
        products[part["i"], part["j"]] = products[part["j"], part["i"]] = part["total"]
        spans = part[(part["i"] == 0) & (part["j"] > 0)].sort_values("j")
        intercept, weights = solve_ridge(products, (spans["low"] < spans["high"]).to_numpy(), reg_param)
        intercept += first[-1] - weights @ np.array(first[:-1])
        if spans["low"].iloc[-1] == spans["high"].iloc[-1]:
            intercept = first[-1] + spans["low"].iloc[-1]
        models += [(month, "intercept", float(intercept)), *((month, c, float(w)) for c, w in zip(features, weights))]
    return df.sparkSession.createDataFrame(models, schema)
