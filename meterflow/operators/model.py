"""The load model: choosing columns, splitting, ridge regression, scoring, evaluation.

The model is an MLlib ``PipelineModel``: an optional :class:`CleanerModel` (so the
saved model carries its cleaning statistics and scores raw readings in kW), a
``VectorAssembler`` and a ``LinearRegressionModel``. Ridge is fitted with the normal
equations: one distributed aggregate of feature moments, then a small solve.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.values import valid
from meterflow.operators.cleaning import Cleaner, CleanerModel, numeric_columns
from meterflow.schema import FEATURES, IDENTIFIERS, TARGET_CANDIDATES

PREDICTION = "predicted_load_kw"
_VECTOR = "_features"


def resolve_target(
    columns_of: DataFrame, target: str | None = None, exclude: Sequence[str] = IDENTIFIERS
) -> tuple[str, list[str]]:
    """Choose the label and the features from a schema.

    The label is the first present of ``target`` and the usual load names, else the
    last column. Features are the other numeric columns in schema order, identifiers
    excluded. No feature is an error.
    """
    names = columns_of.columns
    candidates = ([target] if target else []) + list(TARGET_CANDIDATES)
    label = next((c for c in candidates if c in names), names[-1])
    features = [c for c in numeric_columns(columns_of, exclude=list(exclude) + [label])]
    if not features:
        raise ValueError("no feature column to train on")
    return label, features


def assemble_features(
    df: DataFrame, cols: Sequence[str] = FEATURES, output: str = "features", invalid: str = "error"
) -> DataFrame:
    """Pack ``cols`` (as double, in list order) into one vector column.

    ``invalid="skip"`` drops rows with a null or NaN feature; ``"error"`` raises.
    """
    cast = df.withColumns({c: F.col(c).cast("double") for c in cols})
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=invalid).transform(cast)


def split_train_test(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    key: Sequence[str] | None = None,
    flag: str = "is_test",
) -> DataFrame:
    """Mark each row train or test, reproducibly.

    A row's side is a fixed function of the seed and its values (or of ``key``): a
    64-bit hash mapped to [0, 1). It does not depend on partitioning or run, and equal
    copies fall on the same side. The first weight is the training share.
    """
    cols = list(key) if key else df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    train_share = weights[0] / float(sum(weights))
    return df.withColumn(flag, u >= F.lit(train_share))


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = "load_kw") -> DataFrame:
    """Rows whose label and every feature are present (not null, not NaN)."""
    cond = valid(label).isNotNull()
    for c in features:
        cond = cond & valid(c).isNotNull()
    return df.where(cond)


def _regression(label: str, reg_param: float, max_iter: int) -> LinearRegression:
    return LinearRegression(
        featuresCol=_VECTOR,
        labelCol=label,
        predictionCol=PREDICTION,
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        solver="normal",
        standardization=True,
        fitIntercept=True,
    )


def fit_load_model(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = "load_kw",
    reg_param: float = 0.1,
    max_iter: int = 100,
    clean: bool = False,
    k: float = 3.0,
) -> PipelineModel:
    """Fit ridge regression of ``label`` on ``features``.

    Minimises ½·mean((y − b − w·x)²) + (reg_param / 2σy)·Σ var(xj)·wj², MLlib's
    standardized ridge. With ``clean=True`` the features are first filled, capped and
    standardized by a :class:`Cleaner` fitted on the same rows, and the fitted
    statistics become the first stage of the model.
    """
    features = list(features)
    data = df.withColumns({c: F.col(c).cast("double") for c in features + [label]})
    if clean:
        cleaned = [f"{c}_clean" for c in features]
        stages = [
            Cleaner(inputCols=features, outputCols=cleaned, k=k),
            VectorAssembler(inputCols=cleaned, outputCol=_VECTOR, handleInvalid="error"),
        ]
    else:
        stages = [VectorAssembler(inputCols=features, outputCol=_VECTOR, handleInvalid="error")]
    stages.append(_regression(label, reg_param, max_iter))
    if clean:
        cleaner_model = stages[0].fit(data)
        empty = [s["column_name"] for s in cleaner_model.statistics() if s["fill_value"] is None]
        if empty:
            raise ValueError(f"cannot train on columns with no values: {empty}")
        rest = Pipeline(stages=stages[1:]).fit(cleaner_model.transform(data))
        return PipelineModel(stages=[cleaner_model, *rest.stages])
    return Pipeline(stages=stages).fit(data)


def model_features(model: PipelineModel) -> list[str]:
    """The raw feature names a model reads, in order."""
    for stage in model.stages:
        if isinstance(stage, CleanerModel):
            return list(stage.getInputCols())
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("model has no feature stage")


def regression_stage(model: PipelineModel) -> LinearRegressionModel:
    return next(s for s in model.stages if isinstance(s, LinearRegressionModel))


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """('intercept', b) and (feature, w) pairs of a fitted model."""
    lr = regression_stage(model)
    return [("intercept", float(lr.intercept))] + [
        (name, float(w)) for name, w in zip(model_features(model), lr.coefficients.toArray())
    ]


def predict_load(df: DataFrame, model: PipelineModel, output: str = PREDICTION) -> DataFrame:
    """Add the model's prediction (intercept + w·x of the cleaned features, in kW).

    Feature columns are returned as double with their values unchanged (cleaning
    writes to helper columns); helper columns of the model are dropped.
    """
    features = model_features(model)
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    scored = model.transform(cast)
    helpers = [c for c in scored.columns if c not in cast.columns and c != PREDICTION]
    scored = scored.drop(*helpers)
    if output != PREDICTION:
        scored = scored.withColumnRenamed(PREDICTION, output)
    return scored


def evaluate_model(predictions: DataFrame, label: str = "load_kw", prediction: str = PREDICTION) -> DataFrame:
    """One row: rows, RMSE and R² (null when the label's variance is 0), in one pass."""
    err2 = F.pow(F.col(label) - F.col(prediction), 2)
    mse, var = F.avg(err2), F.var_pop(F.col(label))
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.min(label) < F.max(label), F.lit(1.0) - mse / var).alias("r2"),
    )


def backtest(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = "load_kw",
    ts: str = "ts",
    reg_param: float = 0.1,
    max_iter: int = 100,
    parallelism: int = 4,
) -> DataFrame:
    """Error of the model in each month when trained on all earlier rows.

    One row per month that has labelled rows and earlier ones: month, train_rows,
    test_rows, rmse, r2. Cleaning and ridge are fitted on the earlier rows alone. Features
    without two different values there are left out; with none left, or equal loads, the
    mean load is predicted. Rows without a time or label are ignored.

    One aggregate by month tells the row counts and which features vary; then each month
    is one fit over the rows before it, ``parallelism`` months at a time.
    """
    rows = df.withColumns({c: valid(c) for c in [*features, label]})
    rows = rows.where(F.col(ts).isNotNull() & F.col(label).isNotNull()).select(ts, label, *features)
    bounds = [f(c).alias(f"{n}_{c}") for c in [*features, label] for n, f in (("min", F.min), ("max", F.max))]
    by_month = rows.groupBy(F.trunc(ts, "month").alias("month"))
    months = by_month.agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("sum"), *bounds).orderBy("month").collect()

    def error_of(i: int) -> tuple:
        earlier, month = months[:i], F.lit(months[i]["month"])

        def varies(c: str) -> bool:
            found = [m for m in earlier if m[f"min_{c}"] is not None]
            return bool(found) and min(m[f"min_{c}"] for m in found) < max(m[f"max_{c}"] for m in found)

        used, trained = [c for c in features if varies(c)], sum(m["n"] for m in earlier)
        held_out = rows.where(F.trunc(ts, "month") == month)
        if used and varies(label):
            train = rows.where(F.col(ts) < month.cast("timestamp_ntz"))
            scored = predict_load(held_out, fit_load_model(train, used, label, reg_param, max_iter, clean=True))
        else:
            mean = sum(m["sum"] for m in earlier) / trained if varies(label) else earlier[0][f"min_{label}"]
            scored = held_out.withColumn(PREDICTION, F.lit(mean))
        figures = evaluate_model(scored, label).first()
        return months[i]["month"], trained, figures["rows"], figures["rmse"], figures["r2"]

    spark = df.sparkSession
    with ThreadPool(parallelism) as pool:
        results = pool.map(inheritable_thread_target(spark)(error_of), range(1, len(months)), chunksize=1)
    return spark.createDataFrame(results, "month date, train_rows bigint, test_rows bigint, rmse double, r2 double")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a model with its stages (cleaning statistics and feature names included).

    An existing path is an error unless ``overwrite`` is set.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str, features: Sequence[str] | None = FEATURES) -> PipelineModel:
    """Load a saved model and check that it reads ``features`` (count and names)."""
    model = PipelineModel.load(path)
    names = model_features(model)
    n = regression_stage(model).numFeatures
    if n != len(names):
        raise ValueError(f"model expects {n} features but names {len(names)}")
    if features is not None and list(features) != names:
        raise ValueError(f"model features {names} differ from {list(features)}")
    return model


def prediction_column(model: PipelineModel) -> Column:
    """The model's prediction as one column expression over the raw features.

    Same value as :func:`predict_load`; useful inside aggregates and streams.
    """
    lr = regression_stage(model)
    cleaner = next((s for s in model.stages if isinstance(s, CleanerModel)), None)
    features = model_features(model)
    if cleaner is not None:
        exprs = list(cleaner.cleaned_columns().values())
    else:
        exprs = [F.col(c).cast("double") for c in features]
    out = F.lit(float(lr.intercept))
    for x, w in zip(exprs, lr.coefficients.toArray()):
        out = out + x * F.lit(float(w))
    return out
