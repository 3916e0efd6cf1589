"""Cleaning of meter readings: fill gaps, cap outliers, standardize.

Every step works on many columns at once, taking all its statistics in one aggregate
pass; the fitted values become literals of one projection, so Catalyst folds them
and the whole transform stays inside whole-stage code generation.

NaN counts as missing throughout: it never enters a mean and is filled like null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.values import clamp, valid
from meterflow.schema import IDENTIFIERS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = IDENTIFIERS) -> list[str]:
    """Numeric columns (any integer, floating or decimal type) in schema order.

    Identifiers are excluded by name. Having none is an error.
    """
    cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name not in set(exclude)
    ]
    if not cols:
        raise ValueError("no numeric column to work on")
    return cols


def select_columns(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select ``required`` (a missing one is an error) and the present ``optional``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*required, *[c for c in optional if c in df.columns])


def drop_unlabelled(df: DataFrame, label: str) -> DataFrame:
    """Rows whose label is neither null nor NaN, all columns unchanged."""
    return df.filter(valid(label).isNotNull())


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Row count and per-column count, mean and sample variance of valid values.

    The mean of equal values is that value and their variance 0, free of rounding.

    One aggregate pass for any number of columns.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        v = valid(c)
        aggs += [
            F.count(v).alias(f"m{i}"),
            F.avg(v).alias(f"a{i}"),
            F.var_samp(v).alias(f"v{i}"),
            F.min(v).alias(f"l{i}"),
            F.max(v).alias(f"h{i}"),
        ]
    row = df.agg(*aggs).first()
    out: dict[str, dict[str, float | None]] = {}
    for i, c in enumerate(cols):
        constant = row[f"m{i}"] > 1 and row[f"l{i}"] == row[f"h{i}"]
        out[c] = {
            "n": row["n"],
            "count": row[f"m{i}"],
            "mean": float(row[f"l{i}"]) if constant else row[f"a{i}"],
            "var": 0.0 if constant else row[f"v{i}"],
        }
    return out


def _stddev(var: float | None) -> float | None:
    return None if var is None else math.sqrt(max(var, 0.0))


def _spread(sd: float | None) -> float:
    """A standard deviation fit to divide by: 1.0 when zero or undefined."""
    return sd if sd is not None and sd > 0 else 1.0


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: mean and sample standard deviation of its valid values."""
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.avg(valid(c)).alias("mean"),
            F.stddev_samp(valid(c)).alias("stddev"),
        )
        for c in cols
    ]
    return df.agg(F.array(*parts).alias("s")).select(F.inline("s"))


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null and NaN by the column's mean of valid values (as double)."""
    stats = column_moments(df, cols)
    return df.withColumns(
        {c: F.coalesce(valid(c), F.lit(stats[c]["mean"]).cast("double")) for c in cols}
    )


def cap_outliers(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Clamp each column to mean ± k sample standard deviations, once.

    Null and NaN give null; with a zero or undefined deviation nothing changes.
    """
    stats = column_moments(df, cols)
    out = {}
    for c in cols:
        m, sd = stats[c]["mean"], _stddev(stats[c]["var"])
        if m is None or not sd:
            out[c] = valid(c)
        else:
            out[c] = clamp(valid(c), m - k * sd, m + k * sd)
    return df.withColumns(out)


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace x by (x − mean) / sample stddev; by x − mean when the stddev is 0 or
    undefined. Null and NaN give null."""
    stats = column_moments(df, cols)
    out = {}
    for c in cols:
        m = stats[c]["mean"]
        sd = _spread(_stddev(stats[c]["var"]))
        out[c] = (valid(c) - F.lit(m).cast("double")) / F.lit(sd)
    return df.withColumns(out)


class _CleanerParams(HasInputCols, HasOutputCols):
    k = Param(Params._dummy(), "k", "cap at mean ± k sample stddevs", TypeConverters.toFloat)
    fill = Param(Params._dummy(), "fill", "fill gaps with the mean", TypeConverters.toBoolean)
    cap = Param(Params._dummy(), "cap", "cap outliers", TypeConverters.toBoolean)
    scale = Param(Params._dummy(), "scale", "standardize", TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(k=3.0, fill=True, cap=True, scale=True)

    def _outputs(self) -> list[str]:
        if self.isSet(self.outputCols):
            return list(self.getOutputCols())
        return list(self.getInputCols())


class Cleaner(Estimator, _CleanerParams, DefaultParamsWritable, DefaultParamsReadable):
    """Fits fill, cap and standardize statistics, each from the previous step's output.

    Fitting takes two aggregate passes whatever the number of columns. Pass 1 gives
    the row count n and, per column, the count m, mean and sample variance of valid
    values. Filling with the mean keeps the mean and scales the variance by
    (m − 1) / (n − 1), which gives the caps. Pass 2 takes the mean and sample
    standard deviation of the filled and capped values, used to standardize.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, k=3.0, fill=True, cap=True, scale=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CleanerModel:
        cols = list(self.getInputCols())
        k = self.getOrDefault(self.k)
        do_fill, do_cap = self.getOrDefault(self.fill), self.getOrDefault(self.cap)
        do_scale = self.getOrDefault(self.scale)
        moments = column_moments(dataset, cols)
        fill_values, lows, highs = [], [], []
        for c in cols:
            s = moments[c]
            n, m, mean, var = s["n"], s["count"], s["mean"], s["var"]
            if do_fill and m and n > 1:
                var_after = (var or 0.0) * (m - 1) / (n - 1)
            else:
                var_after = var
            sd = _stddev(var_after)
            fill_values.append(mean if do_fill else None)
            if do_cap and mean is not None and sd:
                lows.append(mean - k * sd)
                highs.append(mean + k * sd)
            else:
                lows.append(None)
                highs.append(None)
        model = CleanerModel(
            inputCols=cols,
            outputCols=self._outputs(),
            fillValues=fill_values,
            capLows=lows,
            capHighs=highs,
            scaleMeans=[None] * len(cols),
            scaleStddevs=[None] * len(cols),
        )
        if do_scale:
            capped = dataset.select(*model._capped_columns())
            scale = column_moments(capped, cols)
            model._set(
                scaleMeans=[scale[c]["mean"] for c in cols],
                scaleStddevs=[_spread(_stddev(scale[c]["var"])) for c in cols],
            )
        return model


def _floats(value):
    return [None if v is None else float(v) for v in value]


class CleanerModel(Model, _CleanerParams, DefaultParamsWritable, DefaultParamsReadable):
    """Applies fitted cleaning statistics in one projection.

    A statistic that is null skips its step for that column: no fill, no cap, or no
    standardizing. Columns not listed pass through.
    """

    fillValues = Param(Params._dummy(), "fillValues", "fill value per column", _floats)
    capLows = Param(Params._dummy(), "capLows", "lower cap per column", _floats)
    capHighs = Param(Params._dummy(), "capHighs", "upper cap per column", _floats)
    scaleMeans = Param(Params._dummy(), "scaleMeans", "mean to subtract", _floats)
    scaleStddevs = Param(Params._dummy(), "scaleStddevs", "spread to divide by", _floats)

    @keyword_only
    def __init__(
        self,
        *,
        inputCols=None,
        outputCols=None,
        fillValues=None,
        capLows=None,
        capHighs=None,
        scaleMeans=None,
        scaleStddevs=None,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> list[dict]:
        """The fitted statistics, one dict per column."""
        cols = self.getInputCols()
        get = self.getOrDefault
        return [
            {
                "column_name": c,
                "fill_value": get(self.fillValues)[i],
                "cap_low": get(self.capLows)[i],
                "cap_high": get(self.capHighs)[i],
                "scale_mean": get(self.scaleMeans)[i],
                "scale_stddev": get(self.scaleStddevs)[i],
            }
            for i, c in enumerate(cols)
        ]

    def _capped_columns(self):
        out = []
        for s in self.statistics():
            x = valid(s["column_name"])
            if s["fill_value"] is not None:
                x = F.coalesce(x, F.lit(s["fill_value"]))
            x = clamp(x, s["cap_low"], s["cap_high"])
            out.append(x.alias(s["column_name"]))
        return out

    def cleaned_columns(self) -> dict[str, object]:
        """Output column name → cleaning expression over the input columns."""
        outs = self._outputs()
        result = {}
        for out_name, x, s in zip(outs, self._capped_columns(), self.statistics()):
            if s["scale_mean"] is not None:
                x = (x - F.lit(s["scale_mean"])) / F.lit(s["scale_stddev"] or 1.0)
            result[out_name] = x
        return result

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(self.cleaned_columns())


def clean(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    k: float = 3.0,
    scale: bool = True,
) -> tuple[DataFrame, CleanerModel]:
    """Fill, cap and (optionally) standardize ``cols``; other columns pass through.

    ``cols`` defaults to the numeric columns other than identifiers. Returns the
    cleaned DataFrame and the fitted model, whose statistics can be reported or
    saved and applied to other data.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    model = Cleaner(inputCols=cols, k=k, scale=scale).fit(df)
    return model.transform(df), model
