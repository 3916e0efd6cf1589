"""Column helpers for missing values and bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid(c: str | Column) -> Column:
    """The value as double, with NaN turned into null: null means missing.

    Text that is not a number also gives null (``try_cast``), never an error.
    """
    x = col_of(c).try_cast("double")
    return F.when(~F.isnan(x), x)


def zero_if_missing(c: str | Column) -> Column:
    """The value as double, with null and NaN turned into 0.0."""
    return F.coalesce(valid(c), F.lit(0.0))


def clamp(x: Column, low: float | None, high: float | None) -> Column:
    """Clamp ``x`` to [low, high]; with no bounds ``x`` is unchanged; null stays null.

    ``greatest`` and ``least`` skip nulls, so the clamp is written with ``when``.
    """
    if low is None or high is None:
        return x
    lo, hi = F.lit(float(low)), F.lit(float(high))
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


#: Spark's JSON reader held to the standard: no single quotes, no NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def one_json_value(text: str | Column) -> Column:
    """The text of the single JSON value that ``text`` consists of, else null.

    The JSON reader ignores what follows the first value, so the text is read once as the
    only element of a list and once as the only field of an object; anything more, or a
    stray bracket, breaks one of the two.
    """
    text = col_of(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT_JSON)
    return F.when((F.size(listed) == 1) & named["v"].isNotNull(), listed[0])
