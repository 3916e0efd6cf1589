"""Display text of the monitor: formatted loads and alert messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.values import col_of, zero_if_missing
from meterflow.schema import ALERT_THRESHOLD_KW


def load_text(load: str | Column) -> Column:
    """The load with exactly three decimals (halves away from zero), '' when null."""
    x = col_of(load)
    return F.when(x.isNotNull(), F.format_string("%.3f", F.round(x, 3))).otherwise(F.lit(""))


def alert_message(load: str | Column, threshold: float = ALERT_THRESHOLD_KW) -> Column:
    """Alert or all-clear text for a load, with the load to two decimals.

    A missing load counts as 0.0. The load itself is compared with the threshold, not the
    rounded one that is shown.
    """
    v = zero_if_missing(load)
    v_text = F.format_string("%.2f", F.round(v, 2))
    return F.when(
        v > F.lit(threshold),
        F.format_string(
            f"Alert: Predicted load %s kW exceeds threshold {threshold:.1f} kW.", v_text
        ),
    ).otherwise(F.format_string("No alert. Last predicted load: %s kW.", v_text))


def format_predictions(df: DataFrame, load: str = "predicted_load_kw", threshold: float = ALERT_THRESHOLD_KW) -> DataFrame:
    """Add ``load_text`` and ``message`` display columns to prediction rows."""
    return df.withColumns({"load_text": load_text(load), "message": alert_message(load, threshold)})
