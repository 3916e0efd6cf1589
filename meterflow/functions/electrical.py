"""Derived electrical quantities of a reading.

All rounding is Spark's ``round``: half away from zero on the decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.values import valid


def derive_power(voltage: str | Column, current: str | Column) -> Column:
    """kW = V × A / 1000 to 3 decimals; power factor is not applied."""
    return F.round(valid(voltage) * valid(current) / 1000.0, 3)


def derive_reactive_power(power: str | Column, ratio: float | Column = 0.2) -> Column:
    """kVAR = kW × ratio to 3 decimals; the ratio is a column or a constant."""
    r = ratio if isinstance(ratio, Column) else F.lit(float(ratio))
    return F.round(valid(power) * r, 3)


def derive_grid_supply(
    power: str | Column, solar: str | Column, wind: str | Column
) -> Column:
    """Demand left for the grid after solar and wind, floored at 0, to 2 decimals."""
    net = valid(power) - valid(solar) - valid(wind)
    return F.round(F.when(net < 0, F.lit(0.0)).otherwise(net), 2)
