"""Column names, wire names and schemas of meter readings, messages and predictions.

Operators take column names as arguments; these constants are the defaults that the
jobs in :mod:`meterflow.plans` use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen model features, in the order the load model expects them.
FEATURES: tuple[str, ...] = (
    "voltage_v",
    "current_a",
    "power_kw",
    "reactive_kvar",
    "power_factor",
    "solar_kw",
    "wind_kw",
    "grid_kw",
    "voltage_fluct_pct",
    "overload",
    "transformer_fault",
    "temperature_c",
    "humidity_pct",
    "price_usd_kwh",
)

FLAGS: tuple[str, ...] = ("overload", "transformer_fault")

# The twelve features that a message carries as plain numbers.
MEASURED_FEATURES: tuple[str, ...] = tuple(c for c in FEATURES if c not in FLAGS)

LABEL = "load_kw"

# The columns that cleaning and summaries work on: the features, then the label.
MEASURED: tuple[str, ...] = FEATURES + (LABEL,)

IDENTIFIERS: tuple[str, ...] = ("reading_id", "meter_id")

# Message field names on the wire (JSON keys), keyed by our column names.
# These are the exact keys that live readings and prediction files use.
WIRE_NAMES: dict[str, str] = {
    "ts": "Timestamp",
    "voltage_v": "Voltage (V)",
    "current_a": "Current (A)",
    "power_kw": "Power Consumption (kW)",
    "reactive_kvar": "Reactive Power (kVAR)",
    "power_factor": "Power Factor",
    "solar_kw": "Solar Power (kW)",
    "wind_kw": "Wind Power (kW)",
    "grid_kw": "Grid Supply (kW)",
    "voltage_fluct_pct": "Voltage Fluctuation (%)",
    "overload": "Overload Condition",
    "transformer_fault": "Transformer Fault",
    "temperature_c": "Temperature (°C)",
    "humidity_pct": "Humidity (%)",
    "price_usd_kwh": "Electricity Price (USD/kWh)",
    "predicted_load_kw": "Predicted Load (kW)",
}

# Label candidates, in order of preference, when no target is named.
TARGET_CANDIDATES: tuple[str, ...] = (
    "target",
    "Global_active_power",
    "global_active_power",
    "consumption",
    "load",
)

# The alert threshold of the monitor, in kW.
ALERT_THRESHOLD_KW = 10.0

# Flag spellings that mean "on"; everything else, including null, is "off".
FLAG_TRUE_VALUES: tuple[str, ...] = ("1", "Yes", "YES", "True", "true", "Y")

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
    + [
        T.StructField(c, T.IntegerType() if c in FLAGS else T.DoubleType())
        for c in FEATURES
    ]
    + [T.StructField(LABEL, T.DoubleType())]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

PREDICTION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def wire(name: str) -> str:
    """The wire (JSON) name of one of our columns."""
    return WIRE_NAMES[name]


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table named ``table`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
