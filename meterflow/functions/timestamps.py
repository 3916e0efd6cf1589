"""Reading and writing the text timestamps that messages carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.values import col_of

# Accepted text form: date, 'T' or one space, time, optional 1-6 digit fraction.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_timestamp(text: str | Column) -> Column:
    """Text → timestamp without zone; anything not in the accepted form gives null.

    Spark's own cast is lenient (it takes dates alone, zone suffixes, one-digit
    fields), so the text is first checked against the strict form, then cast with
    ``try_cast`` so an invalid date such as February 30 gives null, never an error.
    """
    t = col_of(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def format_timestamp(ts: str | Column) -> Column:
    """Timestamp → 'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' when microseconds are set."""
    t = col_of(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(t, "SSSSSS")
    return F.when(
        t.isNotNull(),
        F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros)),
    )
