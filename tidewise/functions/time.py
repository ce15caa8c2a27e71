"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: Column) -> Column:
    """Hour of day (0..23) of a timestamp on the UTC clock; null stays null."""
    micros = F.unix_micros(ts)
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp on the UTC clock; null stays null."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
