"""Calendar dates in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_month(moment: Column) -> Column:
    """First day of the UTC month that holds a timestamp."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(moment) / MICROS_PER_DAY).cast("int")), "month")
