"""Date helpers."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ntz_lit(value: str) -> Column:
    """A wall-clock ``timestamp_ntz`` literal from its text, free of any time zone."""
    return F.lit(value).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def ntz_to_instant(col: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant with the same UTC wall clock.

    Streaming watermarks and windows need ``timestamp`` columns; this keeps
    hour boundaries on the wall clock whatever the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", ntz_lit(_EPOCH), col)
    return F.timestamp_micros(micros)


def instant_to_ntz(col: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), ntz_lit(_EPOCH))
