"""Normalising the free-text codes of the legacy export."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_code(col: str = "status") -> Column:
    """Purchase-order status trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(col)))


def is_pending(col: str = "status") -> Column:
    """True for open purchase orders ('pending' in any case or padding)."""
    return F.coalesce(status_code(col) == F.lit("pending"), F.lit(False))


def channel_code(col: str = "channel") -> Column:
    """Sales channel trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(col)))
