"""Money arithmetic in exact decimals.

Spark's ``round`` on a decimal rounds half away from zero, which is the
rounding every report of the project uses. Ratios are taken with
``try_divide`` so an empty divisor gives NULL instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col: Column | str, places: int = 2, precision: int = 18) -> Column:
    """Round half away from zero to ``places`` and fix the decimal type."""
    if isinstance(col, str):
        return F.round(F.col(col), places).cast(f"decimal({precision},{places})").alias(col)
    return F.round(col, places).cast(f"decimal({precision},{places})")


def ratio(num: Column, den: Column, places: int, precision: int = 18, scale_in: int = 4) -> Column:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Operands are cast to a moderate decimal so that Spark keeps at least
    fourteen fraction digits of the quotient before the final rounding.
    """
    n = num.cast(f"decimal(24,{scale_in})")
    d = den.cast(f"decimal(24,{scale_in})")
    return F.round(F.try_divide(n, d), places).cast(f"decimal({precision},{places})")


def percent(num: Column, den: Column, places: int = 2, precision: int = 9) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL for an empty divisor."""
    return ratio(num * F.lit(100), den, places, precision)


def cents(col: Column) -> Column:
    """A money column as whole cents (bigint), rounded half away from zero."""
    return (F.round(col, 2) * F.lit(100)).cast("bigint")


def from_cents(col: Column, precision: int = 18) -> Column:
    return (col.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")
