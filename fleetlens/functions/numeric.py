"""Numeric expressions with exact integer division and exact half-up rounding.

Decimal division in Spark rounds its quotient to a fixed scale, which can move a
value across a rounding or truncation boundary. These helpers work on integral
inputs with integer remainders only: ``a - a % b`` is an exact multiple of ``b``, so
dividing it is exact, and half-up rounding of ``n / d`` to ``p`` places is
``floor((2 |n| 10^p + |d|) / (2 |d|))`` with the sign put back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import col_

_DEC = "decimal(38,0)"


def _exact_quotient(a: Column, b: Column) -> Column:
    """``a / b`` truncated toward zero, for decimal(38,0) values, exactly."""
    return ((a - a % b) / b).cast(_DEC)


def int_div(num: Column | str, den: Column | str) -> Column:
    """Integer division truncated toward zero (``div``); null when the divisor is 0 or null."""
    a, b = col_(num).cast(_DEC), col_(den).cast(_DEC)
    return F.when(b != 0, _exact_quotient(a, b).cast("bigint"))


def exact_ratio(
    num: Column | str, den: Column | str, places: int, scale: int = 1, as_decimal: bool = False
) -> Column:
    """``num * scale / den`` for integral inputs, rounded half-up (away from zero) to ``places``.

    Returned as a double (or ``decimal(38, places)``); null when ``den`` is 0 or null.
    """
    n = col_(num).cast(_DEC) * F.lit(scale * 10**places).cast(_DEC)
    d = col_(den).cast(_DEC)
    two = F.lit(2).cast(_DEC)
    mag = _exact_quotient(two * F.abs(n) + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    if as_decimal:
        shifted = (signed / F.lit(10**places).cast(_DEC)).cast(f"decimal(38,{places})")
        return F.when(d != 0, shifted)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
