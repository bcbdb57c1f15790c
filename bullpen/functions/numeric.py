"""Numeric rules shared by every model.

* ``rint``: a ratio becomes a whole number by rounding half away from zero
  (``2.5`` -> ``3``, ``-3.5`` -> ``-4``).  A bare cast would truncate and
  ``bround`` would round half to even.
* ``safe_div``: 64-bit floating-point division that yields NULL instead of
  failing on a zero divisor.
* ``mean``: the average of the non-NULL values as a double, NULL for an empty
  or all-NULL group.  It is ``sum / count`` so values that are already
  rounded are averaged exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rint(x: Column) -> Column:
    """Round half away from zero and return a BIGINT."""
    return F.round(x, 0).cast("long")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double precision; NULL when the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(x: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, as a double."""
    col = F.col(x) if isinstance(x, str) else x
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
