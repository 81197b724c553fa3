"""Exact money arithmetic: amounts are summed as decimals, not as floating point.

Sales amounts carry at most four decimals, so summing them as
``DECIMAL(18,4)`` is exact and independent of the order in which partitions
are combined; results are turned back into doubles at the end. Amounts too
large for that type are summed apart, as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 4)
TOO_LARGE = 1e14


def amount(column: Column | str) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return c.cast(AMOUNT)


def amount_that_fits(column: str) -> Column:
    """The amount as a decimal, NULL if it is too large."""
    return amount(F.when(F.abs(column) < TOO_LARGE, F.col(column)))


def too_large_amount(column: str) -> Column:
    """The amount if it is too large for a decimal, else NULL."""
    return F.when(F.abs(column) >= TOO_LARGE, F.col(column))


def joined_total(exact: Column, large: Column) -> Column:
    """The sum, as a double, of the decimal total and of the total of too large amounts."""
    return F.when(large.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + large)
