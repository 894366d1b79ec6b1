"""Money arithmetic.

Sums are taken in millionths of a unit of money, as 64-bit integers: exact for amounts of up to six
decimals and up to nine trillion in all, independent of the order in which partitions are combined,
and cheap inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT = 1_000_000


def missing_as_zero(value: Column) -> Column:
    """NULL and NaN count as 0."""
    return F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(0.0))


def to_millionths(value: Column) -> Column:
    """Amount in whole millionths; NULL and NaN become 0."""
    return F.round(missing_as_zero(value) * UNIT).cast("long")


def from_millionths(amount: Column) -> Column:
    return (amount / F.lit(float(UNIT))).cast("double")


def money_sum(value: Column) -> Column:
    """Exact sum of amounts with NULL and NaN as 0."""
    return from_millionths(F.sum(to_millionths(value)))
