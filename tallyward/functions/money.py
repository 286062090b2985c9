"""Money arithmetic.

Amounts are doubles, but they are summed as integer cents. A total therefore does not depend on
row order or partitioning, and cannot drift across a reporting threshold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from tallyward.functions.logic import ColumnOrName, column, null_to_zero

# Use a wide decimal because summing a few trillion transactions can overflow 64 bits.
CENTS_TYPE = DecimalType(38, 0)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise treat it as greater than every threshold."""
    return F.when(~F.isnan(value), column(value))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), column(value))


def round_to_cent(value: ColumnOrName) -> Column:
    """Scale by 100, round half to even and scale back, all in binary floating point.

    ``round`` and ``bround`` use a double's decimal representation, so they give different results
    for values such as 1.015.
    """
    return F.rint(column(value) * 100) / 100


def to_usd(amount: ColumnOrName, usd_rate: ColumnOrName) -> Column:
    """Convert to USD and round to the cent. Return null if the result is null or not finite."""
    return finite_or_null(round_to_cent(column(amount) * column(usd_rate)))


def to_cents(amount: ColumnOrName, key: str | None = None) -> Column:
    """Convert a finite amount to integer cents.

    An amount that overflows ``CENTS_TYPE`` raises an error. The message includes the amount and,
    if ``key`` is given, the row's value in that column.
    """
    cents = F.rint(column(amount) * 100)
    row_context = F.format_string(f" of {key} %s", key) if key else F.lit("")
    error_message = F.format_string(
        "the amount %s%s is too large to sum", amount, row_context
    )
    is_too_large = F.abs(finite_or_null(cents)) >= float(10**CENTS_TYPE.precision)
    fallback = F.when(is_too_large, F.raise_error(error_message)).otherwise(
        cents.cast(CENTS_TYPE)
    )
    # Casting via long is much cheaper than casting a double directly to a decimal.
    return F.coalesce(cents.try_cast(LongType()).cast(CENTS_TYPE), fallback)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount, rounded to the nearest double."""
    return (column(cents) * Decimal("0.01")).cast(DoubleType())


def sum_cents(amount: ColumnOrName, key: str | None = None) -> Column:
    """Return the exact sum in cents, or 0 if the group has no amounts. See ``to_cents``."""
    return null_to_zero(F.sum(to_cents(amount, key)))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts exactly in cents and convert back. Return 0 if the group has no amounts."""
    return from_cents(sum_cents(amount))
