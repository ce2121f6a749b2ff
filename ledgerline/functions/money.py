"""Exact money arithmetic.

Amounts are stored as doubles holding whole cents. Summing doubles makes
the last cent depend on the order of addition, which differs between
runs and partitionings, so every total here is exact: each value becomes
its whole number of cents, and cents are summed as integers. Spark sums
wide decimals with arbitrary-precision arithmetic, several times slower
than 64-bit sums, so the cents are split into a high part (``cents >>
20``) and the low 20 bits, each summed as a ``long`` inside whole-stage
code generation, and the two sums are recombined exactly as a
``DECIMAL(38,2)`` once per group. Neither part can overflow before
about 10^12 rows of 10^13 cents each. Means are divided with integer
arithmetic so that rounding happens exactly once, then results return
to ``DOUBLE`` at the edge.

Two tie rules are in use: halves away from zero (``HALF_UP``) for the
transaction reports and halves to even (``HALF_EVEN``) for the order
reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-row money: whole cents up to 10^26; sums widen to DECIMAL(38,2).
MONEY = T.DecimalType(28, 2)
WIDE = T.DecimalType(38, 0)
# Whole cents of a sum (up to 10^20) and a row count, sized so that their
# quotient keeps 18 decimal places.
CENTS = T.DecimalType(20, 0)
COUNT = T.DecimalType(19, 0)

HALF_UP = "half_up"
HALF_EVEN = "half_even"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c) -> Column:
    """The value as an exact two-place decimal."""
    return _col(c).cast(MONEY)


SPLIT_BITS = 20
LOW_MASK = (1 << SPLIT_BITS) - 1


def _cent() -> Column:
    return F.lit(0.01).cast(T.DecimalType(2, 2))


def cents_of(c) -> Column:
    """The whole number of cents of a whole-cent amount, as a long."""
    return F.round(_col(c) * F.lit(100)).cast("long")


def exact_cent_sum(cents: Column) -> Column:
    """Exact sum of a long column of cents, as a two-place decimal; NULL when empty."""
    high = F.sum(F.shiftright(cents, SPLIT_BITS)).cast(WIDE)
    low = F.sum(cents.bitwiseAND(F.lit(LOW_MASK))).cast(WIDE)
    return (high * F.lit(1 << SPLIT_BITS) + low) * _cent()


def exact_sum(c) -> Column:
    """Exact sum of the non-NULL amounts, as a two-place decimal; NULL when there are none."""
    return exact_cent_sum(cents_of(c))


def round_money(dec: Column, mode: str = HALF_UP) -> Column:
    """Round an exact decimal to 2 places with the given tie rule."""
    if mode == HALF_EVEN:
        return F.bround(dec, 2)
    return F.round(dec, 2)


def money_double(dec: Column, mode: str = HALF_UP) -> Column:
    """Round an exact decimal to 2 places and return it as a double."""
    return round_money(dec, mode).cast("double")


def exact_mean(total: Column, n: Column, mode: str = HALF_UP) -> Column:
    """``total / n`` rounded once to 2 places, as a double.

    ``total`` is an exact two-place decimal and ``n`` a positive count.
    The quotient is taken in whole cents (its floor is exact because the
    division keeps 18 decimal places, more than any row count has
    digits) and the remainder decides the last cent, so no intermediate
    rounding can move a value across a tie. NULL when ``total`` is NULL
    or ``n`` is 0.
    """
    cents = (F.abs(total) * F.lit(100)).cast(CENTS)
    count = n.cast(COUNT)
    q = (cents / count).cast("long")
    twice_remainder = (cents - q.cast(COUNT) * count) * F.lit(2)
    if mode == HALF_EVEN:
        bump = F.when((twice_remainder > count)
                      | ((twice_remainder == count) & (q % 2 == 1)), 1).otherwise(0)
    else:
        bump = F.when(twice_remainder >= count, 1).otherwise(0)
    magnitude = (q + bump).cast(CENTS) / F.lit(100)
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when(total.isNull() | (n == 0), F.lit(None)).otherwise(signed).cast("double")


# Quantities are unsigned 32-bit values; as decimals they multiply exactly.
QUANTITY = T.DecimalType(20, 0)


def line_value(quantity="quantity", price="unit_price") -> Column:
    """Exact ``quantity * price`` of an order line, as a two-place decimal."""
    return _col(quantity).cast(QUANTITY) * as_money(price)


def exact_line_sum(quantity="quantity", price="unit_price") -> Column:
    """Exact sum of ``quantity * price`` over order lines, as a two-place decimal.

    A line's value in cents (quantity up to 2^32, price in cents) fits a
    long, so lines are summed with the split 64-bit sums.
    """
    return exact_cent_sum(_col(quantity) * cents_of(price))
