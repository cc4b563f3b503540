"""Exact sums, safe ratios and the two rounding rules used by the reports.

Stored measures (litres, kilograms, money) carry at most three decimals, but
summing them as doubles makes the last bits depend on addition order, which
differs between partitions and runs. Sums over the delivery rows are
therefore taken in fixed point: each value becomes a long count of
1/10,000ths (exact for values with up to four decimals), the longs are
summed on Spark's fast path, and the total becomes a decimal once per group.
A total is then the same wherever and however it is computed. A long holds
about 9.2e14 units of the largest measure, so no group of fewer than a
billion deliveries can overflow it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for stored measures: 24 digits with 6 after the point holds
# tanker-size volumes and any money amount with room to spare in a sum.
MEASURE = "decimal(24,6)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: Column | str) -> Column:
    """A stored double as an exact decimal (its shortest decimal form)."""
    return col_of(c).cast(MEASURE)


# Fixed-point scale of exact sums: 10^-4 units.
SCALE = 4
SUM_TYPE = f"decimal(30,{SCALE})"


def scaled(c: Column | str) -> Column:
    """A stored double as a long count of 10^-SCALE units."""
    return F.rint(col_of(c) * 10 ** SCALE).cast("long")


def unscale(total: Column) -> Column:
    """A summed long count of 10^-SCALE units as an exact decimal."""
    return (total.cast("decimal(30,0)") / 10 ** SCALE).cast(SUM_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column as a decimal; null if all are null."""
    return unscale(F.sum(scaled(c)))


def exact_sum_of_products(a: Column | str, b: Column | str) -> Column:
    """Order-independent sum of a * b (each product has at most four decimals)."""
    return unscale(F.sum(scaled(col_of(a) * col_of(b))))


def as_double(c: Column | str) -> Column:
    return col_of(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double precision; null when den is zero or null."""
    n = as_double(num)
    d = as_double(den)
    return F.when(d != 0, n / d)


# Operands of an exact quotient: 20 integer digits and 8 decimals, so the
# quotient is a decimal(38,10) and ties (common with few-decimal inputs, e.g.
# 1.00875 / 0.25) round the same way on every engine.
RATIO_OPERAND = "decimal(28,8)"


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a decimal with 10 decimals; null when den is zero or null.

    Use it for quotients that are rounded afterwards: rounding a double
    quotient would send an exact tie up or down depending on its binary error.
    """
    n = col_of(num).cast(RATIO_OPERAND)
    d = col_of(den).cast(RATIO_OPERAND)
    return F.when(d != 0, n / d)


def round_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """Exact quotient rounded half away from zero, as a double."""
    return round_half_up(exact_ratio(num, den), places)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero, as a double.

    Decimal input is rounded exactly; double input is rounded on its
    shortest decimal form, so 0.285 gives 0.29.
    """
    return F.round(col_of(c), places).cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Banker's rounding (2.5 gives 2), as a double."""
    return F.bround(col_of(c), places).cast("double")


def sum_rounded(c: Column | str, places: int) -> Column:
    """Exact sum rounded half away from zero, as a double."""
    return round_half_up(exact_sum(c), places)


def sum_double(c: Column | str) -> Column:
    """Exact sum returned as a double (the nearest double to the true sum)."""
    return as_double(exact_sum(c))
