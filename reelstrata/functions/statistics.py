"""Aggregates whose rounded results do not depend on partitioning or floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    coalesce,
    count,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

# Decimal places of a floating-point statistic considered reliable when detecting a rounding tie.
_RELIABLE_DIGITS = 10

# A double has at most 17 significant digits, so this scale preserves them all for values >= 0.1.
EXACT_TYPE = "decimal(21,17)"
EXACT_SUM_TYPE = "decimal(31,17)"


def to_exact_decimal(value: Column) -> Column:
    """Cast a small double, such as a rating, to its original decimal value so sums are exact."""
    return value.cast(EXACT_TYPE)


def sum_exact_partials(partial_sums: Column) -> Column:
    """Combine partial sums of `to_exact_decimal` values.

    The result is cast to a narrower decimal type so later arithmetic does not lose precision.
    """
    return F.sum(partial_sums).cast(EXACT_SUM_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Return `numerator / denominator` rounded half away from zero, or null if `denominator` is 0.

    Both inputs must be integers or decimals. Integer division avoids double rounding: a decimal
    quotient would be rounded first, which could produce a false tie.
    """
    scale = 10**digits
    scaled_ratio = call_function(
        "div", F.abs(numerator) * (2 * scale) + denominator, denominator * 2
    )
    return when(denominator != 0, signum(numerator) * scaled_ratio / scale)


def rounded_mean(value: Column, digits: int = 2) -> Column:
    """Return the exact mean of non-null values, rounded half away from zero: 8.075 gives 8.08."""
    return rounded_ratio(F.sum(to_exact_decimal(value)), count(value), digits)


def percentage(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole` to two decimal places, or null if `whole` is 0."""
    return rounded_ratio(part * 100, whole)


def round_statistic(statistic: Column, digits: int) -> Column:
    """Round a statistic half away from zero, ignoring floating-point error in its lowest bits."""
    return F.round(F.round(statistic, _RELIABLE_DIGITS), digits)


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has at least two distinct values.

    Variance is unsuitable here, as floating-point error can make it nonzero for a constant column.
    """
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column, digits: int = 3) -> Column:
    """Return the Pearson correlation over non-null pairs; null unless both vary in those pairs."""
    both_vary = has_multiple_values(when(y.isNotNull(), x)) & has_multiple_values(
        when(x.isNotNull(), y)
    )
    # Use the regression aggregates because `corr` raises on a constant column in ANSI mode.
    correlation = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(both_vary, round_statistic(correlation, digits))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def set_fingerprint(item: Column) -> Column:
    """Return an order-independent 128-bit hash of a group's non-null items, which must be distinct.

    Unlike a collected array, it has a fixed size and is partially aggregated before the shuffle,
    so sets of any size can be compared.
    """

    def xor_hashes(name: str) -> Column:
        return bit_xor(when(item.isNotNull(), xxhash64(lit(name), item))).alias(name)

    return struct(xor_hashes("high"), xor_hashes("low"))
