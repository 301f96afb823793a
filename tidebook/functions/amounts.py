"""Decimal arithmetic on prices, sizes and notionals. All rounding is half up."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    rpad,
    substring,
    try_divide,
    when,
)

from tidebook.schemas import AMOUNT, NOTIONAL, RATIO

SIDES = ("buy", "sell")
BASIS_POINTS = 10_000

_UNITS_PER_DOLLAR = 10**8


def on_side(side: str, value: Column | str) -> Column:
    """Return ``value`` for rows matching ``side`` and null otherwise, so a missing side aggregates to null."""
    return when(col("side") == side, _to_column(value))


def by_side(buy: Column | str, sell: Column | str) -> Column:
    """Return ``buy`` for buy-side rows and ``sell`` otherwise."""
    return on_side("buy", buy).otherwise(_to_column(sell))


def price_priority_key(price: Column | str = "price") -> Column:
    """Return a sort key that puts the best price first: descending for buys, ascending for sells."""
    return by_side(-_to_column(price), price)


def notional() -> Column:
    """Return price times size. Multiplying two ``decimal(20,8)`` values gives a scale of 13."""
    return col("price") * col("size")


def notional_exceeds(threshold: int) -> Column:
    """Check whether price times size exceeds ``threshold``, using all 16 decimal places."""
    scaled_price, scaled_size = (
        (col(name) * _UNITS_PER_DOLLAR).cast("decimal(20,0)")
        for name in ("price", "size")
    )
    exact_comparison = scaled_price * scaled_size > lit(
        Decimal(threshold * _UNITS_PER_DOLLAR**2)
    )
    return when(notional() == threshold, exact_comparison).otherwise(
        notional() > threshold
    )


def unrounded_notional() -> Column:
    """Return price times size as a double, so very small amounts do not round to zero."""
    return col("price").cast("double") * col("size").cast("double")


def vwap(total_notional: Column | str, total_size: Column | str) -> Column:
    """Return the volume-weighted average price, rounded to 6 decimal places."""
    return try_divide(total_notional, total_size).cast(RATIO)


def buy_intent(buy: Column | str, sell: Column | str) -> Column:
    """Return the buy percentage of notional. The ratio is rounded before scaling, so 1/3 gives 33.333300."""
    totals = _reserve_carry_digit(buy) + _reserve_carry_digit(sell), _to_column(
        buy
    ) + _to_column(sell)
    return (
        coalesce(*(try_divide(buy, total).cast(RATIO) for total in totals)) * 100
    ).cast(RATIO)


def unrounded_intent(buy: Column | str, sell: Column | str) -> Column:
    """Return the buy percentage as a double, or null if either side is missing or the total is zero."""
    return 100 * safe_divide(
        buy, _to_column(buy).cast("double") + _to_column(sell).cast("double")
    )


def notional_difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right`` to 13 decimal places, or 12 if either operand has 25 integer digits."""
    return coalesce(
        _reserve_carry_digit(left) - _reserve_carry_digit(right),
        (_to_column(left) - _to_column(right)).cast(NOTIONAL),
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def truncate_to_significant_digits(price: Column | str, digits: int) -> Column:
    """Truncate a positive price to ``digits`` significant digits, e.g. 63291.93 to 63200 for three digits.

    Uses string operations because a floating-point logarithm gives the wrong magnitude for prices just
    below a power of ten.
    """
    unscaled_digits = (
        (_to_column(price) * _UNITS_PER_DOLLAR).cast("decimal(20,0)").cast("string")
    )
    truncated = rpad(
        substring(unscaled_digits, 1, digits), length(unscaled_digits), "0"
    )
    return (truncated.cast("decimal(20,0)") * lit(Decimal(1) / _UNITS_PER_DOLLAR)).cast(
        AMOUNT
    )


def _reserve_carry_digit(total: Column | str) -> Column:
    # At the maximum precision of 38, Spark reduces a sum's scale by one to fit the carry digit. Casting to
    # precision 37 preserves the scale, but returns null for totals of 1e24 or more, which need the extra digit.
    return _to_column(total).try_cast("decimal(37,13)")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
