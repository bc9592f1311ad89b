"""Exact rounding and comparison of count ratios using integer arithmetic."""

from __future__ import annotations

from fractions import Fraction


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio as a double, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent_to_one_decimal(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage rounded half-even to one decimal, or null if undefined.

    Rounding a double would mishandle ties such as 3 / 2000, which are not exactly representable.
    """
    divisor = f"nullif({denominator}, 0)"
    tenths = f"(1000L * ({numerator}) div {divisor})"
    remainder = f"(1000L * ({numerator}) % {divisor})"
    return f"({tenths} + IF(2 * {remainder} + {tenths} % 2 > {divisor}, 1, 0)) / 10D"


def ratio_sort_key(numerator: str, denominator: str) -> str:
    """Build an exact sort key for ratios in [0, 1]; a zero denominator gives a ratio of 0.

    Above a hundred million rows, distinct ratios can round to the same double. The key stores the
    first 48 bits of the quotient and the remaining fraction as a double, which distinguishes any
    two ratios whose denominators are below 2**47.
    """
    divisor = f"greatest({denominator}, 1L)"
    digits, remainder = "0L", f"({numerator})"
    for _ in range(3):
        digits = f"({digits} * 65536 + {remainder} * 65536 div {divisor})"
        remainder = f"({remainder} * 65536 % {divisor})"
    return f"struct({digits} AS digits, {remainder} / {divisor} AS rest)"


def ratio_at_least(numerator: str, denominator: str, minimum: float) -> str:
    """Check that the ratio is at least the decimal ``minimum``; 0 / 0 is treated as 0."""
    bound = Fraction(minimum).limit_denominator(100_000)
    divisor = f"greatest({denominator}, 1L)"
    return f"({numerator}) * {bound.denominator}L >= {divisor} * {bound.numerator}L"
