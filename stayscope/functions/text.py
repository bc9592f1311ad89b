"""Number formatting expressions."""

from __future__ import annotations


def fixed_point(number: str, decimals: int) -> str:
    """Format a double with exactly ``decimals`` decimal places, rounding to nearest.

    ``format_string`` is several times slower, so it only handles values that may overflow a bigint.
    """
    scale = 10**decimals
    scaled = f"BIGINT(rint(abs({number}) * {scale}))"
    sign = f"IF({number} < 0, '-', '')"
    digits = f"concat({sign}, {scaled} div {scale}, '.', substr({scaled} % {scale} + {scale}, 2))"
    return (
        f"IF(abs({number}) < 1e9D, {digits}, format_string('%.{decimals}f', {number}))"
    )
