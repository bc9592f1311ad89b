"""Pseudo-random values derived from a row's key, so they are deterministic across task retries."""

from __future__ import annotations

from stayscope.functions.sql import literal


def shuffle_key(key: str, seed: int) -> str:
    """Return a hex digest that sorts rows in a seeded pseudo-random order.

    Uses the MD5 of ``<key>:<seed>`` so that other systems can reproduce the same order.
    """
    return f"md5(concat({key}, ':{seed}'))"


def uniform(key: str, seed: int, salt: str) -> str:
    """Return a uniform double in [0, 1). Different salts give independent values."""
    bits = f"shiftrightunsigned(xxhash64({literal(salt)}, {seed}L, {key}), 11)"
    return f"({bits} / {2**53}D)"
