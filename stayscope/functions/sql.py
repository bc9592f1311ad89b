"""Helpers for building wide projections as SQL strings.

A projection over dozens of columns or model terms takes seconds to build from ``Column``
operators, each of which is a call into the JVM. The equivalent SQL string takes a single call.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ()+,.:;%-]*")


def literal(value: str | float | int | bool | None) -> str:
    """Format a Python value as a SQL literal; integers become bigint and floats become double."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    # Hex-encode the string so quotes, backslashes and ${variables} in the data are not interpreted.
    return f"STRING(X'{value.encode().hex()}')"


def quote_identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def array_of(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from the given field names and expressions."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def inline_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into one row per record.

    Records may contain aggregates, which unpivots a wide aggregation into long format.
    """
    return f"inline({array_of(struct_of(record) for record in records)})"


def once(expression: str) -> str:
    """Wrap an expression in a generator so it is evaluated exactly once per row.

    The optimizer inlines a regular column's definition into the filters and lambdas that use it.
    """
    return f"explode_outer(array({expression}))"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def sum_of(terms: Sequence[str]) -> str:
    """Sum terms as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"


def isolate_codegen(expression: str) -> str:
    """Force a numeric expression into its own generated method without changing its value.

    Subexpression elimination extracts an expression that occurs twice. Inlined, a long sum pushes
    the scan's method past the JVM's 8,000-byte JIT limit, making it several times slower.
    """
    return f"greatest({expression}, {expression})"
