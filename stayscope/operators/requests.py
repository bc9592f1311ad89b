"""Parse hypothetical employee profiles from JSON requests."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, from_json, lit

from stayscope.functions.sql import literal
from stayscope.operators.extracts import OUTCOME
from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    EMPLOYEE_TYPES,
    NUMERIC_COLUMNS,
    PROFILE_COLUMNS,
    to_ddl,
)

PAYLOAD_SCHEMA = to_ddl({name: EMPLOYEE_TYPES[name] for name in PROFILE_COLUMNS})

# Columns stored with each result: the payload (rejected requests only) and the routing outcome.
QUARANTINE_COLUMNS = (
    "IF(status = 'ok', NULL, payload) AS payload",
    f"{OUTCOME} AS outcome",
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Possible first characters of a JSON number, boolean, array or object.
_NON_STRING_STARTS = "-0123456789tf[{"


def _string_or_null(name: str) -> str:
    """Build a SQL expression for a field's value, or null if it is not a JSON string.

    Spark coerces any JSON value to a string, so ambiguous values are reparsed to check their type.
    """
    is_unambiguous_string = (
        f"NOT contains({literal(_NON_STRING_STARTS)}, left({name}, 1))"
    )
    json_type = f"schema_of_variant(from_json(payload, '{name} variant').{name})"
    return (
        f"IF({is_unambiguous_string} OR {json_type} = 'STRING', {name}, NULL) AS {name}"
    )


def with_profiles(requests: DataFrame) -> DataFrame:
    """Add the 24 profile columns parsed from ``payload`` to a batch or streaming DataFrame.

    Missing or wrongly typed values become null. All profile columns are null unless the payload
    is exactly one complete JSON object.
    """
    # from_json ignores trailing content after the first value. Wrapping the payload in an array
    # with an unguessable sentinel element forces the parser to consume the whole payload.
    field = CATEGORICAL_COLUMNS[0]
    token = secrets.token_hex()
    wrapped = concat(lit("["), "payload", lit(f',{{"{field}": "{token}"}}]'))
    parsed = from_json(wrapped, f"array<struct<{PAYLOAD_SCHEMA}>>", _STRICT_JSON)
    # The generator also blocks predicate pushdown, which would reparse the payload for each field.
    profile = f"inline_outer(IF(get(parsed, 1).{field} = '{token}', slice(parsed, 1, 1), NULL))"
    return (
        requests.withColumn("parsed", parsed)
        .selectExpr(*requests.columns, profile)
        .selectExpr(
            *requests.columns,
            *NUMERIC_COLUMNS,
            *map(_string_or_null, CATEGORICAL_COLUMNS),
        )
    )
