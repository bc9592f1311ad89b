"""CSV record parsing for inputs where each file has its own header.

``from_csv`` requires a fixed schema and silently accepts unterminated quotes, so it can neither
map fields to a per-file header nor detect a truncated line.

A field is quoted only if it starts with a quote; inside it, a doubled quote is an escaped quote.
Any other quote is literal, and text after a closing quote belongs to the same field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _unquote(field: Column) -> Column:
    content = regexp_extract(field, f'"({_QUOTED_CONTENT_PATTERN})', 1)
    suffix = substr(field, length(content) + 3)
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv_fields(record: Column) -> Column:
    """Split a record into an array of untrimmed fields, or null if a quote is unterminated."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), transform(quoted_fields, _unquote)
    )
