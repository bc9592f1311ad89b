"""Helpers for processing Arrow batches of text within a task using bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_CHARS = 1 << 15

_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \n])", re.DOTALL)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each string in a batch. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    for value in texts.cast(pa.large_binary()):
        yield (value.as_py() or b"").decode(errors="replace")


def map_texts(func: Callable[[str], Any], result_type: str) -> Column:
    """Apply ``func`` to each value of the ``text`` column using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in iter_texts(texts)], arrow_type)

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    return map_batch.asNondeterministic()("text")


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_chunks(text: str) -> Iterator[str]:
    """Split text into chunks of at most ``CHUNK_CHARS``, at word boundaries where possible."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        match = _UP_TO_LAST_WORD_END.match(text, start, start + CHUNK_CHARS)
        end = match.end() if match else start + CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
