"""Corpus table schemas, document keys and helpers for joining results to documents."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, transform, xxhash64

from stayscope.errors import ConfigurationError, MissingInputError
from stayscope.sources.tables import conform_to_schema, read_unchecked

CORPUS_TYPES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "deleted_documents": {"doc_id": "bigint"},
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table and conform it to its declared schema."""
    return conform_to_schema(
        read_unchecked(spark, data_dir, name), CORPUS_TYPES[name], name
    )


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return the path of an existing tokenizer, defaulting to ``default_name`` in TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if not os.path.isfile(path):
        raise MissingInputError(f"Tokenizer not found at {path}")
    return path


def document_key(priority: Column | None = None) -> Column:
    """Build a key that identifies a document and sorts by ``priority``, then by ``doc_id``.

    Nulls sort last. Different texts with the same id are distinct documents, ordered by text hash;
    rows with the same id and text are the same document.
    """
    sort_cols = {"doc_id": col("doc_id")}
    if priority is not None:
        sort_cols = {"priority": priority, **sort_cols}
    fields = [
        field
        for name, column in sort_cols.items()
        for field in (column.isNull().alias(f"no_{name}"), column.alias(name))
    ]
    return struct(*fields, xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add each of its fields as a column."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def apply_decisions(
    df: DataFrame,
    join_key: Column,
    decisions: DataFrame,
    build_cols: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``decisions`` to ``df`` and set the columns returned by ``build_cols``.

    ``join_key`` is matched against the first column of ``decisions``. ``build_cols`` receives the
    matching row as a struct, or null if there is no match.
    """
    left_key, right_key, decision = (
        unique_column_name(df, name) for name in ("own", "other", "decision")
    )
    lookup = decisions.select(
        decisions[0].alias(right_key), struct("*").alias(decision)
    )
    joined = df.withColumn(left_key, join_key).join(
        lookup, col(left_key) == col(right_key), "left"
    )
    return joined.withColumns(dict(build_cols(col(decision)))).drop(
        left_key, right_key, decision
    )
