"""Substring deduplication by hashing lines or paragraphs.

Each unit of text is normalised and hashed, and the digests are grouped across the corpus. The
earliest occurrence of each unit is kept, and the others are removed using their original offsets.

A passage embedded in the middle of a line changes that line's digest, so word n-grams starting at
content-defined anchors are also treated as units. Anchors depend only on the surrounding words, so
they are the same in every copy of a long passage. A second pass hashes an n-gram at every word near
the boundaries of those matches, extending the removed span to cover the whole duplicate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stayscope.errors import ConfigurationError
from stayscope.llm.batches import to_code_points, iter_texts
from stayscope.llm.corpus import document_key, apply_decisions
from stayscope.operators.joins import KEY_ROW_BYTES, broadcast_if_small
from stayscope.schema import SEED
from stayscope.sources.workspace import Materializer, scratch, stage

# Minimum number of line breaks between two words that ends a unit.
_LINE_BREAKS_BY_KIND = {"line": 1, "paragraph": 2}
# No code point above U+3000 is whitespace.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_UNITS_SCHEMA = (
    "array<struct<digest: binary, start: int, end: int, first: int, after: int>>"
)
# A digest is a hot key if a sample of this fraction of documents has at least this many occurrences.
_SAMPLED_SHARE, _SAMPLED_TIMES = 0.02, 8

# Concatenated 16-byte unit digests, then start and end offsets in code points and in words.
_HashedUnits = tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class UnitConfig:
    """Configuration for splitting texts into deduplication units.

    ``kind`` is ``line`` or ``paragraph``. A line or paragraph is a unit only if it has at least
    ``min(min_line_words, min_words)`` words, which preserves common phrases. A whole text shorter
    than ``min_words`` is a unit regardless of length. N-grams of ``min_words`` words ensure that
    any duplicate of at least ``passage_words`` words is removed in full, wherever it occurs. Set
    ``passage_words`` to None to disable n-gram hashing.
    """

    kind: str = "line"
    min_words: int = 36
    passage_words: int | None = 50
    min_line_words: int = 15

    @property
    def reach(self) -> int:
        """Maximum number of words a duplicate can extend beyond its outermost anchored n-gram."""
        return (self.passage_words or self.min_words) - self.min_words

    def of(self, text: str) -> _HashedUnits:
        """Hash a text's lines or paragraphs, its anchored n-grams, and the whole text if short."""
        words, starts, ends, line_no = _tokenize(text)
        start_idx = np.flatnonzero(
            np.diff(line_no, prepend=-2) >= _LINE_BREAKS_BY_KIND[self.kind]
        )
        end_idx = np.append(start_idx, len(words))[1:]
        is_long = end_idx - start_idx >= self.min_words
        anchors = self._anchors(words, start_idx[~is_long], end_idx[~is_long])
        is_unit = is_long | (end_idx - start_idx >= self.min_line_words)
        start_idx = np.concatenate([start_idx[is_unit], anchors])
        end_idx = np.concatenate([end_idx[is_unit], anchors + self.min_words])
        if 0 < len(words) < self.min_words and len(words) not in end_idx - start_idx:
            start_idx = np.append(start_idx, 0)
            end_idx = np.append(end_idx, len(words))
        return _hash_units(words, starts, ends, start_idx, end_idx)

    def around(self, text: str, anchors: list[int]) -> _HashedUnits:
        """Hash every n-gram that starts within ``reach`` words of one of the ``anchors``."""
        words, starts, ends, _ = _tokenize(text)
        start_idx = np.unique(
            np.add.outer(anchors, np.arange(-self.reach, self.reach + 1))
        )
        start_idx = start_idx[
            (start_idx >= 0) & (start_idx + self.min_words <= len(words))
        ]
        return _hash_units(words, starts, ends, start_idx, start_idx + self.min_words)

    def _anchors(
        self, words: list[str], start_idx: np.ndarray, end_idx: np.ndarray
    ) -> np.ndarray:
        """Return n-gram starts at local hash minima (winnowing) and aligned to unit boundaries."""
        n_starts = len(words) - self.min_words + 1
        if self.passage_words is None or n_starts < 1:
            return start_idx[:0]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, n_starts
        )
        window_size = min(self.reach + 1, n_starts)
        min_offsets = sliding_window_view(hashes, window_size).argmin(axis=1)
        anchors = np.concatenate(
            [
                min_offsets + np.arange(len(min_offsets)),
                start_idx,
                end_idx - self.min_words,
            ]
        )
        return np.unique(anchors[(anchors >= 0) & (anchors < n_starts)])


def remove_repeated_passages(
    docs: DataFrame, config: UnitConfig = UnitConfig(), priority: Column | None = None
) -> DataFrame:
    """Remove all but the earliest occurrence of each unit from ``text``.

    Units are compared by their words, ignoring case, Unicode composition and whitespace.
    Occurrences are ordered by ascending document ``priority``, ``doc_id`` (nulls last) and offset.
    Adds ``removed_chars`` and ``removed``, an array of spans. Each span has ``start`` and ``end``
    code point offsets into the original text (zero-based, end exclusive), plus the ``kept_doc_id``
    and ``kept_start`` of the retained occurrence of its first unit.

    All rows are returned. Null and empty texts are unchanged, and texts of any length are searched
    in full. Rows with the same id and text are treated as one document and get the same result.
    Other columns pass through; empty input produces empty output.
    """
    if config.kind not in _LINE_BREAKS_BY_KIND:
        raise ConfigurationError(
            f"The kind of unit is one of {list(_LINE_BREAKS_BY_KIND)}, not {config.kind!r}"
        )
    if not 1 <= config.min_words <= (config.passage_words or config.min_words):
        raise ConfigurationError("min_words must lie between 1 and passage_words")
    if config.min_line_words < 1:
        raise ConfigurationError("min_line_words must be at least 1")
    doc_key = document_key(priority)
    with scratch(docs.sparkSession) as materialize:
        duplicates_df = _find_duplicate_units(
            docs.select(doc_key.alias("doc"), _extract_units(config)), materialize
        )
        if config.reach:
            texts_df = docs.select(doc_key.alias("doc"), "text")
            texts_df = texts_df.join(
                _find_boundary_anchors(duplicates_df, config, materialize), "doc"
            )
            ngrams_df = texts_df.select("doc", _extract_ngrams_near_anchors(config))
            duplicates_df = _drop_first_occurrences(duplicates_df).union(
                _find_duplicate_units(
                    ngrams_df, lambda df: materialize(_drop_first_occurrences(df))
                )
            )
        spans_df = stage(_merge_spans(duplicates_df), "repeated-passages")
    return apply_decisions(docs, doc_key, spans_df, _build_span_removal_columns)


def _tokenize(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised words with their original start offsets, end offsets and line numbers."""
    words = unicodedata.normalize("NFC", text).casefold().split()
    code_points = to_code_points(text)
    in_word = ~_IS_SPACE.take(code_points, mode="clip")
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).astype(
        np.int32
    )
    starts, ends = word_bounds[::2], word_bounds[1::2]
    return (
        words,
        starts,
        ends,
        np.searchsorted(np.flatnonzero(code_points == ord("\n")), starts),
    )


def _hash_units(
    words: list[str],
    starts: np.ndarray,
    ends: np.ndarray,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> _HashedUnits:
    encoded = " ".join([*words, ""]).encode()
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(encoded, np.uint8) == ord(" ")) + 1
    )
    byte_ranges = zip(
        offsets[start_idx].tolist(), (offsets[end_idx] - 1).tolist(), strict=True
    )
    digests = b"".join(
        [xxh3_128_digest(encoded[start:end]) for start, end in byte_ranges]
    )
    return digests, starts[start_idx], ends[end_idx - 1], start_idx, end_idx


def _to_list_array(hashed_units: Iterable[_HashedUnits]) -> pa.Array:
    digests, *bounds = zip(*hashed_units, strict=True)
    offsets = np.cumsum([0, *map(len, bounds[0])], dtype=np.int32)
    buffers = [None, pa.py_buffer(b"".join(digests))]
    digest_array = pa.Array.from_buffers(pa.binary(16), offsets[-1], buffers).cast(
        pa.binary()
    )
    fields = [
        digest_array,
        *(np.concatenate(bound, dtype=np.int32) for bound in bounds),
    ]
    units = pa.StructArray.from_arrays(
        fields, ["digest", "start", "end", "first", "after"]
    )
    return pa.ListArray.from_arrays(offsets, units)


def _extract_units(config: UnitConfig) -> Column:
    @arrow_udf(_UNITS_SCHEMA)
    def extract_units_udf(texts: pa.Array) -> pa.Array:
        return _to_list_array(map(config.of, iter_texts(texts)))

    return extract_units_udf("text").alias("units")


def _extract_ngrams_near_anchors(config: UnitConfig) -> Column:
    @arrow_udf(_UNITS_SCHEMA)
    def extract_ngrams_udf(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        return _to_list_array(
            map(config.around, iter_texts(texts), anchors.to_pylist())
        )

    return extract_ngrams_udf("text", "anchors").alias("units")


def _find_duplicate_units(units_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return all occurrences of duplicated units, each with the earliest occurrence as ``kept``.

    A single shuffle groups occurrences by digest. To avoid skew, hot keys are salted by document
    and joined to their precomputed earliest occurrence. The sample used to detect hot keys never
    affects the result.
    """
    position = struct("doc", "start", "end", "after")
    with scratch(units_df.sparkSession) as materialize_temp:
        units_df = materialize_temp(units_df)
        occurrences_df = units_df.select("doc", inline("units"))
        columns = occurrences_df.columns
        sample_df = units_df.sample(_SAMPLED_SHARE, SEED).selectExpr(
            "explode(units.digest) AS digest"
        )
        hot_keys_df = (
            sample_df.groupBy("digest").count().filter(f"count >= {_SAMPLED_TIMES}")
        )
        hot_keys_df = materialize_temp(hot_keys_df.select("digest"))
        if n_bytes := hot_keys_df.count() * 2 * KEY_ROW_BYTES:
            hot_units_df = occurrences_df.join(
                broadcast_if_small(hot_keys_df, n_bytes), "digest", "semi"
            )
            hot_units_df = materialize_temp(
                hot_units_df.groupBy("digest").agg(F.min(position).alias("known"))
            )
            occurrences_df = occurrences_df.join(
                broadcast_if_small(hot_units_df, n_bytes), "digest", "left"
            )
        else:
            occurrences_df = occurrences_df.withColumn(
                "known", when(lit(False), position)
            )
        is_hot_key = col("known").isNotNull()
        digest_window = Window.partitionBy("digest", when(is_hot_key, F.hash("doc")))
        first_occurrence = coalesce("known", F.min(position).over(digest_window))

        def find_duplicates(df: DataFrame) -> DataFrame:
            df = df.withColumns(
                {"kept": first_occurrence, "n": count("*").over(digest_window)}
            )
            return materialize(
                df.filter(is_hot_key | (col("n") > 1)).select(*columns, "kept")
            )

        # Process half of the digest range at a time to limit peak shuffle disk usage.
        is_lower_half = expr("digest < X'80'")
        return find_duplicates(occurrences_df.filter(is_lower_half)).union(
            find_duplicates(occurrences_df.filter(~is_lower_half))
        )


def _drop_first_occurrences(duplicates_df: DataFrame) -> DataFrame:
    """Drop the retained occurrences and ``digest``; neither is needed to build removal spans."""
    return duplicates_df.filter("doc <> kept.doc OR start <> kept.start").drop("digest")


def _find_boundary_anchors(
    duplicates_df: DataFrame, config: UnitConfig, materialize: Materializer
) -> DataFrame:
    """Return each document's anchors for n-grams near a removal span boundary in any document."""
    span_window = Window.partitionBy("doc", "span_no")
    span_start = F.min("first_cut").over(span_window)
    span_end = F.max("after").over(span_window)
    is_near_start = (span_start > 0) & (col("first") - span_start < config.reach)
    is_near_end = span_end - col("after") < config.reach
    flagged_df = _assign_span_numbers(duplicates_df).withColumn(
        "near_end", is_near_start | is_near_end
    )
    boundary_df = flagged_df.filter(f"near_end AND after - first = {config.min_words}")
    boundary_df = materialize(boundary_df.select("digest").distinct())
    occurrences_df = duplicates_df.join(
        broadcast_if_small(boundary_df, boundary_df.count() * KEY_ROW_BYTES),
        "digest",
        "semi",
    )
    anchors_df = materialize(
        occurrences_df.groupBy("doc").agg(collect_set("first").alias("anchors"))
    )
    n_bytes = anchors_df.agg(F.sum(2 * KEY_ROW_BYTES + 4 * size("anchors"))).first()[0]
    return broadcast_if_small(anchors_df, n_bytes or 0)


def _assign_span_numbers(duplicates_df: DataFrame) -> DataFrame:
    """Return the occurrences to remove; overlapping or adjacent ones share a ``span_no``."""
    # Within one document, a later occurrence may overlap the retained one, so clip its start.
    start_char = expr("IF(doc = kept.doc, greatest(start, kept.end), start)")
    start_word = expr("IF(doc = kept.doc, greatest(first, kept.after), first)")
    removals_df = duplicates_df.withColumns(
        {"start": start_char, "first_cut": start_word}
    ).filter("start < end")
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = removals_df.withColumn(
        "opens", coalesce(col("start") > prev_max_end + 1, lit(True))
    )
    return flagged_df.withColumn("span_no", count_if("opens").over(doc_window))


def _merge_spans(duplicates_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicates into disjoint removal spans."""
    spans_df = (
        _assign_span_numbers(duplicates_df)
        .groupBy("doc", "span_no")
        .agg(F.min(struct("start", "kept")).alias("head"), F.max("end").alias("end"))
    )
    span = expr(
        "struct(head.start, end, "
        "head.kept.doc.doc_id AS kept_doc_id, head.kept.start AS kept_start)"
    )
    return spans_df.groupBy("doc").agg(sort_array(collect_list(span)).alias("removed"))


def _build_span_removal_columns(decision: Column) -> dict[str, Column]:
    text = col("text")
    spans = coalesce(decision["removed"], array())
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    retained_parts = zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return {
        "text": when(decision.isNull(), text).otherwise(array_join(retained_parts, "")),
        "removed_chars": aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ),
        "removed": spans,
    }
