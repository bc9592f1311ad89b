"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changed documents is converted to signed delta entries: the new counts are added and
the previously recorded counts are retracted. The deltas are applied to the previous totals, so
unchanged documents are never read or tokenized again. A batch is committed once its marker file
exists, and replaying a committed batch id is a no-op. Concurrent writers are not supported.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit

from stayscope.errors import ValidationError
from stayscope.llm.batches import iter_chunks, iter_texts
from stayscope.llm.corpus import resolve_tokenizer_path
from stayscope.sources import files
from stayscope.sources.artifacts import write_table
from stayscope.sources.tables import create_small_df
from stayscope.sources.workspace import scratch

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for byte-level BPE: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_COUNT_COLUMNS = ("doc_id", *_GROUP_COLUMNS, "n_tokens", "n_bytes")
_GROUP_SCHEMA = "source string, lang string, tokenizer string"
_ENTRIES_SCHEMA = (
    f"doc_id bigint, {_GROUP_SCHEMA}, n_tokens bigint, n_bytes bigint, n_docs bigint"
)
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, n_docs bigint, n_tokens bigint, n_bytes bigint"
_COMMIT_PATTERN = re.compile(r"\d{10}-(?P<kind>delta|base)-(?P<batch>\w{64})-\w{32}")


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``n_tokens`` and ``n_bytes`` for the ``text`` column, and the ``tokenizer`` version.

    The version is the rank file's name plus a digest of its content and the pattern. Null and empty
    texts have zero counts. Texts are never truncated; only spans of over 32,768 characters with no
    word boundary are counted in chunks. Other columns and duplicate rows are preserved.
    """
    path = Path(resolve_tokenizer_path(ranks_path, DEFAULT_RANKS_FILE))
    content = path.read_bytes()
    version = (
        f"{path.stem}@{hashlib.sha256(content + pattern.encode()).hexdigest()[:12]}"
    )

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encode = tiktoken.Encoding(
            version, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        for texts in batches:
            counts = [
                sum(len(encode(chunk)) for chunk in iter_chunks(text))
                for text in iter_texts(texts)
            ]
            yield pa.array(counts, pa.int64())

    n_bytes = expr("BIGINT(nvl(octet_length(text), 0))")
    return docs.withColumns(
        {"tokenizer": lit(version), "n_tokens": n_tokens("text"), "n_bytes": n_bytes}
    )


@dataclass(frozen=True)
class TokenLedger:
    """A ledger of signed delta entries and running totals, stored under ``path``."""

    spark: SparkSession
    path: str

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty group.

        A null source or language forms its own group. A new ledger returns no rows.
        """
        return self._read(self._commits()[-1:], "totals", _TOTALS_SCHEMA)

    def holdings(self) -> DataFrame:
        """Return the current counts per document; ``n_docs`` is the number of identical rows."""
        return _compact_entries(self._entries(self._commits()))

    def apply(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch idempotently; return False if ``batch_id`` was already committed.

        The ids in ``deleted`` are removed for all tokenizers; unknown ids are ignored. The rows in
        ``upserts``, from ``count_tokens``, then replace any entries with the same ``doc_id`` and
        tokenizer. Duplicate rows within a batch are all counted, and id matching is null-safe.
        Other columns are ignored. Empty batches are also committed.
        """
        commits = self._commits()
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        if any(commit["batch"] == batch_hash for commit in commits):
            return False
        inserted = create_small_df(self.spark, [], _ENTRIES_SCHEMA)
        if upserts is not None:
            inserted = inserted.unionByName(
                upserts.selectExpr(*_COUNT_COLUMNS, "1L AS n_docs")
            )
        with scratch(self.spark) as materialize:
            inserted = materialize(inserted)
            affected_keys = inserted.selectExpr("doc_id AS id", "tokenizer AS version")
            if deleted is not None:
                affected_keys = affected_keys.union(
                    deleted.selectExpr("doc_id", "NULL")
                )
            join_condition = expr(
                "doc_id <=> id AND (version IS NULL OR version = tokenizer)"
            )
            existing = self._entries(commits).join(
                affected_keys.distinct(), join_condition, "semi"
            )
            deltas = inserted.unionByName(existing.withColumn("n_docs", -col("n_docs")))
            self._commit(commits, "delta", batch_hash, _compact_entries(deltas))
        return True

    def compact(self) -> None:
        """Compact all entries into one base table so later batches need not read the history."""
        commits = self._commits()
        self._commit(
            commits, "base", "0" * 64, _compact_entries(self._entries(commits))
        )

    def _commit(
        self, commits: list[re.Match], kind: str, batch_hash: str, entries: DataFrame
    ) -> None:
        name = f"{len(commits):010d}-{kind}-{batch_hash}-{uuid.uuid4().hex}"
        entries = write_table(entries, f"{self.path}/entries/{name}")
        deltas = entries.selectExpr(
            *_GROUP_COLUMNS, "n_docs", "n_docs * n_tokens", "n_docs * n_bytes"
        )
        previous_totals = self._read(
            commits[-1:] if kind == "delta" else [], "totals", _TOTALS_SCHEMA
        )
        sums = (
            F.sum(measure).alias(measure)
            for measure in ("n_docs", "n_tokens", "n_bytes")
        )
        totals = (
            previous_totals.union(deltas)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*sums)
            .filter("n_docs != 0")
        )
        write_table(totals, f"{self.path}/totals/{name}")
        if len(self._commits()) != len(commits):
            raise ValidationError(
                f"Another writer changed the ledger at {self.path}; try again"
            )
        files.touch(self.spark, f"{self.path}/commits/{name}")

    def _commits(self) -> list[re.Match]:
        names = sorted(files.list_directory(self.spark, f"{self.path}/commits"))
        return [commit for commit in map(_COMMIT_PATTERN.fullmatch, names) if commit]

    def _entries(self, commits: list[re.Match]) -> DataFrame:
        base_indices = [
            i for i, commit in enumerate(commits) if commit["kind"] == "base"
        ]
        return self._read(
            commits[max(base_indices, default=0) :], "entries", _ENTRIES_SCHEMA
        )

    def _read(self, commits: list[re.Match], table: str, schema: str) -> DataFrame:
        if not commits:
            return create_small_df(self.spark, [], schema)
        paths = (f"{self.path}/{table}/{commit.string}" for commit in commits)
        return self.spark.read.schema(schema).parquet(*paths)


def _compact_entries(entries: DataFrame) -> DataFrame:
    """Sum ``n_docs`` over matching entries and drop those that net to zero."""
    return (
        entries.groupBy(*_COUNT_COLUMNS)
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter("n_docs != 0")
    )
