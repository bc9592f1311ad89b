"""Versioned tables that can be overwritten without affecting concurrent readers."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscope.schema import to_ddl
from stayscope.sources import files
from stayscope.sources.tables import create_small_df

_VERSION_FOLDER = re.compile(r"version=(\d+)")
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionStore:
    """Numbered version directories under one path. Readers see only committed versions.

    An interrupted write leaves the previous version readable and is safe to retry.
    Old versions are never removed here; that is left to the storage retention policy.
    """

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def has(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")

    def seal(self, version: int) -> None:
        """Write the commit marker that makes a fully written version visible to readers."""
        files.touch(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if there is none."""
        matches = map(
            _VERSION_FOLDER.fullmatch, files.list_directory(self.spark, self.path)
        )
        versions = sorted((int(match[1]) for match in matches if match), reverse=True)
        return next(filter(self.has, versions), None)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1


@dataclass(frozen=True)
class VersionedTable(VersionStore):
    """A table that stores each version as a separate Parquet dataset."""

    types: Mapping[str, str]

    def read(self, *versions: int) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.types)).parquet(
            *map(self.folder, versions)
        )

    def read_latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version = self.latest_version()
        if version is None:
            return create_small_df(self.spark, [], to_ddl(self.types))
        return self.read(version)

    def commit(self, df: DataFrame, version: int) -> None:
        """Write a version unless already committed, making micro-batch replays idempotent."""
        if not self.has(version):
            df.selectExpr(*self.types).write.mode("overwrite").parquet(
                self.folder(version)
            )
            self.seal(version)
