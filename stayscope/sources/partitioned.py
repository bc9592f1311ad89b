"""Versioned copy-on-write tables in which each commit rewrites only the affected partitions.

Each version stores its rewritten partitions and a manifest mapping every partition to the version
that holds it. Files are immutable. Rows can be inserted or updated, but never deleted.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl, unix_date

from stayscope.schema import ID, to_ddl
from stayscope.settings import MAX_SLICES, RANGE_ROWS
from stayscope.sources import files
from stayscope.sources.artifacts import write_table
from stayscope.sources.tables import create_small_df
from stayscope.sources.versioned import VersionStore


@dataclass(frozen=True)
class PartitionedTable(VersionStore, ABC):
    """Base class for partition-level reads and overwrites. Subclasses define the partitioning."""

    types: Mapping[str, str]

    @abstractmethod
    def _with_part(self, df: DataFrame) -> DataFrame:
        """Add the integer partition column ``part``."""

    def read(self, version: int | None, near: DataFrame | None = None) -> DataFrame:
        """Read a version, optionally pruned to the partitions that the rows of ``near`` map to."""
        manifest = self._manifest(version)
        if manifest and near is not None:
            affected_partitions = (
                self._with_part(near).select("part").distinct().collect()
            )
            manifest = {
                name: manifest.get(name)
                for name in (f"part={row.part}" for row in affected_partitions)
            }
        paths = [
            f"{self.folder(v)}/rows/{name}"
            for name, v in manifest.items()
            if v is not None
        ]
        if not paths:
            return create_small_df(self.spark, [], to_ddl(self.types))
        return self.spark.read.schema(to_ddl(self.types)).parquet(*paths)

    def read_latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read(self.latest_version())

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit a version that fully replaces the partitions in ``df``; no-op if it exists."""
        if self.has(version):
            return
        folder = self.folder(version)
        write_table(
            self._with_part(df.selectExpr(*self.types)), f"{folder}/rows", ["part"]
        )
        names = files.list_directory(self.spark, f"{folder}/rows")
        written_partitions = {
            name: version for name in names if name.startswith("part=")
        }
        manifest = json.dumps(self._manifest(version - 1) | written_partitions)
        files.write_small(self.spark, f"{folder}/manifest.json", manifest)
        self.seal(version)

    def _manifest(self, version: int | None) -> dict[str, int]:
        if version is None or version < 0:
            return {}
        return json.loads(
            files.read_small(self.spark, f"{self.folder(version)}/manifest.json")
        )


@dataclass(frozen=True)
class RangePartitionedTable(PartitionedTable):
    """A table with one row per employee, partitioned by ID ranges fixed at creation."""

    def create(self, df: DataFrame) -> None:
        """Write version 0 with roughly equal-sized range partitions; no-op if it exists."""
        if self.has(0):
            return
        target_ranges = math.ceil(df.count() / RANGE_ROWS.of(self.spark))
        n_ranges = min(target_ranges, MAX_SLICES.of(self.spark))
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        bounds = (
            df.approxQuantile(ID, quantiles, relativeError=0.25 / n_ranges)
            if quantiles
            else []
        )
        files.write_small(
            self.spark, self._cuts_path, json.dumps(sorted({0.0, *bounds}))
        )
        self.commit(df, 0)

    @property
    def _cuts_path(self) -> str:
        return f"{self.path}/cuts.json"

    def _with_part(self, df: DataFrame) -> DataFrame:
        bounds = json.loads(files.read_small(self.spark, self._cuts_path))
        bucketizer = Bucketizer(
            splits=[-math.inf, *bounds, math.inf], inputCol=ID, outputCol="part"
        )
        return bucketizer.transform(df).withColumn("part", col("part").cast("int"))


@dataclass(frozen=True)
class DatePartitionedTable(PartitionedTable):
    """A table partitioned by the date column named by ``day``."""

    day: str

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", nvl(unix_date(self.day), lit(0)))
