"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import ConfigurationError
from stayscope.sources import files
from stayscope.sources.artifacts import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Materializes a DataFrame and returns one backed by the stored data.
Materializer = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where the setting is absent, a checkpoint directory set on the context serves instead. Failing
    that, a local session gets a temporary folder; a cluster cannot use one, so it gets an error.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_dir
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    f"Set {CHECKPOINT_DIR} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="stayscope-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_checkpoint_dir(spark)}/stayscope/{name}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: str
) -> str:
    """Validate and return ``output_dir``, defaulting to a unique path in shared storage."""
    if output_dir is None:
        output_dir = make_unique_path(spark, job)
    elif files.is_subpath(spark, data_dir, output_dir):
        raise ConfigurationError(
            f"Output folder {output_dir} must not hold the input {data_dir}"
        )
    _log.info("%s writes to %s", job, output_dir)
    return str(output_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow or aggregated DataFrame to shared storage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a wide table as Parquet to allow column pruning and predicate pushdown."""
    return write_table(rows, make_unique_path(rows.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that works like ``stage``, but whose tables are deleted on exit.

    A materialized table no longer needs its shuffle files, so they are removed after each write.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with files.temporary_folder(
            spark, f"{get_checkpoint_dir(spark)}/stayscope"
        ) as folder:
            yield lambda rows: write_table(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
