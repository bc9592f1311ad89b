"""Helpers for reading tables as streams and running streaming queries."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stayscope.schema import TABLE_TYPES, to_ddl
from stayscope.sources import files
from stayscope.sources.partitioned import DatePartitionedTable
from stayscope.sources.tables import table_path
from stayscope.sources.workspace import scratch

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and deduplication options for a streaming query.

    By default the query processes all available data and stops. With an ``interval``, such as
    "1 minute", it polls for new files until stopped. Set ``expect_floods`` if the source may
    deliver a very large number of duplicates of one row.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None
    expect_floods: bool = False


def read_stream(
    spark: SparkSession, data_dir: str, name: str, options: StreamOptions
) -> DataFrame:
    """Read an input table's existing and new files as a stream with the declared schema."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"Input table '{name}'")
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        path = re.sub(r".$", r"[\g<0>]", path)
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    if options.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.max_files_per_batch)
    # A file that was moved in with an old modification time must not be skipped.
    return reader.option("maxFileAge", "36500d").parquet(path)


def deduplicate_by_key(df: DataFrame, key: str, options: StreamOptions) -> DataFrame:
    """Deduplicate on an integer ``key``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` does no map-side aggregation. With ``expect_floods``, each Arrow
    batch is deduplicated before the shuffle so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    input_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if options.expect_floods else df
    )
    return input_df.dropDuplicates([key])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store within this context, unless a provider is already configured.

    The default store keeps all state on the heap, which cannot hold one entry per request.
    """
    if spark.conf.get(_STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def run(writer: DataStreamWriter, folder: str, options: StreamOptions) -> None:
    """Start or resume a streaming query checkpointed under ``folder`` and await termination."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_daily_table(
    agg_df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    folder: str,
    name: str,
    options: StreamOptions,
) -> DataFrame:
    """Upsert a streaming aggregate into ``folder/name`` and return the latest version.

    Rows are matched on ``date_col`` and ``keys``. Each batch commits a version that rewrites only
    the affected date partitions.
    """
    table = DatePartitionedTable(
        agg_df.sparkSession, f"{folder}/{name}", dict(agg_df.dtypes), date_col
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with scratch(updates_df.sparkSession) as materialize:
            # Materialize even a replayed batch, because evaluating it commits the state store.
            updates_df = materialize(updates_df)
            existing_df = table.read(batch_id - 1, near=updates_df)
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key])
                for key in (date_col, *keys)
            ]
            merged_df = updates_df.unionByName(
                existing_df.join(updates_df, join_condition, "anti")
            )
            table.commit(merged_df.repartition(date_col), batch_id)

    run(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        options,
    )
    return table.read_latest()
