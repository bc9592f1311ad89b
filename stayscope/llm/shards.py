"""Helpers to shard large numeric tables and shuffle them as compressed blocks instead of rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "shard long, types string, n_rows long, packed binary"

# Decompressed blocks, each a list of column arrays.
Blocks = Iterable[list[np.ndarray]]


def partition_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack ``columns`` into one compressed block per shard id, preserving row order within each."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids, columns = shard_ids[order], [
        _downcast_integers(column)[order] for column in columns
    ]
    starts = run_starts(shard_ids)
    ends = np.append(starts, len(shard_ids))[1:]
    payloads = (
        b"".join(column[rows] for column in columns)
        for rows in map(slice, starts, ends)
    )
    dtypes = "".join(column.dtype.char for column in columns)
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "types": pa.array([dtypes] * len(starts), pa.string()),
            "n_rows": ends - starts,
            "packed": pa.array(
                [pa.compress(payload, "zstd", True) for payload in payloads],
                pa.binary(),
            ),
        }
    )


def _downcast_integers(column: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest dtype that fits; they are read back as int64."""
    if column.dtype.kind != "i":
        return column
    return column.astype(
        np.min_scalar_type(min(column.min(initial=0), ~column.max(initial=0)))
    )


def iter_blocks(blocks: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    layouts = zip(
        blocks["types"].to_pylist(), blocks["n_rows"].to_pylist(), strict=True
    )
    for (dtypes, n_rows), compressed in zip(layouts, blocks["packed"], strict=True):
        *offsets, n_bytes = np.cumsum(
            [0, *(np.dtype(dtype).itemsize * n_rows for dtype in dtypes)]
        )
        data = pa.decompress(compressed.as_buffer(), n_bytes, "zstd", True)
        columns = (
            np.frombuffer(data, dtype, n_rows, offsets[i])
            for i, dtype in enumerate(dtypes)
        )
        yield [
            column.astype(np.int64) if column.dtype.kind == "i" else column
            for column in columns
        ]


def concat_blocks(blocks: Blocks) -> list[np.ndarray]:
    return [np.concatenate(chunks) for chunks in zip(*blocks, strict=True)]


def map_blocks(
    func: Callable[..., pa.RecordBatch], df: DataFrame, schema: str = BLOCK_SCHEMA
) -> DataFrame:
    """Apply ``func(shard, columns)`` to each block without a shuffle."""

    def apply_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, batch["shard"].to_pylist(), iter_blocks(batch))

    return df.mapInArrow(apply_to_blocks, schema)


def map_shards(
    func: Callable[..., pa.RecordBatch],
    df: DataFrame,
    other_df: DataFrame | None = None,
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each shard's ``Blocks``, cogrouped with ``other_df`` if provided."""

    def apply_to_group(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(iter_blocks(blocks))])

    def apply_to_cogroup(blocks: pa.Table, other_blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [func(iter_blocks(blocks), iter_blocks(other_blocks))]
        )

    if other_df is None:
        return df.groupBy("shard").applyInArrow(apply_to_group, schema)
    return (
        df.groupBy("shard")
        .cogroup(other_df.groupBy("shard"))
        .applyInArrow(apply_to_cogroup, schema)
    )


def write_bucketed(df: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Write blocks to a new ``path``, bucketed by shard so that ``map_shards`` avoids a shuffle."""
    spark = df.sparkSession
    table_name = f"stayscope_shards_{uuid.uuid4().hex}"
    n_buckets = min(
        n_shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    df.write.bucketBy(n_buckets, "shard").saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        # Drops only the catalog entry: the table is external and the plan has resolved its files.
        spark.sql(f"DROP TABLE {table_name}")


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=~values[:1]))


def sum_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a representative row index and the column sums for each key, in ascending key order."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return order[starts], [np.add.reduceat(column[order], starts) for column in columns]
