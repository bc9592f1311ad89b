"""A skew-aware self-join on equal keys that never materializes the candidate pairs.

Rows that share a key form a cell, and each task verifies the pairs within its cells. A hot key is
hashed into blocks, and each pair of blocks forms its own cell. Any two rows with the same key
therefore share at least one cell, while cell size is limited to about two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from stayscope.operators.joins import KEY_ROW_BYTES, broadcast_if_small
from stayscope.sources.workspace import Materializer


def assign_cells(
    postings: DataFrame,
    id_col: str,
    key_sizes: DataFrame,
    block_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Explode each posting into one row per ``cell`` it belongs to, dropping ``key``.

    ``key_sizes`` has columns ``key`` and ``n_rows``, and may omit keys that fit in one block.
    ``id_col`` identifies a posting within its key.
    """
    n_blocks = ceil(col("n_rows") / block_rows).alias("n_blocks")
    hot_keys = materialize(
        key_sizes.filter(col("n_rows") > block_rows).select("key", n_blocks)
    )
    hot_keys = broadcast_if_small(hot_keys, hot_keys.count() * KEY_ROW_BYTES)
    with_block_counts = postings.join(hot_keys, "key", "left").fillna(1, "n_blocks")
    exploded = with_block_counts.withColumn(
        "other", explode(expr("sequence(0L, n_blocks - 1)"))
    )
    block_id = pmod(xxhash64(id_col), col("n_blocks"))
    cell_id = xxhash64("key", least(block_id, "other"), greatest(block_id, "other"))
    return exploded.withColumn("cell", cell_id).drop("key", "n_blocks", "other")


def map_cells(
    cells: DataFrame,
    sort_cols: Iterable[str],
    verify: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``verify`` to batches of complete cells, each sorted by ``sort_cols``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(verify, _rebatch_by_cell(batches))

    partitioned = cells.repartition("cell").sortWithinPartitions("cell", *sort_cols)
    return partitioned.mapInArrow(verify_partition, schema)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        cell_ids = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
        if last_cell_start:
            yield batch.slice(0, last_cell_start)
        pending = batch.slice(last_cell_start)
    if pending is not None:
        yield pending


def iter_candidate_pairs(
    batch: pa.RecordBatch, resolved: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (later, earlier) row indices of within-cell pairs, one earlier row per cell at a time.

    Rows that the caller flags in the ``resolved`` mask are no longer paired with earlier rows.
    """
    cell_ids = batch["cell"].to_numpy()
    later = np.arange(len(cell_ids))
    earlier = np.searchsorted(cell_ids, cell_ids)
    while True:
        active = earlier < later
        if resolved is not None:
            active &= ~resolved[later]
        later, earlier = later[active], earlier[active]
        if not len(later):
            return
        yield later, earlier
        earlier = earlier + 1
