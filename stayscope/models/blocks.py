"""Training data as cached numeric blocks for iterative learners.

Each pass computes partial aggregates per block for all fits that use it, and only the sums are
collected. Blocks are kept in an RDD because a pass takes milliseconds per block, far less than
query planning would. They can be recomputed from lineage at any time.
"""

from __future__ import annotations

import gc
import math
import os
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stayscope.models.learners import Learner
from stayscope.models.selections import Selection
from stayscope.schema import ID
from stayscope.sources.workspace import get_checkpoint_dir

# Maximum number of rows and values per block.
BLOCK_ROWS = 32_768
_BLOCK_VALUES = 2_000_000
_PARTITION_ROWS = 1_000_000
# Maximum number of task results merged at each node of the tree aggregation.
_FAN_IN = 64
_FROZEN = "STAYSCOPE_WORKER_FROZEN"
_WORKING_BYTES = 30 << 20

# Takes the training set index and a block's row keys, labels and features (one row per feature).
PrepareFn = Callable[[int, np.ndarray, np.ndarray, np.ndarray], Any]


@dataclass(frozen=True)
class TrainingSet:
    """Training rows of id, ``label`` and ``features`` of length ``width``, covering both classes.

    ``parts`` optionally describes the same rows as selections of tables other sets may share.
    ``flags`` holds the indices of features known to be binary (0 or 1).
    """

    rows: DataFrame
    width: int
    class_sizes: Mapping[int, int]
    parts: Sequence[Selection] = ()
    flags: Collection[int] = ()

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())


@dataclass(frozen=True)
class FitSpec:
    """A learner to fit on the training set at index ``set_no``, with its class weights."""

    set_no: int
    learner: Learner
    weights: tuple[float, float]


def build_block_rdd(sets: Sequence[TrainingSet], prepare: PrepareFn) -> RDD:
    """Build an RDD of (training set index, block) pairs, applying ``prepare`` to each block."""
    return deserialize_blocks(
        _serialize_blocks(sets, prepare),
        sum(training_set.n_rows for training_set in sets),
    )


def build_merged_block_rdd(sets: Sequence[TrainingSet], prepare: PrepareFn) -> RDD:
    """Like ``build_block_rdd``, but rebalance and merge blocks to just under ``2 * BLOCK_ROWS``.

    ``prepare`` must return compact arrays, each with the rows along its last axis.
    """
    blocks = rebalance_blocks(
        _serialize_blocks(sets, prepare), [training_set.n_rows for training_set in sets]
    )
    return blocks.mapPartitions(partial(_merge_blocks, 2 * BLOCK_ROWS - 1))


def _merge_blocks(n_rows: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
    buffers = {}
    for set_no, block in blocks:
        if set_no in buffers:
            block = [
                np.concatenate(pair, axis=-1) for pair in zip(buffers[set_no], block)
            ]
        if block[0].shape[-1] > n_rows:
            yield set_no, [values[..., :n_rows] for values in block]
            block = [values[..., n_rows:] for values in block]
        buffers[set_no] = block
    yield from buffers.items()


def _serialize_blocks(sets: Sequence[TrainingSet], prepare: PrepareFn) -> DataFrame:
    def serialize_set(set_no: int, training_set: TrainingSet) -> DataFrame:
        n_rows = max(1, min(BLOCK_ROWS, _BLOCK_VALUES // training_set.width))

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch(batches, n_rows):
                features = (
                    pc.list_flatten(batch["features"])
                    .to_numpy()
                    .reshape(len(batch), -1)
                )
                keys = batch["key"].to_numpy().view(np.uint64)
                labels = batch["label"].to_numpy()
                block = prepare(
                    set_no, keys, labels.astype(np.uint8), features.T.copy()
                )
                yield pa.record_batch({"block": [pickle.dumps((set_no, block))]})

        # Synthetic rows share the id of their source row, so the features are part of the key.
        keyed_df = training_set.rows.selectExpr(
            f"xxhash64({ID}, features) AS key", "label", "features"
        )
        return keyed_df.mapInArrow(serialize_batches, "block binary")

    return reduce(
        DataFrame.union,
        (serialize_set(*indexed_set) for indexed_set in enumerate(sets)),
    )


def deserialize_blocks(packed: DataFrame, n_rows: int) -> RDD:
    """Unpickle the ``block`` column, coalescing to as few partitions as will use every core."""
    n_cores = packed.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(n_rows / _PARTITION_ROWS))
    return packed.rdd.coalesce(n_tasks).map(lambda row: pickle.loads(row.block))


def rebalance_blocks(packed: DataFrame, set_sizes: Sequence[int]) -> RDD:
    """Like ``deserialize_blocks``, but repartition round-robin with equal task counts per core.

    Every pass waits for its slowest task, so shuffling once removes input file skew from all
    passes. A retried task must produce the same blocks, as a scan of materialized rows does.
    """
    n_cores = packed.sparkSession.sparkContext.defaultParallelism
    n_blocks = sum(math.ceil(n_rows / BLOCK_ROWS) for n_rows in set_sizes)
    n_tasks = min(
        n_blocks, n_cores * math.ceil(sum(set_sizes) / (n_cores * _PARTITION_ROWS))
    )
    round_robin_expr = f"spark_partition_id() + monotonically_increasing_id() % {2**33}"
    assigned_df = packed.selectExpr(
        "block", f"INT(({round_robin_expr}) % {n_tasks}) AS task_no"
    )
    return assigned_df.repartitionById(n_tasks, "task_no").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= n_rows:
            yield buffer[:n_rows]
            buffer = buffer[n_rows:]
    if buffer is not None and len(buffer):
        yield buffer


@contextmanager
def held(blocks: RDD) -> Iterator[RDD]:
    """Persist blocks on the executors for the duration of the context."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


@contextmanager
def stored(spark: SparkSession, blocks: RDD) -> Iterator[RDD]:
    """Like ``held``, but also checkpoint to shared storage, which pays off over hundreds of passes.

    Without the checkpoint, every task of every pass would include the upstream query plans.
    """
    get_checkpoint_dir(spark)
    with held(blocks):
        blocks.checkpoint()
        blocks.count()
        yield blocks


def sum_block_statistics(
    blocks: RDD, compute_stats: Callable[..., Iterable[tuple[int, np.ndarray]]]
) -> dict:
    """Sum the arrays yielded by ``compute_stats(set_no, block)`` by key, in a single pass."""

    def add_block(totals: dict, indexed_block: tuple) -> dict:
        tune_worker_for_short_tasks()
        return accumulate(totals, compute_stats(*indexed_block))

    def accumulate(totals: dict, pairs: Iterable[tuple[int, np.ndarray]]) -> dict:
        for key, values in pairs:
            totals[key] = (
                np.add(totals[key], values, dtype=float) if key in totals else values
            )
        return totals

    depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), _FAN_IN))
    return blocks.treeAggregate(
        {}, add_block, lambda acc, other: accumulate(acc, other.items()), depth
    )


def tune_worker_for_short_tasks() -> None:
    """Reduce GC and allocation overhead that would dominate a pass. Runs once per Python worker.

    The worker runs garbage collection after every task, so its imported modules are frozen to
    exclude them. The C allocator also returns freed arrays to the OS, causing page faults on the
    next block, until a larger allocation has been freed.
    """
    if _FROZEN not in os.environ:
        os.environ[_FROZEN] = "1"
        gc.freeze()
        np.empty(_WORKING_BYTES, np.uint8)


def draw_row_uniforms(
    keys: np.ndarray, seed: int, tree_indices: Sequence[int]
) -> np.ndarray:
    """Draw uniform values in [0, 1) with SplitMix64, shaped (trees, row keys)."""
    streams = np.array(tree_indices, np.uint64) + np.uint64((seed << 32) % 2**64)
    state = keys + streams[:, None] * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state >> 11).view(np.int64) / 2.0**53


def gather(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Return ``values[..., at]`` for valid indices; bounds checking would double the run time."""
    return values.take(at, axis=-1, mode="wrap")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 80)))
