"""Running totals and ranks over groups that may be too large for a single task.

A window function sorts each group in a single task, so these operators check group sizes first.
Small groups use a plain window. Large ones are split into contiguous buckets along the sort order;
each bucket is summed independently and then offset by the total of the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, struct

from stayscope.settings import GROUP_ROWS, MAX_SLICES
from stayscope.sources.workspace import checkpoint

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def compute_bucket_count(spark: SparkSession, max_group_size: int, n_rows: int) -> int:
    """Return the bucket count for ``n_rows``, or 1 if the largest group fits in one task."""
    rows_per_task = GROUP_ROWS.of(spark)
    if max_group_size <= rows_per_task:
        return 1
    n_buckets = max(
        math.ceil(n_rows / rows_per_task), 2 * spark.sparkContext.defaultParallelism
    )
    return min(n_buckets, MAX_SLICES.of(spark))


def measure_bucket_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Count the rows per group in ``df`` and return the number of buckets needed."""
    max_group_size, n_rows = (
        df.groupBy(*keys).count().selectExpr("max(count)", "sum(count)").first()
    )
    return compute_bucket_count(df.sparkSession, max_group_size or 0, n_rows or 0)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<measure>`` (including the current row) and ``total_<measure>`` per group.

    Intended for aggregated rows with no ties on ``order_by`` within a group. The input is
    checkpointed, so its source table is scanned only once.
    """
    df = checkpoint(df)
    n_buckets = measure_bucket_count(df, keys)
    if n_buckets == 1:
        return window_totals(df, keys, order_by, measures)
    partitioned_df = df.repartitionByRange(n_buckets, *keys, *order_by)
    # Range boundaries are sampled, so checkpoint to keep each row's bucket assignment stable.
    bucketed_df = checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
    return bucketed_totals(bucketed_df, keys, col("_range"), order_by, measures).drop(
        "_range"
    )


def window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups known to be small."""
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "running": group_window.rowsBetween(_FIRST, 0),
        "total": group_window.rowsBetween(_FIRST, _LAST),
    }
    return df.withColumns(
        {
            f"{prefix}_{m}": F.sum(m).over(frame)
            for m in measures
            for prefix, frame in frames.items()
        }
    )


def bucketed_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_id: Column,
    order_by: Sequence[Column],
    measures: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` in buckets.

    ``bucket_id`` must be deterministic and non-decreasing along ``order_by``.
    """
    # A single struct key makes the join null-safe and lets the join and window share a shuffle.
    df = df.withColumn("_slice", struct(*keys, bucket_id.cast("int").alias("_no")))
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._no"
    )
    preceding_frame = group_window.rowsBetween(_FIRST, -1)
    full_frame = group_window.rowsBetween(_FIRST, _LAST)
    offsets = (
        df.groupBy("_slice")
        .agg(*(F.sum(m).alias(m) for m in measures))
        .select(
            "_slice",
            *(
                coalesce(F.sum(m).over(preceding_frame), lit(0)).alias(f"_before_{m}")
                for m in measures
            ),
            *(F.sum(m).over(full_frame).alias(f"total_{m}") for m in measures),
        )
    )
    bucket_window = (
        Window.partitionBy("_slice").orderBy(*order_by).rowsBetween(_FIRST, 0)
    )
    running_sums = {
        f"running_{m}": col(f"_before_{m}") + F.sum(m).over(bucket_window)
        for m in measures
    }
    temp_columns = ["_slice", *(f"_before_{m}" for m in measures)]
    return df.join(offsets, "_slice").withColumns(running_sums).drop(*temp_columns)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    total_columns: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, and ``total_<column>`` for each of ``total_columns``."""
    cumulative_df = running_totals(
        df.withColumn("_one", lit(1)), keys, order_by, ["_one", *total_columns]
    )
    temp_columns = [
        "_one",
        "running__one",
        "total__one",
        *(f"running_{column}" for column in total_columns),
    ]
    return cumulative_df.withColumn(name, expr("INT(running__one)")).drop(*temp_columns)
