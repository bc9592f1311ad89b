"""Joins and upserts that handle skewed keys and tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
)

from stayscope.schema import SEED
from stayscope.settings import BROADCAST_BYTES, GROUP_ROWS
from stayscope.sources.workspace import checkpoint

# Estimated size of a row with a few numeric columns in a broadcast hash table.
KEY_ROW_BYTES = 64

_SAMPLED_ROWS_PER_TASK = 100


def fits_broadcast(df: DataFrame, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size allows; otherwise leave ``df`` to be shuffled."""
    return broadcast(df) if fits_broadcast(df, n_bytes) else df


def join_skewed(
    fact_df: DataFrame, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner-join a scanned fact table to a dimension table, salting any skewed keys.

    Hot keys are detected by sampling. Their fact rows are salted by input partition ID, and their
    dimension rows are replicated for every salt. Sampling never affects the result.
    """
    rows_per_task = GROUP_ROWS.of(fact_df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    sample_counts = (
        fact_df.select(join_key).sample(fraction, SEED).groupBy(join_key).count()
    )
    salt_counts = sample_counts.selectExpr(
        join_key, f"INT(ceil(count / {fraction * rows_per_task})) AS _n_salts"
    )
    hot_keys = checkpoint(salt_counts.filter("_n_salts > 1"))
    n_hot_keys = hot_keys.count()
    if n_hot_keys == 0:
        return fact_df.join(dimension_df, join_key)
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys * KEY_ROW_BYTES)
    n_salts = coalesce("_n_salts", lit(1))
    tagged_df = fact_df.withColumn("_salt", spark_partition_id()).join(
        hot_keys, join_key, "left"
    )
    salted_df = tagged_df.withColumn("_salt", col("_salt") % n_salts)
    replicated_df = dimension_df.join(hot_keys, join_key, "left").select(
        *dimension_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt", "_n_salts")


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the highest ``version``; a null version counts as oldest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before
    the shuffle.
    """
    value_columns = [name for name in df.columns if name != key]
    latest = max_by(struct(*value_columns), struct(version))
    return df.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


def merge_rows(
    stored_df: DataFrame,
    updates_df: DataFrame,
    n_updates: int,
    key: str,
    merge_exprs: Mapping[str, str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``stored_df``; both must have one row per ``key``.

    ``merge_exprs`` maps every non-key stored column to its value for an updated or inserted row,
    as SQL over the aliases ``stored`` (null on insert) and ``update``. Rows without an update are
    unchanged. If the update keys can be broadcast, those rows are only filtered, never shuffled.
    """
    columns = [
        (
            key
            if name == key
            else f"IF(update._sent, {merge_exprs[name]}, stored.{name}) AS {name}"
        )
        for name in stored_df.columns
    ]
    flagged_updates = updates_df.withColumn("_sent", lit(True)).alias("update")

    def upsert_into(df: DataFrame) -> DataFrame:
        return (
            df.alias("stored").join(flagged_updates, key, "full").selectExpr(*columns)
        )

    if not fits_broadcast(updates_df, n_updates * KEY_ROW_BYTES):
        return upsert_into(stored_df)
    update_keys = broadcast(updates_df.select(key))
    return stored_df.join(update_keys, key, "anti").unionByName(
        upsert_into(stored_df.join(update_keys, key, "semi"))
    )
