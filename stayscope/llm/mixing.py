"""Weighted source mixing by deterministic hash-based sampling.

Each source meets its target with a number of full epochs plus the documents whose hash is below a
threshold. The threshold comes from a histogram of sizes by source and hash prefix. Only the bucket
in which the budget is exhausted is refined with further hash bits, until one document remains. The
corpus is then filtered without being sorted or shuffled. Partial aggregation before the histogram
shuffle handles skew, such as one source holding a third of all rows.

All budgets use the same hashes, so the mix for a smaller budget is a subset of a larger one.
This module uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    nvl,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stayscope.errors import ConfigurationError, TooLargeError
from stayscope.llm.corpus import WORD_PATTERN, unique_column_name, apply_decisions
from stayscope.schema import SEED
from stayscope.settings import PARAMETER_ROWS
from stayscope.sources.tables import create_small_df
from stayscope.sources.workspace import Materializer, scratch, stage

MAX_EPOCHS = 3

# Either a mapping by source name (unlisted sources get 0), or a sequence assigned round-robin to
# the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10
_PRECEDING_ROWS = Window.unboundedPreceding, -1


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").alias("source"))


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


def measure_documents(
    docs: DataFrame, size: Column | None = None, seed: int = SEED
) -> DataFrame:
    """Return each document's id, source key, size and sampling hash for ``plan_mix``.

    ``size`` defaults to the word count; null sizes become 0.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    return docs.select(
        "doc_id",
        _source_join_key().alias("origin"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        _sample_hash(seed).alias("draw"),
    )


def plan_mix(
    doc_sizes_df: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return ``source_size``, ``target``, full ``epochs`` and ``threshold`` per source and budget.

    A budget is a multiple of the corpus size, allocated by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by
    weight. The sampled size is within half a document of the target. ``doc_sizes_df`` is scanned
    three times, so it should be materialised.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise ConfigurationError(
            "Give weights and budgets; they and max_epochs cannot be negative"
        )
    spark = doc_sizes_df.sparkSession
    with scratch(spark) as materialize:
        sources_df = materialize(
            doc_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        # This limit bounds the size of every window over the sources and every plan broadcast.
        if sources_df.count() * len(budgets) > PARAMETER_ROWS.of(spark):
            raise TooLargeError(
                f"Too many sources and budgets; raise {PARAMETER_ROWS.key}"
            )
        targets_df = materialize(
            _allocate_budgets(
                _with_source_weights(sources_df, weights), budgets, max_epochs
            )
        )
        thresholds_df = _compute_sampling_thresholds(
            doc_sizes_df, targets_df, materialize
        )
        plan_df = targets_df.join(thresholds_df, ["origin", "budget"], "left").fillna(
            0, "threshold"
        )
        return stage(plan_df.drop("wanted"), "mix-plan")


def build_mix_report(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Report how ``mix_sources`` samples each row, including the rows it drops.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (the total
    size across all copies), the number of ``copies``, and ``source``.
    """
    doc_sizes_df = stage(measure_documents(docs, size, seed), "mix-sizes")
    plan_df = broadcast(plan_mix(doc_sizes_df, weights, [budget], max_epochs))
    n_copies = _copy_count(col("epochs"), col("threshold"), col("draw"))
    return doc_sizes_df.join(plan_df, "origin").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_copies * col("size")).alias("taken"),
        n_copies.alias("copies"),
        "origin.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Resample the corpus according to ``plan_mix``, numbering copies with a zero-based ``epoch``.

    Documents are never truncated. Null is treated as a separate source. Null and empty texts have
    size 0 and are still sampled by hash. Rows with the same id and text are each counted and get
    the same number of copies. Other columns pass through; empty input produces empty output. The
    result depends on ``seed`` but not on the partitioning.
    """
    with scratch(docs.sparkSession) as materialize:
        plan_df = plan_mix(
            materialize(measure_documents(docs, size, seed)),
            weights,
            [budget],
            max_epochs,
        )
    copies_col = unique_column_name(docs, "copies")
    with_copies_df = apply_decisions(
        docs,
        _source_join_key(),
        broadcast(plan_df),
        lambda plan: {
            copies_col: _copy_count(
                plan["epochs"], plan["threshold"], _sample_hash(seed)
            )
        },
    )
    epochs = when(col(copies_col) > 0, sequence(lit(0), col(copies_col) - 1))
    return with_copies_df.withColumn("epoch", explode(epochs)).drop(copies_col)


def _copy_count(epochs: Column, threshold: Column, sample_hash: Column) -> Column:
    return epochs + (sample_hash < threshold).cast("int")


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = ((source, float(weight)) for source, weight in weights.items())
        weights_df = create_small_df(
            sources_df.sparkSession, rows, "source string, weight double"
        )
        weights_df = weights_df.select(_source_join_key().alias("origin"), "weight")
        return sources_df.join(weights_df, "origin", "left").fillna(0, "weight")
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1
    weight_array = lit([float(weight) for weight in weights])
    return sources_df.withColumn("weight", weight_array[source_idx % len(weights)])


def _allocate_budgets(
    sources_df: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate each budget by weighted water-filling, up to each source's size cap.

    Sources saturate in ascending order of cap / weight. For each source, assuming all preceding
    ones are saturated gives a candidate level (size per unit weight) for the rest. The actual
    level is the maximum of these candidates.
    """
    budget = explode(lit(sorted({float(budget) for budget in budgets})))
    source_budgets_df = sources_df.withColumn("budget", budget)
    size_cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(try_divide(size_cap, "weight"), "origin")
    saturated_size = nvl(
        F.sum(size_cap).over(saturation_window.rowsBetween(*_PRECEDING_ROWS)), lit(0)
    )
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = try_divide(
        col("budget") * F.sum("source_size").over(budget_window) - saturated_size,
        remaining_weight,
    )
    target = least(
        size_cap.cast("double"), col("weight") * F.max("level").over(budget_window)
    )
    targets_df = source_budgets_df.withColumn("level", level).withColumn(
        "target", target
    )
    return targets_df.selectExpr(
        "origin",
        "budget",
        "source_size",
        "target",
        "INT(nvl(floor(try_divide(target, source_size)), 0)) AS epochs",
        "target - epochs * source_size AS wanted",
    )


def _compute_sampling_thresholds(
    doc_sizes_df: DataFrame, targets_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Find the hash threshold per source and budget whose sampled size is closest to ``wanted``."""
    unmet_targets_df = targets_df.filter("wanted > 0")
    boundaries_df = unmet_targets_df.selectExpr(
        "origin", "budget", "0L AS prefix", "wanted"
    )
    preceding_window = (
        Window.partitionBy("origin", "budget")
        .orderBy("bucket")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    candidates_df = doc_sizes_df
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed_df = candidates_df.withColumn("bucket", shiftright("draw", shift))
        histogram_df = bucketed_df.groupBy("origin", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        refined_df = histogram_df.withColumn(
            "prefix", shiftright("bucket", _BUCKET_BITS)
        ).join(
            broadcast(boundaries_df.select("origin", "budget", "prefix", "wanted")),
            ["origin", "prefix"],
        )
        remaining_size = col("wanted") - nvl(
            F.sum("size").over(preceding_window), lit(0)
        )
        cutoff_buckets_df = refined_df.withColumn("wanted", remaining_size).filter(
            "wanted > 0 AND wanted <= size"
        )
        boundaries_df = materialize(
            cutoff_buckets_df.withColumn("prefix", col("bucket"))
        )
        if boundaries_df.filter("low < high").isEmpty():
            break
        boundary_keys_df = broadcast(boundaries_df.select("origin", "bucket"))
        candidates_df = materialize(
            bucketed_df.join(boundary_keys_df, ["origin", "bucket"], "semi")
        )
    return boundaries_df.selectExpr(
        "origin", "budget", "low + INT(2 * wanted >= size) AS threshold"
    )
