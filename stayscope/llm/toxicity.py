"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and ordinary text.

Each text is scored by its per-word log-likelihood ratio between the toxic and ordinary models.
Platt scaling, fitted on the labelled documents, converts that ratio to a probability.

All unigrams and bigrams are counted in both classes. With raw counts, sampling noise from the many
neutral n-grams would dominate the few informative ones. Each class's counts are therefore shrunk
towards the pooled counts, more strongly when there is less evidence that the classes differ. With
``rate`` as an n-gram's smoothed frequency in a class relative to its pooled frequency::

    P(word | previous) ~ (count(bigram) - DISCOUNT) * rate(bigram) + DISCOUNT * successors * P(word)
    P(word)            ~ continuations(word) * rate(word), or DISCOUNT if out of vocabulary (OOV)

The models are never collected or broadcast. They are stored as a sharded table of weights, whose
sum over a text's n-grams is its log-likelihood. N-grams and texts are keyed by 64-bit hashes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    exp,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from stayscope.llm.batches import iter_texts
from stayscope.llm.corpus import apply_decisions
from stayscope.llm.shards import (
    BLOCK_SCHEMA,
    Blocks,
    write_bucketed,
    partition_by_shard,
    concat_blocks,
    map_blocks,
    map_shards,
    run_starts,
    sum_by_key,
)
from stayscope.operators.joins import KEY_ROW_BYTES, fits_broadcast
from stayscope.settings import GROUP_ROWS
from stayscope.sources.files import temporary_folder
from stayscope.sources.workspace import (
    Materializer,
    make_unique_path,
    scratch,
    get_checkpoint_dir,
    stage,
)

THRESHOLD = 0.7
DISCOUNT = 0.75

_WORD_PATTERN = re.compile(r"\w+")
# Sentinel word hashes. (_ANY, word) identifies a unigram; (word, _ANY) is its backoff weight.
_ANY, _START = 0, 1
_BIGRAM_HASH_MULTIPLIER = 0x5851F42D4C957F2D
# Prior odds that an n-gram's frequency differs between the classes.
_PRIOR_ODDS = 0.001
# Log-likelihood ratios well above this many nats per word are compressed logarithmically.
_EVIDENCE_SCALE = 0.03
_NGRAM_BATCH_SIZE = 500_000
# Approximate bytes of training text per model row.
_BYTES_PER_ROW = 10
# Limit the number of scoring passes, since each one rereads the models.
_MOST_PASSES = 8
_LEAST_PASS_BYTES = 64 * 1024 * 1024
_CLASSES = (0, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and the calibration from scaled log-likelihood ratio to log-odds."""

    # Blocks of (key, ordinary weight, toxic weight minus ordinary weight).
    weights: DataFrame
    n_shards: int
    # Total size of the training texts.
    n_bytes: int
    # Log-probability of an OOV word, per class.
    unknown: tuple[float, float]
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit both models to all documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Null ids and other labels are ignored, conflicting labels resolve to toxic, and duplicate
    documents are all counted. If either class is missing, every text gets the same score: the
    smoothed fraction of toxic documents, or 0.5 if nothing is labelled.

    The models include every training unigram and bigram, and remain in shared storage.
    """
    with scratch(docs.sparkSession) as materialize:
        examples = _join_labels(docs, labels, materialize)
        model = _fit_language_models(examples)
        log_likelihoods = _compute_log_likelihoods(
            examples, model, model.n_bytes, materialize
        )
        scaled_ratio = F.round(_scaled_log_likelihood_ratio(), 2).alias("evidence")
        histogram = log_likelihoods.groupBy(scaled_ratio, "toxic").count().collect()
    slope, intercept = _fit_platt_scaling(np.array(histogram, float).reshape(-1, 3))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add both log-likelihoods per word, ``score`` (0 to 1) and ``predicted`` (at ``threshold``).

    Only ``text`` is used, without truncation: its n-gram counts are joined to the models. A text
    that is null or has no words gets log-likelihoods of 0 and is scored with a log ratio of 0.
    Duplicate rows are kept and get the same score. Other columns are preserved, and empty input
    returns an empty DataFrame.
    """
    with scratch(docs.sparkSession):
        log_likelihoods = _compute_log_likelihoods(
            docs, model, _count_text_bytes(docs), partial(stage, name="toxicity-fits")
        )
    score = 1 / (
        1 + exp(-(model.intercept + model.slope * _scaled_log_likelihood_ratio()))
    )
    return log_likelihoods.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _scaled_log_likelihood_ratio() -> Column:
    return asinh(
        expr("toxic_log_likelihood - ordinary_log_likelihood") / _EVIDENCE_SCALE
    )


def _join_labels(
    docs: DataFrame, labels: DataFrame, materialize: Materializer
) -> DataFrame:
    """Join texts to their labels, materializing the result if the join requires a shuffle."""
    valid_labels = labels.where("toxic IN (0, 1)").groupBy("doc_id")
    valid_labels = materialize(
        valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", "text")
    if fits_broadcast(valid_labels, valid_labels.count() * KEY_ROW_BYTES):
        return texts.join(broadcast(valid_labels), "doc_id").drop("doc_id")
    return materialize(texts.join(valid_labels, "doc_id").drop("doc_id"))


def _count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _ngram_key(previous: np.ndarray | int, words: np.ndarray | int) -> np.ndarray:
    return previous * _BIGRAM_HASH_MULTIPLIER + words


def _extract_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return (previous word, word) hash arrays for a text's bigrams, followed by its unigrams."""
    hashes = map(
        xxh3_64_intdigest, map(str.encode, _WORD_PATTERN.findall(text.lower()))
    )
    words = np.fromiter(hashes, np.uint64).view(np.int64)
    previous = np.concatenate([[_START], words])[:-1]
    return np.concatenate([previous, np.full_like(words, _ANY)]), np.concatenate(
        [words, words]
    )


def _concat_in_batches(blocks: Blocks) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive per-text blocks into batches small enough to sort in memory."""
    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += len(block[0])
        if n_rows >= _NGRAM_BATCH_SIZE:
            yield concat_blocks(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield concat_blocks(buffer)


def _fit_language_models(examples: DataFrame) -> ToxicityModel:
    """Fit both language models, sharding by bigram hash to avoid skew from frequent words."""
    spark = examples.sparkSession
    n_bytes = _count_text_bytes(examples)
    # Each text produces a partial sum per shard, so use no more shards than the models need.
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    n_shards = max(n_tasks, n_bytes // (_BYTES_PER_ROW * GROUP_ROWS.of(spark)))

    def collect_class_totals(
        block_fn: Callable[..., pa.RecordBatch], table: DataFrame
    ) -> np.ndarray:
        sums = (
            map_blocks(block_fn, table, "toxic long, n double")
            .groupBy("toxic")
            .sum("n")
        )
        class_totals = dict(sums.collect())
        return np.array([[class_totals.get(toxic, 0.0)] for toxic in _CLASSES])

    with scratch(spark) as materialize, temporary_folder(
        spark, get_checkpoint_dir(spark)
    ) as folder:
        counts = examples.mapInArrow(partial(_count_ngrams, n_shards), BLOCK_SCHEMA)
        counts = map_shards(
            lambda blocks: _aggregate_ngram_counts(n_shards, *concat_blocks(blocks)),
            counts,
        )
        counts = write_bucketed(counts, n_shards, f"{folder}/counts")
        n_words = collect_class_totals(_count_words_by_class, counts)
        shares = n_words / max(n_words.sum(), 1)
        word_stats = map_shards(
            _aggregate_word_stats,
            map_blocks(partial(_compute_partial_word_stats, n_shards), counts),
        )
        word_stats = write_bucketed(
            word_stats.repartition("shard"), n_shards, f"{folder}/words"
        )
        total = (
            collect_class_totals(
                partial(_sum_continuations, n_shards, shares), word_stats
            )
            + DISCOUNT
        )
        masses = map_shards(
            partial(_compute_word_masses, n_shards, shares, total), counts, word_stats
        )
        unigram_weights = materialize(
            map_shards(partial(_compute_unigram_weights, n_shards), masses).repartition(
                "shard"
            )
        )
        bigram_weights = map_shards(
            partial(_compute_bigram_weights, n_shards, shares, total),
            counts,
            word_stats,
        )
        weights = bigram_weights.union(unigram_weights)
        weights = write_bucketed(
            weights, n_shards, make_unique_path(spark, "toxicity-weights")
        )
    oov_log_probs = np.log(DISCOUNT / total).ravel().tolist()
    return ToxicityModel(weights, n_shards, n_bytes, tuple(oov_log_probs))


def _count_ngrams(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of previous word, word, and per-class term and document frequencies."""

    def iter_text_blocks() -> Blocks:
        for batch in batches:
            for text, label in zip(
                iter_texts(batch["text"]), batch["toxic"].to_pylist(), strict=True
            ):
                previous, words = _extract_ngrams(text)
                indices, (term_freqs,) = sum_by_key(
                    _ngram_key(previous, words), np.ones_like(words)
                )
                yield [
                    previous[indices],
                    words[indices],
                    term_freqs,
                    np.full(len(indices), label, np.int8),
                ]

    for previous, words, term_freqs, label in _concat_in_batches(iter_text_blocks()):
        doc_freqs = [(label == toxic).astype(np.int64) for toxic in _CLASSES]
        yield _aggregate_ngram_counts(
            n_shards,
            previous,
            words,
            *(term_freqs * in_class for in_class in doc_freqs),
            *doc_freqs,
        )


def _aggregate_ngram_counts(
    n_shards: int, previous: np.ndarray, words: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    keys = _ngram_key(previous, words)
    indices, sums = sum_by_key(keys, *counts)
    # Sort by previous word for better compression.
    order = np.argsort(previous[indices])
    indices = indices[order]
    return partition_by_shard(
        keys[indices] % n_shards,
        previous[indices],
        words[indices],
        *(n[order] for n in sums),
    )


def _sum_by_class(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"toxic": np.array(_CLASSES), "n": values.sum(axis=1, dtype=float)}
    )


def _count_words_by_class(_shard: int, counted: list[np.ndarray]) -> pa.RecordBatch:
    previous, _, *counts = counted
    return _sum_by_class(np.stack(counts[:2]) * (previous == _ANY))


def _compute_partial_word_stats(
    n_shards: int, shard: int, counted: list[np.ndarray]
) -> pa.RecordBatch:
    """Compute partial unigram, continuation and successor counts for each word in a shard."""
    previous, words, *counts = counted
    is_bigram = previous != _ANY
    all_words = np.concatenate([words, previous[is_bigram]])
    word_stats = [*(n * ~is_bigram for n in counts), is_bigram.astype(np.int64)]
    successors = (np.arange(len(all_words)) >= len(words)).astype(np.int64)
    indices, sums = sum_by_key(
        all_words, *(np.pad(n, (0, is_bigram.sum())) for n in word_stats), successors
    )
    return partition_by_shard(
        all_words[indices] % n_shards,
        np.full(len(indices), shard),
        all_words[indices],
        *sums,
    )


def _aggregate_word_stats(mentions: Blocks) -> pa.RecordBatch:
    """Sum each word's partial counts and route the totals back to every shard that contains it."""
    source_shards, words, *counts = concat_blocks(mentions)
    indices, sums = sum_by_key(words, *counts)
    group_indices = np.searchsorted(words[indices], words)
    return partition_by_shard(source_shards, words, *(n[group_indices] for n in sums))


def _compute_relative_rates(
    counts: list[np.ndarray], shares: np.ndarray, prior_rates: np.ndarray | float
) -> np.ndarray:
    """Return each n-gram's class-to-pooled frequency ratios, shrunk towards ``prior_rates``."""
    term_freqs = np.stack(counts[:2])
    doc_freqs = np.stack(counts[2:])
    if not shares.all():
        return np.ones(term_freqs.shape)
    # Clamp to 1 because the start-of-text sentinel has no counts of its own.
    n_occurrences, n_docs = (
        np.maximum(n.sum(axis=0), 1) for n in (term_freqs, doc_freqs)
    )
    scaled_counts = (
        np.maximum(term_freqs - DISCOUNT, 0) / shares
        + DISCOUNT * (term_freqs > 0).sum(axis=0) * prior_rates
    )
    # Posterior probability that the classes differ: Schwarz (BIC) approximation on document counts.
    gain = (doc_freqs * np.log(np.maximum(doc_freqs, 1) / (n_docs * shares))).sum(
        axis=0
    )
    posterior = (1 + np.tanh((gain + np.log(_PRIOR_ODDS / np.sqrt(n_docs))) / 2)) / 2
    return posterior * scaled_counts / n_occurrences + (1 - posterior) * prior_rates


def _sum_continuations(
    n_shards: int, shares: np.ndarray, shard: int, totals: list[np.ndarray]
) -> pa.RecordBatch:
    words, *counts, continuations, _ = totals
    return _sum_by_class(
        continuations
        * _compute_relative_rates(counts, shares, 1.0)
        * (words % n_shards == shard)
    )


def _smooth_counts(
    shares: np.ndarray, total: np.ndarray, counted: Blocks, totals: Blocks
) -> tuple[np.ndarray, ...]:
    """Smooth the n-gram counts of one shard.

    Return the previous word, the word, the previous word's successor count, and the per-class
    smoothed count and P(word).
    """
    previous, words, *counts = concat_blocks(counted)
    vocab, *word_counts, continuations, successors = concat_blocks(totals)
    get_indices = pd.Index(vocab).get_indexer
    indices = get_indices(words)
    word_rates = _compute_relative_rates(word_counts, shares, 1.0)[:, indices]
    smoothed_counts = (counts[0] + counts[1] - DISCOUNT) * _compute_relative_rates(
        counts, shares, word_rates
    )
    return (
        previous,
        words,
        successors[get_indices(previous)],
        smoothed_counts,
        continuations[indices] * word_rates / total,
    )


def _compute_bigram_weights(
    n_shards: int,
    shares: np.ndarray,
    total: np.ndarray,
    counted: Blocks,
    totals: Blocks,
) -> pa.RecordBatch:
    """Compute the log ratio of each bigram's probability to its backoff probability."""
    previous, words, successors, smoothed_counts, unigram_probs = _smooth_counts(
        shares, total, counted, totals
    )
    is_bigram = previous != _ANY
    ratios = smoothed_counts[:, is_bigram] / (
        DISCOUNT * successors[is_bigram] * unigram_probs[:, is_bigram]
    )
    return _partition_weights(
        n_shards, _ngram_key(previous, words)[is_bigram], np.log1p(ratios)
    )


def _compute_word_masses(
    n_shards: int,
    shares: np.ndarray,
    total: np.ndarray,
    counted: Blocks,
    totals: Blocks,
) -> pa.RecordBatch:
    """Compute each word's successor count, smoothed bigram count total, and P(word) / P(OOV)."""
    previous, words, _, smoothed_counts, unigram_probs = _smooth_counts(
        shares, total, counted, totals
    )
    is_bigram = previous != _ANY
    words = np.where(is_bigram, previous, words)
    ratios = unigram_probs * total / DISCOUNT
    indices, sums = sum_by_key(
        words,
        is_bigram.astype(np.int64),
        *(smoothed_counts * is_bigram),
        *(ratios * ~is_bigram),
    )
    return partition_by_shard(words[indices] % n_shards, words[indices], *sums)


def _compute_unigram_weights(n_shards: int, masses: Blocks) -> pa.RecordBatch:
    """Compute unigram and backoff weights.

    A unigram's weight includes its backoff, since every word but a text's last has a successor.
    """
    words, *partial_sums = concat_blocks(masses)
    indices, (successors, *sums) = sum_by_key(words, *partial_sums)
    words = words[indices]
    smoothed_counts = np.stack(sums[:2])
    ratios = np.stack(sums[2:])
    backoff = -np.log1p(smoothed_counts / (DISCOUNT * np.maximum(successors, 1)))
    is_word = words != _START
    keys = np.concatenate([_ngram_key(_ANY, words[is_word]), _ngram_key(words, _ANY)])
    return _partition_weights(
        n_shards,
        keys,
        np.hstack([np.log(ratios[:, is_word]) + backoff[:, is_word], backoff]),
    )


def _partition_weights(
    n_shards: int, keys: np.ndarray, weights_by_class: np.ndarray
) -> pa.RecordBatch:
    ordinary, toxic = weights_by_class
    return partition_by_shard(
        keys % n_shards, keys, *np.array([ordinary, toxic - ordinary], np.float32)
    )


def _compute_log_likelihoods(
    docs: DataFrame, model: ToxicityModel, n_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add per-word log-likelihoods, joining large inputs in passes to bound shuffle disk usage."""
    pass_bytes = max(model.n_bytes / 2, _LEAST_PASS_BYTES)
    n_passes = min(max(math.ceil(n_bytes / pass_bytes), 1), _MOST_PASSES)
    texts = docs.select(xxhash64("text").alias("text_hash"), "text")

    def run_pass(pass_no: int) -> DataFrame:
        pass_texts = texts.where(pmod("text_hash", lit(n_passes)) == pass_no)
        terms = pass_texts.mapInArrow(
            partial(_extract_terms, model.n_shards), BLOCK_SCHEMA
        )
        sums = map_shards(
            partial(_sum_weighted_terms, model.n_shards), model.weights, terms
        )
        return materialize(
            map_shards(
                _average_log_likelihoods,
                sums,
                schema="text_hash long, ordinary double, added double",
            )
        )

    def build_columns(means: Column) -> dict[str, Column]:
        ordinary, toxic = (
            means["ordinary"] + oov_log_prob for oov_log_prob in model.unknown
        )
        return {
            "toxic_log_likelihood": coalesce(toxic + means["added"], lit(0.0)),
            "ordinary_log_likelihood": coalesce(ordinary, lit(0.0)),
        }

    log_likelihoods = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    return apply_decisions(docs, xxhash64("text"), log_likelihoods, build_columns)


def _extract_terms(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of text hash, n-gram key, and the count that multiplies the key's weight."""

    def iter_text_blocks() -> Blocks:
        for batch in batches:
            hashes = batch["text_hash"].to_pylist()
            for text, text_hash in zip(iter_texts(batch["text"]), hashes, strict=True):
                previous, words = _extract_ngrams(text)
                if len(words):
                    keys, counts = np.unique(
                        _ngram_key(previous, words), return_counts=True
                    )
                    # Add the start sentinel's backoff weight and subtract the last word's.
                    keys = np.concatenate(
                        [keys, _ngram_key(np.array([_START, words[-1]]), _ANY)]
                    )
                    counts = np.concatenate([counts, [1, -1]], dtype=np.int32)
                    yield [np.full(len(keys), text_hash), keys, counts]

    for hashes, keys, counts in _concat_in_batches(iter_text_blocks()):
        yield partition_by_shard(keys % n_shards, hashes, keys, counts)


def _sum_weighted_terms(
    n_shards: int, weights: Blocks, terms: Blocks
) -> pa.RecordBatch:
    """Compute each text's partial sums of term counts and weights within one shard."""
    # Missing keys get index -1, so append a zero-weight row.
    default_row = [np.array([_ngram_key(_ANY, _ANY)]), np.zeros(1), np.zeros(1)]
    model_keys, ordinary, toxic_delta = concat_blocks([*weights, default_row])
    get_indices = pd.Index(model_keys).get_indexer
    sums = [[model_keys[:0], model_keys[:0], ordinary[:0], toxic_delta[:0]]]
    for hashes, keys, counts in terms:
        indices, starts = get_indices(keys), run_starts(hashes)
        columns = counts, counts * ordinary[indices], counts * toxic_delta[indices]
        sums.append(
            [hashes[starts], *(np.add.reduceat(column, starts) for column in columns)]
        )
    hashes, *columns = concat_blocks(sums)
    # Drop the low hash bits: they selected the pass, so reusing them would leave shards empty.
    return partition_by_shard(hashes // _MOST_PASSES % n_shards, hashes, *columns)


def _average_log_likelihoods(sums: Blocks) -> pa.RecordBatch:
    hashes, *partial_sums = concat_blocks(sums)
    indices, (counts, ordinary, toxic_delta) = sum_by_key(hashes, *partial_sums)
    # Each word was counted twice: as a unigram and as the second word of a bigram.
    means = {"ordinary": 2 * ordinary / counts, "added": 2 * toxic_delta / counts}
    return pa.record_batch({"text_hash": hashes[indices], **means})


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept to (scaled ratio, label, count) rows with Platt's label smoothing."""
    scaled_ratio, toxic, counts = histogram.T
    n_toxic = counts @ toxic
    n_ordinary = counts @ (1 - toxic)
    target = np.where(toxic == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    inputs = np.stack([scaled_ratio, np.ones_like(scaled_ratio)], axis=1)
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(100):
        probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = inputs.T @ (counts * (target - probs)) - ridge * coefficients
        hessian = (inputs.T * counts * probs * (1 - probs)) @ inputs + ridge * np.eye(2)
        coefficients += np.linalg.solve(hessian, gradient) / 2
    return float(coefficients[0]), float(coefficients[1])
