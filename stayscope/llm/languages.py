"""Language identification for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams. A document is a mixture
in which each word comes from one language, or from a uniform background component that absorbs
unknown scripts and noise. Expectation-maximisation (EM) estimates the mixture weights. Languages
are then selected greedily by descending weight while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from stayscope.errors import TooLargeError
from stayscope.llm.batches import iter_chunks, to_code_points, iter_texts, map_texts
from stayscope.llm.corpus import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 128
MIN_SCORE = 0.3

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_N_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Probability mass per language that is spread uniformly over all n-grams, including unseen ones.
_SMOOTHING_MASS = 0.02
# Cap on the log-likelihood ratio that one word can contribute against a language, in nats.
_MAX_WORD_EVIDENCE = 30.0
_EM_STEPS, _EM_TOLERANCE = 50, 1e-3

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities by n-gram bucket (rows) and language (columns, background last)."""

    names: tuple[str, ...]
    log_probs: np.ndarray


@dataclass(frozen=True)
class LanguagePenalty:
    """Log-likelihood gain required to add another language to a document of a given word count."""

    per_log_word: float = 1.0
    per_word: float = 0.05

    def of(self, n_words: int) -> float:
        return self.per_log_word * np.log1p(n_words) + self.per_word * n_words


def fit_language_profiles(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit one profile per ``lang`` from the n-gram counts of each full ``text``.

    Rows with a null in either column are ignored; duplicate rows are each counted. Profiles use
    1 MiB per language regardless of corpus size. Raises ``TooLargeError`` if there are more than
    ``max_languages`` languages.
    """
    labelled_df = docs.select("lang", "text").filter("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise TooLargeError(f"More than {max_languages} languages; raise max_languages")
    count_ngrams = partial(_count_ngrams, _build_word_character_mask())
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, bucket int, n bigint"
    )
    counts_table = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    names = sorted(counts_table["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        counts_table["lang"], pa.array(names, pa.string())
    ).to_numpy()
    counts = np.zeros((_N_BUCKETS, len(names) + 1))
    counts[counts_table["bucket"].to_numpy(), lang_indices] = counts_table[
        "n"
    ].to_numpy()
    counts[:, -1] = 1
    probabilities = (1 - _SMOOTHING_MASS) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING_MASS / _N_BUCKETS
    return LanguageProfiles(tuple(names), np.log(probabilities).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: LanguagePenalty = LanguagePenalty(),
) -> DataFrame:
    """Add ``languages`` with their word shares, ``lang_pred``, and its share as ``score``.

    Uses only the full ``text`` and requires no shuffle. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if ``profiles`` has no languages. Ties are broken by
    ascending language name. Duplicate rows are retained and get the same result. Other columns
    pass through; empty input produces empty output.
    """
    infer_languages = partial(
        _infer_languages, profiles, penalty, _build_word_character_mask()
    )
    return with_struct_fields(docs, map_texts(infer_languages, _RESULT_SCHEMA))


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Run ``identify_languages`` and keep rows where a known language reaches ``min_score``."""
    scored_df = identify_languages(docs, profiles)
    return scored_df.filter((size("languages") > 0) & (col("score") >= min_score))


@cache
def _build_word_character_mask() -> np.ndarray:
    """Return a boolean mask of Unicode letters and combining marks, indexed by code point."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def _hash_ngrams(
    is_word_character: np.ndarray, text: str
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of hash buckets per n-gram length, and the word start offsets.

    Each array holds the bucket of the n-gram ending at each position. Positions cover only word
    characters and a single separator after each word.
    """
    code_points = to_code_points(f"{text.lower()} ")
    in_word = is_word_character.take(code_points)
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    letters = (code_points * in_word)[keep_mask]
    padded = np.concatenate([np.zeros(_MAX_NGRAM_LENGTH, np.uint32), letters])
    buckets, state = [], np.uint32(1)
    for offset in range(_MAX_NGRAM_LENGTH, 0, -1):
        state = (
            (state ^ (state >> 15)) + padded[offset : offset + len(letters)]
        ) * _HASH_MULTIPLIER
        buckets.append(state >> (32 - _BUCKET_BITS))
    return buckets, np.flatnonzero(padded[_MAX_NGRAM_LENGTH - 1 : -1] == 0)


def _count_ngrams(
    is_word_character: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(partial(np.zeros, _N_BUCKETS, np.int64))
    for batch in batches:
        for lang, text in zip(
            iter_texts(batch["lang"]), iter_texts(batch["text"]), strict=True
        ):
            for chunk in iter_chunks(text):
                buckets, _ = _hash_ngrams(is_word_character, chunk)
                np.add.at(
                    counts_by_lang[lang], np.concatenate(buckets, dtype=np.intp), 1
                )
    for lang, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def _compute_word_likelihoods(
    log_probs: np.ndarray, is_word_character: np.ndarray, text: str
) -> np.ndarray:
    """Return likelihoods by language (rows) and word (columns), relative to each word's maximum."""
    chunk_scores = []
    for chunk in iter_chunks(text):
        buckets, word_starts = _hash_ngrams(is_word_character, chunk)
        position_scores = sum(log_probs.take(bucket, axis=0) for bucket in buckets)
        chunk_scores.append(np.add.reduceat(position_scores, word_starts))
    # Each letter appears in n-grams of every length, so rescale to avoid overcounting its evidence.
    word_scores = (
        np.ascontiguousarray(np.concatenate(chunk_scores).T, np.float64)
        / _MAX_NGRAM_LENGTH
    )
    return np.exp(
        np.maximum(word_scores - word_scores.max(axis=0), -_MAX_WORD_EVIDENCE)
    )


def fit_mixture_weights(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run EM from the initial ``weights``; return the fitted weights and their log-likelihood."""
    for _ in range(_EM_STEPS):
        prev_weights = weights
        weights = (
            prev_weights
            * (likelihoods @ (1 / (prev_weights @ likelihoods)))
            / likelihoods.shape[1]
        )
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights, float(np.log(weights @ likelihoods).sum())


def _infer_languages(
    profiles: LanguageProfiles,
    penalty: LanguagePenalty,
    is_word_character: np.ndarray,
    text: str,
) -> tuple[str, float, list[tuple[str, float]]]:
    if not profiles.names or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, []
    likelihoods = _compute_word_likelihoods(profiles.log_probs, is_word_character, text)
    n_components, n_words = likelihoods.shape
    full_weights, max_loglik = fit_mixture_weights(
        likelihoods, np.full(n_components, 1 / n_components)
    )
    min_gain = penalty.of(n_words)
    selected, weights, loglik = [n_components - 1], None, -np.inf
    for lang_idx in np.argsort(-full_weights[:-1], kind="stable").tolist():
        if max_loglik - min_gain <= loglik:
            break
        trial = [*selected, lang_idx]
        trial_weights, trial_loglik = fit_mixture_weights(
            likelihoods[trial], full_weights[trial] + _EM_TOLERANCE
        )
        if trial_loglik - min_gain <= loglik:
            break
        selected, weights, loglik = trial, trial_weights, trial_loglik
    names = (profiles.names[lang_idx] for lang_idx in selected[1:])
    language_shares = zip(names, np.minimum(weights[1:], 1).tolist(), strict=True)
    languages = sorted(language_shares, key=lambda item: (-item[1], item[0]))
    return *languages[0], languages
