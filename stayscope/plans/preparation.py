"""Prepare model input from the raw snapshot: features, splits, folds, scaling and oversampling."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from stayscope.functions.features import (
    ANOMALY_FLAG,
    CANDIDATE_FEATURES,
    CLAMPED_TENURE,
    ENGINEERED_FEATURES,
    HAS_LABEL,
)
from stayscope.models import preprocessing
from stayscope.models.catalogue import balanced_weights, boosted_leaver_weights
from stayscope.models.terms import Term, encode
from stayscope.operators import features, splits
from stayscope.operators.distributions import describe_columns
from stayscope.operators.neighbours import find_nearest_neighbours
from stayscope.operators.oversampling import MinorityClass, generate_synthetic_rows
from stayscope.schema import ID, TARGET
from stayscope.sources.artifacts import write_table
from stayscope.sources.tables import read_employees, create_small_df, spread, table_path
from stayscope.sources.workspace import checkpoint, resolve_output_dir
from stayscope.threads import run_in_parallel

_log = logging.getLogger(__name__)


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the five engineered features to every employee row, including invalid rows.

    Writes the original columns and the features as the ``employees`` table, so the output
    directory can be used as another job's data directory.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "feature_table")
    features_df = features.with_features(
        read_employees(spark, data_dir), ENGINEERED_FEATURES
    )
    return write_table(features_df, table_path(job_dir, "employees")).select(
        ID, *ENGINEERED_FEATURES
    )


def describe_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, moments, min, max and exact quartiles of each engineered feature."""
    features_df = features.with_features(
        read_employees(spark, data_dir), ENGINEERED_FEATURES
    )
    stats_df = describe_columns(features_df, list(ENGINEERED_FEATURES))
    return stats_df.withColumnRenamed("column_name", "feature")


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the five candidate features that profiling identified for evaluation."""
    features_df = features.with_features(
        read_employees(spark, data_dir), CANDIDATE_FEATURES
    )
    return features_df.select(ID, *CANDIDATE_FEATURES)


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the usable employees and create an exactly stratified 80/20 train/test split.

    Writes excluded row counts to ``unusable_rows``, by reason and unexpected attrition value.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "split")
    employees_df = read_employees(spark, data_dir)
    unexpected_label = expr(f"IF({HAS_LABEL}, NULL, {TARGET}) AS unexpected_{TARGET}")
    unusable_groups = features.unusable_rows(employees_df).groupBy(
        "reason", unexpected_label
    )

    def report_unusable_rows() -> None:
        counts_df = write_table(
            unusable_groups.agg(count("*").alias("n_rows")), f"{job_dir}/unusable_rows"
        )
        if n_rows := counts_df.selectExpr("sum(n_rows)").first()[0]:
            _log.warning(
                "%d employees are unusable; see %s/unusable_rows", n_rows, job_dir
            )

    split, _ = run_in_parallel(
        spark, lambda: splits.split_stratified(employees_df), report_unusable_rows
    )
    return split.rows.select(ID, "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five stratified folds, with and without anomalies."""
    split = splits.split_stratified(read_employees(spark, data_dir))
    return splits.with_folds(split).select(ID, "label", "fold", "exclude_fold")


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split approximately 80/20 by hash, so assignments stay stable as the table grows."""
    return splits.split_by_hash(read_employees(spark, data_dir)).select(
        ID, "label", "split"
    )


def anomaly_treatments(
    spark: SparkSession,
    data_dir: str,
    *,
    treatments: Sequence[str] = tuple(features.TREATMENTS),
) -> DataFrame:
    """Apply each treatment for role tenure anomalies: flag, clamp and flag, or exclude."""
    selected = [features.get_treatment(name) for name in treatments]
    split = splits.split_stratified(read_employees(spark, data_dir))
    tenure_cols = (
        "years_at_company",
        "years_in_current_role",
        ANOMALY_FLAG,
        CLAMPED_TENURE,
    )
    return features.apply_treatments(split.rows, selected).select(
        "treatment", ID, "split", *tenure_cols
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that balance the training set for each treatment."""
    train_df = splits.split_stratified(read_employees(spark, data_dir)).train
    count_exprs = (
        expr(f"count_if({t.trains_on}) AS {t.name}")
        for t in features.TREATMENTS.values()
    )
    label_counts = train_df.groupBy("label").agg(*count_exprs).collect()
    rows = []
    for treatment in features.TREATMENTS:
        class_sizes = {
            row.label: row[treatment] for row in label_counts if row[treatment]
        }
        balanced = balanced_weights(class_sizes)
        boosted = boosted_leaver_weights(class_sizes)
        for label, n_rows in class_sizes.items():
            rows.append((treatment, label, n_rows, balanced[label], boosted[label]))
    schema = "treatment string, label int, n_rows bigint, balanced_weight double, boosting_weight double"
    return create_small_df(spark, rows, schema)


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit categories, feature order and scaling on the training rows for each feature set."""
    train_df = splits.split_stratified(read_employees(spark, data_dir)).train
    preprocessor = preprocessing.fit_train_preprocessor(train_df)
    terms = {
        feature_set.name: preprocessor.terms(feature_set)
        for feature_set in preprocessing.FEATURE_SETS
    }
    return _build_term_table(spark, terms)


def _build_term_table(
    spark: SparkSession, feature_sets: dict[str, Sequence[Term]]
) -> DataFrame:
    rows = [
        (name, term_no, term.feature, term.center, term.spread)
        for name, terms in feature_sets.items()
        for term_no, term in enumerate(terms, start=1)
    ]
    schema = (
        "feature_set string, term_no int, feature string, center double, spread double"
    )
    return create_small_df(spark, rows, schema)


def fold_scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling statistics for each treatment and fold, excluding the held-out fold."""
    train_df = splits.with_folds(
        splits.split_stratified(read_employees(spark, data_dir))
    )
    treatments = features.TREATMENTS.values()
    scaling_df = preprocessing.compute_fold_scaling(
        train_df, features.get_fold_columns(treatments)
    )
    combinations = [
        (treatment.name, treatment.fold_column, fold, feature)
        for treatment in treatments
        for fold in range(splits.N_FOLDS)
        for feature in preprocessing.get_feature_set(treatment).scaled
    ]
    schema = "treatment string, fold_column string, held_out int, feature string"
    join_keys = [*preprocessing.FOLD_KEYS, "feature"]
    return (
        create_small_df(spark, combinations, schema)
        .join(
            broadcast(scaling_df), join_keys, "left"
        )  # Small: one row per fold and feature
        .fillna(0, ["n_fit"])
        .selectExpr(
            "treatment", "held_out AS fold", "feature", "n_fit", "center", "spread"
        )
    )


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the snapshot as train and test matrices, fitting on the training rows only.

    Writes ``matrices/split=train``, ``matrices/split=test`` and their ordered ``feature_names``.
    Unusable employees are written to ``quarantine`` with a rejection reason.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "training_data")
    employees_df = read_employees(spark, data_dir)
    split = splits.split_stratified(employees_df)
    terms = preprocessing.fit_train_preprocessor(split.train).terms(
        preprocessing.CLAMPED
    )
    encoded_df = encode(spread(split.rows, ID), terms, [ID, "label", "split"])
    feature_names_df = _build_term_table(spark, {preprocessing.CLAMPED.name: terms})
    stored_df, *_ = run_in_parallel(
        spark,
        lambda: write_table(encoded_df, f"{job_dir}/matrices", partition_by=["split"]),
        lambda: write_table(feature_names_df, f"{job_dir}/feature_names"),
        lambda: write_table(
            features.unusable_rows(employees_df), f"{job_dir}/quarantine"
        ),
    )
    return stored_df


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five near neighbours of each minority-class training row, for use in SMOTE."""
    split, encoded_df = _encode_train_rows(spark, data_dir)
    minority = MinorityClass.of(split.train_sizes)
    return find_nearest_neighbours(
        checkpoint(minority.rows(encoded_df)), minority.n_rows
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic rows by interpolating between neighbours to balance the training set."""
    split, encoded_df = _encode_train_rows(spark, data_dir)
    return generate_synthetic_rows(encoded_df, split.train_sizes)


def _encode_train_rows(
    spark: SparkSession, data_dir: str
) -> tuple[splits.Split, DataFrame]:
    split = splits.split_stratified(read_employees(spark, data_dir))
    terms = preprocessing.fit_train_preprocessor(split.train).terms(
        preprocessing.PRIMARY
    )
    return split, encode(split.train, terms, [ID, "label"])
