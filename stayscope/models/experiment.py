"""Resumable comparison of every model and treatment combination."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from stayscope.errors import ValidationError
from stayscope.functions.sql import case_when, literal
from stayscope.models.catalogue import CATALOGUE, ModelSpec, get_model_spec
from stayscope.models.cross_validation import Folds, with_config_columns
from stayscope.models.fitting import Configuration
from stayscope.models.preprocessing import (
    PRIMARY,
    SENSITIVITY,
    FeatureSet,
    Preprocessor,
)
from stayscope.operators.features import TREATMENTS
from stayscope.operators.metrics import compute_metrics
from stayscope.operators.selection import (
    BALANCED_SUFFIX,
    FOLD_SUMMARY,
    IMBALANCE_STRATEGY,
    best_flag_only_model,
    summarise_folds,
)
from stayscope.schema import ID
from stayscope.sources.versioned import VersionedTable
from stayscope.sources.workspace import checkpoint
from stayscope.threads import parallel_map

# Maximum drop in mean PR-AUC for a model to count as not relying on suspected leakage columns.
MARGINAL_PR_AUC = 0.02
_VERDICT = (
    f"IF(abs(delta_pr_auc) <= {literal(MARGINAL_PR_AUC)}, 'marginal', 'meaningful')"
)

_SCORE_TYPES = {ID: "bigint", "fold": "int", "y_true": "int", "y_prob": "double"}
_RESULT_TYPES = {
    "config_no": "int",
    "model": "string",
    "treatment": "string",
    "feature_set": "string",
    **dict.fromkeys(FOLD_SUMMARY, "double"),
}

_log = logging.getLogger(__name__)


class Experiment:
    """A set of numbered configurations, each cross-validated at most once.

    Each completed configuration's result row and out-of-fold scores are stored by config number,
    in a directory named after a fingerprint of the training data and the catalogue. A rerun
    reuses the stored results, while changed data or settings start a new experiment.
    """

    def __init__(
        self, folds: Folds, path: str, catalogue: tuple[ModelSpec, ...] = CATALOGUE
    ):
        self._folds, self._catalogue = folds, catalogue
        self._spark = folds.train.sparkSession
        path = f"{path}/{_fingerprint(folds.train, catalogue)}"
        self._results = VersionedTable(self._spark, f"{path}/results", _RESULT_TYPES)
        self._scores = VersionedTable(self._spark, f"{path}/scores", _SCORE_TYPES)
        grid = (
            Configuration(spec, t) for t in TREATMENTS.values() for spec in catalogue
        )
        self._grid = dict(enumerate(grid, start=1))
        self._oversampled_no, self._sensitivity_no = (
            len(self._grid) + 1,
            len(self._grid) + 2,
        )

    def compare(self) -> DataFrame:
        """Run the grid, then the best 'flag_only' model with oversampling.

        Return one row per configuration.
        """
        results_df = self._grid_results
        try:
            config = self.configuration(self._oversampled_no)
            results_df = results_df.unionByName(
                self._run_all({self._oversampled_no: config})
            )
        except Exception:
            _log.exception(
                "The oversampling run failed; the comparison goes on without it"
            )
        return results_df.selectExpr(
            "config_no",
            "model",
            "treatment",
            f"{IMBALANCE_STRATEGY} AS imbalance_strategy",
            *FOLD_SUMMARY,
        )

    def without_suspects(self) -> DataFrame:
        """Evaluate the best 'flag_only' model with and without the suspected leakage columns."""
        best = Configuration(get_model_spec(self._best_flag_only, self._catalogue))
        best_no = next(
            config_no for config_no, config in self._grid.items() if config == best
        )
        reduced = replace(best, features=SENSITIVITY)
        return self._run_all({best_no: best, self._sensitivity_no: reduced})

    def configuration(self, config_no: int) -> Configuration:
        """Return the configuration for a ``config_no`` in the ``compare`` output."""
        if config_no != self._oversampled_no:
            return self._grid[config_no]
        unweighted_name = self._best_flag_only.replace(BALANCED_SUFFIX, "")
        return Configuration(
            get_model_spec(unweighted_name, self._catalogue), oversampled=True
        )

    def out_of_fold(self, config_no: int) -> DataFrame:
        """Read the stored out-of-fold scores for a ``config_no`` in the ``compare`` output."""
        return self._scores.read(config_no)

    @cached_property
    def _grid_results(self) -> DataFrame:
        return self._run_all(self._grid)

    @cached_property
    def _best_flag_only(self) -> str:
        best_name = self._grid_results.selectExpr(
            best_flag_only_model("config_no")
        ).first()[0]
        if best_name is None:
            raise ValidationError(
                "No model can be compared: the train rows hold no leaver"
            )
        return best_name

    def _run_all(self, configs: Mapping[int, Configuration]) -> DataFrame:
        """Run pending configurations, with cohorts in parallel, and return all results."""
        cohorts = defaultdict(dict)
        for config_no, config in configs.items():
            if not self._results.has(config_no):
                cohorts[config.spec.learner.cohort][config_no] = config
        parallel_map(self._spark, self._run_cohort, cohorts.values())
        return self._results.read(*configs)

    def _run_cohort(self, configs: Mapping[int, Configuration]) -> None:
        if unscored := {
            no: config for no, config in configs.items() if not self._scores.has(no)
        }:
            _log.info("Cross-validating configurations %s", list(unscored))
            self._commit_each(self._scores, self._folds.scores(unscored), unscored)
        score_dfs = (
            self.out_of_fold(no).withColumn("config_no", lit(no)) for no in configs
        )
        metrics_df = compute_metrics(
            reduce(DataFrame.union, score_dfs), ["config_no", "fold"]
        )
        summary_df = with_config_columns(
            summarise_folds(metrics_df, ["config_no"]), configs
        )
        self._commit_each(self._results, checkpoint(summary_df), configs)

    def _commit_each(
        self, table: VersionedTable, df: DataFrame, config_nos: Iterable[int]
    ) -> None:
        parallel_map(
            self._spark,
            lambda no: table.commit(df.filter(f"config_no = {no}"), no),
            config_nos,
        )


def _fingerprint(train_df: DataFrame, catalogue: tuple[ModelSpec, ...]) -> str:
    checksum = tuple(train_df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
    settings = [
        (spec.name, spec.learner, spec.weighting.__name__) for spec in catalogue
    ]
    return hashlib.sha256(repr((checksum, settings)).encode()).hexdigest()[:16]


def _feature_count_expr(
    preprocessor: Preprocessor, feature_sets: Iterable[FeatureSet]
) -> str:
    return case_when(
        (
            f"feature_set = {literal(features.name)}",
            str(len(preprocessor.terms(features))),
        )
        for features in feature_sets
    )


def build_ablation_report(
    summary_df: DataFrame,
    preprocessor: Preprocessor,
    feature_sets: Sequence[FeatureSet],
) -> DataFrame:
    """Rank feature sets by PR-AUC drop from the first set, given one model's fold summaries."""
    baseline = expr(
        f"IF(feature_set = {literal(feature_sets[0].name)}, mean_pr_auc, NULL)"
    )
    window = Window.partitionBy("model")
    df = summary_df.withColumn(
        "delta_pr_auc", F.max(baseline).over(window) - col("mean_pr_auc")
    )
    loss_rank = row_number().over(window.orderBy(desc("delta_pr_auc"), "feature_set"))
    return df.withColumn("loss_rank", loss_rank).selectExpr(
        "feature_set AS group_name",
        f"{_feature_count_expr(preprocessor, feature_sets)} AS n_features",
        "mean_pr_auc",
        "std_pr_auc",
        "mean_roc_auc",
        "delta_pr_auc",
        f"{_VERDICT} AS verdict",
        "loss_rank",
    )


def build_sensitivity_report(
    summary_df: DataFrame,
    preprocessor: Preprocessor,
    reduced_features: FeatureSet = SENSITIVITY,
) -> DataFrame:
    """Compare one model's fold summaries with and without the suspected leakage columns."""

    def get_pr_auc(name: str) -> Column:
        pr_auc = expr(f"IF(feature_set = {literal(name)}, mean_pr_auc, NULL)")
        return F.max(pr_auc).over(Window.partitionBy("model"))

    delta = get_pr_auc(PRIMARY.name) - get_pr_auc(reduced_features.name)
    return summary_df.withColumn("delta_pr_auc", delta).selectExpr(
        "feature_set",
        "model",
        f"{_feature_count_expr(preprocessor, (PRIMARY, reduced_features))} AS n_features",
        "mean_pr_auc",
        "std_pr_auc",
        "mean_roc_auc",
        "mean_f1",
        "mean_recall",
        "mean_precision",
        "delta_pr_auc",
        f"{_VERDICT} AS verdict",
    )
