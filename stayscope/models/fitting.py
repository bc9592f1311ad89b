"""Model fitting, scoring and persistence."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import ConfigurationError
from stayscope.functions.risk import probability
from stayscope.functions.sql import array_of, literal
from stayscope.models.blocks import TrainingSet, FitSpec
from stayscope.models.boosting import fit_boosting
from stayscope.models.catalogue import ModelSpec
from stayscope.models.forest import fit_forests
from stayscope.models.learners import Boosting, Forest, Logistic
from stayscope.models.linear import LinearModel
from stayscope.models.logistic import Solution, fit_logistic
from stayscope.models.preprocessing import FeatureSet, Preprocessor, get_feature_set
from stayscope.models.selections import Selection
from stayscope.models.terms import INDICATOR, Term, encode, encode_per_fit
from stayscope.models.trees import Ensemble, predict_probabilities
from stayscope.operators.features import FLAG_ONLY, Treatment
from stayscope.operators.oversampling import MinorityClass, generate_synthetic_rows
from stayscope.operators.selection import SMOTE_SUFFIX
from stayscope.schema import ID
from stayscope.sources import files
from stayscope.sources.artifacts import read_json, write_json
from stayscope.sources.tables import create_small_df
from stayscope.sources.workspace import checkpoint
from stayscope.threads import parallel_map

_FITTERS = {Logistic: fit_logistic, Forest: fit_forests, Boosting: fit_boosting}

# At or above this row count, compiling a per-fit encoding is cheaper than interpreting a shared one.
_CODEGEN_ROW_THRESHOLD = 100_000

_METADATA_SCHEMA = (
    "model string, treatment string, intercept double, threshold double, "
    "terms array<struct<feature string, source_column string, kind string, category string, "
    "center double, spread double, coefficient double>>"
)


@dataclass(frozen=True)
class Configuration:
    """A model spec and a treatment. ``features`` overrides the treatment's default feature set."""

    spec: ModelSpec
    treatment: Treatment = FLAG_ONLY
    features: FeatureSet | None = None
    oversampled: bool = False

    @property
    def model(self) -> str:
        return self.spec.name + (SMOTE_SUFFIX if self.oversampled else "")

    @property
    def feature_set(self) -> FeatureSet:
        return self.features or get_feature_set(self.treatment)


@dataclass(frozen=True, eq=False)
class TrainingRows:
    """The rows of ``table`` matching ``condition``, and the preprocessor fitted on them."""

    table: DataFrame
    preprocessor: Preprocessor
    condition: str = "TRUE"

    @property
    def rows(self) -> DataFrame:
        return self.table.filter(self.condition)

    def examples(self, features: FeatureSet, oversampled: bool) -> TrainingSet:
        terms = self.preprocessor.terms(features)
        class_sizes = dict(self.preprocessor.class_sizes)
        encoder = (
            encode
            if sum(class_sizes.values()) >= _CODEGEN_ROW_THRESHOLD
            else encode_per_fit
        )
        encoded_df = encoder(self.rows, terms, [ID, "label"])
        selections = [Selection.of_terms(self.table, self.condition, terms)]
        if oversampled:
            minority = MinorityClass.of(class_sizes)
            synthetic_df = checkpoint(
                generate_synthetic_rows(encoded_df, class_sizes).select(
                    *encoded_df.columns
                )
            )
            encoded_df = encoded_df.unionByName(synthetic_df)
            selections.append(Selection.of_features(synthetic_df, len(terms)))
            class_sizes[minority.label] += minority.n_synthetic
        indicator_indices = {
            i for i, term in enumerate(terms) if term.kind == INDICATOR
        }
        return TrainingSet(
            encoded_df, len(terms), class_sizes, selections, indicator_indices
        )


@dataclass(frozen=True)
class FittedModel:
    """A fitted classifier and its preprocessing.

    A linear model is defined by its ``intercept`` and term coefficients; its final ``objective``
    value is set by fitting but not persisted. Any other model is an ensemble of ``trees``.
    """

    model: str
    treatment: str
    terms: tuple[Term, ...]
    intercept: float | None = None
    trees: Ensemble | None = None
    threshold: float | None = None
    objective: float | None = None

    @property
    def is_linear(self) -> bool:
        return self.trees is None

    def as_linear(self, tag: str) -> LinearModel:
        """Convert to the ``LinearModel`` used by the scoring and explanation jobs."""
        if not self.is_linear:
            raise ConfigurationError(f"Model {self.model} is not linear")
        return LinearModel(
            tag, self.model, self.treatment, self.intercept, self.threshold, self.terms
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``y_prob``. Rows must be scorable and have derived features."""
        if self.is_linear:
            return df.selectExpr(
                *keep_cols, f"{self.as_linear(self.model).probability_sql} AS y_prob"
            )
        return score_models([self], df, keep_cols).selectExpr(
            *keep_cols, "scores[0] AS y_prob"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all artifacts needed for scoring to one directory."""
        if self.trees:
            self.trees.save(spark, f"{path}/trees")
        terms = [astuple(term) for term in self.terms]
        metadata = (self.model, self.treatment, self.intercept, self.threshold, terms)
        write_json(
            create_small_df(spark, [metadata], _METADATA_SCHEMA), f"{path}/description"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        files.require_path(spark, f"{path}/description", "Saved model")
        saved = read_json(spark, f"{path}/description", _METADATA_SCHEMA).first()
        terms = tuple(Term(*fields) for fields in saved.terms)
        trees = (
            Ensemble.load(spark, f"{path}/trees") if saved.intercept is None else None
        )
        return cls(
            saved.model, saved.treatment, terms, saved.intercept, trees, saved.threshold
        )


def score_models(
    models: Sequence[FittedModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a ``scores`` array. All models must share a type and encoding."""

    def build_score_sql(model: FittedModel) -> str:
        coefficients = array_of(literal(term.coefficient) for term in model.terms)
        products = f"zip_with(features, {coefficients}, (value, coefficient) -> value * coefficient)"
        return probability(
            f"aggregate({products}, {literal(model.intercept)}, (a, b) -> a + b)"
        )

    encoded_df = encode_per_fit(df, models[0].terms, keep_cols)
    if models[0].is_linear:
        return encoded_df.selectExpr(
            *keep_cols, f"{array_of(map(build_score_sql, models))} AS scores"
        )
    scores = predict_probabilities(df.sparkSession, [model.trees for model in models])
    return encoded_df.select(*keep_cols, scores.alias("scores"))


def fit_models(
    tasks: Sequence[tuple[TrainingRows, Configuration]],
) -> list[FittedModel]:
    """Fit each configuration on its training rows.

    Fits in the same cohort share passes over the data, and shared training sets are encoded once.
    A single-class training set gives a model that always predicts that class, and an empty one
    gives a model that always predicts 0.5.
    """
    fitted, cohorts = {}, defaultdict(dict)
    for task_no, (train, config) in enumerate(tasks):
        if len(train.preprocessor.class_sizes) < 2:
            fitted[task_no] = _build_constant_model(train, config)
        else:
            cohorts[config.spec.learner.cohort][task_no] = train, config
    if cohorts:
        for models in parallel_map(
            tasks[0][0].rows.sparkSession, _fit_cohort, cohorts.values()
        ):
            fitted |= models
    return [fitted[task_no] for task_no in range(len(tasks))]


def _fit_cohort(
    tasks: dict[int, tuple[TrainingRows, Configuration]],
) -> dict[int, FittedModel]:
    keys = [
        (train, config.feature_set, config.oversampled)
        for train, config in tasks.values()
    ]
    unique_keys = list(dict.fromkeys(keys))
    spark = unique_keys[0][0].rows.sparkSession
    training_sets = parallel_map(
        spark, lambda key: TrainingRows.examples(*key), unique_keys
    )
    fit_specs = []
    for set_no, (_, config) in zip(
        map(unique_keys.index, keys), tasks.values(), strict=True
    ):
        weights = config.spec.weighting(training_sets[set_no].class_sizes)
        fit_specs.append(FitSpec(set_no, config.spec.learner, (weights[0], weights[1])))
    results = _FITTERS[type(fit_specs[0].learner)](training_sets, fit_specs)
    return {
        no: _build_fitted_model(*tasks[no], result)
        for no, result in zip(tasks, results, strict=True)
    }


def _build_fitted_model(
    train: TrainingRows, config: Configuration, result: Solution | Ensemble
) -> FittedModel:
    terms = train.preprocessor.terms(config.feature_set)
    if isinstance(result, Ensemble):
        return FittedModel(config.model, config.treatment.name, terms, trees=result)
    intercept, *coefficients = result.point.tolist()
    return replace(
        _build_linear_model(config, terms, intercept, coefficients),
        objective=result.objective,
    )


def _build_constant_model(train: TrainingRows, config: Configuration) -> FittedModel:
    terms = train.preprocessor.terms(config.feature_set)
    intercept = sum(
        math.inf if label else -math.inf for label in train.preprocessor.class_sizes
    )
    return _build_linear_model(config, terms, float(intercept), [0.0] * len(terms))


def _build_linear_model(
    config: Configuration,
    terms: Sequence[Term],
    intercept: float,
    coefficients: Sequence[float],
) -> FittedModel:
    pairs = zip(terms, coefficients, strict=True)
    fitted_terms = tuple(
        replace(term, coefficient=coefficient) for term, coefficient in pairs
    )
    return FittedModel(config.model, config.treatment.name, fitted_terms, intercept)
