"""Pin the agreed column lists and settings, since the SQL cross-checks share them with the jobs."""

from stayscope import schema
from stayscope.models import catalogue
from stayscope.models.learners import Boosting, Forest, Logistic
from stayscope.plans import dashboards, training

RATING_COLUMNS = (
    "job_satisfaction work_life_balance work_environment_satisfaction relationship_with_manager "
    "job_involvement"
)


def test_dashboard_columns():
    rate_columns = "department job_role gender marital_status overtime job_level performance_rating"
    assert " ".join(dashboards.RATE_DIMENSIONS) == rate_columns
    assert (
        " ".join(dashboards.CROSSTAB_DIMENSIONS) == f"{rate_columns} work_life_balance"
    )
    assert " ".join(dashboards.RATING_SCALES) == f"{RATING_COLUMNS} performance_rating"
    assert sorted(dashboards.HEADCOUNT_DIMENSIONS) == sorted(
        f"{rate_columns} {RATING_COLUMNS}".split()
    )
    assert set(dashboards.COMPARED_MEASURES) == {
        *dashboards.HISTOGRAM_BINS,
        "absenteeism",
    }


def test_histogram_bins():
    assert ", ".join(
        f"{name} {n}" for name, n in dashboards.HISTOGRAM_BINS.items()
    ) == (
        "age 25, years_at_company 20, years_in_current_role 20, years_since_last_promotion 15, "
        "distance_from_home 25, number_of_companies_worked 10, monthly_income 30, "
        "average_hours_worked_per_week 20, training_hours_last_year 20, project_count 10"
    )


def test_expected_ranges_and_suspected_leakage_columns():
    ranges = schema.EXPECTED_RANGES.items()
    assert ", ".join(f"{name} {low}-{high}" for name, (low, high) in ranges) == (
        "age 20-59, job_level 1-5, monthly_income 3000-19999, hourly_rate 15-99, "
        "years_at_company 1-29, years_in_current_role 1-14, years_since_last_promotion 0-9, "
        "work_life_balance 1-4, job_satisfaction 1-5, performance_rating 1-4, "
        "training_hours_last_year 0-99, project_count 1-9, average_hours_worked_per_week 30-59, "
        "absenteeism 0-19, work_environment_satisfaction 1-4, relationship_with_manager 1-4, "
        "job_involvement 1-4, distance_from_home 1-49, number_of_companies_worked 1-4"
    )
    assert " ".join(schema.SUSPECTED_LEAKAGE_COLUMNS) == (
        "absenteeism training_hours_last_year performance_rating years_since_last_promotion"
    )


def test_model_settings():
    boosting_params = {
        "n_trees": 300,
        "learning_rate": 0.05,
        "max_depth": 4,
        "row_share": 0.8,
        "seed": 42,
    }
    forest = Forest(n_trees=300, max_depth=30, min_leaf_rows=5, seed=42)
    xgb = Boosting(**boosting_params, feature_share=0.8)
    balanced_weights = {0: 0.625, 1: 2.5}
    assert [
        (m.name, m.learner, m.weighting({0: 8, 1: 2})) for m in catalogue.CATALOGUE
    ] == [
        ("LR", Logistic(max_iterations=2000), {0: 1, 1: 1}),
        ("LR_balanced", Logistic(max_iterations=2000), balanced_weights),
        ("RF", forest, {0: 1, 1: 1}),
        ("RF_balanced", forest, balanced_weights),
        ("GB", Boosting(**boosting_params, min_leaf_rows=10), {0: 1, 1: 1}),
        ("XGB", xgb, {0: 1, 1: 1}),
        ("XGB_balanced", xgb, {0: 1, 1: 4}),
    ]


def test_default_split_trials_and_feature_groups():
    assert training.SPLIT_TRIALS == ((42, 20, 5), (99, 20, 5), (1, 30, 3))
    assert {
        name: " ".join(columns) for name, columns in training.SUSPECT_GROUPS.items()
    } == {
        "absence": "absenteeism",
        "promotion": "years_since_last_promotion tenure_promotion_ratio",
        "role_tenure": "years_in_current_role role_tenure_anomaly",
        "pay_ratio": "income_to_role_ratio",
        "survey": f"satisfaction_composite {RATING_COLUMNS}",
    }
