"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import math
from fractions import Fraction

from stayscope.functions import fractions, risk, sql, text
from stayscope.functions.features import CLAMPED_TENURE, DERIVED_FEATURES
from stayscope.sources.tables import create_small_df
from tests.sample_data import EDGE_CASE_STRINGS

RATIO_SCHEMA = "top bigint, bottom bigint"


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).selectExpr(expression).collect()
    ]


def test_sql_literals_round_trip(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "a\nb",
        "--",
        None,
        True,
        -(2**63),
        -1e-300,
        0.1 + 0.2,
        -math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_percentages_round_half_to_even(spark):
    pairs = [(numerator, 2000) for numerator in range(2001)] + [
        (1, 3),
        (2, 3),
        (10**14 + 1, 16 * 10**14),
    ]
    expected = [
        round(Fraction(1000 * numerator, denominator)) / 10
        for numerator, denominator in pairs
    ]
    percent_expr = fractions.percent_to_one_decimal("top", "bottom")
    assert evaluate(spark, percent_expr, [*pairs, (0, 0)], RATIO_SCHEMA) == [
        *expected,
        None,
    ]


def test_ratio_sort_key_orders_beyond_double_precision(spark):
    base = 10**13
    pairs = [
        (base + i, 2 * (base + i) + offset) for i in range(4) for offset in (1, -1)
    ]
    pairs += [(1, 2), (base, 2 * base), (0, 7), (3, 3)]
    assert len({numerator / denominator for numerator, denominator in pairs}) < len(
        pairs
    )
    sort_key_expr = fractions.ratio_sort_key("top", "bottom")
    sort_keys = dict(
        zip(pairs, evaluate(spark, sort_key_expr, pairs, RATIO_SCHEMA), strict=True)
    )
    assert sorted(pairs, key=sort_keys.get) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )
    assert sort_keys[base, 2 * base] == sort_keys[1, 2]


def test_ratio_at_least_is_exact_at_decimal_threshold(spark):
    meets_threshold = evaluate(
        spark,
        fractions.ratio_at_least("top", "bottom", 0.8),
        [(4, 5), (79, 99), (0, 0)],
        RATIO_SCHEMA,
    )
    assert meets_threshold == [True, False, False]


def test_fixed_point_matches_python_formatting(spark):
    numbers = [
        0.0,
        0.00004,
        -0.00004,
        0.99996,
        -12.30501,
        7.0,
        123456789012345.5,
        -1e20,
    ]
    formatted = evaluate(spark, text.fixed_point("x", 4), zip(numbers), "x double")
    assert formatted == [f"{number:.4f}" for number in numbers]


def test_risk_tiers_include_their_lower_bound(spark):
    cases = [
        (0.4, 0.4),
        (0.39, 0.4),
        (0.2, 0.4),
        (0.19, 0.4),
        (0.19, 0.15),
        (None, 0.4),
    ]
    assert evaluate(spark, risk.risk_label("p", "t"), cases, "p double, t double") == [
        *("High Risk", "Moderate Risk", "Moderate Risk", "Low Risk", "High Risk", None)
    ]


def test_clamped_tenure_is_null_if_either_input_is_null(spark):
    cases = [(3, 9), (10, 3), (None, 3), (3, None)]
    schema = "years_at_company bigint, years_in_current_role bigint"
    assert evaluate(spark, DERIVED_FEATURES[CLAMPED_TENURE], cases, schema) == [
        3,
        3,
        None,
        None,
    ]
