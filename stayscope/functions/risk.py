"""Expressions that convert log-odds to the probabilities and labels shown in risk reports."""

from __future__ import annotations

from stayscope.functions.sql import case_when, literal

DEFAULT_HIGH_RISK_THRESHOLD = 0.40
MODERATE_RISK_THRESHOLD = 0.20

# The risk tiers, highest first.
HIGH_RISK = "High Risk"
MODERATE_RISK = "Moderate Risk"
LOW_RISK = "Low Risk"


def probability(log_odds: str) -> str:
    """Convert log-odds to a probability with the logistic function."""
    return f"(1D / (1D + exp(-{log_odds})))"


def risk_label(score: str, threshold: str) -> str:
    """Map a probability to its risk tier. A threshold under 0.20 leaves the moderate tier empty."""
    return case_when(
        [
            (f"{score} >= {threshold}", literal(HIGH_RISK)),
            (f"{score} >= {literal(MODERATE_RISK_THRESHOLD)}", literal(MODERATE_RISK)),
            (f"{score} IS NOT NULL", literal(LOW_RISK)),
        ]
    )


def local_direction(attribution: str) -> str:
    """Label whether a feature increases or decreases an individual employee's risk."""
    return f"IF({attribution} > 0, '(+) increases risk', '(-) decreases risk')"


def global_direction(effect: str) -> str:
    """Label whether a feature increases or decreases risk across the workforce."""
    return f"IF({effect} > 0, '(+) higher attrition risk', '(-) lower attrition risk')"
