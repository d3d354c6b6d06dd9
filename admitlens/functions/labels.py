"""Encodings of aid eligibility and emergency risk for the eligibility model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two decided eligibility values; anything else (Pending, variants) is undecided.
DECIDED_VALUES = ("Yes", "No")

# Emergency risk levels and their model scores; any other value scores 4.
RISK_SCORES = {"Low": 1, "Moderate": 2, "High": 3}
OTHER_RISK_SCORE = 4


def is_decided(eligibility: Column) -> Column:
    """True for exactly ``Yes`` or ``No``; NULL and every variant are undecided."""
    return F.coalesce(eligibility.isin(*DECIDED_VALUES), F.lit(False))


def decided_cell(name: str = "eligible_for_financial_aid") -> Column:
    """Exactly ``Yes`` or ``No`` in a stored cell: a filter Parquet scans can apply."""
    return F.col(name).isin(*DECIDED_VALUES)


def aid_label(eligibility: Column) -> Column:
    """1 for ``Yes``, otherwise 0."""
    return F.when(eligibility == "Yes", 1).otherwise(0).cast("int")


def risk_score(risk: Column) -> Column:
    """Low 1, Moderate 2, High 3; anything else, NULL included, 4."""
    expr = F.when(risk == "Low", RISK_SCORES["Low"])
    expr = expr.when(risk == "Moderate", RISK_SCORES["Moderate"])
    expr = expr.when(risk == "High", RISK_SCORES["High"])
    return expr.otherwise(OTHER_RISK_SCORE).cast("int")


def flip_decision(eligibility: Column) -> Column:
    """``Yes`` becomes ``No`` and ``No`` becomes ``Yes``."""
    return F.when(eligibility == "Yes", "No").otherwise("Yes")
