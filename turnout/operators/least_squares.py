"""Exact least squares. Spark aggregates rows into moments, and the normal equations are solved with fractions.

The fit is therefore independent of partitioning, and singular systems are detected exactly, without a
floating-point tolerance.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame

INTERCEPT = "intercept"


class Fit(NamedTuple):
    coefficients: dict[str, Fraction]
    squared_error: Fraction


class Moments:
    """Weighted sums of products of integer columns, sufficient to fit any subset of the predictors."""

    def __init__(
        self, df: DataFrame, predictors: Sequence[str], target: str, weight: str = "1"
    ):
        self.target = target
        pairs = list(combinations_with_replacement([INTERCEPT, *predictors, target], 2))
        sum_exprs = [
            f"sum(CAST({weight} AS decimal(38,0)) * {a} * {b})" for a, b in pairs
        ]
        self.rows, *sums = (
            df.selectExpr("*", f"1 AS {INTERCEPT}")
            .selectExpr("count(*)", *sum_exprs)
            .first()
        )
        self._sums = {
            frozenset(pair): Fraction(total or 0) for pair, total in zip(pairs, sums)
        }

    def _sum(self, a: str, b: str) -> Fraction:
        return self._sums[frozenset((a, b))]

    def mean(self, column: str) -> Fraction:
        return self._sum(INTERCEPT, column) / self._sum(INTERCEPT, INTERCEPT)

    def shrunken_fit(self, predictors: Sequence[str]) -> dict[str, float]:
        """Return coefficients shrunk towards zero by the fraction that noise could explain.

        Effects rejected by the Bayesian information criterion become zero, strong effects are nearly unchanged,
        and shrinkage varies continuously in between. Collinear predictors are dropped.
        """
        selected: list[str] = []
        for name in predictors:
            if self.rows > len(selected) + 2 and self.fit([*selected, name]):
                selected.append(name)
        full_fit, effects = self.fit(selected), {}
        for name in selected:
            gain = (
                self.fit([other for other in selected if other != name]).squared_error
                - full_fit.squared_error
            )
            bic_penalty = (
                math.log(self.rows)
                * full_fit.squared_error
                / (self.rows - len(selected) - 1)
            )
            effects[name] = (
                full_fit.coefficients[name] * (1 - bic_penalty / gain)
                if gain > bic_penalty
                else 0.0
            )
        intercept = self.mean(self.target) - sum(
            effect * self.mean(name) for name, effect in effects.items()
        )
        return {INTERCEPT: float(intercept), **effects}

    def fit(self, predictors: Sequence[str]) -> Fit | None:
        """Fit a linear model with an intercept and ``predictors``. Return None if there is no unique solution."""
        terms = [INTERCEPT, *predictors]
        equations = [[self._sum(a, b) for b in [*terms, self.target]] for a in terms]
        for pivot in range(len(terms)):
            # The matrix is positive semidefinite, so a zero pivot means that it is singular.
            if equations[pivot][pivot] == 0:
                return None
            pivot_row = [value / equations[pivot][pivot] for value in equations[pivot]]
            equations = [
                [value - row[pivot] * entry for value, entry in zip(row, pivot_row)]
                for row in equations
            ]
            equations[pivot] = pivot_row
        coefficients = {term: row[-1] for term, row in zip(terms, equations)}
        explained = sum(
            value * self._sum(term, self.target) for term, value in coefficients.items()
        )
        return Fit(coefficients, self._sum(self.target, self.target) - explained)
