"""Imputation of missing numeric values with a single fill value per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardsight.functions.columns import (
    double_literal,
    quote,
    require_numeric,
    with_expressions,
)
from wardsight.operators.quantiles import approximate_medians, exact_medians


@dataclass(frozen=True)
class MedianImputer:
    """Imputer that replaces null and NaN with column medians. Once fitted, it can be applied to any DataFrame."""

    columns: tuple[str, ...]
    medians: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> MedianImputer:
        """Fit exact medians. ``weight`` optionally names a column of integer frequency weights."""
        require_numeric(df, columns)
        return cls(tuple(columns), exact_medians(df, columns, weight))

    @classmethod
    def fit_approximately(
        cls, df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
    ) -> MedianImputer:
        """Fit approximate medians in a single scan, with a relative rank error of at most ``rank_error``."""
        require_numeric(df, columns)
        return cls(tuple(columns), approximate_medians(df, columns, rank_error))

    @property
    def unobserved(self) -> list[str]:
        """Columns that had no observed values during fitting. Their missing values remain null."""
        return [name for name in self.columns if name not in self.medians]

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the fitted columns to double and impute their missing values."""
        require_numeric(df, self.columns)
        return fill_missing(
            df, {name: double_literal(self.medians.get(name)) for name in self.columns}
        )


def fill_missing(df: DataFrame, fill_exprs: Mapping[str, str]) -> DataFrame:
    """Cast each column in ``fill_exprs`` to double and replace null and NaN with its SQL expression."""
    imputed_exprs = {
        name: f"coalesce(nanvl(CAST({quote(name)} AS DOUBLE), NULL), {fill})"
        for name, fill in fill_exprs.items()
    }
    return with_expressions(df, imputed_exprs)
