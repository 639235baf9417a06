"""The model interface used for evaluation and explanation, with adapters for SQL formulas and Spark ML."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardsight.functions.columns import (
    double_array,
    require_numeric,
    select_columns,
    with_expressions,
)
from wardsight.functions.scalars import predicted_class

SPLIT_LINE_PATTERN = r"If \(feature (\d+) <= (\S+)\)"
"""Matches a tree split in Spark ML's ``toDebugString`` output, the only place where PySpark exposes splits."""


class Scorer(ABC):
    """A fitted binary classifier over named numeric columns."""

    features: tuple[str, ...]
    """The columns that can affect the score."""

    ranges: Mapping[str, tuple[float, float]] | None = None
    """The minimum and maximum of each feature in the training data, if saved with the model."""

    medians: Mapping[str, float] | None = None
    """The medians used to impute missing values in the training data, if saved with the model."""

    def score(self, df: DataFrame) -> DataFrame:
        """Append ``p1``, the probability of class 1, and ``prediction``. Also supports streaming DataFrames."""
        require_numeric(df, self.features, "The table to score")
        return self.with_probability(df).withColumn(
            "prediction", predicted_class(col("p1"))
        )

    @abstractmethod
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Append ``p1``, which must depend only on the row's own features."""

    def with_packed_probability(self, df: DataFrame, array_col: str) -> DataFrame:
        """Append ``p1``, reading feature values from the array column ``array_col`` in the order of ``features``."""
        unpacked_df = with_expressions(
            df,
            {name: f"{array_col}[{index}]" for index, name in enumerate(self.features)},
        )
        return select_columns(self.with_probability(unpacked_df), [*df.columns, "p1"])

    def telling_values(self, feature: str, values: np.ndarray) -> np.ndarray:
        """Return a subset of ``values`` that gives any row the same minimum and maximum score as the full set."""
        return values if feature in self.features else values[:1]


class FormulaScorer(Scorer):
    """A scorer whose probability is a SQL expression, such as a published risk score or a constant."""

    def __init__(self, formula: str, features: Sequence[str] = ()):
        self.formula = formula
        self.features = tuple(features)

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("p1", expr(self.formula).cast("double"))


class SparkMLScorer(Scorer):
    """Adapter for a Spark ML model or pipeline that reads the vector column ``features`` and writes ``probability``."""

    def __init__(self, model: Transformer, features: Sequence[str]):
        self.model = model
        self.features = tuple(features)

    def with_probability(self, df: DataFrame) -> DataFrame:
        packed_df = df.withColumn("_packed", double_array(self.features))
        return self.with_packed_probability(packed_df, "_packed").drop("_packed")

    def with_packed_probability(self, df: DataFrame, array_col: str) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn("features", array_to_vector(col(array_col)))
        )
        probability_df = scored_df.withColumn(
            "p1", vector_to_array(col("probability"))[1]
        )
        return select_columns(probability_df, [*df.columns, "p1"])

    def telling_values(self, feature: str, values: np.ndarray) -> np.ndarray:
        if isinstance(self.model, LogisticRegressionModel):
            return np.array([values.min(), values.max()])
        if isinstance(
            self.model,
            DecisionTreeClassificationModel | RandomForestClassificationModel,
        ):
            bin_indices = np.searchsorted(self._thresholds.get(feature, []), values)
            return values[np.unique(bin_indices, return_index=True)[1]]
        return super().telling_values(feature, values)

    @cached_property
    def _thresholds(self) -> dict[str, list[float]]:
        splits = {
            match.groups()
            for match in re.finditer(SPLIT_LINE_PATTERN, self.model.toDebugString)
        }
        thresholds: dict[str, list[float]] = {}
        for threshold, index in sorted(
            (float(threshold), int(index)) for index, threshold in splits
        ):
            thresholds.setdefault(self.features[index], []).append(threshold)
        return thresholds
