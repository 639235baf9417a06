"""A train/test split used by the modelling jobs for fitting, evaluation and feature selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardsight.clinical import CASE_KEY, LABEL
from wardsight.functions.columns import SchemaError, columns_except
from wardsight.models.catalog import FOREST_TRAIN_ROWS, MAIN_MODEL, fit_model
from wardsight.models.scorers import Scorer
from wardsight.operators import sampling
from wardsight.operators.importance import feature_importance, kept_features
from wardsight.operators.metrics import class_report, outcome_counts, with_metrics
from wardsight.operators.summaries import value_ranges
from wardsight.runtime import (
    checkpoint_df,
    run_concurrently,
    materialise_report,
    repartition_for_parallelism,
)
from wardsight.sources.csv_files import write_reports


@dataclass(frozen=True)
class Experiment:
    """Cases with a train/test ``split`` column, and the feature columns available to a model."""

    cases: DataFrame
    features: list[str]
    seed: int

    @classmethod
    def split(
        cls,
        cases: DataFrame,
        test_share: float = sampling.TEST_SHARE,
        seed: int = sampling.SEED,
    ) -> Experiment:
        """Create a holdout split, using every column except the key and the label as a feature."""
        features = columns_except(cases, CASE_KEY, LABEL)
        return cls(
            sampling.holdout_split(cases, CASE_KEY, test_share, seed), features, seed
        )

    @property
    def train(self) -> DataFrame:
        return self.cases.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.cases.filter("split = 'test'")

    def without(self, excluded_features: Sequence[str]) -> Experiment:
        """Return the same split without the given features. Raises ``SchemaError`` for unknown feature names."""
        unknown_features = [
            name for name in excluded_features if name not in self.features
        ]
        if unknown_features:
            raise SchemaError(
                f"Cannot drop what is not a feature: {', '.join(unknown_features)}"
            )
        return replace(
            self,
            features=[name for name in self.features if name not in excluded_features],
        )

    def narrowed(self, importance: DataFrame) -> Experiment:
        """Return the same split with only the selected features, in descending order of importance."""
        return replace(self, features=kept_features(importance))

    def ranges(self) -> dict[str, tuple[float, float]]:
        """Return each feature's min and max over the training rows, used as bounds for model explanations."""
        return value_ranges(self.train, self.features)

    def fit(self, model_name: str = MAIN_MODEL, **options: float) -> Scorer:
        """Fit the named model on the training rows, passing ``options`` to ``fit_model``."""
        return fit_model(
            model_name, self.train, self.features, LABEL, CASE_KEY, self.seed, **options
        )

    def fit_all(
        self, model_names: Sequence[str], max_forest_rows: int = FOREST_TRAIN_ROWS
    ) -> dict[str, Scorer]:
        """Fit the named models concurrently."""
        options = {"random_forest": {"max_train_rows": max_forest_rows}}
        fit_tasks = (
            partial(self.fit, name, **options.get(name, {})) for name in model_names
        )
        return dict(
            zip(model_names, run_concurrently(self.cases.sparkSession, *fit_tasks))
        )

    def importance(self, scorer: Scorer) -> DataFrame:
        """Compute permutation importance: the drop in test accuracy when each feature is permuted."""
        return materialise_report(
            feature_importance(
                self.test, scorer, self.features, LABEL, CASE_KEY, seed=self.seed
            ),
            "features",
        )

    def outcomes(
        self, scorers: Mapping[str, Scorer], name_column: str = "model_name"
    ) -> DataFrame:
        """Count true and false positives and negatives on the test set for each named model."""
        test_df = repartition_for_parallelism(self.test, CASE_KEY)
        counts = (
            outcome_counts(scorer.score(test_df), LABEL).select(
                lit(name).alias(name_column), "*"
            )
            for name, scorer in scorers.items()
        )
        return materialise_report(reduce(DataFrame.union, counts), "models")

    def draw_test_cases(self, sample_size: int, classes: Sequence[int]) -> DataFrame:
        """Sample test rows of the given classes with replacement for explanation, indexed by ``draw``."""
        return checkpoint_df(
            sampling.sample_with_replacement(
                self.test, CASE_KEY, LABEL, sample_size, classes, self.seed
            )
        )

    def select_features(self, model_name: str = MAIN_MODEL) -> FeatureSelection:
        """Fit a model, select the features with positive permutation importance, and refit on those features."""
        full_model = self.fit(model_name)
        importance = self.importance(full_model)
        reduced = self.narrowed(importance)
        return FeatureSelection(
            full_model, importance, reduced, reduced.fit(model_name)
        )


@dataclass(frozen=True)
class FeatureSelection:
    """Feature selection result: the full model, its feature importances, and the reduced experiment and model."""

    full_model: Scorer
    importance: DataFrame
    reduced: Experiment
    reduced_model: Scorer

    def outcomes(self) -> DataFrame:
        """Return test outcome counts for the full and reduced models, with ``stage`` set to ``all`` or ``selected``."""
        return self.reduced.outcomes(
            {"all": self.full_model, "selected": self.reduced_model}, "stage"
        )


def accuracies(outcomes: DataFrame) -> dict[str, float]:
    """Return each model's test accuracy, sorted by model name."""
    return dict(
        sorted(with_metrics(outcomes).select("model_name", "accuracy").collect())
    )


def select_best_model(outcomes: DataFrame) -> str:
    """Return the name of the model with the highest test accuracy, breaking ties alphabetically."""
    accuracy_by_model = accuracies(outcomes)
    return max(accuracy_by_model, key=accuracy_by_model.get)


def write_evaluation(
    folder: str, outcomes: DataFrame, **other_reports: DataFrame
) -> None:
    """Write the ``metrics`` and ``class_report`` derived from outcome counts, along with any ``other_reports``."""
    write_reports(
        folder,
        metrics=with_metrics(outcomes),
        class_report=class_report(outcomes),
        **other_reports,
    )
