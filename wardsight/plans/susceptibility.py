"""Resistance modelling per susceptibility test. All tests of an admission share the same lab features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardsight.clinical import (
    CATEGORICAL_COLUMNS,
    MISSING_SUFFIX,
    TEST_CATEGORICAL_COLUMNS,
    TEST_LABEL,
)
from wardsight.functions.columns import columns_with_suffix, select_columns
from wardsight.models.boosting import BoostingSettings, fit_boosted_trees
from wardsight.models.catalog import PLAIN_BOOSTING_SETTINGS
from wardsight.models.scorers import Scorer
from wardsight.operators import cohort, sampling
from wardsight.operators.encoding import CategoryEncoder
from wardsight.operators.exposure import pack_exposure
from wardsight.operators.imputation import MedianImputer
from wardsight.operators.joins import lookup_join
from wardsight.operators.metrics import outcome_counts
from wardsight.operators.quantiles import cut_points
from wardsight.plans.experiment import write_evaluation
from wardsight.plans.preparation import get_measurement_columns, with_lab_indicators
from wardsight.runtime import (
    checkpoint_df,
    run_concurrently,
    resolve_output_dir,
    materialise_report,
)
from wardsight.sources.tables import Tables

# A large minimum leaf size prevents overfitting to individual admissions, whose tests all share the same lab values.
PER_TEST_BOOSTING = replace(
    PLAIN_BOOSTING_SETTINGS, min_leaf_rows=100, leaf_penalty=10.0
)

_TEST_LEVEL_CATEGORIES = [
    name for name in TEST_CATEGORICAL_COLUMNS if name not in CATEGORICAL_COLUMNS
]


@dataclass(frozen=True)
class PreparedTests:
    """The susceptibility matrix with encoded categoricals, missing-lab indicators and imputed values.

    It is stored as a narrow ``tests`` table and a wide ``admissions`` table weighted by ``test_count``,
    so the wide columns are preprocessed once per admission and joined to the tests only in the last step.
    ``unobserved`` lists the ``features`` that remain null because they have no observed values.
    """

    tests: DataFrame
    admissions: DataFrame
    features: list[str]
    unobserved: list[str]

    @classmethod
    def learn(
        cls, tests: DataFrame, admissions: DataFrame, training: str = "true"
    ) -> PreparedTests:
        """Fit the encoders and imputer on admissions matching the ``training`` predicate, then transform all rows."""
        train_df = admissions.filter(training)
        categories_df = (
            tests.select("hadm_id", *_TEST_LEVEL_CATEGORIES)
            .distinct()
            .join(train_df, "hadm_id", "left_semi")
        )
        test_encoder, admission_encoder, imputer = run_concurrently(
            tests.sparkSession,
            partial(CategoryEncoder, categories_df, _TEST_LEVEL_CATEGORIES),
            partial(CategoryEncoder, train_df, CATEGORICAL_COLUMNS),
            partial(
                MedianImputer.fit,
                train_df,
                get_measurement_columns(train_df),
                weight="test_count",
            ),
        )
        imputed_df = imputer.transform(
            with_lab_indicators(
                admission_encoder.with_codes(admissions, missing_code=-1)
            )
        )
        features = [
            *(f"{name}_code" for name in TEST_CATEGORICAL_COLUMNS),
            *imputer.columns,
            *columns_with_suffix(imputed_df, [MISSING_SUFFIX]),
            *(name for name in imputed_df.columns if name.startswith("abx_")),
        ]
        return cls(
            test_encoder.with_codes(tests, missing_code=-1),
            imputed_df,
            features,
            imputer.unobserved,
        )

    def rows(self, where: str = "true") -> DataFrame:
        """Join tests to the admissions matching the ``where`` predicate, returning one wide row per test."""
        return lookup_join(self.tests, self.admissions.filter(where), ["hadm_id"])

    def fit(self, training: str, settings: BoostingSettings) -> Scorer:
        """Fit boosted trees on the tests of the ``training`` admissions. Split candidates use only those admissions."""
        train_df = self.rows(training)
        features = [name for name in self.features if name not in self.unobserved]
        test_level_features = [f"{name}_code" for name in _TEST_LEVEL_CATEGORIES]
        admission_features = [
            name for name in features if name not in test_level_features
        ]
        test_cuts, admission_cuts = run_concurrently(
            train_df.sparkSession,
            partial(cut_points, train_df, test_level_features, settings.bins),
            partial(
                cut_points,
                self.admissions.filter(training),
                admission_features,
                settings.bins,
            ),
        )
        cuts = test_cuts | admission_cuts
        return fit_boosted_trees(
            train_df,
            features,
            TEST_LABEL,
            "hadm_id",
            settings,
            cuts,
            admission_features,
        ).model()


def susceptibility_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded and imputed susceptibility matrix, with indicators and ``hadm_id`` as its only identifier."""
    prepared = PreparedTests.learn(
        *_build_tests_and_admissions(Tables(spark, data_dir))
    )
    flat_df = select_columns(
        prepared.rows(), ["hadm_id", *prepared.features, TEST_LABEL]
    )
    return pack_exposure(cohort.pack_labs(flat_df))


def susceptibility_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "hadm_id",
    folds: int = 5,
    boosting: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return out-of-fold resistance predictions for every test, using boosted trees and grouped cross-validation.

    Encoders, medians, split candidates and trees are refitted on the training folds each time. The model is 100 trees
    of depth 3; ``boosting`` overrides any of its ``BoostingSettings``. Folds are grouped by admission by default; group
    by ``subject_id`` to keep each patient in a single fold. Writes ``metrics`` and a ``class_report`` per fold.
    """
    settings = replace(PER_TEST_BOOSTING, **(boosting or {}))
    tests, admissions = _build_tests_and_admissions(Tables(spark, data_dir))
    fold_assignments = sampling.assign_group_folds(
        admissions, group, folds, weight="test_count"
    )
    admissions = checkpoint_df(sampling.with_folds(admissions, fold_assignments, group))
    output_cols = [
        "hadm_id",
        "micro_specimen_id",
        "isolate_num",
        "antibiotic_tested",
        TEST_LABEL,
        "fold",
        "p1",
        "prediction",
    ]

    def predict_fold(fold: int) -> DataFrame:
        prepared = PreparedTests.learn(tests, admissions, training=f"fold != {fold}")
        return (
            prepared.fit(f"fold != {fold}", settings)
            .score(prepared.rows(f"fold = {fold}"))
            .select(output_cols)
        )

    fold_predictions = run_concurrently(
        spark, *(partial(predict_fold, fold) for fold in range(folds))
    )
    predictions_df = checkpoint_df(reduce(DataFrame.union, fold_predictions))
    outcomes_df = materialise_report(
        outcome_counts(predictions_df, TEST_LABEL, ["fold"]), "folds"
    )
    write_evaluation(
        resolve_output_dir(spark, output_dir, "susceptibility_cross_validation"),
        outcomes_df,
    )
    return predictions_df


def _build_tests_and_admissions(
    tables: cohort.SourceTables,
) -> tuple[DataFrame, DataFrame]:
    """Return the narrow tests table and the wide admission features table, with a ``test_count`` per admission."""
    tests = cohort.label_susceptibility_tests(tables["microbiologyevents"])
    test_counts = tests.groupBy("hadm_id").agg(count("*").alias("test_count"))
    return tests, checkpoint_df(
        cohort.build_admission_features(tables).join(test_counts, "hadm_id")
    )
