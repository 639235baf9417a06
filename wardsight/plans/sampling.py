"""Sampling jobs: balanced samples, hold-out splits, grouped folds and class weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardsight.clinical import CASE_KEY, LABEL
from wardsight.operators import sampling
from wardsight.operators.classes import with_class_weights
from wardsight.operators.cultures import filter_susceptibility_tests
from wardsight.runtime import resolve_output_dir
from wardsight.sources.tables import read_table, write_table


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a training weight for each admission so that both outcome classes have equal total weight."""
    weighted_df = with_class_weights(
        read_table(spark, data_dir, "cohort_export"), LABEL
    )
    return weighted_df.select("hadm_id", LABEL, "class_rows", "weight")


def balanced_sample(
    spark: SparkSession,
    data_dir: str,
    rows_per_class: int | None = None,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Sample equal numbers of resistant and non-resistant admissions without replacement, and add a row index."""
    export = read_table(spark, data_dir, "cohort_export")
    sampled_df = sampling.balanced_sample(
        export, "hadm_id", LABEL, rows_per_class, seed
    )
    return sampled_df.select("row_index", LABEL, "hadm_id", "subject_id")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = sampling.TEST_SHARE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split the cases into training and test rows, with exactly ``test_share`` of them held out."""
    cases = read_table(spark, data_dir, "training_set").select(CASE_KEY, LABEL)
    return sampling.holdout_split(cases, CASE_KEY, test_share, seed)


def explanation_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classes: Sequence[int] = (0, 1),
    draws: int = 1_000,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Sample a balanced cohort of cases to explain, with replacement. Writes the full rows to ``cohort.parquet``."""
    cases = read_table(spark, data_dir, "training_set")
    sampled_df = sampling.sample_with_replacement(
        cases, CASE_KEY, LABEL, draws, classes, seed
    )
    saved_df = write_table(
        sampled_df,
        f"{resolve_output_dir(spark, output_dir, 'explanation_cohort')}/cohort.parquet",
    )
    return saved_df.select(LABEL, "draw", CASE_KEY)


def admission_grouped_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "hadm_id",
    folds: int = 5,
) -> DataFrame:
    """Assign susceptibility tests to evenly sized cross-validation folds, keeping each ``group`` within one fold.

    Groups by admission by default. Writes every test with its fold to ``tests.parquet``, and returns one row per group.
    """
    tests = filter_susceptibility_tests(
        read_table(spark, data_dir, "microbiologyevents")
    )
    fold_assignment = sampling.assign_group_folds(tests, group, folds)
    output_path = resolve_output_dir(spark, output_dir, "admission_grouped_folds")
    sampling.with_folds(tests, fold_assignment, group).write.parquet(
        f"{output_path}/tests.parquet"
    )
    return fold_assignment.withColumnRenamed("row_count", "test_count")


def patient_grouped_folds(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Assign the export's admissions to evenly sized folds, grouped by patient to prevent train/test leakage."""
    admissions = read_table(spark, data_dir, "cohort_export").select(
        "hadm_id", "subject_id", LABEL
    )
    assigned_df = sampling.with_folds(
        admissions,
        sampling.assign_group_folds(admissions, "subject_id", folds),
        "subject_id",
    )
    return assigned_df.select("hadm_id", "subject_id", LABEL, "fold")
