"""Jobs that train a model and explain its predictions on held-out test cases, within the training feature ranges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardsight.clinical import CASE_KEY, DISCHARGE_FEATURES, LABEL
from wardsight.models.catalog import (
    FOREST_TRAIN_ROWS,
    MAIN_MODEL,
    MODEL_NAMES,
    require_known_models,
)
from wardsight.models.scorers import Scorer
from wardsight.models.store import load_model, save_model
from wardsight.operators import probes
from wardsight.operators.explanation import (
    SCORE_COLUMNS,
    drill_down,
    explain,
    with_normalised_input,
    with_range,
    drop_negligible,
)
from wardsight.operators.metrics import with_metrics
from wardsight.operators.summaries import value_ranges
from wardsight.plans.experiment import (
    Experiment,
    accuracies,
    select_best_model,
    write_evaluation,
)
from wardsight.plans.explanation import DRILL_DOWN_CONCEPT, RESISTANT_CASES_FILTER
from wardsight.plans.preparation import BalancedCohort, validate_imputer_name
from wardsight.runtime import checkpoint_df, run_concurrently, resolve_output_dir
from wardsight.sources.csv_files import write_csv, write_reports
from wardsight.sources.tables import read_table

CASE_STUDY_SAMPLES = 4
_SAMPLED_CASE_KEYS = ("draw", CASE_KEY)


def explain_by_features(
    sample_df: DataFrame, scorer: Scorer, ranges: probes.Ranges
) -> DataFrame:
    """Return one row per sampled case and feature, excluding features with a negligible effect on the score."""
    explanations = drop_negligible(
        explain(sample_df, scorer, probes.build_grid_probes(ranges), _SAMPLED_CASE_KEYS)
    )
    return explanations.selectExpr(
        "draw", "unit AS feature", CASE_KEY, "input_value", *SCORE_COLUMNS
    )


def explain_by_concepts(
    sample_df: DataFrame,
    scorer: Scorer,
    ranges: probes.Ranges,
    vocabulary: probes.Vocabulary,
    concept: str = DRILL_DOWN_CONCEPT,
) -> DataFrame:
    """Return one row per sampled case and concept, plus one per member feature of the drill-down ``concept``.

    Joint probes use only uniform samples and omit the range endpoints, where all members are extreme at once.
    """
    other_concepts = {
        name: members for name, members in vocabulary.items() if name != concept
    }
    columns = ["draw", "unit_kind", "unit", CASE_KEY, *SCORE_COLUMNS]
    concept_df = explain(
        sample_df,
        scorer,
        probes.build_joint_probes(other_concepts, ranges, ends=False),
        _SAMPLED_CASE_KEYS,
    )
    drill_down_df = drill_down(
        sample_df, scorer, vocabulary, concept, ranges, _SAMPLED_CASE_KEYS, ends=False
    )
    return (
        concept_df.withColumn("unit_kind", lit("concept"))
        .select(columns)
        .union(drill_down_df.select(columns))
    )


def train_and_explain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MAIN_MODEL,
    draws: int = CASE_STUDY_SAMPLES,
) -> DataFrame:
    """Train a model, write its test evaluation, and explain a sample of resistant test cases by feature."""
    require_known_models([model_name])
    experiment = Experiment.split(read_table(spark, data_dir, "training_set"))
    scorer, sample_df, ranges = _fit_and_sample(
        experiment, model_name, draws, classes=[1]
    )
    outcomes = experiment.outcomes({model_name: scorer})
    write_evaluation(
        resolve_output_dir(spark, output_dir, "train_and_explain"), outcomes
    )
    accuracy = with_metrics(outcomes).first().accuracy
    return explain_by_features(sample_df, scorer, ranges).withColumn(
        "test_accuracy", lit(accuracy)
    )


def train_and_explain_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MAIN_MODEL,
    draws: int = 1_000,
) -> DataFrame:
    """Train a model and explain a class-balanced sample of test cases by feature. Writes ``explanations`` as CSV."""
    require_known_models([model_name])
    experiment = Experiment.split(read_table(spark, data_dir, "training_set"))
    scorer, sample_df, ranges = _fit_and_sample(
        experiment, model_name, draws, classes=[0, 1]
    )
    explanations = explain(
        sample_df,
        scorer,
        probes.build_grid_probes(ranges),
        [LABEL, *_SAMPLED_CASE_KEYS],
    )
    normalised_df = with_normalised_input(
        explanations, value_ranges(sample_df, experiment.features)
    )
    columns = [
        LABEL,
        "draw",
        "unit AS feature",
        CASE_KEY,
        "input_value",
        "norm_value",
        *SCORE_COLUMNS,
    ]
    result_df = checkpoint_df(normalised_df.selectExpr(*columns))
    write_csv(
        result_df,
        f"{resolve_output_dir(spark, output_dir, 'train_and_explain_cohort')}/explanations",
    )
    return result_df


def train_and_explain_concepts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MAIN_MODEL,
    concept: str = DRILL_DOWN_CONCEPT,
    drop: Sequence[str] = DISCHARGE_FEATURES,
) -> DataFrame:
    """Train a model with feature selection, explain it by clinical concept, and drill down into one concept.

    Writes the reduced ``model`` and the ``vocabulary`` filtered to the selected features.
    """
    require_known_models([model_name])
    concept_members = read_table(spark, data_dir, "concept_members")
    experiment = Experiment.split(read_table(spark, data_dir, "training_set")).without(
        drop
    )
    selection, sample_df, ranges = run_concurrently(
        spark,
        partial(experiment.select_features, model_name),
        partial(experiment.draw_test_cases, CASE_STUDY_SAMPLES, [1]),
        experiment.ranges,
    )
    vocabulary = probes.read_vocabulary(concept_members, selection.reduced.features)
    output_path = resolve_output_dir(spark, output_dir, "train_and_explain_concepts")
    write_reports(output_path, vocabulary=probes.vocabulary_to_df(spark, vocabulary))
    save_model(spark, selection.reduced_model, f"{output_path}/model", ranges)
    return explain_by_concepts(
        sample_df, selection.reduced_model, ranges, vocabulary, concept
    )


def explain_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    imputer: str = "median",
    rows_per_class: int | None = None,
    max_forest_rows: int = FOREST_TRAIN_ROWS,
) -> DataFrame:
    """Run the pipeline end to end: prepare the cohort export, train all six models, and explain the most accurate.

    Writes the prepared ``features`` and ``target``, every model's evaluation, and ``best_model`` with its training
    ranges. Returns one row per resistant test admission and prepared feature; ``accuracies`` is ordered by model
    name. ``rows_per_class`` sets the balanced sample size, which defaults to at most 20,000 rows per class.
    """
    validate_imputer_name(imputer)
    output_path = resolve_output_dir(spark, output_dir, "explain_best_model")
    cohort = BalancedCohort.draw(
        read_table(spark, data_dir, "cohort_export"), rows_per_class
    )
    cohort.save_filled(output_path, imputer)

    experiment = Experiment.split(read_table(spark, output_path, "training_set"))
    scorers, ranges = run_concurrently(
        spark,
        partial(experiment.fit_all, MODEL_NAMES, max_forest_rows),
        experiment.ranges,
    )
    outcomes = experiment.outcomes(scorers)
    best_model_name = select_best_model(outcomes)
    run_concurrently(
        spark,
        partial(write_evaluation, output_path, outcomes),
        partial(
            save_model,
            spark,
            scorers[best_model_name],
            f"{output_path}/best_model",
            ranges,
        ),
    )

    best_model = load_model(spark, f"{output_path}/best_model")
    admission_ids = cohort.rows.selectExpr(f"row_index AS {CASE_KEY}", "hadm_id")
    resistant_df = experiment.test.filter(RESISTANT_CASES_FILTER).join(
        admission_ids, CASE_KEY
    )
    explanations = explain(
        resistant_df,
        best_model,
        probes.build_grid_probes(best_model.ranges),
        ["hadm_id"],
    )
    return with_range(explanations, best_model.ranges).select(
        "hadm_id",
        col("unit").alias("feature"),
        lit(best_model_name).alias("model_name"),
        lit(list(accuracies(outcomes).values())).alias("accuracies"),
        "input_value",
        "range_min",
        "range_max",
        *SCORE_COLUMNS,
    )


def _fit_and_sample(
    experiment: Experiment, model_name: str, draws: int, classes: Sequence[int]
) -> list:
    """Fit the model, sample test cases and compute the training ranges concurrently, returning them in that order."""
    return run_concurrently(
        experiment.cases.sparkSession,
        partial(experiment.fit, model_name),
        partial(experiment.draw_test_cases, draws, classes),
        experiment.ranges,
    )
