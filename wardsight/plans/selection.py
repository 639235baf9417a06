"""Permutation feature importance, and the jobs that retrain on the selected features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardsight.clinical import CASE_KEY, DISCHARGE_FEATURES, LABEL
from wardsight.functions.columns import columns_except, select_columns
from wardsight.models.catalog import MAIN_MODEL
from wardsight.models.scorers import Scorer
from wardsight.models.store import resolve_model, save_model
from wardsight.operators.importance import (
    DEFAULT_REPEATS,
    feature_importance,
    group_importance,
    summarise_top_features,
)
from wardsight.operators.metrics import OUTCOMES, with_metrics
from wardsight.operators.probes import read_vocabulary
from wardsight.operators.sampling import SEED
from wardsight.plans.experiment import Experiment, write_evaluation
from wardsight.runtime import run_concurrently, resolve_output_dir
from wardsight.sources.csv_files import read_training_files, write_reports
from wardsight.sources.tables import read_table


def shuffle_importance(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    repeats: int = DEFAULT_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Rank the features by permutation importance (the accuracy lost when each is shuffled), and flag those to keep."""
    cases = read_table(spark, data_dir, "training_set")
    features = columns_except(cases, CASE_KEY, LABEL)
    return feature_importance(
        cases,
        resolve_model(spark, data_dir, model),
        features,
        LABEL,
        CASE_KEY,
        repeats,
        seed,
    )


def top_features_with_rest(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None, top: int = 8
) -> DataFrame:
    """Return the ``top`` features by permutation importance, plus one row with the mean of the remaining features."""
    return summarise_top_features(shuffle_importance(spark, data_dir, model), top)


def concept_shuffle_importance(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Compute grouped permutation importance for each clinical concept by shuffling its features together."""
    scorer = resolve_model(spark, data_dir, model)
    vocabulary = read_vocabulary(
        read_table(spark, data_dir, "concept_members"), scorer.features
    )
    importance = group_importance(
        read_table(spark, data_dir, "training_set"), scorer, vocabulary, LABEL, CASE_KEY
    )
    return importance.withColumnRenamed("unit", "concept")


def select_and_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MAIN_MODEL,
    csv_files: tuple[str, str] | None = None,
) -> DataFrame:
    """Train a model, select the features with positive permutation importance, and retrain on only those.

    Reads the indexed feature and target ``csv_files`` instead of the training set if given. Writes the reduced
    ``model``, both models' evaluation, the ``top_features``, and the ``reduced`` and ``full`` datasets.
    Either dataset directory can be the input of another modelling job.
    """
    cases = (
        read_training_files(spark, *csv_files)
        if csv_files
        else read_table(spark, data_dir, "training_set")
    )
    selection = Experiment.split(cases).select_features(model_name)
    outcomes = selection.outcomes()
    reduced_df = select_columns(cases, [CASE_KEY, *selection.reduced.features, LABEL])
    output_path = resolve_output_dir(spark, output_dir, "select_and_retrain")
    run_concurrently(
        spark,
        partial(
            write_evaluation,
            output_path,
            outcomes,
            top_features=summarise_top_features(selection.importance),
        ),
        lambda: save_model(
            spark,
            selection.reduced_model,
            f"{output_path}/model",
            selection.reduced.ranges(),
        ),
        partial(
            reduced_df.write.parquet, f"{output_path}/reduced/training_set.parquet"
        ),
        partial(cases.write.parquet, f"{output_path}/full/training_set.parquet"),
    )
    accuracy_by_stage = dict(
        with_metrics(outcomes).select("stage", "accuracy").collect()
    )
    return selection.importance.select(
        "feature",
        "importance",
        "importance_std",
        "importance_rank",
        "kept",
        lit(accuracy_by_stage["all"]).alias("accuracy_all"),
        lit(accuracy_by_stage["selected"]).alias("accuracy_kept"),
    )


def leakage_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop: Sequence[str] = DISCHARGE_FEATURES,
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Compare feature selection and retraining with and without length of stay, which is known only at discharge.

    ``drop`` lists the features excluded from the ablated variant. Writes each variant's ``kept_features``.
    """
    experiment = Experiment.split(read_table(spark, data_dir, "training_set"))
    suffix = "los" if tuple(drop) == DISCHARGE_FEATURES else "_".join(drop)
    variants = {
        f"with_{suffix}": experiment,
        f"without_{suffix}": experiment.without(drop),
    }
    output_path = resolve_output_dir(spark, output_dir, "leakage_ablation")

    def run_variant(name: str) -> DataFrame:
        selection = variants[name].select_features(model_name)
        write_reports(
            f"{output_path}/{name}", kept_features=selection.importance.filter("kept")
        )
        candidate_count = len(variants[name].features)
        selected_count = len(selection.reduced.features)
        feature_count = (
            when(col("stage") == "all", candidate_count)
            .otherwise(selected_count)
            .alias("feature_count")
        )
        return selection.outcomes().select(
            lit(name).alias("variant"), "stage", feature_count, *OUTCOMES
        )

    baseline_df, ablated_df = run_concurrently(
        spark, *(partial(run_variant, name) for name in variants)
    )
    return with_metrics(baseline_df.union(ablated_df))
