"""Scoring and evaluation jobs for a stored model.

Each job's ``model`` is a fitted scorer or the path to a saved model. It defaults to the ``risk_rules`` table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardsight.clinical import CASE_KEY, CATEGORICAL_COLUMNS, LABEL
from wardsight.models.scorers import Scorer
from wardsight.models.store import resolve_model
from wardsight.operators import cohort, metrics
from wardsight.operators.encoding import unpivot_categories
from wardsight.operators.imputation import MedianImputer
from wardsight.plans.preparation import get_measurement_columns, with_lab_indicators
from wardsight.sources.tables import Tables, read_table


def build_measured_admissions(tables: cohort.SourceTables) -> DataFrame:
    """Return demographics, lab features and the ``labs_measured`` count for each admission with a panel result."""
    labs = cohort.build_panel_features(
        tables, count("*").cast("int").alias("labs_measured")
    )
    return cohort.build_demographics(tables["admissions"], tables["patients"]).join(
        labs, "hadm_id"
    )


def compute_model_medians(scorer: Scorer, matrix: DataFrame) -> dict[str, float]:
    """Compute the median of each measurement column in ``matrix`` that the model uses as a feature."""
    return MedianImputer.fit(
        matrix,
        [name for name in get_measurement_columns(matrix) if name in scorer.features],
    ).medians


def flag_and_impute(matrix: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Add missing-lab indicators, then impute missing values in the columns listed in ``medians``."""
    return MedianImputer(tuple(medians), dict(medians)).transform(
        with_lab_indicators(matrix)
    )


def impute_and_score(
    matrix: DataFrame, scorer: Scorer, medians_from: DataFrame
) -> DataFrame:
    """Impute and score admissions, using the model's saved medians or falling back to those of ``medians_from``."""
    medians = (
        compute_model_medians(scorer, medians_from)
        if scorer.medians is None
        else scorer.medians
    )
    return scorer.score(flag_and_impute(matrix, medians))


def score_cases(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Return both class probabilities and the predicted class for each case in the training set."""
    return _score_training_set(spark, data_dir, model).selectExpr(
        CASE_KEY, "1 - p1 AS p0", "p1", "prediction"
    )


def score_new_admissions(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Score raw admissions, with or without cultures, imputing with the saved medians or else the cohort export's."""
    tables = Tables(spark, data_dir)
    scorer = resolve_model(spark, data_dir, model)
    scored = impute_and_score(
        build_measured_admissions(tables), scorer, tables["cohort_export"]
    )
    return scored.select("hadm_id", "subject_id", "labs_measured", "p1", "prediction")


def confusion_counts(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Return the confusion matrix as a case count for each pair of true and predicted class."""
    return metrics.confusion_matrix(
        _compute_outcome_counts(spark, data_dir, model), LABEL
    )


def binary_metrics(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Compute overall accuracy, plus F1, recall and precision for the resistant class."""
    return metrics.with_metrics(_compute_outcome_counts(spark, data_dir, model))


def per_class_report(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus rows for accuracy and macro and weighted averages."""
    return metrics.class_report(_compute_outcome_counts(spark, data_dir, model))


def roc_auc(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Compute the exact area under the ROC curve, with resistant cases as the positive class."""
    return metrics.exact_auc(_score_training_set(spark, data_dir, model), LABEL)


def roc_auc_approx(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    max_error: float = 0.002,
) -> DataFrame:
    """Approximate the ROC AUC to within a guaranteed ``max_error``, in a single scan that shuffles only sketches."""
    return metrics.approximate_auc(
        _score_training_set(spark, data_dir, model), LABEL, max_error=max_error
    )


def metrics_by_subgroup(
    spark: SparkSession, data_dir: str, model: Scorer | str | None = None
) -> DataFrame:
    """Compute metrics per demographic subgroup of the unbalanced cohort export to check for performance disparities."""
    export = read_table(spark, data_dir, "cohort_export")
    scored = impute_and_score(
        export, resolve_model(spark, data_dir, model), medians_from=export
    )
    unpivoted = unpivot_categories(scored, CATEGORICAL_COLUMNS, [LABEL, "prediction"])
    return metrics.with_metrics(
        metrics.outcome_counts(unpivoted, LABEL, ["attribute", "category"])
    )


def _score_training_set(
    spark: SparkSession, data_dir: str, model: Scorer | str | None
) -> DataFrame:
    return resolve_model(spark, data_dir, model).score(
        read_table(spark, data_dir, "training_set")
    )


def _compute_outcome_counts(
    spark: SparkSession, data_dir: str, model: Scorer | str | None
) -> DataFrame:
    return metrics.outcome_counts(_score_training_set(spark, data_dir, model), LABEL)
