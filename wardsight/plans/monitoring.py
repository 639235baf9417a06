"""Drift monitoring for a stored model: detect changes in the relationship between features and resistance.

Admissions are bucketed by admission time into a ``period``: ``month``, ``quarter`` or ``year``. Those with a null
admission time are excluded. The baseline is the earliest periods that together hold ``baseline_share`` of the
admissions. A change is flagged as drift if it reaches a minimum effect size and is statistically significant, with
a family-wise false positive rate of about 1% per report.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from wardsight.clinical import LABEL
from wardsight.models.scorers import Scorer
from wardsight.models.store import resolve_model
from wardsight.operators.cohort import build_admission_matrix
from wardsight.operators.drift import compute_drift_statistics, with_expected_rate
from wardsight.operators.metrics import approximate_auc
from wardsight.plans.evaluation import impute_and_score
from wardsight.plans.preparation import get_measurement_columns
from wardsight.runtime import checkpoint_df, collect_small
from wardsight.sources.tables import Tables, read_table

MODEL_SCORE = "p1"
MIN_LINK_SHIFT = 0.05
SIGNIFICANCE_LEVEL = 0.01


def concept_drift_report(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    period: str = "quarter",
    baseline_share: float = 0.25,
) -> DataFrame:
    """Report concept drift against the baseline for each period, and whether the model needs retraining.

    ``expected_share`` is the resistance rate that the period's case mix would have had in the baseline, and
    ``case_mix_shift`` is the population stability index of its scores. ``link_shift`` is the change in resistance
    rate conditional on the score, with z-score ``link_shift_z``. ``drifted_features`` lists the features whose own
    relationship with resistance has changed. ``needs_retraining`` is null for a period in which nothing drifted but
    the score had too few rows to be tested.
    """
    scorer = resolve_model(spark, data_dir, model)
    admissions = _build_dated_matrix(Tables(spark, data_dir))
    return _summarise_drift_by_period(
        *_compare_periods(admissions, scorer, period, baseline_share)
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    period: str = "quarter",
    baseline_share: float = 0.25,
) -> DataFrame:
    """Report, per period and feature, the shift in its distribution and in its relationship with resistance."""
    scorer = resolve_model(spark, data_dir, model)
    admissions = _build_dated_matrix(Tables(spark, data_dir))
    return _compare_periods(admissions, scorer, period, baseline_share)[1].filter(
        col("feature") != MODEL_SCORE
    )


def partner_concept_drift(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    period: str = "quarter",
    baseline_share: float = 0.25,
) -> DataFrame:
    """Compute ``concept_drift_report`` on a partner hospital's dated export to check that the model is still valid."""
    scorer = resolve_model(spark, data_dir, model)
    admissions = read_table(spark, data_dir, "partner_export")
    return _summarise_drift_by_period(
        *_compare_periods(admissions, scorer, period, baseline_share)
    )


def partner_feature_drift(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | str | None = None,
    period: str = "quarter",
    baseline_share: float = 0.25,
) -> DataFrame:
    """Compute ``feature_drift_report`` on a partner hospital's dated export.

    Surfaces feed outages, changed units of measurement and per-feature concept drift.
    """
    scorer = resolve_model(spark, data_dir, model)
    admissions = read_table(spark, data_dir, "partner_export")
    return _compare_periods(admissions, scorer, period, baseline_share)[1].filter(
        col("feature") != MODEL_SCORE
    )


def detect_drift(
    scored_df: DataFrame, features: list[str], baseline_share: float
) -> tuple[DataFrame, DataFrame]:
    """Flag the baseline among scored rows with a ``period_start``, and test the score and each feature for drift.

    Returns the rows with their expected rate, and the output of ``compute_drift_statistics`` with a ``drifted`` flag.
    """
    period_counts = dict(
        sorted(collect_small(scored_df.groupBy("period_start").count(), "periods"))
    )
    min_baseline_rows = baseline_share * sum(period_counts.values())
    last_baseline_period = next(
        (
            start
            for start, running_total in zip(
                period_counts, accumulate(period_counts.values())
            )
            if running_total >= min_baseline_rows
        ),
        date.max,
    )
    rows = with_expected_rate(
        scored_df.withColumn(
            "is_baseline", col("period_start") <= lit(last_baseline_period)
        ),
        LABEL,
    )

    def critical_z(tests_per_period: int) -> float:
        return NormalDist().inv_cdf(
            1 - SIGNIFICANCE_LEVEL / 2 / max(len(period_counts) * tests_per_period, 1)
        )

    # Bonferroni correction: the score gets half of the significance level, and the features share the other half.
    threshold = when(col("feature") == MODEL_SCORE, critical_z(1)).otherwise(
        critical_z(len(features))
    )
    is_drifted = (col("link_shift_z") > threshold) & (
        col("link_shift") >= MIN_LINK_SHIFT
    )
    return rows, compute_drift_statistics(
        rows, [MODEL_SCORE, *features], LABEL, "period_start"
    ).withColumn("drifted", is_drifted)


def _build_dated_matrix(tables: Tables) -> DataFrame:
    admit_times = tables["admissions"].select("hadm_id", "admittime")
    return checkpoint_df(build_admission_matrix(tables).join(admit_times, "hadm_id"))


def _compare_periods(
    admissions: DataFrame, scorer: Scorer, period: str, baseline_share: float
) -> tuple[DataFrame, DataFrame]:
    if period not in ("month", "quarter", "year"):
        raise ValueError(f"The period must be month, quarter or year, not {period}")
    period_start = trunc(to_date("admittime"), period)
    matrix = admissions.filter("admittime IS NOT NULL").withColumn(
        "period_start", period_start
    )
    features = get_measurement_columns(matrix)
    # The model scores imputed values, but feature drift is tested on the raw values, including missing ones.
    with_raw_features = matrix.withColumn("measured", struct(*features))
    scored_df = impute_and_score(with_raw_features, scorer, medians_from=matrix)
    rows = checkpoint_df(
        scored_df.select("period_start", LABEL, "p1", "prediction", "measured.*")
    )
    return detect_drift(rows, features, baseline_share)


def _summarise_drift_by_period(rows: DataFrame, drift_stats: DataFrame) -> DataFrame:
    performance = rows.groupBy("period_start", "is_baseline").agg(
        count("*").alias("admission_count"),
        avg(LABEL).alias("resistant_share"),
        avg("expected_rate").alias("expected_share"),
        avg((col("prediction") == col(LABEL)).cast("int")).alias("accuracy"),
    )
    auc_by_period = approximate_auc(rows, LABEL, ["period_start"]).selectExpr(
        "period_start", "auc_estimate AS auc"
    )
    is_score = col("feature") == MODEL_SCORE
    score_columns = {
        "case_mix_shift": "value_shift",
        "link_shift": "link_shift",
        "link_shift_z": "link_shift_z",
    }
    drifted_features = collect_list(when(col("drifted") & ~is_score, col("feature")))
    drift_summary = drift_stats.groupBy("period_start").agg(
        *(
            F.max(when(is_score, col(source))).alias(name)
            for name, source in score_columns.items()
        ),
        array_join(sort_array(drifted_features), ", ").alias("drifted_features"),
        (bool_or("drifted") | F.max(when(is_score, col("drifted")))).alias(
            "needs_retraining"
        ),
    )
    return performance.join(auc_by_period, "period_start").join(
        drift_summary, "period_start"
    )
