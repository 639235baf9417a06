"""Binary classification metrics for a DataFrame with a 0/1 label, ``p1`` and ``prediction``. Class 1 is positive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from wardsight.functions.scalars import ratio_or_zero
from wardsight.operators.ranking import with_running_total

# The (actual, predicted) classes of each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def outcome_counts(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    count_aggs = [
        count_if((col(label) == actual) & (col("prediction") == predicted)).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return scored.groupBy(*by).agg(*count_aggs)


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy and class 1 F1, recall and precision to ``outcome_counts`` output. Undefined metrics are 0."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    return counts_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            **_class_metrics(tp, fp, fn),
        }
    )


def confusion_matrix(counts_df: DataFrame, label: str) -> DataFrame:
    """Unpivot ``outcome_counts`` output to four rows per group: the true class, ``prediction`` and ``case_count``."""
    cells = [
        struct(
            lit(actual).alias(label),
            lit(predicted).alias("prediction"),
            col(name).alias("case_count"),
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return counts_df.select("*", inline(array(*cells))).drop(*OUTCOMES)


def class_report(counts_df: DataFrame) -> DataFrame:
    """Build a classification report from ``outcome_counts`` output.

    Each group has five rows: one per class, the accuracy, and the macro and weighted averages.
    """
    tp, fp, fn, tn = map(col, OUTCOMES)
    metric_names = ("precision", "recall", "f1_score")
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    neg_support, pos_support = tn + fp, tp + fn
    total = neg_support + pos_support
    undefined = lit(None).cast("double")
    report_rows = {
        "0": (neg_metrics, neg_support),
        "1": (pos_metrics, pos_support),
        "accuracy": (
            {
                "precision": undefined,
                "recall": undefined,
                "f1_score": ratio_or_zero(tp + tn, total),
            },
            total,
        ),
        "macro avg": (
            {
                name: (neg_metrics[name] + pos_metrics[name]) / 2
                for name in metric_names
            },
            total,
        ),
        "weighted avg": (
            {
                name: ratio_or_zero(
                    neg_metrics[name] * neg_support + pos_metrics[name] * pos_support,
                    total,
                )
                for name in metric_names
            },
            total,
        ),
    }

    def build_report_row(
        name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        values = (
            metrics[metric_name].alias(metric_name) for metric_name in metric_names
        )
        return struct(lit(name).alias("report_line"), *values, support.alias("support"))

    report = array(
        *(build_report_row(name, *fields) for name, fields in report_rows.items())
    )
    return counts_df.select("*", inline(report)).drop(*OUTCOMES)


def exact_auc(scored: DataFrame, label: str) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact area under the ROC curve (``auc``), counting ties as half.

    Rows are aggregated per distinct score, and a distributed running total avoids pairwise comparisons.
    """
    score_counts_df = _count_classes_by_score(scored, label)
    cumulative_df = with_running_total(
        score_counts_df, ["p1"], col("negatives"), "negatives_below"
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("positives", "negatives")
    ]
    return cumulative_df.agg(*totals, _auc_expr().alias("auc"))


def approximate_auc(
    scored: DataFrame, label: str, by: Sequence[str] = (), max_error: float = 0.002
) -> DataFrame:
    """Compute exact ``positives`` and ``negatives`` and an ``auc_estimate`` within ``max_error`` per group, in one scan.

    Each class is approximated by n evenly spaced quantiles of its scores. This shifts its CDF by at most 1/2n,
    and the quantile sketch adds up to 1/4n, so the total AUC error from both classes is less than 2/n.
    """
    num_quantiles = math.ceil(2 / max_error)
    probabilities = expr(
        f"array({', '.join(f'{(index + 0.5) / num_quantiles!r}D' for index in range(num_quantiles))})"
    )
    sketches_df = scored.groupBy(*by, label).agg(
        count("*").alias("cases"),
        percentile_approx("p1", probabilities, 4 * num_quantiles).alias("quantiles"),
    )
    quantiles_df = sketches_df.select(
        *by, label, "cases", explode("quantiles").alias("p1")
    )
    class_labels = {"positives": 1, "negatives": 0}
    score_counts_df = _count_classes_by_score(
        quantiles_df,
        label,
        by,
        *(
            F.max(when(col(label) == value, col("cases"))).alias(f"all_{name}")
            for name, value in class_labels.items()
        ),
    )
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("p1")
    ) - col("negatives")
    totals = [
        coalesce(F.max(f"all_{name}"), lit(0)).alias(name) for name in class_labels
    ]
    return (
        score_counts_df.withColumn("negatives_below", negatives_below)
        .groupBy(*by)
        .agg(*totals, _auc_expr().alias("auc_estimate"))
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "recall": ratio_or_zero(tp, tp + fn),
        "precision": ratio_or_zero(tp, tp + fp),
    }


def _count_classes_by_score(
    scored: DataFrame, label: str, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    return scored.groupBy(*by, "p1").agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
        *extra_aggs,
    )


def _auc_expr() -> Column:
    """Return the fraction of concordant pairs, computed in doubles because the pair count can overflow 64 bits."""
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )
