"""Detect concept drift: changes over time in the probability that similar cases are positive.

A change in case mix alone shifts the positive rate without invalidating a model. To control for this, each row is
assigned the baseline positive rate of rows with a similar score. Only the residual (label minus expected rate) is
compared between a period and the baseline, within bins of the score and of every feature. All statistics are derived
from sums per period, feature and bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    when,
)

from wardsight.functions.columns import typed_array, double_literal, quote, string_array
from wardsight.operators.quantiles import cut_points
from wardsight.runtime import checkpoint_df

_SUMS = ("n", "total", "squares")
_SCORE_BANDS = 20
_BINS = 6
_MIN_BIN_ROWS = 5
_MIN_PERIOD_ROWS = _BINS * _MIN_BIN_ROWS


def with_expected_rate(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Add ``expected_rate``: the positive rate of the ``is_baseline`` rows in the same ``p1`` score band."""
    baseline_df = scored_df.filter("is_baseline")
    bin_edges = cut_points(baseline_df, ["p1"], _SCORE_BANDS)["p1"]
    band = expr(_bin_index_sql("p1", bin_edges))
    rates = dict(baseline_df.groupBy(band).agg(avg(label_col)).collect())
    rate_by_band = typed_array(
        (double_literal(rates.get(index)) for index in range(len(bin_edges) + 1)),
        "DOUBLE",
    )
    return scored_df.withColumn("expected_rate", rate_by_band[band])


def compute_drift_statistics(
    df: DataFrame, features: Sequence[str], label_col: str, period_col: str
) -> DataFrame:
    """Compare each period in the output of ``with_expected_rate`` with the baseline, excluding the period's own rows.

    Returns, per period and ``feature``:

    * ``link_shift``: the root-mean-square change in the positive rate within bins, corrected for sampling noise.
    * ``link_shift_z``: the z-score for that change.
    * ``tested_share``: the fraction of the period's rows covered by those two statistics, which only use bins with at
      least five rows in both the period and the baseline. Both statistics are null if no bin qualifies.
    * ``value_shift``: the population stability index (PSI) of the feature values, which ignores the label. It is null
      if either sample has fewer than 30 rows, for example when the period is the entire baseline.
    """
    bin_edges = cut_points(df.filter("is_baseline"), features, _BINS)
    bin_indices = typed_array(
        (_bin_index_sql(name, bin_edges[name]) for name in features), "INT"
    )
    residual = (col(label_col) - col("expected_rate")).alias("surprise")
    bin_stats_df = checkpoint_df(
        df.select(
            period_col,
            "is_baseline",
            residual,
            posexplode(bin_indices).alias("feature", "bin"),
        )
        .groupBy(period_col, "is_baseline", "feature", "bin")
        .agg(
            count("*").alias("n"),
            F.sum("surprise").alias("total"),
            expr("sum(surprise * surprise) AS squares"),
        )
    )
    # Zero-fill the bins a period has no rows in, since empty bins also contribute to the distribution shift.
    all_bins_df = bin_stats_df.withColumn("bin", explode(sequence(lit(-1), lit(_BINS))))
    zeros_df = all_bins_df.withColumns(dict.fromkeys(_SUMS, lit(0)))
    by_bin = bin_stats_df.union(zeros_df).groupBy(
        period_col, "is_baseline", "feature", "bin"
    )

    def sum_other_baseline_periods(name: str) -> Column:
        baseline_value = when(col("is_baseline"), col(name)).otherwise(0)
        return (
            F.sum(baseline_value).over(Window.partitionBy("feature", "bin"))
            - baseline_value
        )

    def compute_smoothed_share(name: str) -> Column:
        return (col(name) + 0.5) / F.sum(col(name) + 0.5).over(
            Window.partitionBy(period_col, "feature")
        )

    variance_of_change = expr("spread / (n + base_n - 1) * (1 / n + 1 / base_n)")
    comparison_df = (
        by_bin.agg(*(F.sum(name).alias(name) for name in _SUMS))
        .withColumns(
            {f"base_{name}": sum_other_baseline_periods(name) for name in _SUMS}
        )
        .filter("n + base_n > 0")
        .withColumns(
            {
                "share": compute_smoothed_share("n"),
                "base_share": compute_smoothed_share("base_n"),
            }
        )
        .withColumn(
            "change",
            expr(
                f"IF(least(n, base_n) >= {_MIN_BIN_ROWS}, total / n - base_total / base_n, NULL)"
            ),
        )
        .withColumn(
            "spread",
            expr("squares + base_squares - pow(total + base_total, 2) / (n + base_n)"),
        )
        .withColumn(
            "noise",
            when(expr("change IS NOT NULL AND spread > 1e-9"), variance_of_change),
        )
    )
    feature_stats_df = comparison_df.groupBy(period_col, "feature").agg(
        expr(
            "sum(n * (change * change - noise)) / sum(nvl2(noise, n, NULL)) AS excess"
        ),
        expr("sum(nvl2(noise, n, 0)) / sum(n) AS tested_share"),
        expr("least(sum(n), sum(base_n)) AS smaller_side"),
        expr("avg(change * change / noise) AS mean_chi_square"),
        expr("try_divide(2, 9 * count(noise)) AS root_variance"),
        expr("sum((share - base_share) * ln(share / base_share)) AS value_shift"),
    )
    return feature_stats_df.select(
        period_col,
        string_array(features)[col("feature")].alias("feature"),
        expr("sqrt(IF(excess < 0, 0, excess)) AS link_shift"),
        # Wilson-Hilferty transformation: the cube root of a chi-square over its degrees of freedom is nearly normal.
        expr(
            "(cbrt(mean_chi_square) - 1 + root_variance) / sqrt(root_variance) AS link_shift_z"
        ),
        "tested_share",
        when(col("smaller_side") >= _MIN_PERIOD_ROWS, col("value_shift")).alias(
            "value_shift"
        ),
    )


def _bin_index_sql(column: str, bin_edges: Sequence[float]) -> str:
    """Build SQL for the bin index: the number of ``bin_edges`` below the value, or -1 if it is null or NaN."""
    when_clauses = "".join(
        f" WHEN {quote(column)} <= {double_literal(edge)} THEN {index}"
        for index, edge in enumerate(bin_edges)
    )
    return f"CASE WHEN nanvl({quote(column)}, NULL) IS NULL THEN -1{when_clauses} ELSE {len(bin_edges)} END"
