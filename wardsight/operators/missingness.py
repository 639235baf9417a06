"""Detect, count and flag missing values. A value is missing if it is null, NaN or the empty string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
)

from wardsight.clinical import MISSING_SUFFIX
from wardsight.functions.columns import require_columns, with_expressions
from wardsight.functions.scalars import percent
from wardsight.operators.ranking import rank_report
from wardsight.operators.summaries import observed_value_exprs, aggregate_per_column

# Missingness histogram bins: each bin's lower bound, in percent, and its severity label.
BIN_WIDTH = 20
BIN_SEVERITY = {
    0: "Low < 40%",
    20: "Low < 40%",
    40: "Moderate 40–80%",
    60: "Moderate 40–80%",
    80: "High ≥ 80%",
}


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and the empty string with null in every column."""
    return with_expressions(df, observed_value_exprs(df))


def missing_counts(df: DataFrame) -> DataFrame:
    """Compute ``missing_count``, ``missing_pct`` and ``is_empty`` per ``column_name`` in a single scan."""
    counts_df = aggregate_per_column(
        df, df.columns, {"value_count": ("count({})", "BIGINT")}
    )
    missing_count = col("row_count") - col("value_count")
    return counts_df.select(
        col("feature").alias("column_name"),
        missing_count.alias("missing_count"),
        percent(missing_count, col("row_count")).alias("missing_pct"),
        expr("row_count > 0 AND value_count = 0").alias("is_empty"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Return ``missing_counts`` for columns with missing values, with a ``missing_rank`` from most to least missing."""
    return rank_report(
        missing_counts(df).filter("missing_count > 0"),
        "missing_count",
        "column_name",
        "missing_rank",
    )


def empty_columns(counts_df: DataFrame) -> list[str]:
    """Return the names of columns that ``missing_counts`` reports as entirely missing."""
    return [row.column_name for row in counts_df.filter("is_empty").collect()]


def missing_histogram(counts_df: DataFrame) -> DataFrame:
    """Count the incomplete columns in ``missing_counts`` output per ``missing_pct`` bin, including empty bins."""
    bin_start = least(
        floor(col("missing_pct") / BIN_WIDTH) * BIN_WIDTH, lit(max(BIN_SEVERITY))
    )

    def build_bin(start: int, severity: str) -> Column:
        return struct(
            lit(start).alias("bin_start"),
            lit(f"{start}–{start + BIN_WIDTH}%").alias("bin_label"),
            lit(severity).alias("severity"),
            count_if(bin_start == start).alias("column_count"),
        )

    bins = array(
        *(build_bin(start, severity) for start, severity in BIN_SEVERITY.items())
    )
    return (
        counts_df.filter("missing_count > 0")
        .agg(bins.alias("lines"))
        .select(inline("lines"))
    )


def with_missing_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``<column>_missing`` indicator for each of ``columns``. Call this before imputation."""
    require_columns(df, columns)
    observed_exprs = observed_value_exprs(df)
    return with_expressions(
        df,
        {
            name + MISSING_SUFFIX: f"CAST({observed_exprs[name]} IS NULL AS INT)"
            for name in columns
        },
    )
