"""Summary statistics for many columns in a single scan, with one result row per column."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, count, inline

from wardsight.functions.columns import (
    typed_array,
    quote,
    require_numeric,
    string_array,
)

# Statistic name -> (SQL aggregate template over non-missing values, result type).
_STATISTICS = {
    "value_count": ("count({})", "BIGINT"),
    "min_value": ("min({})", "DOUBLE"),
    "mean_value": ("avg({})", "DOUBLE"),
    "max_value": ("max({})", "DOUBLE"),
}
RANGE_STATISTICS = ("min_value", "max_value")


def observed_value_exprs(df: DataFrame) -> dict[str, str]:
    """Return a SQL expression for each column that converts NaN and empty strings to null."""
    templates = {
        "double": "nanvl({}, NULL)",
        "float": "nanvl({}, NULL)",
        "string": "nullif({}, '')",
    }
    return {
        name: templates.get(dtype, "{}").format(quote(name))
        for name, dtype in df.dtypes
    }


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, tuple[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count`` and the given ``statistics`` for each ``feature`` and group.

    Each statistic is a pair of a SQL aggregate template, with ``{}`` as the column placeholder, and a result type.
    The table is aggregated in wide format, so only the single result row per group is unpivoted.
    """
    value_exprs = observed_value_exprs(df)
    stat_arrays = [
        typed_array(
            (template.format(value_exprs[name]) for name in columns), dtype
        ).alias(statistic)
        for statistic, (template, dtype) in statistics.items()
    ]
    wide_df = df.groupBy(*by).agg(count("*").alias("row_count"), *stat_arrays)
    long_df = wide_df.select(
        *by,
        "row_count",
        inline(arrays_zip(string_array(columns).alias("feature"), *statistics)),
    )
    return long_df.select("feature", *by, "row_count", *statistics)


def column_summary(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Sequence[str] = tuple(_STATISTICS),
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarise numeric columns, ignoring missing values.

    ``statistics`` may include ``value_count``, ``min_value``, ``mean_value`` and ``max_value``.
    """
    require_numeric(df, columns)
    return aggregate_per_column(
        df, columns, {name: _STATISTICS[name] for name in statistics}, by
    )


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the ``(min, max)`` of each column. Both are NaN if all of its values are missing."""
    rows = (
        column_summary(df, columns, RANGE_STATISTICS)
        .fillna(math.nan, list(RANGE_STATISTICS))
        .collect()
    )
    return {row.feature: (row.min_value, row.max_value) for row in rows}
