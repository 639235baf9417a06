"""Class distributions and balanced class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, try_divide

from wardsight.runtime import collect_small, create_literal_df


def class_counts(df: DataFrame, label_col: str) -> DataFrame:
    """Return the ``row_count`` for each value of ``label_col``."""
    return df.groupBy(label_col).agg(F.count("*").alias("row_count"))


def collect_class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    """Collect the row count of each observed class, sorted by class. Rows with a null label are excluded."""
    counts_df = class_counts(df.filter(col(label_col).isNotNull()), label_col)
    return dict(sorted(collect_small(counts_df, f"classes in {label_col}")))


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``class_rows`` and a ``weight`` that gives every class the same total and preserves the grand total."""
    counts = collect_class_counts(df, label_col)
    total = sum(counts.values())
    weights_df = create_literal_df(
        df.sparkSession,
        [
            (label, count, total / (count * len(counts)))
            for label, count in counts.items()
        ],
        f"{label_col} {dict(df.dtypes)[label_col]}, class_rows bigint, weight double",
    )
    return df.join(broadcast(weights_df), label_col, "left")


def resistance_aggregates(is_resistant: Column, count_alias: str) -> list[Column]:
    """Return aggregate expressions for a group's row count, ``resistant_count`` and ``resistant_share``."""
    row_count = F.count("*")
    resistant_count = count_if(is_resistant)
    return [
        row_count.alias(count_alias),
        resistant_count.alias("resistant_count"),
        try_divide(resistant_count, row_count).alias("resistant_share"),
    ]
