"""Point-in-time (as-of) aggregation without a range join between query times and events."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)

from wardsight.operators.joins import lookup_join
from wardsight.runtime import checkpoint_df


def aggregate_as_of(
    queries_df: DataFrame,
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    series_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct key and time in ``queries_df``, return a ``known`` map of cumulative aggregates by series.

    ``events_df`` must have ``key_col``, ``time_col``, a low-cardinality ``series_col`` and one column per entry of
    ``aggregates``. Each aggregate function must be able to merge its own partial results, like ``min``, ``max`` and
    ``sum``. Events at exactly the query time are included. Queries that precede all events for their key are dropped.

    Rows are bucketed by week, and each week's running aggregates are seeded with the totals of earlier weeks. This
    spreads even a heavily skewed key across many tasks and keeps the work linear.
    """
    events_df = checkpoint_df(
        events_df.select(key_col, time_col, series_col, *aggregates)
    )
    key_series_df = events_df.groupBy(key_col).agg(
        collect_set(series_col).alias(series_col)
    )
    query_series_df = lookup_join(
        queries_df.select(key_col, time_col).distinct(), key_series_df, [key_col]
    ).withColumn(series_col, explode(series_col))
    week = expr(
        f"({time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '7' DAY"
    )
    timeline_df = events_df.unionByName(
        query_series_df.withColumn("_asked", lit(True)), allowMissingColumns=True
    )
    timeline_df = timeline_df.withColumn("_week", week)

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    weekly_df = timeline_df.groupBy(key_col, series_col, "_week").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    prior_weeks = (
        Window.partitionBy(key_col, series_col)
        .orderBy("_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Totals carried forward from earlier weeks have a null timestamp, so they sort first within the week.
    seeded_df = timeline_df.unionByName(
        weekly_df.withColumns(aggregate_over(prior_weeks)), allowMissingColumns=True
    )
    as_of_df = seeded_df.withColumns(
        aggregate_over(
            Window.partitionBy(key_col, series_col, "_week").orderBy(time_col)
        )
    ).filter("_asked")
    series_map = map_from_entries(collect_list(struct(series_col, struct(*aggregates))))
    return (
        as_of_df.dropna("all", subset=list(aggregates))
        .groupBy(key_col, time_col)
        .agg(series_map.alias("known"))
    )
