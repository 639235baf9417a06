"""Aggregate raw lab events into the first and peak value of each panel lab per admission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, when

from wardsight.clinical import LABS, sort_in_standard_order
from wardsight.functions.columns import quote, string_literal
from wardsight.functions.scalars import is_number
from wardsight.runtime import broadcast_if_small, collect_small


def get_panel_labs(lab_panel_df: DataFrame) -> list[str]:
    """Return the labs defined by a panel, in feature matrix column order."""
    return sort_in_standard_order(
        (row.feature for row in collect_small(lab_panel_df, "lab panel rows")), LABS
    )


def filter_panel_results(
    labevents_df: DataFrame, d_labitems_df: DataFrame, lab_panel_df: DataFrame
) -> DataFrame:
    """Filter to numeric inpatient events for panel items and add their ``feature``. Supports streaming.

    Labels are matched case-insensitively and without trimming, once per item rather than once per event.
    """
    numeric_events_df = labevents_df.filter(
        col("hadm_id").isNotNull() & is_number("valuenum")
    )
    return numeric_events_df.join(
        _get_panel_items(d_labitems_df, lab_panel_df), "itemid"
    )


def tag_inpatient_events(
    labevents_df: DataFrame, d_labitems_df: DataFrame, lab_panel_df: DataFrame
) -> DataFrame:
    """Return all inpatient events, with ``feature`` null on those that ``filter_panel_results`` would drop."""
    events_df = labevents_df.filter(col("hadm_id").isNotNull()).join(
        _get_panel_items(d_labitems_df, lab_panel_df), "itemid", "left"
    )
    return events_df.withColumn("feature", when(is_number("valuenum"), col("feature")))


def aggregate_first_and_peak(results_df: DataFrame) -> DataFrame:
    """Compute ``first_charttime``, ``first_valuenum`` and ``max_valuenum`` per admission and lab.

    Partial aggregation runs before the shuffle, so even a skewed admission shuffles only one row per lab and task.
    """
    return _reduce_first_and_peak(
        results_df, time="charttime", first="valuenum", peak="valuenum"
    )


def merge_first_and_peak(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``aggregate_first_and_peak`` into one row per admission and lab."""
    return _reduce_first_and_peak(
        partials_df, time="first_charttime", first="first_valuenum", peak="max_valuenum"
    )


def pivot_lab_features(
    aggregated_df: DataFrame, labs: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot ``aggregate_first_and_peak`` output to one row per admission.

    The result has ``<lab>_first``, ``<lab>_max`` and any ``extra_aggs``. Both lab columns are null for a lab that
    was never measured.
    """
    lab_aggs = [
        expr(
            f"max({value_column}) FILTER (WHERE feature = {string_literal(lab)}) AS {quote(lab + suffix)}"
        )
        for lab in labs
        for suffix, value_column in (
            ("_first", "first_valuenum"),
            ("_max", "max_valuenum"),
        )
    ]
    # Repartition first; otherwise Spark would widen each row to all lab columns before the shuffle.
    return (
        aggregated_df.drop("first_charttime")
        .repartition("hadm_id")
        .groupBy("hadm_id")
        .agg(*lab_aggs, *extra_aggs)
    )


def running_lab_features(results_df: DataFrame, labs: Sequence[str]) -> DataFrame:
    """Compute the ``pivot_lab_features`` columns and a ``result_count`` directly from lab results.

    Uses a single aggregation, so a streaming query keeps one state row per admission.
    """
    lab_aggs = []
    for lab in labs:
        lab_filter = f"FILTER (WHERE feature = {string_literal(lab)})"
        lab_aggs.append(
            expr(
                f"({_earliest_result_sql('charttime', 'valuenum')} {lab_filter}).valuenum AS {quote(lab + '_first')}"
            )
        )
        lab_aggs.append(expr(f"max(valuenum) {lab_filter} AS {quote(lab + '_max')}"))
    return results_df.groupBy("hadm_id").agg(
        count("*").alias("result_count"), *lab_aggs
    )


def _get_panel_items(d_labitems_df: DataFrame, lab_panel_df: DataFrame) -> DataFrame:
    item_labels_df = d_labitems_df.select("itemid", lower("label").alias("label"))
    return broadcast_if_small(item_labels_df.join(lab_panel_df, "label").drop("label"))


def _earliest_result_sql(time: str, value: str) -> str:
    """Build the SQL aggregate that selects the earliest result.

    Structs compare field by field with nulls first, so a null timestamp sorts first and the smallest value breaks ties.
    """
    return f"min(struct({time}, {value}))"


def _reduce_first_and_peak(
    df: DataFrame, time: str, first: str, peak: str
) -> DataFrame:
    aggregated_df = df.groupBy("hadm_id", "feature").agg(
        expr(_earliest_result_sql(time, first)).alias("earliest"),
        F.max(peak).alias("max_valuenum"),
    )
    earliest_exprs = [
        f"earliest.{time} AS first_charttime",
        f"earliest.{first} AS first_valuenum",
    ]
    return aggregated_df.selectExpr(
        "hadm_id", "feature", *earliest_exprs, "max_valuenum"
    )
