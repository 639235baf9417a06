"""Data quality audits that report what extraction would silently drop, merge or leave empty in the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from wardsight.functions.columns import require_columns
from wardsight.functions.scalars import is_number
from wardsight.operators.cohort import load_panel_results
from wardsight.runtime import broadcast_if_small
from wardsight.sources.tables import Tables

# The inclusion criteria of the susceptibility cohort, in the order in which they are applied.
CRITERIA = ("admitted", "known_patient", "cultured", "tested", "interpreted", "has_lab")


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that extraction would drop or misinterpret, per table and check.

    Loading the tables also validates their columns and types against the declared schemas.
    """
    tables = Tables(spark, data_dir)
    admissions = tables["admissions"]
    flagged_admissions = admissions.join(
        _flag_keys(tables["patients"], "subject_id", "known"), "subject_id", "left"
    )
    item_keys = broadcast_if_small(_flag_keys(tables["d_labitems"], "itemid", "known"))
    flagged_labevents = tables["labevents"].join(item_keys, "itemid", "left")
    is_unmatched = col("known").isNull()
    failure_counts = {
        "admissions": flagged_admissions.agg(
            *_failure_aggregates(
                {
                    "unknown_patient": is_unmatched,
                    "bad_interval": _is_invalid_interval("admittime", "dischtime"),
                }
            )
        ),
        "labevents": _count_event_failures(
            flagged_labevents,
            admissions,
            {"unknown_item": is_unmatched, "no_number": ~is_number("valuenum")},
        ),
        "microbiologyevents": _count_event_failures(
            tables["microbiologyevents"],
            admissions,
            {"odd_result": ~col("interpretation").isin("R", "S", "I")},
        ),
        "prescriptions": _count_event_failures(
            tables["prescriptions"],
            admissions,
            {"bad_interval": _is_invalid_interval("starttime", "stoptime")},
        ),
    }
    reports = (
        counts_df.unpivot("rows_checked", None, "check_name", "rows_failed").select(
            lit(table_name).alias("table_name"),
            "check_name",
            "rows_checked",
            "rows_failed",
        )
        for table_name, counts_df in failure_counts.items()
    )
    return reduce(DataFrame.union, reports)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the admissions and patients remaining after each inclusion criterion of the susceptibility cohort."""
    tables = Tables(spark, data_dir)
    culture_flags = (
        tables["microbiologyevents"]
        .groupBy("hadm_id")
        .agg(
            lit(True).alias("cultured"),
            expr("bool_or(ab_name IS NOT NULL) AS tested"),
            expr(
                "bool_or(ab_name IS NOT NULL AND interpretation IS NOT NULL) AS interpreted"
            ),
        )
    )
    flags_df = (
        tables["admissions"]
        .withColumn("admitted", lit(True))
        .join(
            _flag_keys(tables["patients"], "subject_id", "known_patient"),
            "subject_id",
            "left",
        )
        .join(culture_flags, "hadm_id", "left")
        .join(
            _flag_keys(tables["labevents"], "hadm_id", "has_lab").distinct(),
            "hadm_id",
            "left",
        )
    )
    remaining_counts = [
        count_if(expr(" AND ".join(CRITERIA[:step]))).alias(name)
        for step, name in enumerate(CRITERIA, 1)
    ]
    steps = [
        struct(
            lit(step).alias("step_no"),
            lit(name).alias("criterion"),
            _sum_or_zero(name).alias("admission_count"),
            count_if(col(name) > 0).alias("patient_count"),
            (_sum_or_zero(previous) - _sum_or_zero(name)).alias("admissions_lost"),
        )
        for step, (previous, name) in enumerate(
            zip([CRITERIA[0], *CRITERIA], CRITERIA), 1
        )
    ]
    return (
        flags_df.groupBy("subject_id")
        .agg(*remaining_counts)
        .agg(array(*steps).alias("steps"))
        .select(inline("steps"))
    )


def panel_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items and units merged into each panel lab, including unmatched labs whose features will be empty."""
    tables = Tables(spark, data_dir)
    require_columns(tables["labevents"], ["valueuom"], "labevents")
    item_stats = (
        load_panel_results(tables)
        .groupBy("feature", "itemid", "valueuom")
        .agg(
            count("*").alias("result_count"),
            count_distinct("hadm_id").alias("admission_count"),
            F.min("valuenum").alias("min_valuenum"),
            F.max("valuenum").alias("max_valuenum"),
        )
    )
    lab_window = Window.partitionBy("feature")
    has_mixed_units = (
        ~F.min("valueuom")
        .over(lab_window)
        .eqNullSafe(F.max("valueuom").over(lab_window))
    )
    coverage_df = _left_join_to_panel(tables, item_stats).fillna(
        0, ["result_count", "admission_count"]
    )
    return coverage_df.withColumn("mixed_units", has_mixed_units)


def lab_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each panel lab's coverage and quantiles in one scan of the raw events, using fixed-size sketches."""
    tables = Tables(spark, data_dir)
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    approx_quantiles = percentile_approx(
        "valuenum", list(quantiles.values()), accuracy=1_000
    )
    profile_df = (
        load_panel_results(tables)
        .groupBy("feature")
        .agg(
            count("*").alias("result_count"),
            hll_sketch_estimate(hll_sketch_agg("hadm_id", lgConfigK=15)).alias(
                "admission_estimate"
            ),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
    return _left_join_to_panel(tables, profile_df).fillna(
        0, ["result_count", "admission_estimate"]
    )


def _left_join_to_panel(tables: Tables, stats_df: DataFrame) -> DataFrame:
    return (
        tables["lab_panel"]
        .select("feature")
        .distinct()
        .join(stats_df, "feature", "left")
    )


def _flag_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key, lit(True).alias(flag))


def _is_invalid_interval(start: str, end: str) -> Column:
    return coalesce(col(end) < col(start), lit(True))


def _sum_or_zero(column: str | Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def _failure_aggregates(checks: Mapping[str, Column]) -> list[Column]:
    return [
        count("*").alias("rows_checked"),
        *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items()),
    ]


def _count_event_failures(
    events: DataFrame, admissions: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row of failure counts. Events are aggregated per admission before the join to avoid key skew."""
    counts_by_admission = events.groupBy("hadm_id").agg(*_failure_aggregates(checks))
    has_null_key = col("hadm_id").isNull()
    return counts_by_admission.join(
        _flag_keys(admissions, "hadm_id", "admitted"), "hadm_id", "left"
    ).agg(
        *(_sum_or_zero(name).alias(name) for name in ("rows_checked", *checks)),
        _sum_or_zero(when(has_null_key, col("rows_checked"))).alias("no_admission"),
        _sum_or_zero(
            when(~has_null_key & col("admitted").isNull(), col("rows_checked"))
        ).alias("unknown_admission"),
    )
