"""Join the hospital tables into cohorts. Event tables are aggregated to admission level before joining."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardsight.clinical import (
    CULTURE_LISTS,
    DEMOGRAPHICS,
    LAB_SUFFIXES,
    LABEL,
    MISSING_SUFFIX,
    TEST_LABEL,
)
from wardsight.functions.columns import (
    columns_except,
    columns_with_suffix,
    pack_columns,
    select_columns,
)
from wardsight.functions.scalars import hours_between, is_resistant
from wardsight.operators.cultures import (
    build_resistance_target,
    filter_susceptibility_tests,
)
from wardsight.operators.exposure import DrugPanel, with_exposure
from wardsight.operators.joins import lookup_join
from wardsight.operators.labs import (
    aggregate_first_and_peak,
    tag_inpatient_events,
    pivot_lab_features,
    get_panel_labs,
    filter_panel_results,
)

SourceTables = Mapping[str, DataFrame]


def build_demographics(admissions_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Return age, gender and length of stay for every admission with a matching patient.

    Both sides of the join are plain scans, so adaptive query execution can split partitions skewed by patients with
    many admissions.
    """
    derived_cols = {
        "age": col("anchor_age"),
        "los_hours": hours_between("admittime", "dischtime"),
    }
    return (
        admissions_df.join(patients_df, "subject_id")
        .withColumns(derived_cols)
        .select("hadm_id", "subject_id", *DEMOGRAPHICS)
    )


def load_panel_results(tables: SourceTables) -> DataFrame:
    """Return the lab events in ``tables`` that are panel results."""
    return filter_panel_results(
        tables["labevents"], tables["d_labitems"], tables["lab_panel"]
    )


def build_panel_features(tables: SourceTables, *extra_aggs: Column) -> DataFrame:
    """Build wide-format lab features for every admission with a panel result."""
    return pivot_lab_features(
        aggregate_first_and_peak(load_panel_results(tables)),
        get_panel_labs(tables["lab_panel"]),
        *extra_aggs,
    )


def join_matrix(
    demographics_df: DataFrame, labs_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Inner join demographics, lab features and labels on ``hadm_id``, and select the columns in matrix order."""
    columns = [
        "subject_id",
        "hadm_id",
        *DEMOGRAPHICS,
        *columns_except(labs_df, "hadm_id"),
        *CULTURE_LISTS,
        LABEL,
    ]
    return select_columns(
        demographics_df.join(target_df, "hadm_id").join(labs_df, "hadm_id"), columns
    )


def build_admission_matrix(tables: SourceTables) -> DataFrame:
    """Build one denormalised row per admission with a matching patient, a panel result and a culture."""
    return join_matrix(
        build_demographics(tables["admissions"], tables["patients"]),
        build_panel_features(tables),
        build_resistance_target(tables["microbiologyevents"]),
    )


def filter_with_lab_events(
    admissions_df: DataFrame, labevents_df: DataFrame
) -> DataFrame:
    """Keep admissions with at least one lab event of any kind."""
    return admissions_df.join(
        labevents_df.select("hadm_id").distinct(), "hadm_id", "left_semi"
    )


def label_susceptibility_tests(cultures_df: DataFrame) -> DataFrame:
    """Select the test-level columns of the susceptibility matrix and add the binary label."""
    return filter_susceptibility_tests(cultures_df).select(
        "hadm_id",
        "micro_specimen_id",
        "isolate_num",
        "culture_time",
        col("spec_type_desc").alias("specimen_type"),
        col("org_name").alias("organism"),
        col("ab_name").alias("antibiotic_tested"),
        "mic_value",
        "interpretation",
        is_resistant().cast("int").alias(TEST_LABEL),
    )


def build_admission_features(tables: SourceTables) -> DataFrame:
    """Build demographic, lab and antibiotic exposure features per admission with a matching patient and a lab event."""
    events_df = tag_inpatient_events(
        tables["labevents"], tables["d_labitems"], tables["lab_panel"]
    )
    labs_df = pivot_lab_features(
        aggregate_first_and_peak(events_df), get_panel_labs(tables["lab_panel"])
    )
    features_df = build_demographics(tables["admissions"], tables["patients"]).join(
        labs_df, "hadm_id"
    )
    return with_exposure(
        features_df, tables["prescriptions"], DrugPanel.from_table(tables["drug_panel"])
    )


def build_susceptibility_matrix(tables: SourceTables) -> DataFrame:
    """Build one denormalised row per susceptibility test, including the features of its admission."""
    tests_df = label_susceptibility_tests(tables["microbiologyevents"])
    features_df = build_admission_features(tables)
    outcome_cols = ["interpretation", TEST_LABEL]
    columns = [
        "subject_id",
        *columns_except(tests_df, *outcome_cols),
        *features_df.columns,
        *outcome_cols,
    ]
    return select_columns(lookup_join(tests_df, features_df, ["hadm_id"]), columns)


def pack_labs(df: DataFrame) -> DataFrame:
    """Pack flat lab columns into ``lab_first`` and ``lab_max`` arrays, and do the same for their missing indicators."""
    suffixes = [*LAB_SUFFIXES, *(suffix + MISSING_SUFFIX for suffix in LAB_SUFFIXES)]
    return pack_columns(
        df, {f"lab{suffix}": columns_with_suffix(df, [suffix]) for suffix in suffixes}
    )
