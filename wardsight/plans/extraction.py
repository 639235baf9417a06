"""Extraction jobs that turn raw hospital tables into one model-ready row per admission or susceptibility test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wardsight.clinical import LABEL
from wardsight.operators import cohort
from wardsight.operators.cultures import (
    build_resistance_target,
    filter_susceptibility_tests,
)
from wardsight.operators.exposure import DrugPanel, pack_exposure, with_exposure
from wardsight.operators.labs import aggregate_first_and_peak
from wardsight.operators.point_in_time import build_point_in_time_matrix
from wardsight.runtime import checkpoint_df, resolve_output_dir
from wardsight.sources.csv_files import write_csv
from wardsight.sources.tables import Tables, read_table, write_table


def admission_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one wide row per cultured admission: demographics, first and peak labs, organisms and resistance label.

    Writes the flat matrix to ``admission_matrix`` as CSV, sorted by patient and admission within and across part
    files. Returns the matrix with the labs packed into arrays.
    """
    matrix = checkpoint_df(cohort.build_admission_matrix(Tables(spark, data_dir)))
    folder = resolve_output_dir(spark, output_dir, "admission_matrix")
    write_csv(matrix.orderBy("subject_id", "hadm_id"), f"{folder}/admission_matrix")
    return cohort.pack_labs(matrix)


def susceptibility_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one wide row per susceptibility test, with its admission's demographics, labs and antibiotic exposure.

    Writes the flat matrix to ``susceptibility_matrix.parquet`` and returns it with labs and exposure as arrays.
    """
    matrix = cohort.build_susceptibility_matrix(Tables(spark, data_dir))
    folder = resolve_output_dir(spark, output_dir, "susceptibility_matrix")
    return pack_exposure(
        cohort.pack_labs(write_table(matrix, f"{folder}/susceptibility_matrix.parquet"))
    )


def point_in_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per culture, with demographics, labs and antibiotic exposure as of its collection time.

    Intended for bedside decision support models: data recorded after collection cannot leak into the features.
    """
    return build_point_in_time_matrix(Tables(spark, data_dir))


def admission_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient demographics and length of stay for every admission, with or without cultures."""
    return cohort.build_demographics(
        read_table(spark, data_dir, "admissions"),
        read_table(spark, data_dir, "patients"),
    )


def tagged_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric inpatient results for panel labs, each tagged with its canonical feature name."""
    return cohort.load_panel_results(Tables(spark, data_dir)).select(
        "hadm_id", "charttime", "valuenum", "feature"
    )


def lab_first_and_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and maximum value of each panel lab per admission, in long format."""
    aggregated = aggregate_first_and_peak(
        cohort.load_panel_results(Tables(spark, data_dir))
    )
    return aggregated.select("hadm_id", "feature", "first_valuenum", "max_valuenum")


def admission_resistance_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cultured admission by whether any organism was resistant, listing its organisms and specimen types."""
    target = build_resistance_target(read_table(spark, data_dir, "microbiologyevents"))
    return target.select("hadm_id", LABEL, "organisms_cultured", "specimen_types")


def susceptibility_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests and specimens for each admission with a recorded susceptibility result and at least one lab event."""
    tables = Tables(spark, data_dir)
    test_counts = (
        filter_susceptibility_tests(tables["microbiologyevents"])
        .groupBy("hadm_id")
        .agg(
            count("*").alias("test_count"),
            count_distinct("micro_specimen_id").alias("specimen_count"),
        )
    )
    admissions = tables["admissions"].select("hadm_id", "subject_id")
    return cohort.filter_with_lab_events(
        admissions.join(test_counts, "hadm_id"), tables["labevents"]
    )


def antibiotic_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prescribed hours of each antibiotic per admission, plus the drug count and total hours."""
    tables = Tables(spark, data_dir)
    panel = DrugPanel.from_table(tables["drug_panel"])
    return with_exposure(
        tables["admissions"].select("hadm_id"), tables["prescriptions"], panel
    )
