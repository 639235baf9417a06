"""Exploratory analysis jobs that profile missing values and the distribution of resistance before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, regexp_replace
from pyspark.sql.types import NumericType

from wardsight.clinical import CATEGORICAL_COLUMNS, LABEL
from wardsight.functions.columns import columns_with_suffix
from wardsight.operators import classes, cultures, missingness
from wardsight.operators.encoding import unpivot_categories
from wardsight.operators.exposure import DrugPanel, resistance_by_prior_exposure
from wardsight.operators.summaries import aggregate_per_column
from wardsight.plans.preparation import get_measurement_columns
from wardsight.runtime import resolve_output_dir, materialise_report, create_literal_df
from wardsight.sources.csv_files import write_reports
from wardsight.sources.tables import Tables, read_table


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the cohort export and rank the columns that have any."""
    return missingness.missing_profile(read_table(spark, data_dir, "cohort_export"))


def missingness_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the cohort export's columns in each missingness bin, before and after dropping empty columns.

    Writes the dropped column names to ``empty_columns`` and the remaining data to ``nonempty_export.parquet``.
    """
    export = read_table(spark, data_dir, "cohort_export")
    counts = materialise_report(missingness.missing_counts(export), "columns")
    folder = resolve_output_dir(spark, output_dir, "missingness_report")
    write_reports(folder, empty_columns=counts.filter("is_empty").select("column_name"))
    export.drop(*missingness.empty_columns(counts)).write.parquet(
        f"{folder}/nonempty_export.parquet"
    )
    before = missingness.missing_histogram(counts).select(
        lit("before").alias("stage"), "*"
    )
    after = missingness.missing_histogram(counts.filter("NOT is_empty")).select(
        lit("after").alias("stage"), "*"
    )
    return before.union(after)


def missingness_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resistance rates for admissions with and without each lab result, to detect informative missingness."""
    export = read_table(spark, data_dir, "cohort_export")
    predicates = {"measured": "{} IS NOT NULL", "unmeasured": "{} IS NULL"}
    count_aggs = {
        f"{status}_count": (f"count_if({predicate})", "BIGINT")
        for status, predicate in predicates.items()
    }
    rate_aggs = {
        f"{status}_resistant_share": (f"avg(IF({predicate}, {LABEL}, NULL))", "DOUBLE")
        for status, predicate in predicates.items()
    }
    lab_stats = aggregate_per_column(
        export, columns_with_suffix(export, ["_first"]), count_aggs | rate_aggs
    ).drop("row_count")
    return lab_stats.withColumn("feature", regexp_replace("feature", "_first$", ""))


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, missing value count and preprocessing role of each column in the cohort export."""
    export = read_table(spark, data_dir, "cohort_export")
    roles = dict.fromkeys(export.columns, "metadata") | {LABEL: "label"}
    roles |= dict.fromkeys(CATEGORICAL_COLUMNS, "category") | dict.fromkeys(
        get_measurement_columns(export), "feature"
    )
    column_metadata = [
        (
            field.name,
            field.dataType.simpleString(),
            isinstance(field.dataType, NumericType),
            roles[field.name],
        )
        for field in export.schema
    ]
    return (
        create_literal_df(
            spark,
            column_metadata,
            "column_name string, data_type string, is_numeric boolean, role string",
        )
        .join(missingness.missing_counts(export), "column_name")
        .withColumn("reaches_model", expr("role = 'feature' AND NOT is_empty"))
        .drop("missing_pct", "is_empty")
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per outcome class in the cohort export. These counts limit the size of a balanced sample."""
    return classes.class_counts(read_table(spark, data_dir, "cohort_export"), LABEL)


def resistance_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions, patients and resistance for each category of gender, race, insurance and admission type."""
    unpivoted = unpivot_categories(
        read_table(spark, data_dir, "cohort_export"),
        CATEGORICAL_COLUMNS,
        ["subject_id", LABEL],
    )
    admission_count, *resistance_aggs = classes.resistance_aggregates(
        col(LABEL) == 1, "admission_count"
    )
    patient_count = count_distinct("subject_id").alias("patient_count")
    return unpivoted.groupBy("attribute", "category").agg(
        admission_count, patient_count, *resistance_aggs
    )


def resistance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resistance rate of susceptibility tests overall, per antibiotic, and per antibiotic and organism."""
    return cultures.resistance_rates(
        cultures.filter_susceptibility_tests(
            read_table(spark, data_dir, "microbiologyevents")
        )
    )


def resistance_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each antibiotic's resistance rate for tests with and without prior exposure to it in the admission."""
    tables = Tables(spark, data_dir)
    tests = cultures.filter_susceptibility_tests(tables["microbiologyevents"])
    return resistance_by_prior_exposure(
        tests, tables["prescriptions"], DrugPanel.from_table(tables["drug_panel"])
    )
