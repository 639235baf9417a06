"""Tests for the admission and susceptibility matrices and their upstream audits."""

from datetime import datetime

import pytest

from tests.awkward import copy_tables
from tests.support import run_sql, read_csv_folder, read_parquet_table
from wardsight.clinical import LABS
from wardsight.functions.columns import SchemaError
from wardsight.functions.scalars import hours_between
from wardsight.operators.cohort import build_admission_matrix
from wardsight.operators.exposure import DrugPanel, exposure_by_antibiotic
from wardsight.plans import audits, extraction
from wardsight.plans.extraction_sql import PANEL_RESULTS_SQL
from wardsight.runtime import create_literal_df
from wardsight.sources.schemas import SCHEMAS, schema_to_ddl


def at(time_str):
    return time_str and datetime.fromisoformat(f"2024-03-10 {time_str}")


@pytest.fixture
def hospital(spark):
    """Synthetic source tables. Admission 12 has no culture, 13 no panel lab and 14 no matching patient."""
    admissions = [
        (10, 1, "10:59", "12:01"),
        (11, 1, "00:00", "08:00"),
        (12, 2, "00:00", "08:00"),
        (13, 2, "00:00", "08:00"),
        (14, 9, "00:00", "08:00"),
        (15, 2, "12:00", "10:30"),
    ]
    labs = [
        (10, 1, "11:00", None),
        (10, 1, "11:00", float("nan")),
        (10, 5, "11:01", 99.0),
        (10, 77, "11:02", 60.0),
        (10, 3, "11:05", 2.0),
        (10, 1, "11:10", 7.0),
        (10, 2, "11:10", 5.0),
        (10, 1, "11:30", 12.0),
        (10, 1, "11:40", 1.0),
        (11, 3, None, 4.0),
        (11, 3, "06:00", 1.0),
        (12, 1, "01:00", 6.0),
        (13, 4, "01:00", 180.0),
        (14, 1, "01:00", 8.0),
        (15, 1, "12:30", 3.0),
        (None, 1, "01:00", 50.0),
    ]
    cultures = [
        (10, "URINE", "ORG_B", "R"),
        (10, "URINE", "ORG_B", "S"),
        (10, "BLOOD CULTURE", "ORG_A", "I"),
        (11, "SPUTUM", None, None),
        (13, "URINE", "ORG_A", "R"),
        (14, "URINE", "ORG_A", "R"),
        (15, "URINE", "ORG_A", "r"),
        (None, "URINE", "ORG_A", "R"),
    ]
    lab_items = [
        (1, "WBC"),
        (2, "wbc"),
        (3, "Lactate"),
        (4, "Cholesterol"),
        (5, " WBC"),
    ]
    return {
        "patients": create_literal_df(
            spark, [(1, 65, "F"), (2, 40, "M")], schema_to_ddl(SCHEMAS["patients"])
        ),
        "admissions": create_literal_df(
            spark,
            [
                (hadm_id, subject_id, at(start), at(end), "", None, "URGENT", 0)
                for hadm_id, subject_id, start, end in admissions
            ],
            schema_to_ddl(SCHEMAS["admissions"]),
        ),
        "d_labitems": create_literal_df(
            spark, lab_items, schema_to_ddl(SCHEMAS["d_labitems"])
        ),
        "lab_panel": create_literal_df(
            spark,
            [("lactate", "lactate"), ("wbc", "wbc")],
            schema_to_ddl(SCHEMAS["lab_panel"]),
        ),
        "labevents": create_literal_df(
            spark,
            [
                (hadm_id, itemid, at(time_str), value)
                for hadm_id, itemid, time_str, value in labs
            ],
            "hadm_id bigint, itemid bigint, charttime timestamp_ntz, valuenum double",
        ),
        "microbiologyevents": create_literal_df(
            spark,
            cultures,
            "hadm_id bigint, spec_type_desc string, org_name string, interpretation string",
        ),
    }


def test_admission_matrix_matches_hand_computed_values(hospital):
    matrix_df = build_admission_matrix(hospital)
    assert matrix_df.columns[9:13] == [
        "wbc_first",
        "wbc_max",
        "lactate_first",
        "lactate_max",
    ]
    assert sorted(
        matrix_df.select("hadm_id", "los_hours", *matrix_df.columns[9:]).collect()
    ) == [
        (10, 1, 5.0, 12.0, 2.0, 2.0, "ORG_A, ORG_B", "BLOOD CULTURE, URINE", 1),
        (11, 8, None, None, 4.0, 4.0, None, "SPUTUM", 0),
        (15, -1, 3.0, 3.0, None, None, "ORG_A", "URINE", 0),
    ]


def test_lab_panel_determines_matrix_columns(spark, hospital):
    hospital["lab_panel"] = create_literal_df(
        spark, [("cholesterol", "chol.total")], schema_to_ddl(SCHEMAS["lab_panel"])
    )
    (row,) = build_admission_matrix(hospital).collect()
    assert (row.hadm_id, row["chol.total_first"], row["chol.total_max"]) == (
        13,
        180.0,
        180.0,
    )


def test_hours_between_ignores_session_time_zone_dst(spark):
    df = create_literal_df(
        spark, [(at("02:30"), at("05:30"))], "start timestamp_ntz, stop timestamp_ntz"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(hours_between("start", "stop")).first()[0] == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_drug_matching_uses_whole_words_and_prefers_earliest_term(spark):
    panel = DrugPanel(
        {
            "sulbactam": "amp_sulbactam",
            "ampicillin": "ampicillin",
            "oxacillin": "oxacillin",
        }
    )
    prescriptions = [
        (1, "Ampicillin-Sulbactam 3g", at("01:00"), at("03:59")),
        (1, "AMPICILLIN500mg", at("05:00"), at("01:00")),
        (1, "ampicillin", None, at("01:00")),
        (1, "Dicloxacillin", at("01:00"), at("09:00")),
        (1, None, at("01:00"), at("09:00")),
        (None, "oxacillin", at("01:00"), at("09:00")),
    ]
    exposure_df = exposure_by_antibiotic(
        create_literal_df(
            spark, prescriptions, schema_to_ddl(SCHEMAS["prescriptions"])
        ),
        panel,
    )
    assert sorted(exposure_df.collect()) == [
        (1, "amp_sulbactam", 1, 2),
        (1, "ampicillin", 2, 0),
    ]


def test_admission_matrix_export_is_flat_and_sorted(spark, data_dir, tmp_path):
    matrix_df = extraction.admission_matrix(spark, data_dir, str(tmp_path))
    export_pdf = read_csv_folder(tmp_path / "admission_matrix")
    assert sorted(export_pdf.columns) == sorted(SCHEMAS["cohort_export"])
    assert list(zip(export_pdf.subject_id, export_pdf.hadm_id)) == sorted(
        matrix_df.select("subject_id", "hadm_id").collect()
    )


def test_susceptibility_matrix_is_written_with_flat_schema(spark, tiny_dir, tmp_path):
    row_count = extraction.susceptibility_matrix(spark, tiny_dir, str(tmp_path)).count()
    assert read_parquet_table(tmp_path, "susceptibility_matrix").shape == (
        row_count,
        118,
    )


def test_schema_error_names_missing_or_mistyped_column(spark, tiny_dir, tmp_path):
    patients = read_parquet_table(tiny_dir, "patients")
    invalid_dir = copy_tables(
        tiny_dir,
        tmp_path,
        labevents=read_parquet_table(tiny_dir, "labevents").drop(["valuenum"]),
        patients=patients.drop(["anchor_age"]).append_column(
            "anchor_age", patients["gender"]
        ),
    )
    with pytest.raises(SchemaError, match="labevents lacks required columns: valuenum"):
        extraction.lab_first_and_peak(spark, invalid_dir)
    with pytest.raises(SchemaError, match="anchor_age is string, not bigint"):
        audits.source_validation(spark, invalid_dir)


def test_approximate_lab_profile_is_within_error_bounds(spark, data_dir):
    results_pdf = run_sql(data_dir, PANEL_RESULTS_SQL).to_pandas()
    profile = audits.lab_profile_approx(spark, data_dir).collect()
    assert sorted(row.feature for row in profile) == sorted(LABS)
    for row in profile:
        feature_pdf = results_pdf[results_pdf.feature == row.feature]
        assert row.result_count == len(feature_pdf)
        assert row.admission_estimate == pytest.approx(
            feature_pdf.hadm_id.nunique(), rel=0.05, abs=2
        )
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            if feature_pdf.empty:
                assert estimate is None
            else:
                assert (feature_pdf.valuenum < estimate).mean() <= quantile + 0.01
                assert (feature_pdf.valuenum > estimate).mean() <= 1.01 - quantile
