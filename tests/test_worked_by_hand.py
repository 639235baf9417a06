"""Test jobs against hand-calculated expected values on a small synthetic hospital dataset."""

from datetime import datetime
from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsight.plans import (
    audits,
    evaluation,
    explanation,
    exploration,
    extraction,
    preparation,
    sampling,
)
from wardsight.plans.susceptibility import susceptibility_training_set
from wardsight.sources.schemas import SCHEMAS, schema_to_ddl, build_training_schema


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


# The model's baseline probability is 1/4. The odds triple for age > 60, and triple again for wbc_max > 10.
TABLES = {
    "risk_rules": [
        ("rule_id", "tests", "weight"),
        (1, [], -log(3)),
        (2, [{"feature": "age", "above": 60}], log(3)),
        (3, [{"feature": "wbc_max", "above": 10}], log(3)),
    ],
    "patients": [("subject_id", "anchor_age", "gender"), (1, 70, "F"), (2, 40, "M")],
    "admissions": [
        ("hadm_id", "subject_id", "admittime", "dischtime"),
        (10, 1, day(1), day(3)),
        (11, 1, day(9), day(8)),
        (20, 2, day(1), day(2)),
        (21, 2, day(5), None),
        (22, 2, day(7), day(8)),
        (90, 9, day(1), day(2)),
    ],
    "d_labitems": [
        ("itemid", "label"),
        (1, "WBC"),
        (2, "wbc"),
        (3, "Sodium"),
        (4, "Color"),
    ],
    "labevents": [
        ("hadm_id", "itemid", "charttime", "valuenum", "valueuom"),
        (10, 1, day(1), 8, "K/uL"),
        (10, 2, day(2), 9, "#/uL"),
        (11, 1, day(9), 15, "K/uL"),
        (20, 3, day(1), 140, "mEq/L"),
        (90, 4, day(1), None, None),
        (None, 7, day(1), 1, None),
    ],
    "microbiologyevents": [
        ("hadm_id", "micro_specimen_id", "culture_time", "ab_name", "interpretation"),
        (10, 1, day(1), "VANCOMYCIN", "S"),
        (10, 2, day(3), "VANCOMYCIN", "R"),
        (10, 2, day(3), "MEROPENEM", "r"),
        (11, 3, day(9), "MEROPENEM", None),
        (20, 4, day(2), "VANCOMYCIN", "R"),
        (21, 5, day(5), "MEROPENEM", "R"),
        (90, 6, day(1), "VANCOMYCIN", "S"),
        (99, 7, day(1), None, None),
    ],
    "prescriptions": [
        ("hadm_id", "drug", "starttime", "stoptime"),
        (10, "Vancomycin 1g", day(2), day(3)),
        (20, "vancomycin", day(2), None),
    ],
    "cohort_export": [
        ("hadm_id", "subject_id", "age", "gender", "race", "wbc_max", "had_resistance"),
        (1, 1, 70, "F", "A", 12, 1),
        (2, 1, 70, "F", "A", 4, 0),
        (3, 2, 30, "M", "B", 30, 0),
        (4, 3, None, "", None, None, 0),
    ],
    "training_set": [
        ("row_id", "age", "wbc_max", "had_resistance"),
        (1, 70, 12, 1),
        (2, 70, 5, 1),
        (3, 80, 20, 0),
        (4, 30, 5, 0),
        (5, 30, 5, 0),
    ],
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Provide a function that runs a job and returns the selected columns as sorted tuples, rounded to six decimals."""
    input_dir = tmp_path_factory.mktemp("hospital")
    for name, (columns, *rows) in TABLES.items():
        schema = to_arrow_schema(
            StructType.fromDDL(
                schema_to_ddl(SCHEMAS.get(name) or build_training_schema(columns))
            )
        )
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        pq.write_table(table, input_dir / f"{name}.parquet")

    def run_job(job, columns, where="true", **parameters):
        rows = (
            job(spark, str(input_dir), **parameters)
            .where(where)
            .selectExpr(columns.split())
            .collect()
        )
        return sorted(
            (
                tuple(round(x, 6) if isinstance(x, float) else x for x in row)
                for row in rows
            ),
            key=repr,
        )

    return run_job


def test_source_validation(rows_of):
    assert rows_of(audits.source_validation, "*", "rows_failed > 0") == [
        ("admissions", "bad_interval", 6, 2),
        ("admissions", "unknown_patient", 6, 1),
        ("labevents", "no_admission", 6, 1),
        ("labevents", "no_number", 6, 1),
        ("labevents", "unknown_item", 6, 1),
        ("microbiologyevents", "odd_result", 8, 1),
        ("microbiologyevents", "unknown_admission", 8, 1),
        ("prescriptions", "bad_interval", 2, 1),
    ]


def test_cohort_attrition(rows_of):
    assert rows_of(audits.cohort_attrition, "*") == [
        (1, "admitted", 6, 3, 0),
        (2, "known_patient", 5, 2, 1),
        (3, "cultured", 4, 2, 1),
        (4, "tested", 4, 2, 0),
        (5, "interpreted", 3, 2, 1),
        (6, "has_lab", 2, 2, 1),
    ]


def test_panel_coverage_audit(rows_of):
    columns = "feature itemid result_count admission_count min_valuenum max_valuenum mixed_units"
    assert rows_of(
        audits.panel_coverage_audit, columns, "feature IN ('wbc', 'sodium', 'ph')"
    ) == [
        ("ph", None, 0, 0, None, None, False),
        ("sodium", 3, 1, 1, 140, 140, False),
        ("wbc", 1, 2, 2, 8, 15, True),
        ("wbc", 2, 1, 1, 9, 9, True),
    ]


def test_susceptibility_cohort(rows_of):
    assert rows_of(extraction.susceptibility_cohort, "*") == [
        (10, 1, 3, 2),
        (20, 2, 1, 1),
        (90, 9, 1, 1),
    ]


def test_susceptibility_training_set(rows_of):
    columns = "hadm_id antibiotic_tested_code gender_code race_code lab_max[0] lab_max_missing[0]"
    assert rows_of(
        susceptibility_training_set, f"{columns} abx_total_exposure_hours is_resistant"
    ) == [
        (10, 0, 0, -1, 9, 0, 24, 0),
        (10, 1, 0, -1, 9, 0, 24, 0),
        (10, 1, 0, -1, 9, 0, 24, 1),
        (20, 1, 1, -1, 9, 1, 0, 1),
    ]


def test_resistance_by_exposure(rows_of):
    assert rows_of(exploration.resistance_by_exposure, "*") == [
        ("meropenem", False, 2, 1, 0.5),
        ("vancomycin", False, 3, 1, 0.333333),
        ("vancomycin", True, 1, 1, 1),
    ]


def test_resistance_by_demographics(rows_of):
    assert rows_of(
        exploration.resistance_by_demographics, "*", "attribute = 'gender'"
    ) == [
        ("gender", "F", 2, 1, 1, 0.5),
        ("gender", "M", 1, 1, 0, 0),
        ("gender", None, 1, 1, 0, 0),
    ]


def test_column_audit(rows_of):
    predicate = "column_name IN ('age', 'gender', 'hadm_id', 'ph_max')"
    assert rows_of(
        exploration.column_audit,
        "column_name role missing_count reaches_model",
        predicate,
    ) == [
        ("age", "feature", 1, True),
        ("gender", "category", 1, False),
        ("hadm_id", "metadata", 0, False),
        ("ph_max", "feature", 4, False),
    ]


def test_group_rare_categories(rows_of):
    grouped = rows_of(preparation.group_rare_categories, "*", min_share=0.5)
    assert grouped == [
        (1, "A", 2, "A"),
        (2, "A", 2, "A"),
        (3, "B", 1, "OTHER"),
        (4, None, None, None),
    ]


def test_class_weights(rows_of):
    weights = rows_of(sampling.class_weights, "hadm_id class_rows weight")
    assert weights == [(1, 1, 2), (2, 3, 0.666667), (3, 3, 0.666667), (4, 3, 0.666667)]


def test_score_new_admissions(rows_of):
    # Admission 20 has no WBC result, so it is imputed with the cohort_export median, 12.
    scores = rows_of(evaluation.score_new_admissions, "*")
    assert scores == [(10, 1, 1, 0.5, 0), (11, 1, 1, 0.75, 1), (20, 2, 1, 0.5, 0)]


def test_metrics_by_subgroup(rows_of):
    columns = "category tp fp fn tn accuracy f1_score"
    assert rows_of(evaluation.metrics_by_subgroup, columns, "attribute = 'gender'") == [
        ("F", 1, 0, 0, 1, 1, 1),
        ("M", 0, 0, 0, 1, 1, 0),
        (None, 0, 1, 0, 0, 0, 0),
    ]


def test_per_class_report(rows_of):
    assert rows_of(evaluation.per_class_report, "*") == [
        ("0", 0.666667, 0.666667, 0.666667, 3),
        ("1", 0.5, 0.5, 0.5, 2),
        ("accuracy", None, None, 0.6, 5),
        ("macro avg", 0.583333, 0.583333, 0.583333, 5),
        ("weighted avg", 0.6, 0.6, 0.6, 5),
    ]


def test_explanation_summary(rows_of):
    assert rows_of(explanation.explanation_summary, "*") == [
        ("age", 0, 3, 3, 0.25, 0.25, 0.333333, 0.125),
        ("age", 1, 2, 2, 0.25, 0.25, 1, 0.125),
        ("wbc_max", 0, 3, 3, 0.25, 0.25, 0.333333, 0.125),
        ("wbc_max", 1, 2, 2, 0.25, 0.25, 0.5, 0.125),
    ]
