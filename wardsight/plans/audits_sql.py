"""What the source audits compute, stated independently in DuckDB SQL for the tests to compare."""

from wardsight.plans.extraction_sql import PANEL_RESULTS_SQL, SUSCEPTIBILITY_TESTS_SQL

_VALIDATION_CHECKS = [
    (
        "admissions",
        "unknown_patient",
        "subject_id NOT IN (SELECT subject_id FROM patients)",
    ),
    (
        "admissions",
        "bad_interval",
        "admittime IS NULL OR dischtime IS NULL OR dischtime < admittime",
    ),
    ("labevents", "unknown_item", "itemid NOT IN (SELECT itemid FROM d_labitems)"),
    ("labevents", "no_number", "valuenum IS NULL OR isnan(valuenum)"),
    ("microbiologyevents", "odd_result", "interpretation NOT IN ('R', 'S', 'I')"),
    (
        "prescriptions",
        "bad_interval",
        "starttime IS NULL OR stoptime IS NULL OR stoptime < starttime",
    ),
    *(
        (table, *check)
        for table in ("labevents", "microbiologyevents", "prescriptions")
        for check in (
            ("no_admission", "hadm_id IS NULL"),
            (
                "unknown_admission",
                "hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions)",
            ),
        )
    ),
]

SOURCE_VALIDATION_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{check}' AS check_name, (SELECT count(*) FROM {table}) AS rows_checked,
           (SELECT count(*) FROM {table} WHERE {fails}) AS rows_failed
    """ for table, check, fails in _VALIDATION_CHECKS)

_CRITERIA_CONDITIONS = {
    "admitted": "TRUE",
    "known_patient": "subject_id IN (SELECT subject_id FROM patients)",
    "cultured": "hadm_id IN (SELECT hadm_id FROM microbiologyevents)",
    "tested": "hadm_id IN (SELECT hadm_id FROM microbiologyevents WHERE ab_name IS NOT NULL)",
    "interpreted": f"hadm_id IN (SELECT hadm_id FROM ({SUSCEPTIBILITY_TESTS_SQL}))",
    "has_lab": "hadm_id IN (SELECT hadm_id FROM labevents)",
}

_ATTRITION_STEPS_SQL = " UNION ALL ".join(f"""
    SELECT {step} AS step_no, '{name}' AS criterion,
           count(*) AS admission_count, count(DISTINCT subject_id) AS patient_count
    FROM admissions WHERE {" AND ".join(list(_CRITERIA_CONDITIONS.values())[:step])}
    """ for step, name in enumerate(_CRITERIA_CONDITIONS, 1))

COHORT_ATTRITION_SQL = f"""
SELECT *, coalesce(lag(admission_count) OVER (ORDER BY step_no) - admission_count, 0) AS admissions_lost FROM ({_ATTRITION_STEPS_SQL})
"""

PANEL_COVERAGE_AUDIT_SQL = f"""
WITH results AS ({PANEL_RESULTS_SQL})
SELECT feature, itemid, valueuom, count(hadm_id) AS result_count, count(DISTINCT hadm_id) AS admission_count,
       min(valuenum) AS min_valuenum, max(valuenum) AS max_valuenum,
       feature IN (SELECT feature FROM results GROUP BY feature HAVING count(DISTINCT valueuom) > 1) AS mixed_units
FROM lab_panel LEFT JOIN results USING (feature) GROUP BY feature, itemid, valueuom
"""
