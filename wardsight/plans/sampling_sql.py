"""Independent DuckDB SQL reference queries that the tests compare the class weight and fold jobs against."""

from wardsight.plans.extraction_sql import SUSCEPTIBILITY_TESTS_SQL

CLASS_WEIGHTS_SQL = """
SELECT hadm_id, had_resistance, count(*) OVER (PARTITION BY had_resistance) AS class_rows,
       count(*) OVER () / (class_rows * (SELECT count(DISTINCT had_resistance) FROM cohort_export)) AS weight
FROM cohort_export
"""

ADMISSION_GROUPED_FOLDS_SQL = f"""
SELECT hadm_id, count(*) AS test_count, ((row_number() OVER (ORDER BY count(*) DESC, hadm_id) - 1) % 5)::INT AS fold
FROM ({SUSCEPTIBILITY_TESTS_SQL}) GROUP BY hadm_id
"""

PATIENT_GROUPED_FOLDS_SQL = """
SELECT hadm_id, subject_id, had_resistance, fold FROM cohort_export JOIN (
    SELECT subject_id, ((row_number() OVER (ORDER BY count(*) DESC, subject_id) - 1) % 5)::INT AS fold
    FROM cohort_export GROUP BY subject_id
) USING (subject_id)
"""
