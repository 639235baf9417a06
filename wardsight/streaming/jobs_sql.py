"""DuckDB reference queries used in tests to verify each streaming job's output after all input is processed."""

from wardsight.plans.evaluation_sql import SCORED_CASES_SQL
from wardsight.plans.exploration_sql import TEST_AGGREGATES_SQL
from wardsight.plans.extraction_sql import (
    ADMISSION_RESISTANCE_TARGET_SQL,
    ANTIBIOTIC_ORDERS_SQL,
    LAB_ARRAYS,
    LAB_FEATURES_SQL,
    PANEL_RESULTS_SQL,
    SUSCEPTIBILITY_TESTS_SQL,
)

STREAM_LAB_FEATURES_SQL = f"""
SELECT hadm_id, result_count, {LAB_ARRAYS}
FROM ({LAB_FEATURES_SQL})
JOIN (SELECT hadm_id, count(*) AS result_count FROM ({PANEL_RESULTS_SQL}) GROUP BY hadm_id) USING (hadm_id)
"""

STREAM_RESISTANCE_TARGET_SQL = f"""
SELECT hadm_id, had_resistance, first_resistant_time, organisms_cultured, specimen_types, event_count
FROM ({ADMISSION_RESISTANCE_TARGET_SQL}) JOIN (
    SELECT hadm_id, min(culture_time) FILTER (interpretation = 'R') AS first_resistant_time, count(*) AS event_count
    FROM microbiologyevents GROUP BY hadm_id
) USING (hadm_id)
"""

STREAM_RESISTANCE_RATES_SQL = f"""
SELECT date_trunc('month', culture_time)::DATE AS culture_month, ab_name AS antibiotic_tested, org_name AS organism,
       {TEST_AGGREGATES_SQL}
FROM ({SUSCEPTIBILITY_TESTS_SQL}) WHERE culture_time IS NOT NULL GROUP BY ALL
"""

STREAM_ANTIBIOTIC_EXPOSURE_SQL = f"""
SELECT hadm_id, antibiotic, count(*) AS prescription_count, sum(order_hours)::BIGINT AS exposure_hours
FROM ({ANTIBIOTIC_ORDERS_SQL}) GROUP BY hadm_id, antibiotic
"""

STREAM_CASE_SCORING_SQL = f"SELECT row_id, p1, prediction FROM ({SCORED_CASES_SQL})"
