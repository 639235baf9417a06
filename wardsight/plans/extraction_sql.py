"""Independent DuckDB SQL reference queries that the tests compare the extraction jobs against."""

from wardsight.clinical import ANTIBIOTICS, DEMOGRAPHICS, LABS

DEMOGRAPHIC_COLUMNS = ", ".join(DEMOGRAPHICS)


def lab_list_sql(template: str) -> str:
    """Build a SQL list expression with ``template`` formatted for each lab."""
    return "[" + ", ".join(template.format(lab=lab) for lab in LABS) + "]"


def tag_antibiotic_sql(table: str, drug_column: str) -> str:
    """Build a query for the rows of ``table`` whose ``drug_column`` matches a panel drug, adding ``antibiotic``."""
    return f"""
    SELECT * FROM {table} JOIN (
        SELECT {drug_column}, arg_min(antibiotic, match_order) AS antibiotic
        FROM (SELECT DISTINCT {drug_column}, unnest(regexp_extract_all(lower({drug_column}), '[a-z]+')) AS term FROM {table})
        JOIN drug_panel USING (term) GROUP BY {drug_column}
    ) USING ({drug_column})
    """


LAB_ARRAYS = f"{lab_list_sql('{lab}_first')} AS lab_first, {lab_list_sql('{lab}_max')} AS lab_max"

SUSCEPTIBILITY_TESTS_SQL = """
SELECT * FROM microbiologyevents WHERE hadm_id IS NOT NULL AND ab_name IS NOT NULL AND interpretation IS NOT NULL
"""

ADMISSION_DEMOGRAPHICS_SQL = """
SELECT hadm_id, subject_id, anchor_age AS age, gender, race, insurance, admission_type,
       date_sub('hour', admittime, dischtime) AS los_hours, hospital_expire_flag
FROM admissions JOIN patients USING (subject_id)
"""

PANEL_RESULTS_SQL = """
SELECT event.*, lab_panel.feature
FROM labevents event JOIN d_labitems item USING (itemid) JOIN lab_panel ON lab_panel.label = lower(item.label)
WHERE hadm_id IS NOT NULL AND NOT isnan(valuenum)
"""

TAGGED_LAB_EVENTS_SQL = (
    f"SELECT hadm_id, charttime, valuenum, feature FROM ({PANEL_RESULTS_SQL})"
)

LAB_FIRST_AND_PEAK_SQL = f"""
SELECT hadm_id, feature,
       first(valuenum ORDER BY charttime NULLS FIRST, valuenum) AS first_valuenum, max(valuenum) AS max_valuenum
FROM ({PANEL_RESULTS_SQL}) GROUP BY hadm_id, feature
"""

_PIVOTED_LABS = ", ".join(
    f"max(CASE feature WHEN '{lab}' THEN {stat}_valuenum END) AS {lab}_{stat}"
    for lab in LABS
    for stat in ("first", "max")
)

LAB_FEATURES_SQL = (
    f"SELECT hadm_id, {_PIVOTED_LABS} FROM ({LAB_FIRST_AND_PEAK_SQL}) GROUP BY hadm_id"
)

ADMISSION_RESISTANCE_TARGET_SQL = """
SELECT hadm_id, max(CASE interpretation WHEN 'R' THEN 1 ELSE 0 END) AS had_resistance,
       string_agg(DISTINCT org_name, ', ' ORDER BY org_name) AS organisms_cultured,
       string_agg(DISTINCT spec_type_desc, ', ' ORDER BY spec_type_desc) AS specimen_types
FROM microbiologyevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
"""

ADMISSION_MATRIX_SQL = f"""
SELECT subject_id, hadm_id, {DEMOGRAPHIC_COLUMNS}, {LAB_ARRAYS}, organisms_cultured, specimen_types, had_resistance
FROM ({ADMISSION_DEMOGRAPHICS_SQL})
JOIN ({LAB_FEATURES_SQL}) USING (hadm_id)
JOIN ({ADMISSION_RESISTANCE_TARGET_SQL}) USING (hadm_id)
"""

ADMISSION_MATRIX_REFRESH_SQL = f"""
SELECT * FROM ({ADMISSION_MATRIX_SQL}) JOIN (
    SELECT hadm_id, coalesce(max(year(storetime)), 0)::INT AS last_delivery
    FROM (
        SELECT hadm_id, storetime FROM ({PANEL_RESULTS_SQL}) UNION ALL SELECT hadm_id, storetime FROM microbiologyevents
    ) GROUP BY hadm_id
) USING (hadm_id)
"""

SUSCEPTIBILITY_COHORT_SQL = f"""
SELECT hadm_id, subject_id, count(*) AS test_count, count(DISTINCT micro_specimen_id) AS specimen_count
FROM admissions JOIN ({SUSCEPTIBILITY_TESTS_SQL}) USING (hadm_id)
WHERE hadm_id IN (SELECT hadm_id FROM labevents) GROUP BY hadm_id, subject_id
"""

ANTIBIOTIC_ORDERS_SQL = f"""
SELECT hadm_id, antibiotic, starttime,
       CASE WHEN stoptime > starttime THEN date_sub('hour', starttime, stoptime) ELSE 0 END AS order_hours
FROM ({tag_antibiotic_sql("prescriptions", "drug")}) WHERE hadm_id IS NOT NULL
"""

_PIVOTED_HOURS = ", ".join(
    f"sum(CASE antibiotic WHEN '{name}' THEN order_hours ELSE 0 END)::BIGINT AS abx_{name}_hours"
    for name in ANTIBIOTICS
)

ANTIBIOTIC_EXPOSURE_SQL = f"""
SELECT hadm_id, {_PIVOTED_HOURS}, count(DISTINCT antibiotic) AS abx_unique_drugs_count,
       coalesce(sum(order_hours), 0)::BIGINT AS abx_total_exposure_hours
FROM admissions LEFT JOIN ({ANTIBIOTIC_ORDERS_SQL}) USING (hadm_id) GROUP BY hadm_id
"""

FLAT_SUSCEPTIBILITY_MATRIX_SQL = f"""
SELECT *, spec_type_desc AS specimen_type, org_name AS organism, ab_name AS antibiotic_tested,
       [{", ".join(f"abx_{name}_hours" for name in ANTIBIOTICS)}] AS abx_hours,
       (interpretation = 'R')::INT AS is_resistant
FROM ({SUSCEPTIBILITY_TESTS_SQL})
JOIN ({ADMISSION_DEMOGRAPHICS_SQL}) USING (hadm_id)
JOIN ({ANTIBIOTIC_EXPOSURE_SQL}) USING (hadm_id)
LEFT JOIN ({LAB_FEATURES_SQL}) USING (hadm_id)
WHERE hadm_id IN (SELECT hadm_id FROM labevents)
"""

SUSCEPTIBILITY_MATRIX_SQL = f"""
SELECT subject_id, hadm_id, micro_specimen_id, isolate_num, culture_time, specimen_type, organism, antibiotic_tested,
       mic_value, {DEMOGRAPHIC_COLUMNS}, {LAB_ARRAYS}, abx_hours, abx_unique_drugs_count, abx_total_exposure_hours,
       interpretation, is_resistant
FROM ({FLAT_SUSCEPTIBILITY_MATRIX_SQL})
"""

_DATED_CULTURES_SQL = """
SELECT hadm_id, micro_specimen_id, min(culture_time) AS culture_time,
       max(CASE interpretation WHEN 'R' THEN 1 ELSE 0 END) AS had_resistance
FROM microbiologyevents GROUP BY ALL HAVING min(culture_time) IS NOT NULL
"""

_CUMULATIVE_EXPOSURE_HOURS = ", ".join(
    f"coalesce(sum(hours) FILTER (antibiotic = '{name}'), 0)::BIGINT"
    for name in ANTIBIOTICS
)

POINT_IN_TIME_MATRIX_SQL = f"""
WITH cultures AS ({_DATED_CULTURES_SQL}),
labs AS (
    SELECT hadm_id, micro_specimen_id, {_PIVOTED_LABS} FROM (
        SELECT hadm_id, micro_specimen_id, feature,
               first(valuenum ORDER BY charttime, valuenum) AS first_valuenum, max(valuenum) AS max_valuenum
        FROM cultures JOIN ({PANEL_RESULTS_SQL}) USING (hadm_id)
        WHERE charttime < culture_time AND storetime < culture_time GROUP BY ALL
    ) GROUP BY ALL
),
orders AS (
    SELECT hadm_id, micro_specimen_id, antibiotic,
           CASE WHEN stoptime > starttime THEN date_sub('hour', starttime, least(stoptime, culture_time)) END AS hours
    FROM cultures JOIN ({tag_antibiotic_sql("prescriptions", "drug")}) USING (hadm_id) WHERE starttime < culture_time
),
exposure AS (
    SELECT hadm_id, micro_specimen_id, [{_CUMULATIVE_EXPOSURE_HOURS}] AS abx_hours,
           count(DISTINCT antibiotic) AS abx_unique_drugs_count,
           coalesce(sum(hours), 0)::BIGINT AS abx_total_exposure_hours
    FROM cultures LEFT JOIN orders USING (hadm_id, micro_specimen_id) GROUP BY hadm_id, micro_specimen_id
)
SELECT subject_id, hadm_id, micro_specimen_id, culture_time, age, gender, race, insurance, admission_type,
       {LAB_ARRAYS}, abx_hours, abx_unique_drugs_count, abx_total_exposure_hours, had_resistance
FROM cultures JOIN ({ADMISSION_DEMOGRAPHICS_SQL}) USING (hadm_id)
JOIN exposure USING (hadm_id, micro_specimen_id) LEFT JOIN labs USING (hadm_id, micro_specimen_id)
"""
