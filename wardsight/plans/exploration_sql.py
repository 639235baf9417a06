"""Independent DuckDB SQL reference queries used to test the exploration jobs."""

from wardsight.clinical import CATEGORICAL_COLUMNS, LABS
from wardsight.plans.extraction_sql import (
    ANTIBIOTIC_ORDERS_SQL,
    SUSCEPTIBILITY_TESTS_SQL,
    tag_antibiotic_sql,
)
from wardsight.sources.schemas import SCHEMAS

_IS_MISSING = {
    "double": "{0} IS NULL OR isnan({0})",
    "string": "{0} IS NULL OR {0} = ''",
}

_MISSING_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
           count(*) FILTER ({_IS_MISSING.get(data_type, "{0} IS NULL").format(name)}) AS missing_count
    FROM cohort_export
    """ for name, data_type in SCHEMAS["cohort_export"].items())

MISSING_PROFILE_SQL = f"""
SELECT column_name, missing_count, round_even(missing_count::DOUBLE / row_count * 100 * 10, 0) / 10 AS missing_pct,
       missing_count = row_count AS is_empty,
       row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank
FROM ({_MISSING_COUNTS_SQL}) WHERE missing_count > 0
"""

MISSINGNESS_REPORT_SQL = f"""
WITH bins AS (SELECT stage, unnest([0, 20, 40, 60, 80]) AS bin_start FROM (VALUES ('before'), ('after')) stages(stage))
SELECT stage, bin_start, bin_start || '–' || (bin_start + 20) || '%' AS bin_label,
       CASE WHEN bin_start < 40 THEN 'Low < 40%'
            WHEN bin_start < 80 THEN 'Moderate 40–80%'
            ELSE 'High ≥ 80%' END AS severity,
       count(column_name) AS column_count
FROM bins LEFT JOIN ({MISSING_PROFILE_SQL})
  ON missing_pct >= bin_start AND (missing_pct < bin_start + 20 OR bin_start = 80)
 AND (stage = 'before' OR NOT is_empty)
GROUP BY stage, bin_start
"""

COLUMN_AUDIT_SQL = f"""
SELECT column_name, data_type, data_type != 'string' AS is_numeric,
       CASE WHEN column_name = 'had_resistance' THEN 'label'
            WHEN column_name IN {CATEGORICAL_COLUMNS} THEN 'category'
            WHEN regexp_full_match(column_name, 'age|los_hours|hospital_expire_flag|.*_first|.*_max') THEN 'feature'
            ELSE 'metadata' END AS role,
       missing_count, role = 'feature' AND missing_count < greatest(row_count, 1) AS reaches_model
FROM ({_MISSING_COUNTS_SQL})
"""

CLASS_COUNTS_SQL = "SELECT had_resistance, count(*) AS row_count FROM cohort_export GROUP BY had_resistance"

MISSINGNESS_BY_OUTCOME_SQL = " UNION ALL ".join(f"""
    SELECT '{lab}' AS feature, count(*) FILTER (measured) AS measured_count,
           count(*) FILTER (NOT measured) AS unmeasured_count,
           avg(had_resistance) FILTER (measured) AS measured_resistant_share,
           avg(had_resistance) FILTER (NOT measured) AS unmeasured_resistant_share
    FROM (SELECT had_resistance, coalesce(NOT isnan({lab}_first), FALSE) AS measured FROM cohort_export)
    """ for lab in LABS)

RESISTANCE_BY_DEMOGRAPHICS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS attribute, nullif({name}, '') AS category, count(*) AS admission_count,
           count(DISTINCT subject_id) AS patient_count, sum(had_resistance)::BIGINT AS resistant_count,
           avg(had_resistance) AS resistant_share
    FROM cohort_export GROUP BY category
    """ for name in CATEGORICAL_COLUMNS)

TEST_AGGREGATES_SQL = """
count(*) AS test_count, count(*) FILTER (interpretation = 'R') AS resistant_count,
avg((interpretation = 'R')::INT) AS resistant_share
"""

RESISTANCE_RATES_SQL = f"""
SELECT CASE grouping(ab_name, org_name) WHEN 0 THEN 'pair' WHEN 1 THEN 'antibiotic' ELSE 'all' END AS grain,
       ab_name AS antibiotic_tested, org_name AS organism, {TEST_AGGREGATES_SQL}
FROM ({SUSCEPTIBILITY_TESTS_SQL}) GROUP BY ROLLUP (ab_name, org_name)
"""

RESISTANCE_BY_EXPOSURE_SQL = f"""
WITH tests AS ({SUSCEPTIBILITY_TESTS_SQL}), drug_orders AS ({ANTIBIOTIC_ORDERS_SQL})
SELECT antibiotic, exposed, {TEST_AGGREGATES_SQL}
FROM (
    SELECT antibiotic, interpretation, EXISTS (
        SELECT 1 FROM drug_orders given
        WHERE given.hadm_id = test.hadm_id AND given.antibiotic = test.antibiotic
          AND given.starttime < test.culture_time
    ) AS exposed
    FROM ({tag_antibiotic_sql("tests", "ab_name")}) test
) GROUP BY antibiotic, exposed
"""
