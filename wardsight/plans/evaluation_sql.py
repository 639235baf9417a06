"""Independent DuckDB SQL reference queries used to test the scoring and evaluation jobs."""

from wardsight.clinical import CATEGORICAL_COLUMNS
from wardsight.plans.extraction_sql import (
    ADMISSION_DEMOGRAPHICS_SQL,
    LAB_FEATURES_SQL,
    lab_list_sql,
)
from wardsight.plans.preparation_sql import median_imputation_sql

FEATURE_COLUMNS = (
    "COLUMNS('^(age|los_hours|hospital_expire_flag|.*_first|.*_max|.*_missing)$')"
)

RULE_TESTS_SQL = """
SELECT rule_id, weight, test_count, test.feature,
       coalesce(test.above, '-inf'::DOUBLE) AS above, coalesce(test.upto, 'inf'::DOUBLE) AS upto
FROM (SELECT rule_id, weight, len(tests) AS test_count, unnest(tests) AS test FROM risk_rules)
"""


def score_table_sql(table: str, key: str) -> str:
    """Build a query that adds the stored model's log-odds ``z``, ``p1`` and ``prediction`` to each row of ``table``."""
    matched_rules_sql = f"""
    SELECT {key}, weight
    FROM (
        UNPIVOT (SELECT {key}, {FEATURE_COLUMNS}::DOUBLE FROM {table})
        ON COLUMNS(* EXCLUDE ({key})) INTO NAME feature VALUE x
    ) JOIN ({RULE_TESTS_SQL}) USING (feature)
    WHERE x > above AND x <= upto GROUP BY {key}, rule_id, weight, test_count HAVING count(*) = test_count
    """
    return f"""
    SELECT *, 1 / (1 + exp(-z)) AS p1, (p1 > 0.5)::INT AS prediction FROM (
        SELECT {table}.*, coalesce(gained, 0) + (SELECT coalesce(sum(weight), 0) FROM risk_rules WHERE tests = []) AS z
        FROM {table} LEFT JOIN (SELECT {key}, sum(weight) AS gained FROM ({matched_rules_sql}) GROUP BY {key}) USING ({key})
    )
    """


def _ratio_or_zero_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


SCORED_CASES_SQL = score_table_sql("training_set", "row_id")

_METRICS_SQL = f"""
count(*) FILTER (had_resistance = 1 AND prediction = 1) AS tp,
count(*) FILTER (had_resistance = 0 AND prediction = 1) AS fp,
count(*) FILTER (had_resistance = 1 AND prediction = 0) AS fn,
count(*) FILTER (had_resistance = 0 AND prediction = 0) AS tn,
{_ratio_or_zero_sql("tp + tn", "count(*)")} AS accuracy, {_ratio_or_zero_sql("2 * tp", "2 * tp + fp + fn")} AS f1_score,
{_ratio_or_zero_sql("tp", "tp + fn")} AS recall, {_ratio_or_zero_sql("tp", "tp + fp")} AS "precision"
"""

SCORE_CASES_SQL = (
    f"SELECT row_id, 1 - p1 AS p0, p1, prediction FROM ({SCORED_CASES_SQL})"
)

BINARY_METRICS_SQL = f"SELECT {_METRICS_SQL} FROM ({SCORED_CASES_SQL})"

CONFUSION_COUNTS_SQL = f"""
SELECT had_resistance, prediction, count(row_id) AS case_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(had_resistance, prediction)
LEFT JOIN ({SCORED_CASES_SQL}) USING (had_resistance, prediction) GROUP BY had_resistance, prediction
"""

PER_CLASS_REPORT_SQL = f"""
WITH cells AS ({CONFUSION_COUNTS_SQL}),
totals AS (
    SELECT class, sum(case_count) FILTER (had_resistance = class AND prediction = class) AS hits,
           sum(case_count) FILTER (prediction = class) AS predicted,
           sum(case_count) FILTER (had_resistance = class) AS cases
    FROM (SELECT *, unnest([0, 1]) AS class FROM cells) GROUP BY class
),
classes AS (
    SELECT *, {_ratio_or_zero_sql("hits", "predicted")} AS p, {_ratio_or_zero_sql("hits", "cases")} AS r, {_ratio_or_zero_sql("2 * p * r", "p + r")} AS f
    FROM totals
)
SELECT class::VARCHAR AS report_line, p AS "precision", r AS recall, f AS f1_score, cases::BIGINT AS support
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, {_ratio_or_zero_sql("sum(hits)", "sum(cases)")}, sum(cases)::BIGINT FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(cases)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', {", ".join(_ratio_or_zero_sql(f"sum({metric} * cases)", "sum(cases)") for metric in "prf")},
                 sum(cases)::BIGINT FROM classes
"""

ROC_AUC_SQL = f"""
SELECT count(*) FILTER (had_resistance = 1) AS positives, count(*) FILTER (had_resistance = 0) AS negatives,
       (sum(midrank * had_resistance) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT had_resistance, rank() OVER (ORDER BY p1) + (count(*) OVER (PARTITION BY p1) - 1) / 2 AS midrank
    FROM ({SCORED_CASES_SQL})
)
"""

_SUBGROUP_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS attribute, nullif({name}, '') AS category, {_METRICS_SQL} FROM scores GROUP BY category"
    for name in CATEGORICAL_COLUMNS
)

METRICS_BY_SUBGROUP_SQL = f"""
WITH filled AS MATERIALIZED ({median_imputation_sql("cohort_export", "cohort_export")}),
scores AS MATERIALIZED ({score_table_sql("filled", "hadm_id")})
{_SUBGROUP_METRICS_SQL}
"""

MEASURED_ADMISSIONS_SQL = f"SELECT * FROM ({ADMISSION_DEMOGRAPHICS_SQL}) JOIN ({LAB_FEATURES_SQL}) USING (hadm_id)"

SCORE_NEW_ADMISSIONS_SQL = f"""
WITH raw AS ({MEASURED_ADMISSIONS_SQL}),
filled AS MATERIALIZED ({median_imputation_sql("raw", "cohort_export")})
SELECT hadm_id, subject_id, list_sum({lab_list_sql("1 - {lab}_first_missing")})::INT AS labs_measured, p1, prediction
FROM ({score_table_sql("filled", "hadm_id")})
"""
