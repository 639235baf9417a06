"""Independent DuckDB SQL reference queries used to test the exact explanation jobs."""

from wardsight.plans.evaluation_sql import (
    FEATURE_COLUMNS,
    MEASURED_ADMISSIONS_SQL,
    RULE_TESTS_SQL,
    SCORED_CASES_SQL,
    score_table_sql,
)
from wardsight.plans.preparation_sql import CASE_CELLS_SQL, median_imputation_sql

FEATURE_RANGES_SQL = f"""
SELECT feature, min(input_value) AS min_value, max(input_value) AS max_value FROM ({CASE_CELLS_SQL}) GROUP BY feature
"""


def _explanations_sql(cells_sql: str, scores_sql: str) -> str:
    """Build a query for the exact explanation of each case and feature.

    Scores only change at rule thresholds, so probing each threshold (clamped to the feature's range) and both range
    endpoints covers all values.
    """
    return f"""
    WITH tests AS ({RULE_TESTS_SQL}),
    cells AS (SELECT * FROM ({cells_sql}) WHERE feature IN (SELECT feature FROM tests)),
    probes AS (
        SELECT DISTINCT feature, least(greatest(bound, min_value), max_value) AS probe
        FROM (
            SELECT *, unnest([above, upto, min_value, max_value]) AS bound
            FROM tests JOIN ({FEATURE_RANGES_SQL}) USING (feature)
        )
    ),
    probed AS (
        SELECT feature, probe, rule_id, bool_and(probe > above AND probe <= upto)::INT AS probe_passes
        FROM probes JOIN tests USING (feature) GROUP BY ALL
    ),
    own AS (
        SELECT row_id, rule_id, feature, weight,
               bool_and(coalesce(input_value > above AND input_value <= upto, false))::INT AS passes
        FROM cells JOIN tests USING (feature) GROUP BY ALL
    ),
    deciding AS (SELECT * FROM own QUALIFY sum(1 - passes) OVER (PARTITION BY row_id, rule_id) = 1 - passes),
    changes AS (
        SELECT row_id, feature, min(change) AS down, max(change) AS up FROM (
            SELECT row_id, feature, probe, sum(weight * (probe_passes - passes)) AS change
            FROM deciding JOIN probed USING (rule_id, feature) GROUP BY ALL
        ) GROUP BY ALL
    )
    SELECT cells.*, p1 AS outval,
           1 / (1 + exp(-(z + coalesce(down, 0)))) AS ymin, 1 / (1 + exp(-(z + coalesce(up, 0)))) AS ymax,
           ymax - ymin AS ci, coalesce((outval - ymin) / nullif(ci, 0), 0) AS cu, ci * (cu - 0.5) AS cinfl
    FROM cells JOIN (SELECT row_id, z, p1 FROM ({scores_sql})) USING (row_id)
    LEFT JOIN changes USING (row_id, feature)
    """


_ALL_EXPLANATIONS_SQL = _explanations_sql(CASE_CELLS_SQL, SCORED_CASES_SQL)

EXPLAIN_FEATURES_SQL = f"""
SELECT row_id, feature, input_value, outval, ymin, ymax, ci, cu, cinfl
FROM ({_ALL_EXPLANATIONS_SQL}) WHERE had_resistance = 1 AND NOT (ci < 1e-9 AND cu < 1e-9)
"""

EXPLANATIONS_BY_VALUE_SQL = f"""
SELECT row_id, feature, unnest(['ci', 'cu', 'cinfl']) AS measure,
       (input_value - min_value) / nullif(max_value - min_value, 0) AS norm_value, unnest([ci, cu, cinfl]) AS score
FROM ({_ALL_EXPLANATIONS_SQL}) JOIN ({FEATURE_RANGES_SQL}) USING (feature)
"""

EXPLANATION_SUMMARY_SQL = f"""
SELECT feature, had_resistance, count(*) AS case_count, count(*) FILTER (ci >= 1e-9) AS affected_count,
       avg(ci) AS mean_ci, max(ci) AS max_ci, avg(cu) AS mean_cu, avg(abs(cinfl)) AS mean_abs_cinfl
FROM ({_ALL_EXPLANATIONS_SQL}) GROUP BY feature, had_resistance
"""

_ADMISSION_CELLS_SQL = f"""
SELECT * FROM (SELECT hadm_id AS row_id, {FEATURE_COLUMNS}::DOUBLE FROM {{}})
UNPIVOT INCLUDE NULLS (input_value FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
"""

_IMPUTED_CELLS_SQL = f"""
SELECT after.*, before.feature IS NOT NULL AND before.input_value IS DISTINCT FROM after.input_value AS was_filled
FROM ({_ADMISSION_CELLS_SQL.format("filled")}) after
LEFT JOIN ({_ADMISSION_CELLS_SQL.format("raw")}) before USING (row_id, feature)
"""

EXPLAIN_NEW_ADMISSIONS_SQL = f"""
WITH raw AS MATERIALIZED ({MEASURED_ADMISSIONS_SQL}),
filled AS MATERIALIZED (SELECT *, hadm_id AS row_id FROM ({median_imputation_sql("raw", "cohort_export")}))
SELECT row_id AS hadm_id, feature, input_value, was_filled,
       coalesce(input_value < min_value OR input_value > max_value, false) AS out_of_range,
       outval, ymin, ymax, ci, cu, cinfl
FROM ({_explanations_sql(_IMPUTED_CELLS_SQL, score_table_sql("filled", "row_id"))}) JOIN ({FEATURE_RANGES_SQL}) USING (feature)
"""
