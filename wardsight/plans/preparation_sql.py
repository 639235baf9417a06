"""Independent DuckDB SQL reference queries that the tests compare the preparation jobs against."""

from wardsight.clinical import (
    CATEGORICAL_COLUMNS,
    NUMERIC_DEMOGRAPHICS,
    TEST_CATEGORICAL_COLUMNS,
    lab_columns,
)
from wardsight.plans.extraction_sql import (
    FLAT_SUSCEPTIBILITY_MATRIX_SQL,
    LAB_ARRAYS,
    lab_list_sql,
)

_MEASUREMENT_COLUMNS = [*NUMERIC_DEMOGRAPHICS, *lab_columns()]


def median_imputation_sql(table: str, reference_table: str) -> str:
    """Build a query that adds missing indicators to ``table`` and imputes it with ``reference_table``'s medians."""
    observed = {
        name: f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name}::DOUBLE END"
        for name in _MEASUREMENT_COLUMNS
    }
    medians = ", ".join(f"{name}: median({value})" for name, value in observed.items())
    imputed = ", ".join(
        f"coalesce({value}, medians.{name}) AS {name}"
        for name, value in observed.items()
    )
    indicators = ", ".join(
        f"({observed[name]} IS NULL)::INT AS {name}_missing" for name in lab_columns()
    )
    return f"""
    SELECT * EXCLUDE (medians) REPLACE ({imputed})
    FROM (SELECT *, {indicators}, (SELECT {{{medians}}} FROM {reference_table}) AS medians FROM {table})
    """


def _levels_sql(column: str, table: str) -> str:
    return f"(SELECT list(DISTINCT {column} ORDER BY {column}) FROM {table} WHERE {column} != '')"


def _ordinal_code_sql(column: str, table: str) -> str:
    return f"list_position({_levels_sql(column, table)}, {column}) - 1"


IMPUTE_MEDIAN_SQL = f"""
SELECT hadm_id, {", ".join(NUMERIC_DEMOGRAPHICS)}, {LAB_ARRAYS}
FROM ({median_imputation_sql("cohort_export", "cohort_export")})
"""

MISSING_INDICATORS_SQL = f"""
SELECT hadm_id, {lab_list_sql("coalesce(isnan({lab}_first), TRUE)::INT")} AS lab_first_missing,
       {lab_list_sql("coalesce(isnan({lab}_max), TRUE)::INT")} AS lab_max_missing
FROM cohort_export
"""

ORDINAL_ENCODE_SQL = f"""
SELECT hadm_id, {", ".join(f"{_ordinal_code_sql(name, 'cohort_export')} AS {name}_code" for name in CATEGORICAL_COLUMNS)} FROM cohort_export
"""

ONE_HOT_ENCODE_SQL = " UNION ALL ".join(f"""
    SELECT hadm_id, '{name}_' || dummy AS dummy_name, ({name} IS NOT DISTINCT FROM dummy)::INT AS flag
    FROM (
        SELECT hadm_id, {name}, unnest({_levels_sql(name, "cohort_export")}[2:]) AS dummy FROM cohort_export
    )
    """ for name in CATEGORICAL_COLUMNS)

GROUP_RARE_CATEGORIES_SQL = """
SELECT hadm_id, race, level_rows,
       CASE WHEN level_rows * 100 >= all_rows THEN race WHEN level_rows IS NOT NULL THEN 'OTHER' END AS race_group
FROM (
    SELECT hadm_id, race, count(*) OVER () AS all_rows,
           CASE WHEN race != '' THEN count(*) OVER (PARTITION BY race) END AS level_rows
    FROM cohort_export
)
"""

CASE_CELLS_SQL = """
UNPIVOT training_set ON COLUMNS(* EXCLUDE (row_id, had_resistance)) INTO NAME feature VALUE input_value
"""

INDEXED_CSV_HANDOVER_SQL = f"""
SELECT feature, had_resistance, count(*) AS row_count,
       min(input_value) AS min_value, avg(input_value) AS mean_value, max(input_value) AS max_value
FROM ({CASE_CELLS_SQL}) GROUP BY feature, had_resistance
"""

SUSCEPTIBILITY_TRAINING_SET_SQL = f"""
WITH matrix AS MATERIALIZED ({FLAT_SUSCEPTIBILITY_MATRIX_SQL})
SELECT hadm_id, {", ".join(f"coalesce({_ordinal_code_sql(name, 'matrix')}, -1) AS {name}_code" for name in TEST_CATEGORICAL_COLUMNS)},
       {", ".join(NUMERIC_DEMOGRAPHICS)}, {LAB_ARRAYS},
       {lab_list_sql("{lab}_first_missing")} AS lab_first_missing, {lab_list_sql("{lab}_max_missing")} AS lab_max_missing,
       abx_hours, abx_unique_drugs_count, abx_total_exposure_hours, is_resistant
FROM ({median_imputation_sql("matrix", "matrix")})
"""
