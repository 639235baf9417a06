"""Schema definitions and schema validation for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardsight.clinical import CASE_KEY, LABEL, lab_columns
from wardsight.functions.columns import SchemaError, quote, require_columns

SCHEMAS: dict[str, dict[str, str]] = {
    "patients": {"subject_id": "bigint", "anchor_age": "bigint", "gender": "string"},
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "race": "string",
        "insurance": "string",
        "admission_type": "string",
        "hospital_expire_flag": "int",
    },
    "d_labitems": {"itemid": "bigint", "label": "string"},
    "labevents": {
        "hadm_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "valuenum": "double",
        "valueuom": "string",
        "storetime": "timestamp_ntz",
    },
    "microbiologyevents": {
        "hadm_id": "bigint",
        "micro_specimen_id": "bigint",
        "culture_time": "timestamp_ntz",
        "spec_type_desc": "string",
        "isolate_num": "int",
        "org_name": "string",
        "ab_name": "string",
        "mic_value": "string",
        "interpretation": "string",
        "storetime": "timestamp_ntz",
    },
    "prescriptions": {
        "hadm_id": "bigint",
        "drug": "string",
        "starttime": "timestamp_ntz",
        "stoptime": "timestamp_ntz",
    },
    "cohort_export": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "age": "bigint",
        "gender": "string",
        "race": "string",
        "insurance": "string",
        "admission_type": "string",
        "los_hours": "bigint",
        "hospital_expire_flag": "int",
        **dict.fromkeys(lab_columns(), "double"),
        "organisms_cultured": "string",
        "specimen_types": "string",
        LABEL: "int",
    },
    "partner_export": {
        "hadm_id": "bigint",
        "admittime": "timestamp_ntz",
        "age": "bigint",
        "los_hours": "bigint",
        "hospital_expire_flag": "int",
        **dict.fromkeys(lab_columns(), "double"),
        LABEL: "int",
    },
    "lab_panel": {"label": "string", "feature": "string"},
    "drug_panel": {"match_order": "bigint", "term": "string", "antibiotic": "string"},
    "concept_members": {"concept": "string", "feature": "string"},
    "risk_rules": {
        "rule_id": "bigint",
        "tests": "array<struct<feature:string,above:double,upto:double>>",
        "weight": "double",
    },
}

# Only the unit audit and the incremental refresh by delivery read these columns, and both require them explicitly.
OPTIONAL_COLUMNS = frozenset({"valueuom", "storetime"})

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float", "decimal"),
    "timestamp_ntz": ("timestamp",),
}


def build_training_schema(columns: list[str]) -> dict[str, str]:
    """Build a training set schema with the key, the label and all remaining ``columns`` as numeric features."""
    feature_cols = [name for name in columns if name not in (CASE_KEY, LABEL)]
    return {CASE_KEY: "bigint", **dict.fromkeys(feature_cols, "double"), LABEL: "int"}


def schema_to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{quote(name)} {dtype}" for name, dtype in schema.items())


def enforce_schema(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select the ``schema`` columns from ``df`` and cast them to their declared types.

    Compatible types, such as other numeric widths, are cast. A missing required column or an incompatible type
    raises ``SchemaError`` up front; Spark would otherwise read nulls or fail partway through the job.
    """
    require_columns(
        df, [name for name in schema if name not in OPTIONAL_COLUMNS], table_name
    )
    actual_types = dict(df.dtypes)
    select_exprs, type_mismatches = [], []
    for name, expected_type in schema.items():
        if name not in actual_types:
            continue
        if actual_types[name] == expected_type:
            select_exprs.append(quote(name))
        elif actual_types[name].partition("(")[0] in _COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            select_exprs.append(
                f"CAST({quote(name)} AS {expected_type}) AS {quote(name)}"
            )
        else:
            type_mismatches.append(
                f"{name} is {actual_types[name]}, not {expected_type}"
            )
    if type_mismatches:
        raise SchemaError(
            f"{table_name} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )
    return df.selectExpr(*select_exprs)
