"""Constants and helpers shared by the clinical jobs: lab and antibiotic ordering, column names and column roles."""

from __future__ import annotations

from collections.abc import Iterable

# Panel labs, in matrix column order.
LABS = (
    "wbc",
    "bands",
    "neutrophils",
    "lymphocytes",
    "monocytes",
    "crp",
    "procalcitonin",
    "ferritin",
    "lactate",
    "creatinine",
    "bun",
    "bilirubin_total",
    "alt",
    "ast",
    "albumin",
    "glucose",
    "inr",
    "ptt",
    "platelets",
    "fibrinogen",
    "d_dimer",
    "ph",
    "po2",
    "pco2",
    "bicarbonate",
    "hemoglobin",
    "hematocrit",
    "sodium",
    "potassium",
    "chloride",
    "calcium",
    "magnesium",
    "phosphate",
)

# Panel antibiotics, in exposure column order.
ANTIBIOTICS = (
    "pip_tazo",
    "amp_sulbactam",
    "ampicillin",
    "oxacillin",
    "nafcillin",
    "cefazolin",
    "ceftriaxone",
    "cefepime",
    "ceftazidime",
    "cefdinir",
    "meropenem",
    "imipenem",
    "ertapenem",
    "vancomycin",
    "gentamicin",
    "amikacin",
    "tobramycin",
    "ciprofloxacin",
    "levofloxacin",
    "moxifloxacin",
    "metronidazole",
    "azithromycin",
    "clarithromycin",
    "linezolid",
    "daptomycin",
    "colistin",
    "doxycycline",
    "tigecycline",
    "tmp_smx",
    "fluconazole",
    "micafungin",
    "caspofungin",
)

CASE_KEY = "row_id"
LABEL = "had_resistance"
TEST_LABEL = "is_resistant"

LAB_SUFFIXES = ("_first", "_max")
MISSING_SUFFIX = "_missing"

CATEGORICAL_COLUMNS = ("gender", "race", "insurance", "admission_type")
TEST_CATEGORICAL_COLUMNS = (
    *CATEGORICAL_COLUMNS,
    "specimen_type",
    "organism",
    "antibiotic_tested",
)
NUMERIC_DEMOGRAPHICS = ("age", "los_hours", "hospital_expire_flag")
DEMOGRAPHICS = ("age", *CATEGORICAL_COLUMNS, "los_hours", "hospital_expire_flag")
CULTURE_LISTS = ("organisms_cultured", "specimen_types")
EXPOSURE_TOTALS = ("abx_unique_drugs_count", "abx_total_exposure_hours")

# Only known at discharge. Exclude from models used during the stay to avoid data leakage.
DISCHARGE_FEATURES = ("los_hours",)


def lab_columns(labs: Iterable[str] = LABS) -> list[str]:
    """Return the ``<lab>_first`` and ``<lab>_max`` column names for each lab, in matrix order."""
    return [lab + suffix for lab in labs for suffix in LAB_SUFFIXES]


def exposure_columns(antibiotics: Iterable[str] = ANTIBIOTICS) -> list[str]:
    """Return the ``abx_<antibiotic>_hours`` column name for each antibiotic."""
    return [f"abx_{antibiotic}_hours" for antibiotic in antibiotics]


def sort_in_standard_order(
    names: Iterable[str], standard_order: tuple[str, ...]
) -> list[str]:
    """Return the distinct panel names in ``standard_order``, followed by any others in alphabetical order."""
    unique_names = set(names)
    return [name for name in standard_order if name in unique_names] + sorted(
        unique_names.difference(standard_order)
    )
