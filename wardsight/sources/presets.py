"""Default lab panel, drug panel and concept vocabulary, used when the input directory does not provide them."""

from wardsight.clinical import ANTIBIOTICS, LABS, MISSING_SUFFIX, lab_columns

# Lowercase ``d_labitems`` labels for labs whose label differs from their name.
_LAB_LABELS = {
    "crp": "c-reactive protein",
    "bun": "blood urea nitrogen",
    "bilirubin_total": "bilirubin, total",
    "alt": "alanine aminotransferase (alt)",
    "ast": "aspartate aminotransferase (ast)",
    "inr": "inr(pt)",
    "platelets": "platelet count",
    "d_dimer": "d-dimer",
    "calcium": "calcium, total",
}

# Drug name search terms for antibiotics that cannot be matched by their own name alone. Antibiotics are
# matched in ``ANTIBIOTICS`` order, which lists combination drugs before their components.
_DRUG_TERMS = {
    "pip_tazo": ["piperacillin"],
    "amp_sulbactam": ["sulbactam"],
    "colistin": ["colistin", "polymyxin"],
    "tmp_smx": ["sulfamethoxazole"],
}

# Labs grouped by clinical concept. Each lab expands to its first-value and peak-value columns.
_CONCEPT_LABS = {
    "inflammation": [
        "wbc",
        "bands",
        "neutrophils",
        "lymphocytes",
        "monocytes",
        "crp",
        "ferritin",
    ],
    "acid_base": ["ph", "po2", "pco2", "bicarbonate"],
    "metabolism": ["lactate", "glucose"],
    "kidney": ["creatinine"],
    "electrolytes": [
        "sodium",
        "potassium",
        "chloride",
        "calcium",
        "magnesium",
        "phosphate",
    ],
    "liver": ["bilirubin_total", "alt", "albumin"],
    "blood_cells": ["platelets", "hemoglobin", "hematocrit"],
    "clotting": ["inr", "ptt", "d_dimer"],
}

_CONCEPTS = {
    **{concept: lab_columns(labs) for concept, labs in _CONCEPT_LABS.items()},
    "patient": ["age", "los_hours"],
    "not_measured": [
        column + MISSING_SUFFIX
        for labs in _CONCEPT_LABS.values()
        for column in lab_columns(labs)
    ],
}

_ORDERED_DRUG_TERMS = [
    (term, name) for name in ANTIBIOTICS for term in _DRUG_TERMS.get(name, [name])
]

PRESETS: dict[str, list[tuple]] = {
    "lab_panel": [(_LAB_LABELS.get(lab, lab), lab) for lab in LABS],
    "drug_panel": [
        (order, *match) for order, match in enumerate(_ORDERED_DRUG_TERMS, 1)
    ],
    "concept_members": [
        (concept, feature)
        for concept, features in _CONCEPTS.items()
        for feature in features
    ],
}
