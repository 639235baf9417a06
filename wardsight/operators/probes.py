"""Input perturbations (probes) used to explain a model by individual features or by concepts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardsight.models.rules import RuleModel
from wardsight.operators.sampling import SEED
from wardsight.runtime import collect_small, create_literal_df

Ranges = Mapping[str, tuple[float, float]]
Vocabulary = Mapping[str, Sequence[str]]

FEATURE_SAMPLES = 100
CONCEPT_SAMPLES = 1_000


class Probe(NamedTuple):
    """Input values to evaluate for one ``unit`` (feature or concept). ``settings`` has one column per member feature."""

    unit: str
    members: Sequence[str]
    settings: np.ndarray


def build_grid_probes(ranges: Ranges, samples: int = FEATURE_SAMPLES) -> list[Probe]:
    """Build one probe per feature from its range endpoints and ``samples`` evenly spaced values between them."""
    return [
        Probe(name, [name], np.linspace(low, high, samples + 2)[:, None])
        for name, (low, high) in ranges.items()
    ]


def build_exhaustive_probes(ranges: Ranges, model: RuleModel) -> list[Probe]:
    """Build one probe per feature with a value in every interval between the model's thresholds.

    This is equivalent to evaluating every real value in the feature's range.
    """
    thresholds = model.bounds()
    probes = []
    for name, (low, high) in ranges.items():
        values = [
            low,
            *sorted(
                threshold
                for threshold in thresholds.get(name, ())
                if low < threshold < high
            ),
            high,
        ]
        probes.append(Probe(name, [name], np.array(values)[:, None]))
    return probes


def build_joint_probes(
    vocabulary: Vocabulary,
    ranges: Ranges,
    samples: int = CONCEPT_SAMPLES,
    seed: int = SEED,
    ends: bool = True,
) -> list[Probe]:
    """Build one probe per concept that varies its member features jointly over ``samples`` uniform draws.

    If ``ends`` is true, also include one row of all minima and one row of all maxima.
    """
    probes = []
    for concept, members in vocabulary.items():
        low, high = np.array([ranges[name] for name in members]).T
        draws = low + np.random.default_rng([seed, *concept.encode()]).random(
            (samples, len(members))
        ) * (high - low)
        probes.append(
            Probe(concept, members, np.vstack([low, high, draws]) if ends else draws)
        )
    return probes


def read_vocabulary(
    concept_members: DataFrame, features: Iterable[str]
) -> dict[str, list[str]]:
    """Map each concept to its members that are in ``features``, omitting concepts that have none."""
    feature_set = set(features)
    vocabulary: dict[str, list[str]] = {}
    for concept, feature in sorted(
        set(
            collect_small(
                concept_members.select("concept", "feature"), "concept members"
            )
        )
    ):
        if feature in feature_set:
            vocabulary.setdefault(concept, []).append(feature)
    return vocabulary


def vocabulary_to_df(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Convert a vocabulary to a DataFrame with ``concept`` and ``feature`` columns."""
    rows = [
        (concept, feature)
        for concept, members in vocabulary.items()
        for feature in members
    ]
    return create_literal_df(spark, rows, "concept string, feature string")
