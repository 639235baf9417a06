"""Contextual importance and utility (CIU) explanations for individual predictions.

Each probe perturbs one unit (a feature or concept) while the case's other features are held fixed. With
``outval`` the original prediction, and ``ymin`` and ``ymax`` the output range including that prediction:

* ``ci``, the importance, is ``ymax - ymin``;
* ``cu``, the utility, is ``(outval - ymin) / (ymax - ymin)``, or 0 if the range has zero width;
* ``cinfl``, the signed influence, is ``ci * (cu - 0.5)``.

Cases are independent, so the data is partitioned by case and perturbed rows are never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from wardsight.functions.arrays import from_matrix, to_matrix
from wardsight.functions.columns import (
    typed_array,
    double_array,
    quote,
    require_numeric,
    string_array,
)
from wardsight.functions.scalars import ratio_or_zero
from wardsight.models.rules import RuleMatcher, RuleModel
from wardsight.models.scorers import Scorer
from wardsight.operators.probes import (
    CONCEPT_SAMPLES,
    Probe,
    Ranges,
    Vocabulary,
    build_joint_probes,
    build_grid_probes,
)
from wardsight.operators.sampling import SEED
from wardsight.runtime import create_literal_df, repartition_for_parallelism

NEUTRAL_UTILITY = 0.5
NEGLIGIBLE_THRESHOLD = 1e-9
SCORE_COLUMNS = ("outval", "ymin", "ymax", "ci", "cu", "cinfl")

# Roughly one second of work; smaller tasks are not worth the scheduling overhead.
_RULE_MATCHES_PER_TASK = 3_000_000


def explain(
    cases_df: DataFrame, scorer: Scorer, probes: Sequence[Probe], keys: Sequence[str]
) -> DataFrame:
    """Compute CIU scores for each case and probe.

    The result has the case's ``keys``, ``unit``, ``member_count``, ``input_value`` and the ``SCORE_COLUMNS``.
    ``input_value`` is the original feature value, or null for a multi-feature unit.
    """
    return _with_ciu_scores(
        _explode_units(_compute_output_ranges(cases_df, scorer, probes, keys), probes)
    )


def drill_down(
    cases_df: DataFrame,
    scorer: Scorer,
    vocabulary: Vocabulary,
    concept: str,
    ranges: Ranges,
    keys: Sequence[str],
    num_samples: int = CONCEPT_SAMPLES,
    seed: int = SEED,
    ends: bool = True,
) -> DataFrame:
    """Explain a concept and each of its member features, with ``unit_kind`` set to ``concept`` or ``member``.

    A member's ``ci`` is relative to the concept's output range, ``concept_ymin`` to ``concept_ymax``. Sampling can
    miss the concept's extremes, so that range is widened to cover every member's range. If ``ends`` is false, only
    uniform samples are evaluated, without the endpoints of the feature ranges.
    """
    members = vocabulary.get(concept, ())
    if not members:
        logging.getLogger(__name__).warning(
            "The model uses no member of %s, only of %s", concept, list(vocabulary)
        )
    probes = build_joint_probes(
        {concept: members} if members else {}, ranges, num_samples, seed, ends
    )
    if ends:
        probes += build_grid_probes(
            {name: ranges[name] for name in members}, num_samples
        )
    else:
        probes += build_joint_probes(
            {name: [name] for name in members}, ranges, num_samples, seed, ends=False
        )
    output_ranges_df = _compute_output_ranges(
        cases_df, scorer, probes, keys
    ).withColumns(
        {"concept_ymin": array_min("ymin"), "concept_ymax": array_max("ymax")}
    )
    is_concept = col("_place") == 0
    units_df = _explode_units(output_ranges_df, probes).withColumns(
        {
            "unit_kind": when(is_concept, "concept").otherwise("member"),
            "ymin": when(is_concept, col("concept_ymin")).otherwise(col("ymin")),
            "ymax": when(is_concept, col("concept_ymax")).otherwise(col("ymax")),
        }
    )
    return _with_ciu_scores(
        units_df,
        when(is_concept, 1.0).otherwise(col("concept_ymax") - col("concept_ymin")),
    )


def drop_negligible(explanations_df: DataFrame) -> DataFrame:
    """Drop rows whose absolute importance and utility are both below ``NEGLIGIBLE_THRESHOLD``."""
    return explanations_df.filter(
        (F.abs("ci") >= NEGLIGIBLE_THRESHOLD) | (F.abs("cu") >= NEGLIGIBLE_THRESHOLD)
    )


def with_range(explanations_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Add the ``range_min`` and ``range_max`` of each row's feature."""
    range_rows = [(name, low, high) for name, (low, high) in ranges.items()]
    ranges_df = create_literal_df(
        explanations_df.sparkSession,
        range_rows,
        "unit string, range_min double, range_max double",
    )
    return explanations_df.join(broadcast(ranges_df), "unit", "left")


def with_normalised_input(explanations_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Add ``norm_value``: the input min-max scaled over its feature range, or null for a constant feature."""
    scaled = expr("try_divide(input_value - range_min, range_max - range_min)")
    return (
        with_range(explanations_df, ranges)
        .withColumn("norm_value", scaled)
        .drop("range_min", "range_max")
    )


def summarise_explanations(explanations_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate explanations per group into total and affected case counts and CIU summary statistics."""
    return explanations_df.groupBy(*by).agg(
        count("*").alias("case_count"),
        count_if(col("ci") >= NEGLIGIBLE_THRESHOLD).alias("affected_count"),
        avg("ci").alias("mean_ci"),
        F.max("ci").alias("max_ci"),
        avg("cu").alias("mean_cu"),
        avg(F.abs("cinfl")).alias("mean_abs_cinfl"),
    )


def _with_ciu_scores(
    output_ranges_df: DataFrame, reference_width: Column | None = None
) -> DataFrame:
    range_width = col("ymax") - col("ymin")
    importance = (
        range_width
        if reference_width is None
        else ratio_or_zero(range_width, reference_width)
    )
    utility = ratio_or_zero(col("outval") - col("ymin"), range_width)
    influence = importance * (utility - NEUTRAL_UTILITY)
    return output_ranges_df.withColumns(
        {"ci": importance, "cu": utility, "cinfl": influence}
    ).drop("_place")


def _explode_units(output_ranges_df: DataFrame, probes: Sequence[Probe]) -> DataFrame:
    units_df = output_ranges_df.select(
        "*",
        posexplode(string_array(probe.unit for probe in probes)).alias(
            "_place", "unit"
        ),
    )
    probe_arrays = {name: col(name) for name in ("input_value", "ymin", "ymax")}
    probe_arrays["member_count"] = typed_array(
        (str(len(probe.members)) for probe in probes), "INT"
    )
    return units_df.withColumns(
        {name: values[col("_place")] for name, values in probe_arrays.items()}
    )


def _compute_output_ranges(
    cases_df: DataFrame, scorer: Scorer, probes: Sequence[Probe], keys: Sequence[str]
) -> DataFrame:
    """Return each case's keys and ``outval``, with per-probe arrays ``input_value``, ``ymin`` and ``ymax``."""
    columns = list(
        dict.fromkeys(
            [*scorer.features, *(name for probe in probes for name in probe.members)]
        )
    )
    require_numeric(cases_df, columns, "The table to explain")
    inputs = typed_array(
        (
            quote(probe.members[0]) if len(probe.members) == 1 else "NULL"
            for probe in probes
        ),
        "DOUBLE",
    )
    packed = cases_df.select(
        struct(*keys).alias("_case"),
        double_array(columns).alias("_values"),
        inputs.alias("input_value"),
    )
    compute_ranges = (
        _output_ranges_by_rules
        if isinstance(scorer, RuleModel)
        else _output_ranges_by_rescoring
    )
    return compute_ranges(packed, scorer, probes, columns).select(
        "_case.*", "input_value", "outval", "ymin", "ymax"
    )


def _output_ranges_by_rescoring(
    packed: DataFrame, scorer: Scorer, probes: Sequence[Probe], columns: list[str]
) -> DataFrame:
    """Compute output ranges for any model by scoring and aggregating all perturbations of a case in one task.

    Cases are repartitioned once, before being exploded. Only the unexpanded probe definitions are broadcast.
    """
    # The first unit is the unperturbed baseline. `_slots` maps each model feature to its member index, or -1 if none.
    unit_rows = [(-1, [-1] * len(scorer.features), [[]])]
    for probe_index, (_, members, settings) in enumerate(probes):
        if len(members) == 1:
            settings = scorer.telling_values(members[0], settings[:, 0])[:, None]
        member_indices = [
            members.index(name) if name in members else -1 for name in scorer.features
        ]
        unit_rows.append((probe_index, member_indices, settings.tolist()))
    spark = packed.sparkSession
    units_df = create_literal_df(
        spark,
        unit_rows,
        "_place int, _slots array<int>, _settings array<array<double>>",
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    perturbed_df = (
        packed.repartition(num_partitions, "_case")
        .withColumn("_place", explode(sequence(lit(-1), lit(len(probes) - 1))))
        .join(broadcast(units_df), "_place")
        .withColumns(
            {
                "_input": get("input_value", col("_place")),
                "_setting": explode("_settings"),
            }
        )
        .withColumn(
            "_variant",
            expr(
                "transform(_slots, (slot, i) -> if(slot < 0, _values[i], _setting[slot]))"
            ),
        )
        .select("_case", "_place", "_input", "_variant")
    )
    return (
        scorer.with_packed_probability(perturbed_df, "_variant")
        .groupBy("_case", "_place")
        .agg(
            F.max("_input").alias("input"),
            F.min("p1").alias("low"),
            F.max("p1").alias("high"),
        )
        .groupBy("_case")
        .agg(
            sort_array(collect_list(struct("_place", "input", "low", "high"))).alias(
                "spans"
            )
        )
        .selectExpr(
            "_case",
            "spans[0].low AS outval",
            f"slice(spans, 2, {len(probes)}) AS spans",
        )
        .selectExpr(
            "_case",
            "outval",
            "spans.input AS input_value",
            "transform(spans, span -> least(span.low, outval)) AS ymin",
            "transform(spans, span -> greatest(span.high, outval)) AS ymax",
        )
    )


def _output_ranges_by_rules(
    packed: DataFrame, model: RuleModel, probes: Sequence[Probe], columns: list[str]
) -> DataFrame:
    """Compute output ranges for boosted trees, scoring a batch of cases with one matrix product per probe."""
    matcher = RuleMatcher(model.rules, columns)
    perturbations = []
    for probe in probes:
        feature_indices = [columns.index(name) for name in probe.members]
        probe_matrix = np.zeros((len(probe.settings), len(columns)))
        probe_matrix[:, feature_indices] = probe.settings
        _, activations = matcher.factor(matcher.passed(probe_matrix), feature_indices)
        index_by_pattern = {
            pattern.tobytes(): index for index, pattern in enumerate(activations.T)
        }
        perturbations.append(
            (feature_indices, activations[:, list(index_by_pattern.values())])
        )

    def compute_output_bounds(feature_matrix: np.ndarray) -> np.ndarray:
        passed = matcher.passed(feature_matrix)
        margins = matcher.margins(passed)
        min_margins, max_margins = [], []
        for feature_indices, probe_activations in perturbations:
            weights, baseline_activations = matcher.factor(passed, feature_indices)
            margin_deltas = probe_activations.T.astype(float) @ weights - (
                weights * baseline_activations
            ).sum(axis=0)
            min_margins.append(margins + margin_deltas.min(axis=0, initial=0.0))
            max_margins.append(margins + margin_deltas.max(axis=0, initial=0.0))
        return 1 / (1 + np.exp(-np.column_stack([margins, *min_margins, *max_margins])))

    @arrow_udf("outval double, ymin array<double>, ymax array<double>")
    def output_ranges_udf(batch: pa.Array) -> pa.Array:
        scores = np.vstack(
            [compute_output_bounds(chunk) for chunk in matcher.chunks(to_matrix(batch))]
        )
        min_scores, max_scores = np.split(scores[:, 1:], 2, axis=1)
        field_arrays = [
            pa.array(scores[:, 0]),
            from_matrix(min_scores),
            from_matrix(max_scores),
        ]
        return pa.StructArray.from_arrays(field_arrays, ["outval", "ymin", "ymax"])

    packed = repartition_for_parallelism(
        packed,
        "_case",
        rows_per_task=_RULE_MATCHES_PER_TASK // (len(model.rules) + 1) + 1,
    )
    return packed.withColumn("_spans", output_ranges_udf("_values")).select(
        "_case", "input_value", "_spans.*"
    )
