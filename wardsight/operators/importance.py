"""Permutation importance: the drop in model accuracy when a feature or feature group is permuted.

Rows are randomly assigned to blocks of a few hundred. In repeat r, each row takes the permuted values from
the row r positions ahead in its block (a cyclic shift). This is a true permutation in which every other row
is an equally likely donor, and it needs only one shuffle of the table for all features and repeats.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    format_string,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from wardsight.functions.arrays import to_matrix
from wardsight.functions.columns import typed_array, double_array, require_numeric
from wardsight.functions.scalars import predicted_class, seeded_hash
from wardsight.models.rules import RuleMatcher, RuleModel
from wardsight.models.scorers import Scorer
from wardsight.operators.ranking import rank_report
from wardsight.operators.sampling import SEED
from wardsight.runtime import create_literal_df

DEFAULT_REPEATS = 10
_ROWS_PER_PERMUTATION_BLOCK = 256
_PERMUTATION_BLOCKS_PER_TASK = (16, 1_000)


def group_importance(
    cases_df: DataFrame,
    scorer: Scorer,
    groups: Mapping[str, Sequence[str]],
    label: str,
    key: str,
    repeats: int = DEFAULT_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``member_count``, ``importance`` and ``importance_std`` per jointly permuted feature group (``unit``).

    Losses are summed as integer row counts and divided last, so a group with no effect has an importance of exactly 0.
    """
    require_numeric(cases_df, scorer.features, "The table to score")
    index_by_feature = {name: index for index, name in enumerate(scorer.features)}
    member_indices = (
        [index_by_feature[name] for name in members if name in index_by_feature]
        for members in groups.values()
    )
    indices_by_group = {
        group_id: indices for group_id, indices in enumerate(member_indices) if indices
    }
    units_df = create_literal_df(
        cases_df.sparkSession,
        [
            (group_id, name, len(members))
            for group_id, (name, members) in enumerate(groups.items())
        ],
        "number int, unit string, member_count int",
    )
    row_count = cases_df.count()
    if not (row_count and indices_by_group):
        return units_df.drop("number").withColumns(
            {"importance": lit(0.0), "importance_std": lit(0.0)}
        )

    num_blocks = math.ceil(row_count / _ROWS_PER_PERMUTATION_BLOCK)
    min_blocks, max_blocks = _PERMUTATION_BLOCKS_PER_TASK
    num_partitions = max(
        min(
            cases_df.sparkSession.sparkContext.defaultParallelism,
            num_blocks // min_blocks + 2,
        ),
        math.ceil(num_blocks / max_blocks),
    )
    row_hash = seeded_hash(seed, "shuffle", key)
    partitioned_df = cases_df.select(
        pmod(row_hash, lit(num_blocks)).alias("_ring"),
        row_hash.alias("_ticket"),
        col(label).alias("_label"),
        double_array(scorer.features).alias("_values"),
    ).repartition(num_partitions, "_ring")
    count_losses = (
        _losses_by_rules if isinstance(scorer, RuleModel) else _losses_by_rescoring
    )
    importance_df = (
        count_losses(partitioned_df, scorer, indices_by_group, repeats)
        .groupBy("number", "repeat")
        .agg(F.sum("lost").alias("lost"))
        .groupBy("number")
        .agg(F.sum("lost").alias("lost"), F.sum(F.pow("lost", 2)).alias("squares"))
        .select(
            "number",
            (col("lost") / (repeats * row_count)).alias("importance"),
            expr(
                f"sqrt(greatest(squares * {repeats} - pow(lost, 2), 0)) / {repeats * row_count} AS importance_std"
            ),
        )
    )
    return units_df.join(importance_df, "number", "left").drop("number").fillna(0.0)


def feature_importance(
    cases_df: DataFrame,
    scorer: Scorer,
    features: Sequence[str],
    label: str,
    key: str,
    repeats: int = DEFAULT_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute each ``feature``'s importance and ``importance_rank``, with ``kept`` set if the importance is positive."""
    importance_df = group_importance(
        cases_df, scorer, {name: [name] for name in features}, label, key, repeats, seed
    )
    flagged_df = importance_df.selectExpr(
        "unit AS feature", "importance", "importance_std", "importance > 0 AS kept"
    )
    return rank_report(flagged_df, "importance", "feature", "importance_rank")


def kept_features(importance_df: DataFrame) -> list[str]:
    """Return the features with positive importance in ``feature_importance`` output, most important first."""
    return [
        row.feature
        for row in sorted(
            importance_df.filter("kept").collect(), key=lambda row: row.importance_rank
        )
    ]


def summarise_top_features(importance_df: DataFrame, top_n: int = 8) -> DataFrame:
    """Return the ``top_n`` rows of ``feature_importance`` output, plus one row averaging any remaining features."""
    capped_rank = least("importance_rank", lit(top_n + 1)).alias("importance_rank")
    summary_df = importance_df.groupBy(capped_rank).agg(
        F.min("feature").alias("feature"),
        count("*").cast("int").alias("feature_count"),
        avg("importance").alias("importance"),
        avg("importance_std").alias("importance_std"),
    )
    other_label = format_string("All Other Features (%d)", "feature_count")
    return summary_df.withColumn(
        "feature",
        when(col("importance_rank") > top_n, other_label).otherwise(col("feature")),
    )


def _losses_by_rescoring(
    dealt: DataFrame, scorer: Scorer, shuffled: dict[int, list[int]], repeats: int
) -> DataFrame:
    """Count lost correct predictions for any model.

    Each row is joined to its donor rows, permuted once per feature group and rescored, all in the same stage.
    """
    block_window = Window.partitionBy("_ring")
    is_correct = (predicted_class(col("p1")) == col("_label")).cast("int")
    indexed_df = dealt.withColumns(
        {
            "_place": row_number().over(block_window.orderBy("_ticket")) - 1,
            "_size": count("*").over(block_window),
        }
    )
    donors_df = indexed_df.select("_ring", "_place", col("_values").alias("_donor"))
    groups = typed_array(
        (
            f"struct({group_id}, array({', '.join(map(str, indices))}))"
            for group_id, indices in shuffled.items()
        ),
        "STRUCT<number: INT, _members: ARRAY<INT>>",
    )
    permuted_df = (
        scorer.with_packed_probability(indexed_df, "_values")
        .withColumn("_was_right", is_correct)
        .withColumn("repeat", explode(sequence(lit(1), lit(repeats))))
        .withColumn("_place", (col("_place") + col("repeat")) % col("_size"))
        .join(donors_df, ["_ring", "_place"])
        .select("*", inline(groups))
        .withColumn(
            "_variant",
            expr(
                "transform(_values, (x, i) -> IF(array_contains(_members, i), _donor[i], x))"
            ),
        )
    )
    rescored_df = scorer.with_packed_probability(permuted_df, "_variant")
    return rescored_df.select(
        "number", "repeat", (col("_was_right") - is_correct).alias("lost")
    )


def _losses_by_rules(
    dealt: DataFrame, model: RuleModel, shuffled: dict[int, list[int]], repeats: int
) -> DataFrame:
    """Count lost correct predictions for boosted trees, re-evaluating only rules that use a permuted feature."""
    matcher = RuleMatcher(model.rules, model.features)

    def count_block_losses(block: pa.Table) -> pa.Table:
        block = block.sort_by("_ticket")
        passed = matcher.passed(to_matrix(block["_values"].combine_chunks()))
        margins = matcher.margins(passed)
        labels = block["_label"].to_numpy()
        block_size = len(block)
        losses = []
        for indices in shuffled.values():
            weights, activations = matcher.factor(passed, indices)
            wrapped = activations.take(
                np.arange(block_size + repeats), axis=1, mode="wrap"
            ).astype(float)
            contributions = np.einsum(
                "rn,rsn->sn", weights, sliding_window_view(wrapped, block_size, axis=1)
            )
            correct_counts = (
                (margins - contributions[0] + contributions > 0) == labels
            ).sum(axis=1)
            losses.append(correct_counts[0] - correct_counts[1:])
        group_ids = np.repeat(list(shuffled), repeats)
        shifts = np.tile(np.arange(1, repeats + 1), len(shuffled))
        return pa.table(
            {"number": group_ids, "repeat": shifts, "lost": np.concatenate(losses)}
        )

    return dealt.groupBy("_ring").applyInArrow(
        count_block_losses, "number bigint, repeat bigint, lost bigint"
    )
