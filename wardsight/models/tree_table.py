"""Convert fitted trees to node tables for clinical review."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, try_divide, when

from wardsight.functions.arrays import to_matrix
from wardsight.functions.columns import (
    double_array,
    double_literal,
    quote,
    require_numeric,
)
from wardsight.models.rules import Rule, RuleMatcher, RuleModel, RuleTest
from wardsight.models.scorers import SPLIT_LINE_PATTERN, Scorer, SparkMLScorer
from wardsight.runtime import create_literal_df

_NODE_PATTERN = re.compile(f"{SPLIT_LINE_PATTERN}|Predict:")


def tree_nodes(cases_df: DataFrame, tree: Scorer, label_col: str) -> DataFrame:
    """Return one row per node reached by ``cases_df``, with its split, case counts, Gini impurity and class.

    The root is node 1. Node k routes values at or below its threshold to node 2k and all others to node 2k + 1.
    """
    splits = _parse_splits(tree)

    def build_leaf_id_sql(node_id: int) -> str:
        if node_id not in splits:
            return str(node_id)
        feature, threshold = splits[node_id]
        left_condition = f"{quote(feature)} <= {double_literal(threshold)}"
        return f"IF({left_condition}, {build_leaf_id_sql(2 * node_id)}, {build_leaf_id_sql(2 * node_id + 1)})"

    leaves_df = cases_df.groupBy(
        expr(f"CAST({build_leaf_id_sql(1)} AS INT) AS leaf")
    ).agg(
        count("*").alias("row_count"),
        count_if(col(label_col) == 1).alias("resistant_count"),
    )
    path_to_root = expr(
        "transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))"
    )
    nodes_df = (
        leaves_df.withColumn("node_id", explode(path_to_root))
        .groupBy("node_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("resistant_count").alias("resistant_count"),
        )
    )
    split_rows = [(node_id, *split) for node_id, split in splits.items()]
    splits_df = create_literal_df(
        cases_df.sparkSession,
        split_rows,
        "node_id int, feature string, threshold double",
    )
    columns = ["node_id", "feature", "threshold", "row_count", "resistant_count"]
    return _with_gini_and_class(
        nodes_df.join(splits_df, "node_id", "left").select(columns)
    )


def path_nodes(cases_df: DataFrame, model: Scorer, label_col: str) -> DataFrame:
    """Return one row per distinct prefix of the rules' tests, with its case counts, Gini impurity and class.

    All trees share one root, the empty prefix. A node is identified by its ``depth`` and the lowest ``rule_id`` that
    passes through it. Each row holds the node's last test and the total ``leaf_weight`` of the rules that end there.
    For a single decision tree, the rules are its leaves from left to right, weighted by their log-odds.
    """
    require_numeric(cases_df, model.features)
    min_rule_ids: dict[tuple[RuleTest, ...], int] = {}
    weights: dict[tuple[RuleTest, ...], float] = {}
    for rule_id, (tests, weight) in _iter_rules_by_id(model):
        weights[tests] = weights.get(tests, 0.0) + weight
        for depth in range(len(tests) + 1):
            min_rule_ids.setdefault(tests[:depth], rule_id)
    node_rows = [
        (
            node,
            rule_id,
            len(path),
            *((min_rule_ids[path[:-1]], *path[-1]) if path else [None] * 4),
            weights.get(path),
        )
        for node, (path, rule_id) in enumerate(min_rule_ids.items())
    ]
    id_schema = "node long, rule_id long, depth int, parent_rule_id long"
    nodes_df = create_literal_df(
        cases_df.sparkSession,
        node_rows,
        f"{id_schema}, feature string, above double, upto double, leaf_weight double",
    )
    matcher = RuleMatcher([Rule(path, 0.0) for path in min_rule_ids], model.features)
    counts_df = _count_cases_per_rule(
        cases_df.select(double_array([*model.features, label_col])),
        matcher,
        len(node_rows),
    )
    return _with_gini_and_class(
        nodes_df.join(counts_df, "node", "left")
        .drop("node")
        .fillna(0, ["row_count", "resistant_count"])
    )


def _with_gini_and_class(nodes_df: DataFrame) -> DataFrame:
    resistant_share = try_divide("resistant_count", "row_count")
    node_class = when(resistant_share > 0.5, "R").when(resistant_share <= 0.5, "S")
    return nodes_df.withColumns(
        {"gini": 2 * resistant_share * (1 - resistant_share), "node_class": node_class}
    )


def _count_cases_per_rule(
    df: DataFrame, matcher: RuleMatcher, num_rules: int
) -> DataFrame:
    """Count the total and resistant cases matching each rule, given arrays of features followed by the label.

    Each task emits two counts per rule, regardless of its row count.
    """

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts, resistant_counts = np.zeros((2, num_rules), np.int64)
        for batch in batches:
            for chunk in matcher.chunks(to_matrix(batch.column(0))):
                matches = matcher.met(matcher.passed(chunk))
                row_counts += matches.sum(axis=1)
                resistant_counts += matches[:, chunk[:, -1] == 1].sum(axis=1)
        yield pa.record_batch(
            {
                "node": np.arange(num_rules),
                "reached": row_counts,
                "resistant": resistant_counts,
            }
        )

    by_node = df.mapInArrow(
        count_matches, "node long, reached long, resistant long"
    ).groupBy("node")
    return by_node.agg(
        F.sum("reached").alias("row_count"), F.sum("resistant").alias("resistant_count")
    )


def _iter_rules_by_id(model: Scorer) -> Iterator[tuple[int, Rule]]:
    """Iterate over a model's ``(rule_id, rule)`` pairs in ascending ID order."""
    if isinstance(model, RuleModel):
        return zip(model.rule_ids, model.rules)
    splits = _parse_splits(model)

    def iter_leaf_rules(
        node_id: int, tests: tuple[RuleTest, ...], point: dict[str, float]
    ) -> Iterator[Rule]:
        if node_id in splits:
            name, threshold = splits[node_id]
            yield from iter_leaf_rules(
                2 * node_id,
                (*tests, RuleTest(name, None, threshold)),
                point | {name: threshold},
            )
            above_threshold = {name: np.nextafter(threshold, np.inf)}
            yield from iter_leaf_rules(
                2 * node_id + 1,
                (*tests, RuleTest(name, threshold, None)),
                point | above_threshold,
            )
        else:
            # Spark ML does not expose leaf probabilities, so score a synthetic point that falls in this leaf.
            p0, p1 = model.model.predictProbability(
                Vectors.dense([point.get(name, 0) for name in model.features])
            )
            with np.errstate(divide="ignore"):
                log_odds = float(np.log(p1) - np.log(p0))
            yield Rule(tests, log_odds)

    return enumerate(iter_leaf_rules(1, (), {}) if model.features else (), 1)


def _parse_splits(tree: Scorer) -> dict[int, tuple[str, float]]:
    """Parse each internal node's feature and threshold. PySpark only exposes them in a depth-first debug string."""
    if not tree.features:
        return {}
    if not (
        isinstance(tree, SparkMLScorer)
        and isinstance(tree.model, DecisionTreeClassificationModel)
    ):
        raise TypeError("Only a single decision tree can be laid out as a table")
    splits, stack = {}, [1]
    for feature_index, threshold in _NODE_PATTERN.findall(tree.model.toDebugString):
        node_id = stack.pop()
        if feature_index:
            splits[node_id] = (tree.features[int(feature_index)], float(threshold))
            stack += [2 * node_id + 1, 2 * node_id]
    return splits
