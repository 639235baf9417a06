"""Histogram-based gradient-boosted trees with log loss, using Spark to aggregate the histograms.

Spark ML's boosting supports neither L2 leaf regularization nor early-stopping patience. This implementation scans
the data once per tree level and chooses every split on the residuals of all previous trees. Below the root, it
builds a histogram only for the smaller child of each node and derives the sibling's by subtraction from the parent.
Histograms are shuffled by feature to the split-finding tasks, and only the best splits leave the executors.

Gradients are summed as fixed-point integers, so the model is deterministic under any partitioning or task retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wardsight.models.bins import BinLayout, Bins
from wardsight.models.rules import Rule, RuleModel, RuleTest
from wardsight.operators.blocks import RowBlocks, Sums
from wardsight.operators.quantiles import cut_points
from wardsight.operators.sampling import SEED, held_out
from wardsight.runtime import run_concurrently

MAX_BINS = 255
"""Maximum number of bins per feature. The bin edges are the candidate split thresholds."""

# Gradients, Hessians and losses are quantized to integer multiples of 1 / _FIXED_POINT_SCALE.
_FIXED_POINT_SCALE = 2**24
# New trees are sent with each scan until this many accumulate, then applied to the cached log-odds.
_TREES_PER_CACHE_UPDATE = 5
# Sentinel threshold above every valid bin index, which sends all rows to the left child.
_NO_SPLIT = 255
_ROOT = np.array([0])


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are those of the main resistance model."""

    max_trees: int = 300
    learning_rate: float = 0.05
    depth: int = 5
    min_leaf_rows: int = 20
    leaf_penalty: float = 0.1
    balance_classes: bool = True
    validation_share: float = 0.1
    patience: int = 20
    bins: int = MAX_BINS
    seed: int = SEED
    min_rows_per_task: int = 50_000
    """Sized so that a task's work roughly matches the overhead of a Spark job. Only affects performance."""

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= _NO_SPLIT:
            raise ValueError(
                f"bins must lie between 2 and {_NO_SPLIT}, not {self.bins}"
            )
        if min(self.max_trees, self.depth, self.min_leaf_rows, self.patience) < 1:
            raise ValueError(
                "max_trees, depth, min_leaf_rows and patience must be at least 1"
            )


class Loss(NamedTuple):
    """Mean log loss on the training set and, if there is one, the validation set."""

    train: float
    validation: float | None


@dataclass(frozen=True)
class BoostedTrees:
    """Training result: the initial log-odds, the leaves of each tree, and the loss after each tree."""

    prior: float
    trees: list[list[Rule]]
    losses: list[Loss]

    @property
    def best_size(self) -> int:
        """The smallest tree count that minimizes validation loss, or the total count without a validation set."""
        return _best_tree_count(self.losses)

    def model(self, num_trees: int | None = None) -> RuleModel:
        """Build a model from the first ``num_trees`` trees, or from all of them by default."""
        return RuleModel(
            [
                Rule((), self.prior),
                *(leaf for tree in self.trees[:num_trees] for leaf in tree),
            ]
        )


class _Tree(NamedTuple):
    """A tree stored by level as each node's split feature and last left bin. Node k has children 2k and 2k + 1."""

    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()
    leaf_values: np.ndarray = np.zeros(1)


class _Split(NamedTuple):
    """A candidate split. ``children`` has one column per child with its gradient sum, Hessian sum and row count."""

    gain: float
    feature: int
    last_left_bin: int
    children: np.ndarray


class _LevelTransition(NamedTuple):
    """Masks for deriving a level's histograms from those of the previous level.

    ``parents`` selects the leaves whose smaller child was scanned. ``chosen`` selects the splittable nodes among
    those children followed by their siblings.
    """

    parents: np.ndarray
    chosen: np.ndarray


class _Block(NamedTuple):
    """Binned rows, with each row's label, validation flag and current log-odds."""

    bins: Bins
    labels: np.ndarray
    validates: np.ndarray
    margins: np.ndarray


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    settings: BoostingSettings = BoostingSettings(),
    precomputed_cuts: Mapping[str, Sequence[float]] | None = None,
    per_key: Collection[str] = (),
) -> BoostedTrees:
    """Fit boosted trees, stopping early after ``patience`` rounds without improvement in validation loss.

    The validation set is sampled by ``key``. Fits on subsets of one table can reuse its ``cut_points`` through
    ``precomputed_cuts``. ``per_key`` lists features that are usually constant within a key, so they can be aggregated
    once per run of rows. It only affects performance.
    """
    is_validation = held_out(
        train_df, key, settings.validation_share, settings.seed, "validation"
    )
    df = train_df.withColumn("_validates", is_validation.cast("int"))
    class_counts, cuts = run_concurrently(
        train_df.sparkSession,
        df.groupBy("_validates", label).count().collect,
        lambda: precomputed_cuts
        or cut_points(df.filter("_validates = 0"), features, settings.bins),
    )
    # Sizes and weights are indexed by [subset, class], where subset 0 is training and 1 is validation.
    sizes = np.zeros((2, 2))
    for subset, label_value, count in class_counts:
        sizes[subset, label_value] = count
    if not sizes[0].any():
        return BoostedTrees(0.0, [], [])

    balanced_weights = sizes.sum(axis=1, keepdims=True) / (2 * np.maximum(sizes, 1))
    weights = balanced_weights if settings.balance_classes else np.ones((2, 2))
    negative, positive = np.maximum(sizes[0] * weights[0], 0.5)
    prior = math.log(positive / negative)
    edges = [np.array(cuts[name]) for name in features]
    layout = BinLayout(
        np.array([len(cut) + 1 for cut in edges]),
        np.array([name in per_key for name in features]),
    )
    df = df.sortWithinPartitions(key) if per_key else df
    columns = [*features, label, "_validates"]
    prepare = partial(_bin_block, layout, edges, prior)
    with RowBlocks.compact(
        df,
        columns,
        int(sizes.sum()),
        prepare,
        _concat_blocks,
        settings.min_rows_per_task,
    ) as blocks:
        trees, losses = blocks.run(
            partial(_run_boosting, layout, sizes, weights, settings)
        )
    tree_rules = [_tree_to_rules(_Tree(*tree), features, edges) for tree in trees]
    return BoostedTrees(prior, tree_rules, [Loss(*loss) for loss in losses])


def _run_boosting(
    layout: BinLayout,
    sizes: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
    blocks: RowBlocks[_Block],
) -> tuple[list[tuple], list[tuple]]:
    """Run the boosting loop and return the trees and per-round losses as plain tuples.

    The scan for each tree's root also computes the loss of the preceding trees.
    """
    trees: list[_Tree] = []
    losses: list[Loss] = []
    num_cached, level_sums = 0, []
    shards = np.array_split(
        np.arange(len(layout.widths)), min(blocks.examiners, len(layout.widths))
    )
    share_ends = np.cumsum([layout.widths[shard].sum() for shard in shards])

    def find_splits(
        tree: _Tree, leaves: np.ndarray, descents: Sequence[_LevelTransition]
    ) -> tuple[list[_Split], np.ndarray]:
        level_sums.append(
            blocks.total(
                partial(
                    _scan_block,
                    trees[num_cached:],
                    tree,
                    leaves,
                    layout,
                    share_ends,
                    weights[0],
                )
            )
        )
        split_finders = [
            partial(
                _find_best_splits, shard[0], layout.widths[shard], descents, settings
            )
            for shard in shards
        ]
        *shard_splits, loss_sums = blocks.examine(level_sums, [*split_finders, sum])
        return [
            max(splits, key=attrgetter("gain")) for splits in zip(*shard_splits)
        ], loss_sums

    while True:
        if len(trees) - num_cached == _TREES_PER_CACHE_UPDATE:
            blocks.update(partial(_update_margins, layout, trees[num_cached:]))
            num_cached = len(trees)
        root_splits, loss_sums = find_splits(_Tree(), _ROOT, ())
        if trees:
            loss = (loss_sums / _FIXED_POINT_SCALE * weights).sum(axis=1)
            weight = (sizes * weights).sum(axis=1)
            losses.append(
                Loss(
                    float(loss[0] / weight[0]),
                    float(loss[1] / weight[1]) if weight[1] else None,
                )
            )
        if (
            len(trees) == settings.max_trees
            or len(losses) - _best_tree_count(losses) >= settings.patience
        ):
            blocks.release(level_sums)
            return list(map(tuple, trees)), list(map(tuple, losses))
        trees.append(_grow_tree(root_splits, find_splits, settings))
        blocks.release(level_sums)
        level_sums.clear()


def _grow_tree(
    splits: list[_Split], find_splits: Callable[..., tuple], settings: BoostingSettings
) -> _Tree:
    """Grow a tree level by level from its root split, until the depth limit or until no leaf is large enough to split."""
    tree, leaves, descents = _Tree(), _ROOT, ()
    while True:
        tree, child_counts = _split_leaves(tree, leaves, splits, settings)
        splittable = child_counts >= 2 * settings.min_leaf_rows
        parents = splittable[leaves].any(axis=1)
        if len(tree.levels) == settings.depth or not parents.any():
            return tree
        smaller_children = 2 * leaves[parents] + child_counts[leaves[parents]].argmin(
            axis=1
        )
        children = np.concatenate([smaller_children, smaller_children ^ 1])
        chosen = splittable.ravel()[children]
        leaves = children[chosen]
        descents = (*descents, _LevelTransition(parents, chosen))
        splits, _ = find_splits(tree, smaller_children, descents)


def _best_tree_count(losses: list[Loss]) -> int:
    validation_losses = [
        loss.validation for loss in losses if loss.validation is not None
    ]
    return (
        validation_losses.index(min(validation_losses)) + 1
        if validation_losses
        else len(losses)
    )


def _scaled_leaf_penalty(settings: BoostingSettings) -> float:
    return max(settings.leaf_penalty * _FIXED_POINT_SCALE, 1.0)


def _find_best_splits(
    first_feature: int,
    widths: np.ndarray,
    descents: Sequence[_LevelTransition],
    settings: BoostingSettings,
    levels: list[np.ndarray],
) -> list[_Split]:
    """Return the highest-gain split for each leaf of the last level, over a contiguous range of features.

    Each array in ``levels`` has shape (3, scanned nodes, bins). The first axis is (gradient, Hessian, row count), and
    each feature's ``widths`` bins are contiguous. Ties are broken by the lowest feature and bin index.
    """
    histogram, *child_histograms = levels
    for (parents, chosen), child_histogram in zip(
        descents, child_histograms, strict=True
    ):
        histogram = np.hstack(
            [child_histogram, histogram[:, parents] - child_histogram]
        )[:, chosen]
    bin_to_feature = np.repeat(np.arange(len(widths)), widths)
    first_bin = widths.cumsum() - widths
    penalty = _scaled_leaf_penalty(settings)
    splits = []
    for sums in histogram.swapaxes(0, 1):
        node_total = sums[:, : widths[0]].sum(axis=1, keepdims=True)
        # Every feature's bins sum to the node total, so a single cumulative sum covers all features.
        nonempty = np.flatnonzero(sums[2] > 0)
        left = sums.take(nonempty, axis=1).cumsum(
            axis=1
        ) - node_total * bin_to_feature.take(nonempty)
        right = node_total - left
        parent_score, *child_scores = (
            stats[0].astype(float) ** 2 / (stats[1] + penalty)
            for stats in (node_total, left, right)
        )
        gain = np.where(
            np.minimum(left[2], right[2]) >= settings.min_leaf_rows,
            sum(child_scores) - parent_score,
            0,
        )
        best = gain.argmax()
        feature = bin_to_feature[nonempty[best]]
        children = np.column_stack([left[:, best], right[:, best]])
        splits.append(
            _Split(
                gain[best],
                first_feature + feature,
                nonempty[best] - first_bin[feature],
                children,
            )
        )
    return splits


def _split_leaves(
    tree: _Tree,
    leaves: np.ndarray,
    splits: Sequence[_Split],
    settings: BoostingSettings,
) -> tuple[_Tree, np.ndarray]:
    """Split each of ``leaves`` if that reduces the regularized loss, and set the child values by a Newton step.

    Returns the new tree and the row counts of each node's two children, which are 0 for unsplit nodes.
    """
    num_nodes = len(tree.leaf_values)
    feature = np.zeros(num_nodes, np.intp)
    last_left_bin = np.full(num_nodes, _NO_SPLIT)
    values = np.column_stack([tree.leaf_values] * 2)
    child_counts = np.zeros((num_nodes, 2), np.int64)
    for leaf, split in zip(leaves, splits, strict=True):
        child_stats = split.children.sum(axis=1, keepdims=True)
        if split.gain > 1:
            child_stats = split.children
            feature[leaf], last_left_bin[leaf], child_counts[leaf] = (
                split.feature,
                split.last_left_bin,
                child_stats[2],
            )
        values[leaf] = (
            -settings.learning_rate
            * child_stats[0]
            / (child_stats[1] + _scaled_leaf_penalty(settings))
        )
    return _Tree((*tree.levels, (feature, last_left_bin)), values.ravel()), child_counts


def _tree_to_rules(
    tree: _Tree, features: Sequence[str], edges: list[np.ndarray]
) -> list[Rule]:
    paths: dict[int, tuple[RuleTest, ...]] = {0: ()}
    for feature, last_left_bin in tree.levels:
        parent_paths, paths = paths, {}
        for node, tests in parent_paths.items():
            if last_left_bin[node] == _NO_SPLIT:
                paths[2 * node] = tests
            else:
                name = features[feature[node]]
                threshold = float(edges[feature[node]][last_left_bin[node]])
                paths[2 * node] = (*tests, RuleTest(name, None, threshold))
                paths[2 * node + 1] = (*tests, RuleTest(name, threshold, None))
    return [Rule(tests, float(tree.leaf_values[leaf])) for leaf, tests in paths.items()]


def _bin_block(
    layout: BinLayout, edges: list[np.ndarray], prior: float, matrix: np.ndarray
) -> _Block:
    if np.isnan(matrix).any():
        raise ValueError("Boosting needs complete rows: fill null and NaN values first")
    bins = layout.pack(edges, matrix[:, :-2])
    labels = matrix[:, -2]
    is_validation = matrix[:, -1]
    return _Block(
        bins,
        labels.astype(np.uint8),
        is_validation == 1,
        margins=np.full(len(matrix), prior),
    )


def _concat_blocks(blocks: Sequence[_Block]) -> _Block:
    bins, *row_arrays = zip(*blocks)
    return _Block(Bins.join(bins), *map(np.hstack, row_arrays))


def _assign_leaves(layout: BinLayout, tree: _Tree, block: _Block) -> np.ndarray:
    # Comparing a whole column of bytes per split is several times faster than looking up one byte per row and level.
    node = np.zeros(len(block.labels), dtype=np.min_scalar_type(len(tree.leaf_values)))
    for feature, last_left_bin in tree.levels:
        goes_right = np.zeros(len(node), dtype=bool)
        for split in np.flatnonzero(last_left_bin != _NO_SPLIT).tolist():
            goes_right |= (node == split) & layout.exceeds(
                block.bins, feature[split], last_left_bin[split]
            )
        node = 2 * node + goes_right
    return node


def _update_margins(layout: BinLayout, trees: Sequence[_Tree], block: _Block) -> _Block:
    updates = (
        tree.leaf_values.take(_assign_leaves(layout, tree, block)) for tree in trees
    )
    return block._replace(margins=sum(updates, block.margins))


def _scan_block(
    uncached: Sequence[_Tree],
    tree: _Tree,
    leaves: np.ndarray,
    layout: BinLayout,
    share_ends: np.ndarray,
    class_weights: np.ndarray,
    block: _Block,
) -> Sums:
    """Return a block's histogram for ``leaves``, split into feature shards at ``share_ends``, and its loss sums.

    The loss sums are indexed by [subset, class] and are only computed at the root.
    """
    margins = _update_margins(layout, uncached, block).margins
    loss_sums = np.zeros((2, 2), dtype=np.int64)
    if not tree.levels:
        loss = np.ceil(
            np.logaddexp(0, np.where(block.labels, -margins, margins))
            * _FIXED_POINT_SCALE
        )
        loss_sums[:] = np.bincount(2 * block.validates + block.labels, loss, 4).reshape(
            2, 2
        )

    node = _assign_leaves(layout, tree, block)
    is_train = ~block.validates
    rows_by_leaf = [
        np.flatnonzero((node == leaf) & is_train) for leaf in leaves.tolist()
    ]
    rows = np.concatenate(rows_by_leaf)
    labels = block.labels.take(rows)
    p1 = 1 / (1 + np.exp(-margins.take(rows)))
    weight = class_weights.take(labels) * _FIXED_POINT_SCALE
    # Pack the gradient and Hessian into one complex number so that both are summed in a single pass.
    grad_hess = np.empty(len(rows), dtype=complex)
    grad_hess.real, grad_hess.imag = np.rint((p1 - labels) * weight), np.ceil(
        p1 * (1 - p1) * weight
    )
    histogram = layout.histogram(
        block.bins, rows, list(map(len, rows_by_leaf)), grad_hess
    )
    return *np.split(histogram, share_ends[:-1], axis=2), loss_sums
