"""Registry of candidate resistance models and the hyperparameters used in the study."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardsight.functions.columns import double_array, require_numeric
from wardsight.models.boosting import MAX_BINS, BoostingSettings, fit_boosted_trees
from wardsight.models.scorers import FormulaScorer, Scorer, SparkMLScorer
from wardsight.operators.classes import collect_class_counts
from wardsight.operators.sampling import SEED, bounded_sample
from wardsight.runtime import get_checkpoint_dir

MAIN_MODEL = "hist_boosting"

PLAIN_BOOSTING_SETTINGS = BoostingSettings(
    max_trees=100,
    learning_rate=0.1,
    depth=3,
    min_leaf_rows=1,
    leaf_penalty=0.0,
    balance_classes=False,
    validation_share=0,
)

FOREST_TRAIN_ROWS = 30_000
"""Maximum training rows for the forest. It grows about 25 nodes per row, which Spark ML holds in one process."""

FOREST_BINS = 32
"""Candidate thresholds per feature in the forest. Spark ML shuffles that many counts for every node of every tree."""

_MAX_ROWS_PER_PARTITION = 200_000
_BASE_PARTITIONS = 8


@dataclass(frozen=True)
class _TrainingTask:
    """Training data with its feature, label and key columns, random seed and class counts."""

    rows: DataFrame
    features: Sequence[str]
    label: str
    key: str
    seed: int
    sizes: dict[int, int]


def fit_model(
    name: str,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    seed: int = SEED,
    **options: float,
) -> Scorer:
    """Fit the named model, falling back to the majority baseline if there are no features or a class is missing.

    ``options`` override its hyperparameters: any ``BoostingSettings`` field for boosting, ``bins`` for the decision
    tree, and ``bins`` and ``max_train_rows`` for the random forest.
    """
    require_known_models([name])
    require_numeric(train_df, features)
    class_counts = collect_class_counts(train_df, label)
    if not set(class_counts) <= {0, 1}:
        raise ValueError(
            f"{label} must be 0 or 1, but holds {sorted(class_counts)[:10]}"
        )
    task = _TrainingTask(train_df, features, label, key, seed, class_counts)
    return (
        _TRAINERS[name](task, **options)
        if features and len(class_counts) == 2
        else _fit_majority_baseline(task)
    )


def require_known_models(names: Iterable[str]) -> None:
    """Raise ``ValueError`` for unknown model names, so that typos fail before any work is done."""
    unknown = [name for name in names if name not in _TRAINERS]
    if unknown:
        raise ValueError(
            f"Unknown model {', '.join(unknown)}; choose from {', '.join(_TRAINERS)}"
        )


def _fit_majority_baseline(task: _TrainingTask) -> Scorer:
    return FormulaScorer("1" if task.sizes.get(1, 0) > task.sizes.get(0, 0) else "0")


def _fit_logistic(task: _TrainingTask) -> Scorer:
    # Spark ML averages the loss, so regParam = 1/n is equivalent to adding 0.5 * ||w||^2 to the summed loss.
    reg_param = 1 / sum(task.sizes.values())
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=1_000, tol=1e-7
    )
    return _fit_spark_ml(regression, task, min_rows_per_partition=50_000)


def _fit_decision_tree(task: _TrainingTask, bins: int = MAX_BINS) -> Scorer:
    tree = DecisionTreeClassifier(
        maxDepth=4, maxBins=bins, impurity="gini", seed=task.seed
    )
    return _fit_spark_ml(tree, task, min_rows_per_partition=5_000)


def _fit_random_forest(
    task: _TrainingTask,
    max_train_rows: int = FOREST_TRAIN_ROWS,
    bins: int = FOREST_BINS,
) -> Scorer:
    if sum(task.sizes.values()) > max_train_rows:
        sample_df = bounded_sample(task.rows, task.key, max_train_rows, task.seed)
        task = replace(
            task, rows=sample_df, sizes=collect_class_counts(sample_df, task.label)
        )
        if len(task.sizes) < 2:
            return _fit_majority_baseline(task)
    # cacheNodeIds avoids sending the growing forest to every task. The cached ids need a checkpoint directory.
    get_checkpoint_dir(task.rows.sparkSession)
    forest = RandomForestClassifier(
        numTrees=100,
        maxDepth=30,
        maxBins=bins,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=task.seed,
    )
    return _fit_spark_ml(forest, task, min_rows_per_partition=2_000)


def _fit_boosting(
    settings: BoostingSettings, task: _TrainingTask, **options: float
) -> Scorer:
    merged_settings = replace(settings, seed=task.seed, **options)
    return fit_boosted_trees(
        task.rows, task.features, task.label, task.key, merged_settings
    ).model()


def _fit_spark_ml(
    estimator: Estimator, task: _TrainingTask, min_rows_per_partition: int
) -> Scorer:
    """Fit a Spark ML estimator on deterministically partitioned and sorted data.

    Spark ML seeds its sampling per partition, so the partitioning must depend only on the keys and the row count.
    """
    num_rows = sum(task.sizes.values())
    min_partitions = min(_BASE_PARTITIONS, math.ceil(num_rows / min_rows_per_partition))
    num_partitions = max(min_partitions, math.ceil(num_rows / _MAX_ROWS_PER_PARTITION))
    partitioned_df = (
        task.rows.select(
            task.key,
            col(task.label).alias("label"),
            double_array(task.features).alias("features"),
        )
        .repartition(num_partitions, task.key)
        .sortWithinPartitions(task.key)
        .withColumn("features", array_to_vector(col("features")))
        .persist()
    )
    try:
        return SparkMLScorer(estimator.fit(partitioned_df), task.features)
    finally:
        partitioned_df.unpersist()


_TRAINERS: dict[str, Callable[..., Scorer]] = {
    "majority_baseline": _fit_majority_baseline,
    "logistic": _fit_logistic,
    "decision_tree": _fit_decision_tree,
    "random_forest": _fit_random_forest,
    "hist_boosting": partial(_fit_boosting, BoostingSettings()),
    "gradient_boosting": partial(_fit_boosting, PLAIN_BOOSTING_SETTINGS),
}

MODEL_NAMES = tuple(_TRAINERS)
