"""Sparse multinomial logistic regression, trained on Spark with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal with elastic-net penalties (McMahan et al., "Ad Click Prediction", 2013). In each epoch
every partition trains from the same broadcast state, and the states are then averaged (McDonald et al., 2010).

The state holds the paper's two accumulators: ``z``, the adjusted gradient sum (column ``pull``), and ``n``, the sum
of squared gradients (column ``squares``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.llm.ragged import to_list_array, flatten_lists


class SparseRows(NamedTuple):
    """Sparse feature vectors in compressed sparse row (CSR) format. Every vector is non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> SparseRows:
        offsets = batch["features"].offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            batch["features"].flatten().to_numpy(),
            batch["values"].flatten().to_numpy(),
        )

    def vectors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.features, self.offsets[1:-1]),
            np.split(self.values, self.offsets[1:-1]),
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute one row of class logits per vector from a weight matrix with one row per feature."""
        return np.array(
            [
                values @ weights.take(features, axis=0)
                for features, values in self.vectors()
            ],
            np.float64,
        )


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL optimiser with L1/L2 penalties and per-coordinate learning rate ``alpha / (beta + sqrt(n))``."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: DataFrame, n_features: int, n_classes: int, n_partitions: int
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix on ``label, features, values`` rows shuffled into ``n_partitions``."""
        state = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.epochs):
            deltas = self._epoch(examples, state)
            for accumulator, column in zip(state, ("pull", "squares")):
                accumulator.ravel()[deltas["cell"].to_numpy()] += (
                    deltas[column].to_numpy() / n_partitions
                )
        return self.weights(*state)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights. A weight is exactly 0 unless ``abs(z)`` exceeds ``l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def step(
        self, state: np.ndarray, label: int, features: np.ndarray, values: np.ndarray
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = state.take(features, axis=1)
        weights = self.weights(z, n)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n

    def _epoch(self, examples: DataFrame, initial_state: np.ndarray) -> pa.Table:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(initial_state)

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            state = broadcast_state.value.copy()
            for batch in batches:
                for label, vector in zip(
                    batch["label"].to_pylist(), SparseRows.from_arrow(batch).vectors()
                ):
                    self.step(state, label, *vector)
            state -= broadcast_state.value
            z_delta, n_delta = state.reshape(2, -1)
            indices = np.flatnonzero(z_delta)
            yield pa.record_batch(
                {"cell": indices, "pull": z_delta[indices], "squares": n_delta[indices]}
            )

        deltas = examples.mapInArrow(
            train_partition, "cell long, pull float, squares float"
        ).groupBy("cell")
        summed_deltas = deltas.agg(
            F.sum("pull").alias("pull"), F.sum("squares").alias("squares")
        ).toArrow()
        broadcast_state.unpersist()
        return summed_deltas


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Fit the softmax temperature that minimises log loss on a bounded held-out set. Return 1 if the set is empty."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = SparseRows.from_arrow(batch).logits(broadcast_weights.value)
            offsets = np.arange(len(batch) + 1) * logits.shape[1]
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "logits": to_list_array(offsets, logits.ravel()),
                }
            )

    scored = examples.mapInArrow(
        compute_logits, "label int, logits array<double>"
    ).toArrow()
    if not len(scored):
        return 1.0
    return solve_temperature(
        flatten_lists(scored["logits"]).reshape(len(scored), -1),
        scored["label"].to_numpy(),
    )


def solve_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature by bisection on the gradient of the log loss, which is convex in the inverse temperature.

    As in Platt scaling, the labels are smoothed to allow for one unseen error, so that a perfectly classified set
    does not produce probabilities of 1.
    """
    smoothing = 1 / (len(labels) + 1)
    target = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ].sum() + smoothing * logits.mean(axis=1).sum()
    low, high = 0.01, 100.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        low, high = (
            (middle, high)
            if (softmax(logits / middle) * logits).sum() > target
            else (low, middle)
        )
    return high
