"""Impute missing numeric values with chained ridge regressions (MICE).

Missing values are initialised to the column mean. Each sweep visits the incomplete columns from fewest to most
missing values and re-imputes each from all other columns, so ten sweeps over sixty columns require 600
sequentially dependent regressions.

A regression needs only the cross-products of its rows, and imputing a column is a linear map of the rows in
which it is missing. One scan therefore sums cross-products per missingness pattern for a batch of columns (a
``stretch``), and all regressions in that batch are solved exactly from those sums. A task emits at most a
columns x columns matrix per pattern.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardsight.functions.arrays import from_matrix, to_matrix
from wardsight.functions.columns import double_array, require_numeric
from wardsight.operators.blocks import RowBlocks
from wardsight.operators.imputation import fill_missing

_MISSING_MASKS_PER_SCAN = 5
_MIN_ROWS_PER_TASK = 8_000


class _Regression(NamedTuple):
    """Predicts a column from a block's values, indicators and an intercept. The target's own coefficient is 0."""

    column: int
    coefficients: np.ndarray


class _Block(NamedTuple):
    """The current mean-centred values, their missing-value mask, and the missing indicators used as predictors."""

    values: np.ndarray
    gaps: np.ndarray
    indicators: np.ndarray
    largest_move: float = np.inf


@dataclass(frozen=True)
class ChainedImputer:
    """A fitted chain of regressions that imputes missing values in the training data or in new data."""

    columns: tuple[str, ...]
    means: dict[str, float]
    indicators: tuple[int, ...] = ()
    chain: tuple[_Regression, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        informative_gaps: Collection[str] = (),
        *,
        max_sweeps: int = 10,
        tolerance: float = 1e-3,
        penalty: float = 1.0,
    ) -> ChainedImputer:
        """Fit an imputer that predicts ``columns`` from each other and the missing indicators of ``informative_gaps``.

        Each regression has an unpenalised intercept and an L2 ``penalty`` on the coefficients of the unscaled
        inputs. Fitting stops early once a sweep changes every imputed value by less than ``tolerance`` times the
        largest absolute observed value.
        """
        require_numeric(df, columns)
        num_rows = df.count()
        if not (num_rows and columns):
            return cls(tuple(columns), {})
        with RowBlocks.per_batch(
            df, columns, num_rows, np.asarray, _MIN_ROWS_PER_TASK
        ) as blocks:
            sums, co_missing_counts, max_abs = blocks.fetch(
                blocks.total(_compute_block_stats, merge=(np.add, np.add, np.maximum))
            )
            observed_indices = np.flatnonzero(co_missing_counts.diagonal() < num_rows)
            names = [columns[index] for index in observed_indices]
            missing_counts = co_missing_counts.diagonal()[observed_indices]
            means = sums[observed_indices] / (num_rows - missing_counts)
            mask_ids = _assign_missing_mask_ids(
                co_missing_counts[np.ix_(observed_indices, observed_indices)]
            )
            # Under a ridge penalty, n identical indicators are equivalent to one with 1/n of the penalty.
            informative_ids = [
                mask_id
                for name, mask_id in zip(names, mask_ids)
                if name in informative_gaps and missing_counts[mask_id]
            ]
            indicators = tuple(dict.fromkeys(informative_ids))
            penalties = penalty * np.array(
                [1] * len(observed_indices)
                + [1 / informative_ids.count(mask_id) for mask_id in indicators]
                + [0]
            )
            imputation_order = [
                index
                for index in np.argsort(missing_counts, kind="stable")
                if missing_counts[index]
            ]
            blocks.update(
                lambda matrix: _init_block(
                    means, indicators, matrix[:, observed_indices]
                )
            )
            chain = _fit_regression_chain(
                blocks,
                _batch_columns_by_scan(imputation_order, mask_ids),
                penalties,
                max_sweeps,
                tolerance * max_abs,
            )
        return cls(
            tuple(columns), dict(zip(names, means.tolist())), indicators, tuple(chain)
        )

    @property
    def unobserved(self) -> list[str]:
        """The columns with no observed training values. They are excluded from the regressions and not imputed."""
        return [name for name in self.columns if name not in self.means]

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the fitted columns to double and impute their missing values, without a shuffle."""
        require_numeric(df, self.columns)
        means = np.array(list(self.means.values()))
        indicators = self.indicators
        chain = self.chain

        @arrow_udf("array<double>")
        def predict(rows: pa.Array) -> pa.Array:
            design = _impute_block(
                chain, _init_block(means, indicators, to_matrix(rows))
            )
            return from_matrix(design[:, : len(means)] + means)

        fill_exprs = dict.fromkeys(self.unobserved, "NULL")
        fill_exprs |= {
            name: f"_predicted[{index}]" for index, name in enumerate(self.means)
        }
        return fill_missing(
            df.withColumn("_predicted", predict(double_array(self.means))), fill_exprs
        ).drop("_predicted")


def _fit_regression_chain(
    blocks: RowBlocks[_Block],
    column_batches: list[dict[int, int]],
    penalties: np.ndarray,
    max_sweeps: int,
    settled: float,
) -> list[_Regression]:
    """Fit the chain with one Spark job per column batch and sweep. ``settled`` is the convergence threshold."""
    chain: list[_Regression] = []
    for _ in range(max_sweeps):
        sweep: list[_Regression] = []
        for column_batch in column_batches:
            cross_products, num_unconverged = blocks.fetch(
                blocks.total(
                    partial(
                        _compute_cross_products, tuple(sweep), column_batch, settled
                    )
                )
            )
            if not num_unconverged:
                return chain
            sweep += _solve_regressions(cross_products, column_batch, penalties)
        blocks.update(partial(_apply_sweep, tuple(sweep)))
        chain += sweep
    return chain


def _assign_missing_mask_ids(co_missing_counts: np.ndarray) -> list[int]:
    """Map each column to the first column with an identical missing mask, such as a lab's first and peak values."""
    missing_counts = co_missing_counts.diagonal()
    return [
        int(np.argmax((row == count) & (missing_counts == count)))
        for row, count in zip(co_missing_counts, missing_counts)
    ]


def _batch_columns_by_scan(
    imputation_order: list[int], mask_ids: list[int]
) -> list[dict[int, int]]:
    """Split the imputation order into one batch per scan, mapping each column to its bit in the missingness pattern."""
    batches: list[dict[int, int]] = []
    bit_by_mask: dict[int, int] = {}
    for column in imputation_order:
        if not batches or (
            mask_ids[column] not in bit_by_mask
            and len(bit_by_mask) == _MISSING_MASKS_PER_SCAN
        ):
            batches.append({})
            bit_by_mask = {}
        batches[-1][column] = bit_by_mask.setdefault(mask_ids[column], len(bit_by_mask))
    return batches


def _solve_regressions(
    upper_triangles: np.ndarray, stretch: dict[int, int], penalties: np.ndarray
) -> list[_Regression]:
    """Fit the regressions of a column batch in order, updating the cross-products after each imputation."""
    num_cols = len(penalties)
    packed_index = np.zeros((num_cols, num_cols), dtype=int)
    packed_index[np.triu_indices(num_cols)] = np.arange(upper_triangles.shape[1])
    cross_products = upper_triangles.take(
        np.maximum(packed_index, packed_index.T), axis=1
    )
    regressions = []
    for column, bit in stretch.items():
        is_missing = (np.arange(len(cross_products)) >> bit) & 1 == 1
        gram = cross_products[~is_missing].sum(axis=0) + np.diag(penalties)
        is_predictor = np.arange(num_cols) != column
        coefficients = np.zeros(num_cols)
        coefficients[is_predictor] = np.linalg.solve(
            gram[np.ix_(is_predictor, is_predictor)], gram[is_predictor, column]
        )
        imputed_products = cross_products[is_missing] @ coefficients
        imputed_products[:, column] = imputed_products @ coefficients
        cross_products[is_missing, column, :] = cross_products[
            is_missing, :, column
        ] = imputed_products
        regressions.append(_Regression(column, coefficients))
    return regressions


def _compute_block_stats(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the column sums, the count of rows missing in each pair of columns, and the maximum absolute value."""
    missing_mask = np.isnan(matrix).astype(float)
    observed = np.nan_to_num(matrix)
    return observed.sum(axis=0), missing_mask.T @ missing_mask, np.abs(observed).max()


def _init_block(
    means: np.ndarray, indicators: Sequence[int], matrix: np.ndarray
) -> _Block:
    missing_mask = np.isnan(matrix)
    return _Block(
        np.where(missing_mask, 0.0, matrix - means),
        missing_mask,
        missing_mask[:, list(indicators)],
    )


def _impute_block(regressions: Sequence[_Regression], block: _Block) -> np.ndarray:
    """Return the block's design matrix (values, indicators, intercept) after imputing with ``regressions``."""
    design = np.ascontiguousarray(
        np.column_stack([block.values, block.indicators, np.ones(len(block.values))])
    )
    # Process 1,000 rows at a time so they stay in the CPU cache for the whole chain.
    for start in range(0, len(design), 1_000):
        chunk = design[start : start + 1_000]
        missing_mask = block.gaps[start : start + 1_000]
        for column, coefficients in regressions:
            np.copyto(
                chunk[:, column], chunk @ coefficients, where=missing_mask[:, column]
            )
    return design


def _apply_sweep(sweep: Sequence[_Regression], block: _Block) -> _Block:
    values = _impute_block(sweep, block)[:, : block.values.shape[1]]
    return block._replace(
        values=values, largest_move=np.abs(values - block.values).max()
    )


def _compute_cross_products(
    sweep: Sequence[_Regression], stretch: dict[int, int], settled: float, block: _Block
) -> tuple[np.ndarray, int]:
    """Return the upper-triangular cross-products per missingness pattern, and 1 if the block has not converged."""
    design = _impute_block(sweep, block)
    column_by_bit = {bit: column for column, bit in stretch.items()}
    patterns = sum(
        block.gaps[:, column].astype(int) << bit
        for bit, column in column_by_bit.items()
    )
    upper_mask = np.tri(design.shape[1], dtype=bool).T
    cross_products = np.zeros((2 ** len(column_by_bit), upper_mask.sum()))
    for pattern in np.unique(patterns):
        rows = design[patterns == pattern]
        cross_products[pattern] = (rows.T @ rows)[upper_mask]
    return cross_products, int(block.largest_move >= settled)
