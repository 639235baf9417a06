"""Exact order statistics for arbitrarily large columns, computed by iterative histogram refinement.

Spark's exact ``median`` collects all distinct values of a column in one task. Here each scan only counts values
per bucket, and the next scan subdivides the buckets that contain a requested rank. Input rows are not shuffled,
ties add no cost, and about four scans are enough for billions of values. Results are independent of partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    signum,
)

from wardsight.functions.arrays import to_matrix
from wardsight.functions.columns import double_array
from wardsight.functions.scalars import is_number
from wardsight.operators.summaries import aggregate_per_column
from wardsight.runtime import create_literal_df

_BANDS_PER_DOUBLING = 16
_BUCKETS_PER_SCAN = 65_536
_SPLITS_PER_BUCKET = (16, 4_096)


class _Bucket(NamedTuple):
    """A histogram bucket covering ranks ``first`` to ``last`` (inclusive) of one series."""

    series: Hashable
    band: float
    low: float
    high: float
    first: int
    last: int


class OrderStatistics:
    """Looks up values by rank in a DataFrame with ``series``, ``value`` and ``weight`` columns.

    Values must be non-null doubles or integers, and ``weight`` is a frequency weight. The constructor runs the
    first scan and populates ``sizes`` with the weighted count of each series.
    """

    def __init__(self, values: DataFrame):
        value = col("value").cast("double")
        # Logarithmic bands need no prior knowledge of the range; adding 1075 makes any double's exponent positive.
        magnitude = floor((log2(F.abs(value)) + 1075) * _BANDS_PER_DOUBLING)
        self._values = values.withColumn(
            "band", coalesce(signum(value) * magnitude, lit(0.0))
        )
        self._bands = {
            series: _build_buckets(series, histogram, first_rank=1)
            for series, histogram in _collect_histograms(
                self._values, "series", col("band")
            ).items()
        }
        self.sizes: dict[Hashable, int] = {
            series: bands[-1].last for series, bands in self._bands.items()
        }

    def at(
        self, ranks: Mapping[Hashable, Iterable[int]], slack: float = 0.0
    ) -> dict[Hashable, list]:
        """Return the values at the given 1-based ranks for each series.

        ``slack`` is the allowed rank error as a fraction of the series size. A positive value saves scans.
        """
        ranks = {series: list(series_ranks) for series, series_ranks in ranks.items()}
        buckets = {
            (series, rank): _find_bucket(self._bands[series], rank)
            for series in ranks
            for rank in ranks[series]
        }

        def needs_split(rank: int, bucket: _Bucket) -> bool:
            exceeds_tolerance = bucket.last - rank > slack * self.sizes[bucket.series]
            return (
                exceeds_tolerance and rank > bucket.first and bucket.low != bucket.high
            )

        while unresolved := {
            target: bucket
            for target, bucket in buckets.items()
            if needs_split(target[1], bucket)
        }:
            children = self._subdivide(list(dict.fromkeys(unresolved.values())))
            buckets |= {
                target: _find_bucket(children[bucket], target[1])
                for target, bucket in unresolved.items()
            }

        resolved = {
            target: bucket.low if target[1] == bucket.first else bucket.high
            for target, bucket in buckets.items()
        }
        return {
            series: [resolved[series, rank] for rank in series_ranks]
            for series, series_ranks in ranks.items()
        }

    def _subdivide(self, parents: list[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        dtypes = dict(self._values.dtypes)
        parents_df = create_literal_df(
            self._values.sparkSession,
            [
                (i, parent.series, parent.band, parent.low, parent.high)
                for i, parent in enumerate(parents)
            ],
            f"parent int, series {dtypes['series']}, band double, low {dtypes['value']}, high {dtypes['value']}",
        )
        in_range_df = self._values.join(
            broadcast(parents_df), ["series", "band"]
        ).filter("value BETWEEN low AND high")
        min_splits, max_splits = _SPLITS_PER_BUCKET
        splits = min(max(_BUCKETS_PER_SCAN // len(parents), min_splits), max_splits)
        histograms = _collect_histograms(
            in_range_df,
            "parent",
            expr(f"floor((value - low) / (high - low) * {splits})"),
        )
        return {
            parent: _build_buckets(parent.series, histograms[i], parent.first)
            for i, parent in enumerate(parents)
        }


def exact_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float]:
    """Return the exact median of each non-empty column, averaging the two middle values for an even count."""
    middle_values = _compute_order_statistics(
        df, columns, lambda size: ((size + 1) // 2, size // 2 + 1), weight=weight
    )
    return {
        column: lower if lower == upper else lower / 2 + upper / 2
        for column, (lower, upper) in middle_values.items()
    }


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> dict[str, float]:
    """Approximate the median of each non-empty column in one scan, within a relative error of ``rank_error`` in rank."""
    median_template = f"percentile_approx({{}}, 0.5, {math.ceil(1 / rank_error)})"
    medians = aggregate_per_column(
        df, columns, {"median": (median_template, "DOUBLE")}
    ).filter("median IS NOT NULL")
    return {row.feature: row.median for row in medians.collect()}


def cut_points(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return ascending cut points that split each column into about ``bins`` equal-frequency, right-closed bins.

    The maximum is never a cut point and any smaller minimum always is, so even a rare binary flag can be split.
    """

    def quantile_ranks(size: int) -> list[int]:
        return [max(1, size * i // bins) for i in range(bins + 1)]

    quantiles = _compute_order_statistics(df, columns, quantile_ranks, slack=0.5 / bins)
    return {column: sorted(set(quantiles.get(column, ())))[:-1] for column in columns}


def _compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    rank_fn: Callable[[int], Iterable[int]],
    weight: str | None = None,
    slack: float = 0.0,
) -> dict[str, list[float]]:
    weighted_df = _to_weighted_values(df, columns, weight).persist()
    try:
        order_stats = OrderStatistics(weighted_df)
        results = order_stats.at(
            {
                series: rank_fn(size)
                for series, size in sorted(order_stats.sizes.items())
            },
            slack,
        )
    finally:
        weighted_df.unpersist()
    return {columns[series]: values for series, values in results.items()}


def _to_weighted_values(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Unpivot ``columns`` into ``(series, value, weight)`` rows, pre-aggregating duplicates within each Arrow batch.

    Low-cardinality columns, such as flags and rounded results, reduce to a few rows.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = batch.column(1).to_numpy() if weight else None
            for series, column in enumerate(to_matrix(batch.column(0)).T):
                if weights is None:
                    values, counts = np.unique(column, return_counts=True)
                else:
                    values, inverse = np.unique(column, return_inverse=True)
                    counts = np.bincount(inverse, weights).astype(np.int64)
                yield pa.record_batch(
                    {
                        "series": np.full(len(values), series, "i4"),
                        "value": values,
                        "weight": counts,
                    }
                )

    weight_cols = [coalesce(col(weight), lit(0))] if weight else []
    weighted_df = df.select(double_array(columns), *weight_cols).mapInArrow(
        count_values, "series int, value double, weight bigint"
    )
    return weighted_df.filter(is_number("value"))


def _collect_histograms(
    values: DataFrame, group_col: str, bucket: Column
) -> dict[Hashable, list[tuple]]:
    """Collect ``(low, high, band, count)`` for every non-empty bucket in one scan, keyed by ``group_col``."""
    counts_df = (
        values.groupBy(group_col, "band", bucket.alias("bucket"))
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.sum("weight").alias("count"),
        )
        .select(group_col, "least", "greatest", "band", "count")
    )
    histograms = defaultdict(list)
    for key, *summary in zip(*counts_df.toArrow().to_pydict().values()):
        histograms[key].append(tuple(summary))
    return histograms


def _build_buckets(
    series: Hashable, histogram: list[tuple], first_rank: int
) -> list[_Bucket]:
    buckets = []
    for low, high, band, count in sorted(histogram):
        buckets.append(
            _Bucket(series, band, low, high, first_rank, first_rank + count - 1)
        )
        first_rank += count
    return buckets


def _find_bucket(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[bisect_left(buckets, rank, key=lambda bucket: bucket.last)]
