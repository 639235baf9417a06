"""Cache rows on the executors as NumPy blocks, for iterative algorithms that scan the same table many times.

This is the library's only use of RDDs. As in Spark ML's own solvers, they avoid the overhead of query planning
and row conversion on every scan that returns a fixed-size aggregate.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, repeat
from operator import itemgetter
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from wardsight.functions.arrays import to_matrix
from wardsight.functions.columns import double_array
from wardsight.runtime import checkpoint_df, get_checkpoint_dir

Block = TypeVar("Block")
Result = TypeVar("Result")
Sums = tuple[np.ndarray, ...]

_BATCHES_PER_BLOCK = 12
_LIGHTLY_LOADED_TASKS = (4, 8)
_LOADS_PER_EXTRA_TASK = 5
_OBJECT_COUNT_THRESHOLD = 20_000
_MAX_BYTES_PER_TASK = 128 << 20
_MAX_SUMS_FETCHED = 4
_SUMS_PER_MERGE = 32
_TASKS_PER_EXAMINER = 4
_UPDATES_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class LazyTotal:
    """The lazily evaluated aggregates of one scan."""

    by_task: RDD[tuple[int, Sums]]
    merge: Sequence[np.ufunc] | None
    scan: int
    examiners: int

    @cached_property
    def by_array(self) -> RDD[tuple[int, tuple[int, np.ufunc, np.ndarray]]]:
        """The partial aggregates, partitioned by array index and tagged with their scan ID and merge function."""
        scan_id, merge = self.scan, self.merge
        partials_rdd = self.by_task.values().flatMap(
            lambda sums: enumerate(zip(repeat(scan_id), merge or repeat(np.add), sums))
        )
        return partials_rdd.partitionBy(self.examiners, int)


class RowBlocks(Generic[Block]):
    """A table cached as blocks of rows. Create it with ``per_batch`` or ``compact`` and use it as a context manager.

    The blocks are checkpointed to the shared directory every few updates, and are recovered from there if an
    executor is lost.
    """

    def __init__(self, spark: SparkSession, blocks: RDD[Block]):
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._superseded = []
        self._spark = spark
        self._updates = 0
        self._scans = 0
        self.examiners = math.ceil(blocks.getNumPartitions() / _TASKS_PER_EXAMINER)

    @classmethod
    def per_batch(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_rows: int,
        build_block: Callable[[np.ndarray], Block],
        min_rows_per_task: int,
    ) -> RowBlocks[Block]:
        """Cache the numeric ``columns`` of ``df``, converting each Arrow batch to a block with ``build_block``.

        ``min_rows_per_task`` is the size below which sending a task's aggregates costs more than computing them.
        """

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"cells": [to_matrix(batch.column(0)).tobytes()]})

        num_cols = len(columns)
        values_df = _rebalance_partitions(
            df.select(double_array(columns)), num_rows, num_cols, min_rows_per_task
        )
        serialized_df = values_df.mapInArrow(serialize_batches, "cells binary")
        return cls(
            df.sparkSession,
            serialized_df.rdd.map(
                lambda row: build_block(np.frombuffer(row.cells).reshape(-1, num_cols))
            ),
        )

    @classmethod
    def compact(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_rows: int,
        build_block: Callable[[np.ndarray], Block],
        concat_blocks: Callable[[Sequence[Block]], Block],
        min_rows_per_task: int,
    ) -> RowBlocks[Block]:
        """Like ``per_batch``, for blocks much smaller than their input rows. ``concat_blocks`` combines small blocks.

        Blocks are built before the shuffle, so the partition count depends on their size rather than on the input
        table's width or partitioning.
        """

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "block": [
                            cloudpickle.dumps(build_block(to_matrix(batch.column(0))))
                        ]
                    }
                )

        def assign_round_robin_keys(
            partition_id: int, rows: Iterator[Row]
        ) -> Iterator[tuple[int, bytes]]:
            return enumerate(
                (row.block for row in rows),
                partition_id * num_tasks // num_input_partitions,
            )

        # A retried task may batch its rows differently. Checkpoint before the shuffle so no row is lost or duplicated.
        serialized_df = checkpoint_df(
            df.select(double_array(columns)).mapInArrow(
                serialize_blocks, "block binary"
            )
        )
        total_bytes = serialized_df.agg(F.sum(length("block"))).first()[0]
        num_input_partitions = serialized_df.rdd.getNumPartitions()
        parallelism = _choose_task_count(
            num_rows / min_rows_per_task,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        num_tasks = max(parallelism, math.ceil(total_bytes / _MAX_BYTES_PER_TASK))
        shuffled_rdd = (
            serialized_df.rdd.mapPartitionsWithIndex(assign_round_robin_keys)
            .partitionBy(num_tasks, int)
            .values()
            .map(cloudpickle.loads)
        )
        return cls(
            df.sparkSession,
            shuffled_rdd.mapPartitions(
                lambda blocks: map(concat_blocks, batched(blocks, _BATCHES_PER_BLOCK))
            ),
        )

    def total(
        self,
        aggregate_block: Callable[[Block], Sums],
        merge: Sequence[np.ufunc] | None = None,
    ) -> LazyTotal:
        """Lazily sum the arrays returned by ``aggregate_block``. Pass the result to ``fetch`` or ``examine``.

        ``merge`` optionally replaces addition with one merge function per array, such as ``np.maximum``.
        """
        self._scans += 1
        partials_rdd = self._blocks.mapPartitionsWithIndex(
            lambda partition_id, blocks: _reduce_partition_sums(
                merge, partition_id, map(aggregate_block, blocks)
            )
        )
        return LazyTotal(partials_rdd, merge, self._scans, self.examiners)

    def fetch(self, total: LazyTotal) -> Sums:
        """Merge partial aggregates to the driver in a deterministic order, using a tree reduction to limit fan-in."""

        def reduce_in_order(
            partition_id: int, partials: Iterable[tuple[int, Sums]]
        ) -> Iterator[tuple[int, Sums]]:
            return _reduce_partition_sums(
                merge,
                partition_id,
                map(itemgetter(1), sorted(partials, key=itemgetter(0))),
            )

        partials_rdd, merge = total.by_task, total.merge
        while (num_partitions := partials_rdd.getNumPartitions()) > _MAX_SUMS_FETCHED:
            shuffled_rdd = partials_rdd.partitionBy(
                math.ceil(num_partitions / _SUMS_PER_MERGE),
                lambda key: key // _SUMS_PER_MERGE,
            )
            partials_rdd = shuffled_rdd.mapPartitionsWithIndex(reduce_in_order)
        collected = partials_rdd.collect()
        partials_rdd.cleanShuffleDependencies()
        self._release_superseded()
        return reduce(partial(_merge_sums, merge), map(itemgetter(1), collected))

    def examine(
        self,
        totals: Sequence[LazyTotal],
        evaluators: Sequence[Callable[[list[np.ndarray]], object]],
    ) -> list:
        """Apply the k-th evaluator to the k-th arrays of ``totals``, oldest scan first, and return the results.

        The arrays are shuffled to ``examiners`` reduce tasks and stay on the executors. A total can be reused
        without another scan until it is passed to ``release``.
        """

        def evaluate_partition(
            partials: Iterator[tuple[int, tuple[int, np.ufunc, np.ndarray]]],
        ) -> Iterator[tuple[int, object]]:
            _freeze_gc()
            sums: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
            for index, (scan_id, merge_fn, array) in partials:
                sums[index][scan_id] = (
                    merge_fn(sums[index][scan_id], array)
                    if scan_id in sums[index]
                    else array
                )
            for index, by_scan in sums.items():
                yield index, evaluators[index](
                    [by_scan[scan_id] for scan_id in sorted(by_scan)]
                )

        # The totals are co-partitioned, so combining them needs no additional shuffle.
        combined_rdd = reduce(
            RDD.union, (total.by_array for total in totals)
        ).partitionBy(self.examiners, int)
        results = dict(combined_rdd.mapPartitions(evaluate_partition).collect())
        self._release_superseded()
        return [results[index] for index in range(len(evaluators))]

    def release(self, totals: Sequence[LazyTotal]) -> None:
        """Clean up the shuffle files of totals used in ``examine`` without waiting for garbage collection."""
        for total in totals:
            total.by_array.cleanShuffleDependencies()

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace every block with ``transform(block)``. This runs lazily in the next scan and triggers no job."""
        self._superseded.append(self._blocks)
        self._blocks = self._blocks.map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            get_checkpoint_dir(self._spark)
            self._blocks.checkpoint()

    def run(self, fit: Callable[[RowBlocks[Block]], Result]) -> Result:
        """Call ``fit``, which may ``examine`` totals and ``update`` the blocks, and must return plain data.

        A single-partition table needs no shuffle, so all of its scans run in one job instead of one job per scan.
        The result is the same.
        """
        if self._blocks.getNumPartitions() > 1:
            return fit(self)
        return self._blocks.mapPartitions(
            lambda blocks: [fit(_SinglePartitionBlocks(list(blocks)))]
        ).collect()[0]

    def __enter__(self) -> RowBlocks[Block]:
        return self

    def __exit__(self, *_: object) -> None:
        self._superseded.append(self._blocks)
        self._release_superseded()

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


class _SinglePartitionBlocks:
    """In-memory counterpart of ``RowBlocks``, used inside a task that holds all blocks."""

    examiners = 1

    def __init__(self, blocks: list):
        self._blocks = blocks

    def total(
        self, aggregate_block: Callable, merge: Sequence[np.ufunc] | None = None
    ) -> Sums:
        return reduce(partial(_merge_sums, merge), map(aggregate_block, self._blocks))

    def examine(self, totals: Sequence[Sums], evaluators: Sequence[Callable]) -> list:
        return [evaluator(arrays) for evaluator, *arrays in zip(evaluators, *totals)]

    def release(self, totals: Sequence[Sums]) -> None:
        """Do nothing, as there are no shuffle files to clean up."""

    def update(self, transform: Callable) -> None:
        self._blocks = list(map(transform, self._blocks))


def _reduce_partition_sums(
    merge: Sequence[np.ufunc] | None, partition_id: int, sums: Iterator[Sums]
) -> Iterator[tuple[int, Sums]]:
    """Yield the partition ID and its merged aggregates, or nothing if the partition is empty."""
    _freeze_gc()
    if (first := next(sums, None)) is not None:
        yield partition_id, reduce(partial(_merge_sums, merge), sums, first)


def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Workers run a collection after every task, and traversing pandas and Arrow objects takes longer than a scan.
    """
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
        gc.collect()
        gc.freeze()


def _merge_sums(merge: Sequence[np.ufunc] | None, left: Sums, right: Sums) -> Sums:
    return tuple(
        merge_fn(a, b) for merge_fn, a, b in zip(merge or repeat(np.add), left, right)
    )


def _choose_task_count(work_units: float, num_cores: int) -> int:
    """Return the task count: one per work unit for small inputs, capped at ``num_cores``.

    Every scan pays the task launch overhead, so beyond a few tasks each needs more work to justify a core.
    """
    lower_bound, upper_bound = _LIGHTLY_LOADED_TASKS
    max_small_tasks = min(max(num_cores // 2, lower_bound), upper_bound)
    return min(
        num_cores,
        math.ceil(
            max(min(work_units, max_small_tasks), work_units / _LOADS_PER_EXTRA_TASK)
        ),
    )


def _rebalance_partitions(
    df: DataFrame, num_rows: int, num_cols: int, min_rows_per_task: int
) -> DataFrame:
    """Repartition a small table across as many cores as it can use. A large, well-partitioned one is not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(8 * num_rows * num_cols / _MAX_BYTES_PER_TASK)
    if min_partitions <= num_cores:
        return df.repartition(
            max(min_partitions, min(num_cores, math.ceil(num_rows / min_rows_per_task)))
        )
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )
