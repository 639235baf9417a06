"""Minimiser-based partitioning that co-locates identical windows for the two substring deduplication operators.

A window is a fixed number of units (bytes or words). Its minimiser is the n-gram within it that has the lowest hash,
so identical windows have the same minimiser. Consecutive windows that share a minimiser form a run, or super-k-mer,
which is shuffled as one string to the minimiser's bucket. Documents are hash-partitioned into blocks of bounded size,
and then:

1. each block counts its minimisers, and each bucket sums the counts;
2. each block emits the runs whose minimiser occurs more than once, since no other run can contain a duplicate;
3. each bucket compares the windows of its runs, using the operator's ``RepeatRule``;
4. each block removes the duplicate windows from its documents.

Two measures limit bucket skew, however often a passage is duplicated. A block sends identical runs to the minimiser's
bucket from only one document, and routes the rest to the bucket with its own block number. The runs of a minimiser
that is still a hot key (``crowded``) are split into single windows, which are partitioned by the full window's hash.

Rows with the same id and text hash to the same block. If they would exceed the block size, they are first collapsed
into a few representative rows with counts, which are expanded again after processing.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import count, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardsight.llm.frames import shuffle_partitions
from wardsight.llm.ragged import (
    to_list_array,
    chunks,
    flatten_lists,
    merge_spans,
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    run_offsets,
)
from wardsight.llm.strings import Strings, substrings

MIN_BLOCK_BYTES = 8 << 20
SHARD_BYTES = 1 << 19
"""Bytes of text compared per shard. A shard can be larger if the runs of a single minimiser exceed this."""

HOT_KEY_FRACTION = 1 / 32
"""A minimiser is split as a hot key if its run count exceeds this fraction of its bucket's distinct minimisers."""

_BLOCKS_PER_TASK = 32
_BYTES_PER_BLOCK_AND_BUCKET = 256
_ROW_SIZE_SQL = "(octet_length(text) + 16L)"
_TAG_BITS = np.uint64(32)
_SHUFFLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int32(),
        # The distinct runs, concatenated and compressed, followed by lists with one element per distinct run.
        "texts": pa.binary(),
        "sizes": pa.list_(pa.int32()),
        "tags": pa.list_(pa.int32()),
        "windows": pa.list_(pa.int16()),
        "places": pa.list_(pa.int32()),
        # One element per occurrence of a run in the block.
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
    }
)


class UnitSequence(NamedTuple):
    """The texts of a block, concatenated into one sequence of bytes or words."""

    data: np.ndarray
    bounds: np.ndarray
    """Index of each document's first unit, followed by the total number of units."""
    byte_offsets: Callable[[np.ndarray], np.ndarray]
    """Maps unit indices to byte offsets in ``data``."""
    gram_order: Callable[[int, int], np.ndarray]
    """Computes cheap hashes of the n-grams that start in a range of units. The top bits select the minimiser."""
    hashes: Callable[[np.ndarray, int], np.ndarray]
    """Hashes the spans of a given length that start at the given unit indices."""


class RepeatRule(ABC):
    """Deduplication strategy that defines a window and which of its occurrences are removed."""

    def __init__(self, window: int, gram: int):
        if not 0 < gram <= window < 1 << 15:
            raise ValueError("Expected 0 < minimiser length <= window length < 32768")
        self.window, self.gram = window, gram

    @abstractmethod
    def units(self, texts: pa.ChunkedArray) -> UnitSequence:
        """Convert the texts of a block to a sequence of units."""

    @abstractmethod
    def loses_whole_run(
        self, copies: np.ndarray, doc_ids: np.ndarray, first_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Flag run occurrences to remove in full, based only on the run's count and the first document it is in."""

    @abstractmethod
    def repeated_windows(
        self, runs: pa.Array, windows: np.ndarray, first_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask over the windows of these distinct runs, flagging those removed as duplicates across runs."""

    @abstractmethod
    def remainder(
        self, units: UnitSequence, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return each document's bytes after removing the given sorted, disjoint spans of units."""


def remove_repeats(
    texts: DataFrame, rule: RepeatRule, block_bytes: int | None = None
) -> DataFrame:
    """Remove duplicate passages from ``(doc_id long, text binary)`` rows according to ``rule``.

    Returns ``doc_id, n_units, n_removed, removed, kept`` for each row, where ``removed`` lists maximal spans of units.

    A task holds either one block of ``block_bytes`` or one bucket with a row from every block. To keep both small, the
    default block size scales with the square root of the corpus size: 8 MB up to 270 GB of text, and 160 MB at 100 TB.
    """
    total_bytes, max_duplicate_bytes = _measure_byte_sizes(texts)
    block_bytes = block_bytes or max(
        MIN_BLOCK_BYTES, math.isqrt(total_bytes * _BYTES_PER_BLOCK_AND_BUCKET)
    )
    n_tasks = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / block_bytes / _BLOCKS_PER_TASK),
    )
    n_blocks = n_tasks * math.ceil(total_bytes / block_bytes / n_tasks)

    def group_by(df: DataFrame, id_col: str) -> GroupedData:
        # toDF gives each use of the blocks distinct column references. Spark still shuffles the texts only once.
        return df.repartitionById(n_tasks, id_col).toDF(*df.columns).groupBy(id_col)

    if max_duplicate_bytes > block_bytes:
        texts = _collapse_duplicate_rows(texts, block_bytes)
    else:
        texts = texts.selectExpr("*", "0 AS share", "1 AS copies")
    block_id = pmod(xxhash64("doc_id", "text", "share"), lit(n_blocks)).cast("int")
    blocks = texts.withColumn("block", block_id).drop("share")
    minimiser_counts = group_by(blocks, "block").applyInArrow(
        lambda rows: _Block(rows, rule, n_blocks).tally(),
        "bucket int, block int, tags array<int>, runs array<int>",
    )
    shared_minimisers = group_by(minimiser_counts, "bucket").applyInArrow(
        lambda rows: _find_shared_minimisers(rows),
        "block int, keys array<long>, crowded array<boolean>",
    )
    candidate_runs = (
        group_by(blocks, "block")
        .cogroup(group_by(shared_minimisers, "block"))
        .applyInArrow(
            lambda rows, keys: _Block(rows, rule, n_blocks).parcels(keys),
            from_arrow_schema(_SHUFFLE_SCHEMA),
        )
    )
    duplicate_spans = group_by(candidate_runs, "bucket").applyInArrow(
        lambda rows: _judge_bucket(rows, rule),
        "block int, starts array<int>, windows array<short>",
    )
    deduplicated = (
        group_by(blocks, "block")
        .cogroup(group_by(duplicate_spans, "block"))
        .applyInArrow(
            lambda rows, spans: _Block(rows, rule, n_blocks).without(spans),
            "doc_id long, n_units long, n_removed long, removed array<struct<start: long, end: long>>, kept binary, "
            "copies int",
        )
    )
    return deduplicated.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _measure_byte_sizes(texts: DataFrame) -> tuple[int, int]:
    """Return the total bytes and the maximum bytes used by duplicates of any one row. Shuffles hashes, not texts."""
    sizes = texts.selectExpr(
        "xxhash64(doc_id, text) AS row_hash", f"{_ROW_SIZE_SQL} AS size"
    )
    row_counts = sizes.groupBy("row_hash", "size").agg(count("*").alias("copies"))
    return row_counts.selectExpr(
        "nvl(sum(copies * size), 1)", "nvl(max((copies - 1) * size), 0)"
    ).first()


def _collapse_duplicate_rows(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split the duplicates of each row into groups of at most about one block, and keep one row per ``share`` (group).

    A duplicated row gets at least two groups, so that it is still detected as a duplicate.
    """
    row_counts = texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    n_groups_sql = f"least(copies, greatest(2, ceil(copies * {_ROW_SIZE_SQL} / {block_bytes}))) AS shares"
    exploded = row_counts.selectExpr("*", n_groups_sql).selectExpr(
        "*", "explode(sequence(0L, shares - 1)) AS share"
    )
    return exploded.selectExpr(
        "doc_id", "text", "share", "int((copies + share) div shares) AS copies"
    )


class _MinimiserRuns(NamedTuple):
    """The runs of one block. Each key packs the bucket id (high 32 bits) and a minimiser hash tag (low 32 bits)."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _MinimiserRuns:
        return _MinimiserRuns(*(column[selection] for column in self))


class _Block:
    """The documents of one block, sorted so that their order is deterministic across stages and task retries."""

    def __init__(self, rows: pa.Table, rule: RepeatRule, n_buckets: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.copies = rows["copies"]
        self.rule = rule
        self.buckets = n_buckets
        self.units = rule.units(rows["text"])

    def tally(self) -> pa.Table:
        """Count the runs of each minimiser in this block, returning one row per bucket."""
        keys, run_counts = np.unique(self._runs().keys, return_counts=True)
        buckets = (keys >> _TAG_BITS).astype(np.int32)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "block": np.full(len(offsets) - 1, self.number, np.int32),
                "tags": to_list_array(offsets, keys.astype(np.int32)),
                "runs": to_list_array(offsets, run_counts.astype(np.int32)),
            }
        )

    def parcels(self, shared: pa.Table) -> pa.Table:
        """Serialise the runs of the shared minimisers into shuffle rows keyed by bucket."""
        runs = self._runs()
        index = (
            pc.index_in(
                runs.keys.view(np.int64), pa.array(flatten_lists(shared["keys"]))
            )
            .fill_null(-1)
            .to_numpy()
        )
        runs = runs.take(index >= 0)
        is_hot = flatten_lists(shared["crowded"])[index[index >= 0]]
        batches = [
            *self._send(runs.take(~is_hot), crowded=False),
            *self._send(runs.take(is_hot), crowded=True),
        ]
        return pa.Table.from_batches(batches, _SHUFFLE_SCHEMA)

    def without(self, duplicates: pa.Table) -> pa.Table:
        """Return each document with the spans covered by duplicate windows removed."""
        bounds = self.units.bounds
        starts = flatten_lists(duplicates["starts"]).astype(np.int64)
        starts, ends = merge_spans(
            starts,
            starts + flatten_lists(duplicates["windows"]) + self.rule.window - 1,
            bounds,
        )
        doc_starts = bounds[owners(bounds, starts)]
        offsets = np.searchsorted(starts, bounds)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_units": np.diff(bounds),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
                "removed": to_list_array(offsets, spans),
                "kept": self.rule.remainder(self.units, starts, ends),
                "copies": self.copies,
            }
        )

    def _runs(self) -> _MinimiserRuns:
        """Compute all runs in the block. Ties go to the leftmost n-gram, so the windows within a run are distinct."""
        bounds = self.units.bounds
        window = self.rule.window
        n_grams = self.rule.window - self.rule.gram + 1
        windows_per_doc = np.maximum(np.diff(bounds) - window + 1, 0)
        is_valid_start = np.ones(bounds[-1], bool)
        is_valid_start[
            ranges(bounds[:-1] + windows_per_doc, np.diff(bounds) - windows_per_doc)
        ] = False
        # Positions within a chunk fit in 16 bits, so packing hash and position lets one sliding minimum find both.
        chunk_size = (1 << 16) - n_grams
        n_windows = int(bounds[-1]) - window + 1
        parts = [
            _MinimiserRuns(
                np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            )
        ]
        for chunk_start in range(0, n_windows, chunk_size):
            chunk_end = min(chunk_start + chunk_size, n_windows)
            hashes = (
                self.units.gram_order(chunk_start, chunk_end + n_grams - 1)
                >> np.uint64(48)
            ).astype(np.uint32)
            argmin = _sliding_minimum(
                hashes << 16 | np.arange(len(hashes), dtype=np.uint32), n_grams
            ).astype(np.uint16)
            argmin[~is_valid_start[chunk_start:chunk_end]] = 0xFFFF
            offsets = run_offsets(argmin)
            is_valid_run = is_valid_start[chunk_start + offsets[:-1]]
            starts = offsets[:-1][is_valid_run]
            keys = self._keys(
                chunk_start + argmin[starts].astype(np.int64), self.rule.gram
            )
            parts.append(
                _MinimiserRuns(
                    keys, chunk_start + starts, np.diff(offsets)[is_valid_run]
                )
            )
        return _MinimiserRuns(*map(np.concatenate, zip(*parts)))

    def _keys(self, starts: np.ndarray, length: int) -> np.ndarray:
        # Minimisers have low hashes by construction, so rehash them to avoid skew towards the first buckets.
        hashes = mix64(self.units.hashes(starts, length))
        buckets = (hashes >> _TAG_BITS) * np.uint64(self.buckets) >> _TAG_BITS
        return buckets << _TAG_BITS | hashes.astype(np.uint32)

    def _byte_spans(self, runs: _MinimiserRuns) -> tuple[np.ndarray, np.ndarray]:
        ends = runs.starts + runs.windows + self.rule.window - 1
        return self.units.byte_offsets(runs.starts), self.units.byte_offsets(ends)

    def _doc_ids(self, runs: _MinimiserRuns) -> np.ndarray:
        ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[owners(self.units.bounds, runs.starts)]

    def _send(self, runs: _MinimiserRuns, crowded: bool) -> Iterator[pa.RecordBatch]:
        runs = runs.take(np.lexsort((runs.starts, runs.keys)))
        starts, ends = self._byte_spans(runs)
        for chunk in chunks(
            lengths_to_offsets((ends - starts) * (runs.windows if crowded else 1)),
            MIN_BLOCK_BYTES,
        ):
            chunk_runs = runs.take(chunk)
            encoded = (
                substrings(self.units.data, starts[chunk], ends[chunk])
                .to_arrow()
                .dictionary_encode()
            )
            texts = encoded.dictionary
            text_ids = encoded.indices.to_numpy()
            doc_ids = self._doc_ids(chunk_runs)
            first_indices = np.unique(text_ids, return_index=True)[1][text_ids]
            # Duplicates that are removed in full only need co-locating with the first occurrence, in any bucket.
            is_primary = ~self.rule.loses_whole_run(
                np.bincount(text_ids)[text_ids], doc_ids, doc_ids[first_indices]
            )
            is_primary[first_indices] = True
            is_local = ~is_primary
            is_local[first_indices[is_local]] = True
            yield self._parcel(
                np.full(is_local.sum(), self.number),
                chunk_runs.take(is_local),
                texts,
                text_ids[is_local],
            )
            chunk_runs = chunk_runs.take(is_primary)
            text_ids = text_ids[is_primary]
            if crowded:
                window_starts = ranges(chunk_runs.starts, chunk_runs.windows)
                keys = self._keys(window_starts, self.rule.window)
                yield from self._send(
                    _MinimiserRuns(keys, window_starts, np.ones_like(window_starts)),
                    crowded=False,
                )
            else:
                yield self._parcel(
                    chunk_runs.keys >> _TAG_BITS, chunk_runs, texts, text_ids
                )

    def _parcel(
        self,
        buckets: np.ndarray,
        runs: _MinimiserRuns,
        texts: pa.Array,
        text_ids: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one shuffle row per bucket. ``texts`` is in key order, and ``text_ids`` maps each run to its text."""
        order = np.argsort(text_ids, kind="stable")
        buckets = buckets[order].astype(np.int32)
        runs = runs.take(order)
        text_ids = text_ids[order]
        occurrence_offsets = run_offsets(text_ids)
        first_indices = occurrence_offsets[:-1]
        row_offsets = run_offsets(buckets[first_indices])
        (data, offsets), compressor = Strings.from_arrow(
            texts.take(text_ids[first_indices])
        ), zstandard.ZstdCompressor(level=1)
        columns = [
            buckets[occurrence_offsets[row_offsets[:-1]]],
            np.full(len(row_offsets) - 1, self.number, np.int32),
            [
                compressor.compress(data[start:end])
                for start, end in pairwise(offsets[row_offsets])
            ],
            to_list_array(row_offsets, np.diff(offsets).astype(np.int32)),
            to_list_array(row_offsets, runs.keys[first_indices].astype(np.int32)),
            to_list_array(row_offsets, runs.windows[first_indices].astype(np.int16)),
            to_list_array(row_offsets, np.diff(occurrence_offsets).astype(np.int32)),
            to_list_array(occurrence_offsets[row_offsets], self._doc_ids(runs)),
            to_list_array(
                occurrence_offsets[row_offsets], runs.starts.astype(np.int32)
            ),
        ]
        return pa.record_batch(columns, schema=_SHUFFLE_SCHEMA)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _find_shared_minimisers(counts: pa.Table) -> pa.Table:
    """For each block, list its minimisers in this bucket that have more than one run overall, and flag hot keys."""
    tags = flatten_lists(counts["tags"]).view(np.uint32)
    unique_tags, inverse = np.unique(tags, return_inverse=True)
    run_counts = np.bincount(inverse, flatten_lists(counts["runs"]))[inverse]
    shared = np.flatnonzero(run_counts > 1)
    offsets = np.searchsorted(
        shared, lengths_to_offsets(pc.list_value_length(counts["tags"]).to_numpy())
    )
    columns = {
        "block": counts["block"],
        "keys": to_list_array(
            offsets,
            counts["bucket"][0].as_py() << int(_TAG_BITS)
            | tags[shared].astype(np.int64),
        ),
        "crowded": to_list_array(
            offsets, run_counts[shared] > max(HOT_KEY_FRACTION * len(unique_tags), 16)
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _judge_bucket(parcels: pa.Table, rule: RepeatRule) -> pa.Table:
    """Find the spans of duplicate windows in one bucket, returning one row per block."""
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, parcels["texts"].to_pylist())
    )
    encoded = (
        Strings(
            np.frombuffer(data, np.uint8),
            lengths_to_offsets(flatten_lists(parcels["sizes"])),
        )
        .to_arrow()
        .dictionary_encode()
    )
    texts = encoded.dictionary
    indices = encoded.indices.to_numpy()
    tags, windows = np.empty((2, len(texts)), np.int64)
    tags[indices], windows[indices] = flatten_lists(parcels["tags"]), flatten_lists(
        parcels["windows"]
    )
    text_ids = np.repeat(indices, flatten_lists(parcels["places"]))
    doc_ids = flatten_lists(parcels["doc_ids"])
    first_doc_ids = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, text_ids, doc_ids)

    offsets = lengths_to_offsets(windows)
    is_duplicate = np.zeros(offsets[-1], bool)
    for shard in _shards(tags, pc.binary_length(texts).to_numpy()):
        shard_mask = rule.repeated_windows(
            texts.take(shard), windows[shard], first_doc_ids[shard]
        )
        is_duplicate[ranges(offsets[shard], windows[shard])] = shard_mask
    duplicate_indices = np.flatnonzero(is_duplicate)
    span_starts, span_ends = merge_spans(
        duplicate_indices, duplicate_indices + 1, offsets
    )
    span_offsets = np.searchsorted(span_starts, offsets)

    is_full_match = rule.loses_whole_run(
        np.bincount(text_ids)[text_ids], doc_ids, first_doc_ids[text_ids]
    )
    full_matches = np.flatnonzero(is_full_match)
    remaining = np.flatnonzero(~is_full_match)
    span_counts = np.diff(span_offsets)[text_ids[remaining]]
    partial_matches = np.repeat(remaining, span_counts)
    span_ids = ranges(span_offsets[text_ids[remaining]], span_counts)
    matches = np.concatenate([full_matches, partial_matches])
    shifts = np.concatenate(
        [
            np.zeros_like(full_matches),
            span_starts[span_ids] - offsets[text_ids[partial_matches]],
        ]
    )
    lengths = np.concatenate(
        [windows[text_ids[full_matches]], (span_ends - span_starts)[span_ids]]
    )

    blocks = np.repeat(
        parcels["block"].to_numpy(), pc.list_value_length(parcels["starts"]).to_numpy()
    )[matches]
    order = np.argsort(blocks, kind="stable")
    row_offsets = run_offsets(blocks[order])
    return pa.table(
        {
            "block": blocks[order[row_offsets[:-1]]],
            "starts": to_list_array(
                row_offsets,
                (flatten_lists(parcels["starts"])[matches] + shifts)[order].astype(
                    np.int32
                ),
            ),
            "windows": to_list_array(row_offsets, lengths[order].astype(np.int16)),
        }
    )


def _shards(tags: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield shards of run indices to compare, keeping each minimiser's runs together and skipping singletons."""
    order = np.argsort(tags)
    counts = np.diff(run_offsets(tags[order]))
    order = order[np.repeat(counts > 1, counts)]
    group_offsets = lengths_to_offsets(counts[counts > 1])
    for chunk in chunks(lengths_to_offsets(sizes[order])[group_offsets], SHARD_BYTES):
        yield order[group_offsets[chunk.start] : group_offsets[chunk.stop]]
