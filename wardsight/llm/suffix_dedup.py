"""Exact substring deduplication with suffix arrays: remove byte sequences that occur in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardsight.llm.frames import select_id_and_bytes
from wardsight.llm.minimisers import RepeatRule, UnitSequence, remove_repeats
from wardsight.llm.ragged import GOLDEN_GAMMA, mix64, ranges
from wardsight.llm.strings import Strings, combine_hashes, sliding_uint64
from wardsight.llm.suffix_array import permuted_lcp_array, suffix_array


def remove_earlier_seen_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    The corpus is sharded by content so that equal substrings are co-located (see ``minimisers``), and a suffix array
    is built for each shard by induced sorting. Adjacent suffixes with a long enough common prefix are occurrences of
    the same substring, and only those in the first document are kept. The result is exact and independent of
    ``block_bytes``, which limits memory use per task.

    Returns one row per input row: ``doc_id, n_bytes, n_removed``, ``removed`` (maximal ``start, end`` byte spans)
    and ``kept``, the remaining bytes. A span may end inside a character, so ``kept`` may not be valid UTF-8.

    Matches never cross document boundaries and are detected on the original input. Null texts are treated as empty,
    and long texts are not truncated. Ids are integers; null ids sort last, and rows with the same id are not
    deduplicated against each other. Other columns are ignored. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts_df = select_id_and_bytes(docs, id_col, text_col).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    rule = _KeepFirstDocument(window=min_bytes, gram=max(8, min_bytes // 16 * 8))
    return remove_repeats(texts_df, rule, block_bytes).withColumnRenamed(
        "n_units", "n_bytes"
    )


class _KeepFirstDocument(RepeatRule):
    def units(self, texts: pa.ChunkedArray) -> UnitSequence:
        data, offsets = Strings.from_arrow(texts)
        lanes = sliding_uint64(data)

        def hash_spans(starts: np.ndarray, length: int) -> np.ndarray:
            return combine_hashes(
                mix64(lanes[starts + offset])
                for offset in [*range(0, length - 8, 8), length - 8]
            )

        return UnitSequence(
            data,
            offsets,
            lambda positions: positions,
            lambda start, stop: lanes[start:stop] * GOLDEN_GAMMA,
            hash_spans,
        )

    def loses_whole_run(
        self,
        occurrence_counts: np.ndarray,
        doc_ids: np.ndarray,
        first_doc_ids: np.ndarray,
    ) -> np.ndarray:
        return doc_ids > first_doc_ids

    def repeated_windows(
        self, runs: pa.Array, window_counts: np.ndarray, first_doc_ids: np.ndarray
    ) -> np.ndarray:
        text, offsets = Strings.from_arrow(runs)
        suffixes = suffix_array(text)
        is_group_start = permuted_lcp_array(text, suffixes)[suffixes] < self.window
        # Suffixes with less than a full window left in their run get a sentinel id, so runs need no separators.
        starts = ranges(offsets[:-1], window_counts)
        suffix_doc_ids = np.full(len(text), np.iinfo(np.int64).max)
        suffix_doc_ids[starts] = np.repeat(first_doc_ids, window_counts)
        min_doc_ids = np.empty_like(suffix_doc_ids)
        group_minima = np.minimum.reduceat(
            suffix_doc_ids[suffixes], np.flatnonzero(is_group_start)
        )
        min_doc_ids[suffixes] = group_minima[np.cumsum(is_group_start) - 1]
        return min_doc_ids[starts] < suffix_doc_ids[starts]

    def remainder(
        self, units: UnitSequence, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        return Strings(units.data, units.bounds).without(starts, ends).to_arrow()
