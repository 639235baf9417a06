"""Remove all occurrences of duplicated word sequences, using super-k-mer partitioning for exact counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardsight.llm.frames import select_id_and_bytes
from wardsight.llm.minimisers import RepeatRule, UnitSequence, remove_repeats
from wardsight.llm.ragged import ranges
from wardsight.llm.strings import WHITESPACE, Strings, Words, combine_hashes


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    minimiser: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Consecutive windows that share their lowest-hash n-gram of ``minimiser`` words are packed into one string and
    shuffled to that n-gram's bucket (see ``minimisers``), where they are sorted by their words and counted. Hashes
    only assign buckets, so the result is exact and independent of ``minimiser`` and of ``block_bytes``, which limits
    memory use.

    Returns one row per input row: ``doc_id, n_words, n_removed``, ``removed`` (maximal ``start, end`` word spans)
    and ``kept``, the remaining words joined by single spaces.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input. Null texts have no words, and long texts are not truncated. Ids are integers and do not affect matching,
    so they may be null or duplicated; duplicate rows are treated like any other repeated text. Other columns are
    ignored. Empty input returns no rows.
    """
    texts_df = select_id_and_bytes(docs, id_col, text_col).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    result_df = remove_repeats(
        texts_df, _RemoveAllOccurrences(window, min(minimiser, window)), block_bytes
    )
    return result_df.withColumnRenamed("n_units", "n_words").withColumn(
        "kept", col("kept").cast("string")
    )


class _RemoveAllOccurrences(RepeatRule):
    def units(self, texts: pa.ChunkedArray) -> UnitSequence:
        words, bounds = Words.split(texts, WHITESPACE, lower_case=False)
        word_hashes = words.hashes()

        def hash_ngrams(start: int, stop: int) -> np.ndarray:
            return combine_hashes(
                word_hashes[start + offset : stop + offset]
                for offset in range(self.gram)
            )

        def hash_spans(starts: np.ndarray, length: int) -> np.ndarray:
            return combine_hashes(
                word_hashes[starts + offset] for offset in range(length)
            )

        return UnitSequence(
            words.data, bounds, words.offsets.take, hash_ngrams, hash_spans
        )

    def loses_whole_run(
        self,
        occurrence_counts: np.ndarray,
        doc_ids: np.ndarray,
        first_doc_ids: np.ndarray,
    ) -> np.ndarray:
        return occurrence_counts > 1

    def repeated_windows(
        self, runs: pa.Array, window_counts: np.ndarray, first_doc_ids: np.ndarray
    ) -> np.ndarray:
        words, bounds = Words.split(runs, WHITESPACE, lower_case=False)
        word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
        windows = sliding_window_view(word_ids, self.window)[
            ranges(bounds[:-1], window_counts)
        ]
        window_keys = windows.view(f"S{self.window * windows.itemsize}").ravel()
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse] > 1

    def remainder(
        self, units: UnitSequence, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        starts, ends, bounds = map(units.byte_offsets, (starts, ends, units.bounds))
        remaining_texts = Strings(units.data, bounds).without(starts, ends).to_arrow()
        return pc.ascii_rtrim(remaining_texts.view(pa.string()), " ").view(pa.binary())
