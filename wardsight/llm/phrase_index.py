"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: each Parquet row is a segment that indexes a few megabytes of text, with its
own term dictionary and delta-encoded postings. Building it requires no shuffle, and the postings of a frequent term
such as "the" are spread across all segments rather than collected in one list. Text is split into words on ASCII
punctuation, whitespace and control characters, with ASCII letters lowercased. Positions are word offsets.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from wardsight.llm.frames import select_id_and_bytes, column_type
from wardsight.llm.planes import compress_chunk, read_chunk
from wardsight.llm.ragged import (
    to_list_array,
    chunks,
    lengths_to_offsets,
    owners,
    ranges,
)
from wardsight.llm.strings import NOT_ALPHANUMERIC, Strings, Words, slice_batches

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 8 << 20
"""Bytes of query text to broadcast per index scan. Larger query sets require multiple scans."""

_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_MASK = (1 << 32) - 1
# Each row is several megabytes, so the writer must check its page and row group sizes after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class PhraseIndex:
    """A phrase index persisted at ``path``. Build it once, then search it with any number of query sets."""

    def __init__(self, spark: SparkSession, path: str):
        self._segments = spark.read.parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index every word of every row and write the result to a new ``path``. Ids may be any type, null or duplicated."""

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_row = TaskContext.get().partitionId() << 33
            for batch in slice_batches(batches, segment_bytes, "text"):
                yield _build_inverted_segment(batch, first_row)
                first_row += len(batch)

        texts = select_id_and_bytes(docs, id_col, text_col)
        doc_schema = f"first_row long, doc_ids array<{column_type(texts, 'doc_id')}>, n_words array<long>"
        segments = texts.mapInArrow(
            build_segments,
            f"{doc_schema}, terms binary, counts binary, postings binary",
        )
        segments.write.options(**_PARQUET_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``row, doc_id, n_words`` for every indexed row. ``row`` is unique even when ids are not."""
        entries = self._segments.select(
            "first_row", posexplode(arrays_zip("doc_ids", "n_words"))
        )
        return entries.selectExpr(
            "first_row + pos AS row", "col.doc_ids AS doc_id", "col.n_words"
        )

    def search(
        self,
        queries: DataFrame,
        window: int | None = None,
        slop: int = 0,
        id_col: str = "query_id",
        text_col: str = "text",
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``row, doc_id, query_id, start, end`` for every word span that matches a query.

        A query matches where its words occur in order, with at most ``slop`` other words between them in total. If
        ``window`` is set, longer queries are split into sliding n-grams of that size, each searched as its own phrase,
        and a query's overlapping or adjacent matches are merged. A query without words matches nothing.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("slop must not be negative, and a window must hold a word")
        texts = (
            select_id_and_bytes(queries, id_col, text_col)
            .toDF("query_id", "text")
            .distinct()
        )
        num_blocks = math.ceil(
            (texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / block_bytes
        )
        block_id = pmod(xxhash64("query_id", "text"), lit(num_blocks))
        block_results = (
            self._search_block(texts.filter(block_id == block), window, slop)
            for block in range(num_blocks)
        )
        return reduce(DataFrame.union, block_results)

    def _search_block(
        self, texts: DataFrame, window: int | None, slop: int
    ) -> DataFrame:
        broadcast_phrases = texts.sparkSession.sparkContext.broadcast(
            tuple(_QueryPhrases.of(texts.toArrow(), window))
        )

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            phrases = _QueryPhrases(*broadcast_phrases.value)
            for batch in batches:
                for row in range(len(batch)):
                    yield from _Segment(batch[row : row + 1]).search(
                        phrases, slop, merge=window is not None
                    )

        id_schema = f"doc_id {column_type(self.documents(), 'doc_id')}, query_id {column_type(texts, 'query_id')}"
        return self._segments.mapInArrow(
            search_segments, f"row long, {id_schema}, start long, end long"
        )


def _tokenize_terms(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the term dictionary, the term id of each word and the word offsets of each text."""
    words, word_offsets = Words.split(texts, NOT_ALPHANUMERIC, lower_case=True)
    encoded = words.to_arrow().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), word_offsets


def _build_inverted_segment(batch: pa.RecordBatch, first_row: int) -> pa.RecordBatch:
    terms, term_ids, word_offsets = _tokenize_terms(batch["text"])
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.uint32)
    term_counts = np.bincount(term_ids)
    # Term ids follow first occurrence, so each posting list's first position is a small delta from the previous list's.
    deltas = np.diff(positions, prepend=np.uint32(0))
    list_starts = lengths_to_offsets(term_counts)[:-1]
    deltas[list_starts] = np.diff(positions[list_starts], prepend=np.uint32(0))
    return pa.record_batch(
        {
            "first_row": [first_row],
            "doc_ids": to_list_array([0, len(batch)], batch["doc_id"]),
            "n_words": to_list_array([0, len(batch)], np.diff(word_offsets)),
            "terms": [Strings.from_arrow(terms).data.tobytes()],
            "counts": [compress_chunk(term_counts)],
            "postings": [compress_chunk(deltas)],
        }
    )


class _QueryPhrases(NamedTuple):
    """The phrases of a query block, stored as ranges of ``words``, whose values are indices into ``terms``."""

    query_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    queries: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int | None) -> _QueryPhrases:
        terms, term_ids, word_offsets = _tokenize_terms(table["text"])
        query_lengths = np.diff(word_offsets)
        phrase_lengths = (
            query_lengths if window is None else np.minimum(query_lengths, window)
        )
        phrase_counts = (query_lengths - phrase_lengths + 1) * (query_lengths > 0)
        query_indices = np.repeat(np.arange(len(query_lengths)), phrase_counts)
        starts = ranges(word_offsets[:-1], phrase_counts)
        return cls(
            table["query_id"].combine_chunks(),
            terms,
            term_ids,
            query_indices,
            starts,
            phrase_lengths[query_indices],
        )


class _Segment:
    """A decoded index row. Its postings are stored as a single sorted array of ``term << 32 | position``."""

    def __init__(self, row: pa.RecordBatch):
        self.first_row = row["first_row"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.bounds = lengths_to_offsets(row["n_words"].flatten().to_numpy())
        self.terms = Words.split(row["terms"], b" ", lower_case=False).words.to_arrow()
        self.counts, deltas = (
            read_chunk(io.BytesIO(row[name][0].as_py()))
            for name in ("counts", "postings")
        )
        self.heads = lengths_to_offsets(self.counts)[:-1]
        prefix_sums = np.cumsum(deltas, dtype=np.int64)
        list_bases = (
            (np.arange(len(self.counts)) << 32)
            + np.cumsum(deltas[self.heads], dtype=np.int64)
            - prefix_sums[self.heads]
        )
        self.postings = np.append(
            prefix_sums + np.repeat(list_bases, self.counts), np.iinfo(np.int64).max
        )

    def search(
        self, phrases: _QueryPhrases, slop: int, merge: bool
    ) -> Iterator[pa.RecordBatch]:
        term_ids = (
            pc.index_in(phrases.terms, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[phrases.words]
        )
        cumulative_missing = lengths_to_offsets(term_ids < 0)
        candidates = np.flatnonzero(
            cumulative_missing[phrases.starts]
            == cumulative_missing[phrases.starts + phrases.lengths]
        )
        for chunk in chunks(
            lengths_to_offsets(phrases.lengths[candidates]), _CANDIDATES_PER_BATCH
        ):
            chunk_phrases = candidates[chunk]
            lengths = phrases.lengths[chunk_phrases]
            query_indices = phrases.queries[chunk_phrases]
            chunk_term_ids = term_ids[ranges(phrases.starts[chunk_phrases], lengths)]
            for phrase_ids, starts, ends in self._occurrences(
                chunk_term_ids, lengths, slop
            ):
                doc_indices = owners(self.bounds, starts)
                spans = np.stack(
                    [query_indices[phrase_ids], doc_indices, starts, ends]
                )[:, ends <= self.bounds[doc_indices + 1]]
                yield self._report(
                    phrases.query_ids, *(_merge_match_spans(spans) if merge else spans)
                )

    def _report(
        self,
        query_ids: pa.Array,
        query_indices: np.ndarray,
        doc_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "row": self.first_row + doc_indices,
                "doc_id": self.doc_ids.take(doc_indices),
                "query_id": query_ids.take(query_indices),
                "start": starts - self.bounds[doc_indices],
                "end": ends - self.bounds[doc_indices],
            }
        )

    def _occurrences(
        self, term_ids: np.ndarray, lengths: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase index, start and end of every match, given the concatenated ``term_ids`` of the phrases.

        Candidate starts are the postings of a phrase's rarest term minus that term's offset in the phrase. They are
        intersected with the other terms' posting lists in ascending frequency order, so long lists need few lookups.
        """
        phrase_offsets = lengths_to_offsets(lengths)[:-1]
        term_offsets = ranges(0, lengths)
        frequency_order = np.lexsort(
            (self.counts[term_ids], np.repeat(phrase_offsets, lengths))
        )
        rarest_indices = frequency_order[phrase_offsets]
        posting_counts = self.counts[term_ids[rarest_indices]].astype(np.int64)
        for chunk in chunks(
            lengths_to_offsets(posting_counts * (slop + 1)), _CANDIDATES_PER_BATCH
        ):
            phrase_ids = np.repeat(
                np.arange(chunk.start, chunk.stop), posting_counts[chunk]
            )
            positions = (
                self.postings[
                    ranges(
                        self.heads[term_ids[rarest_indices[chunk]]],
                        posting_counts[chunk],
                    )
                ]
                & _POSITION_MASK
            )
            starts = (positions - term_offsets[rarest_indices[phrase_ids]])[
                :, None
            ] - np.arange(slop + 1)
            phrase_ids, starts = np.divmod(
                np.unique((phrase_ids[:, None] << 32 | starts)[starts >= 0]), 1 << 32
            )
            for rank in range(1, lengths[chunk].max()):
                term_indices = frequency_order[
                    phrase_offsets[phrase_ids]
                    + np.minimum(rank, lengths[phrase_ids] - 1)
                ]
                within_slop = (
                    self._distance(
                        term_ids[term_indices], starts + term_offsets[term_indices]
                    )
                    <= slop
                )
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
            ends = starts.copy()
            for term_offset in range(lengths[phrase_ids].max(initial=0)):
                active = np.flatnonzero(term_offset < lengths[phrase_ids])
                skipped = self._distance(
                    term_ids[phrase_offsets[phrase_ids[active]] + term_offset],
                    ends[active],
                )
                ends[active] += 1 + (
                    np.minimum(skipped, slop + 1)
                    if term_offset
                    else (skipped > 0) * (slop + 1)
                )
            is_match = ends - starts <= lengths[phrase_ids] + slop
            yield phrase_ids[is_match], starts[is_match], ends[is_match]

    def _distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the word distance from each position to the term's next occurrence, or a value in the billions if none."""
        search_keys = term_ids << 32 | positions
        return self.postings[np.searchsorted(self.postings, search_keys)] - search_keys


def _merge_match_spans(spans: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per query and document. ``spans`` has rows ``query, document, start, end``."""
    query_indices, doc_indices, starts, ends = spans[
        :, np.lexsort((spans[2], spans[0]))
    ]
    running_max_end = np.maximum.accumulate(query_indices << 32 | ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = ((query_indices << 32 | starts)[1:] > running_max_end[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return (
        query_indices[is_new_span],
        doc_indices[is_new_span],
        starts[is_new_span],
        np.maximum.reduceat(ends, np.flatnonzero(is_new_span)),
    )
