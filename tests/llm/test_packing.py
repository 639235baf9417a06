"""Test that packing plans are valid and near-optimal, and that sequences contain exactly the documents' token IDs."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    documents,
    random_text,
)
from tests.llm.test_tokens import WORD_BPE, ids_to_bytes, reference_token_ids
from wardsight.llm import jobs
from wardsight.llm.packing import assemble_sequences, pack_pieces, split_into_pieces
from wardsight.llm.packing_plan import plan_packing
from wardsight.llm.tokens import tokenizer_file


def count_valid_sequences(slots, capacity):
    """Count sequences, asserting that the ``(sequence, offset, length)`` slots have no gaps, overlaps or overflow."""
    used_tokens = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == used_tokens[sequence_id] <= capacity - length
        used_tokens[sequence_id] += length
    return len(used_tokens)


def count_planned_sequences(histogram, capacity, groups=256):
    slots, placed_counts = [], Counter()
    for (
        length,
        first_rank,
        num_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(histogram, capacity, groups):
        assert first_rank == placed_counts[length]
        placed_counts[length] += num_pieces
        slots += [
            (
                first_sequence + rank // per_sequence,
                offset + rank % per_sequence * length,
                length,
            )
            for rank in range(num_pieces)
        ]
    assert placed_counts == histogram
    return count_valid_sequences(slots, capacity)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_BPE, text), 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(
                ids[start : start + capacity]
            ), ids_to_bytes(ids[start : start + capacity])


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 30))
def test_plan_places_every_piece(histogram, groups):
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        total_tokens / 60
        <= count_planned_sequences(histogram, 60, groups)
        <= sum(histogram.values())
    )


def test_plan_finds_optimum_missed_by_best_fit_decreasing():
    # Best-fit decreasing pairs the 40s, leaving no room for a 30, so it needs 3,500 sequences.
    assert count_planned_sequences({40: 3_000, 30: 6_000}, 100, groups=3) == 3_000


def test_lognormal_lengths_waste_under_half_a_percent():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 20_000).astype(int) % 4096 + 1
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 4096)
        <= 1.005 * lengths.sum() / 4096
    )


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 4097)}
    plan = plan_packing(histogram, 4096, 256)
    assert len(plan) < 50_000 and sum(placement.pieces for placement in plan) == sum(
        histogram.values()
    )


def test_packs_each_piece_exactly_once_with_edge_cases_and_ties(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (i, random_text(i, i % 90) if i % 3 else "a tie") for i in range(600)
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows), tokenizer_file(WORD_BPE), end_id=1, capacity=256
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr(
            "*", "'extra' AS row", "'extra' AS rank", "'stale' AS offset"
        ),
        256,
    )
    assert packed_df.columns == [
        *pieces_df.columns,
        "row",
        "rank",
        "sequence_id",
        "offset",
    ]
    expected = list(expected_pieces(rows, 256))
    assert_same_rows(packed_df.select(pieces_df.columns), expected)
    sequences = assemble_sequences(packed_df).collect()
    slots = [
        (row.sequence_id, part.offset, part.length)
        for row in sequences
        for part in row.pieces
    ]
    count_valid_sequences(slots, 256)
    unpacked = [
        (
            part.doc_id,
            part.piece,
            row.ids[4 * part.offset : 4 * (part.offset + part.length)],
        )
        for row in sequences
        for part in row.pieces
    ]
    assert Counter(unpacked) == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in expected
    )


def test_skewed_doc_id_is_spread_across_partitions(spark, planned_as_large):
    pieces_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, id, -1) AS doc_id", "0 AS piece", "7L AS length"
    )
    packed_rows = (
        pack_pieces(pieces_df, 64)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.doc_id for row in packed_rows) == [-1] * 2_000 + list(
        range(0, 3_000, 3)
    )
    slots = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert count_valid_sequences(slots, 64) == math.ceil(3_000 / (64 // 7))
    assert max(Counter(row.task for row in packed_rows).values()) < len(packed_rows) / 4


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_layout(documents(spark, [])).collect() == []
    for length in ("11L", "CAST(NULL AS BIGINT)"):
        with pytest.raises(ValueError, match="length from 1 to 10"):
            pack_pieces(
                spark.range(1).selectExpr(
                    "id AS doc_id", "0 AS piece", f"{length} AS length"
                ),
                10,
            )


def test_job_packs_sample_corpus_near_optimally(spark, tiny_dir, sample_documents):
    packed_df = jobs.packed_sequences(spark, tiny_dir)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(sample_documents, 4096)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    num_sequences = count_valid_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 4096
    )
    assert num_sequences <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1
