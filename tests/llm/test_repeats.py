"""Test suffix arrays and both substring deduplication operators against brute-force references."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    documents,
    replace_random_words,
    random_text,
)
from wardsight.llm import jobs, minimisers
from wardsight.llm.ragged import flatten_lists
from wardsight.llm.substring_dedup import remove_repeated_words
from wardsight.llm.suffix_array import permuted_lcp_array, suffix_array
from wardsight.llm.suffix_dedup import remove_earlier_seen_bytes

PASSAGE = random_text("passage", 60)
COPIED = random_text("copied", 150)
SKEWED_DOCS = [
    *(
        (
            doc_id,
            f"{random_text(doc_id, doc_id % 50)}\n{PASSAGE}  {random_text(-doc_id, 40)}",
        )
        for doc_id in range(1, 300)
    ),
    *((doc_id, COPIED) for doc_id in range(300, 500)),
    *((doc_id, replace_random_words(COPIED, doc_id, 2)) for doc_id in range(500, 560)),
    (560, f"{random_text('twice', 40)} and {random_text('twice', 40)}"),
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80).map(bytes)
    | st.binary(max_size=40)
)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    suffixes = [data[start:] for start in order]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp_array(text, order)[order].tolist() == expected


def test_suffix_array_handles_recursion_on_large_alphabet():
    data = (random_text(1, 800) * 2 + "a" * 1_500).encode()
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    assert permuted_lcp_array(text, order).max() == len(random_text(1, 800).encode())


def test_byte_dedup_handles_skewed_and_edge_case_documents(spark):
    rows = SKEWED_DOCS + EDGE_CASE_DOCUMENTS
    result = remove_earlier_seen_bytes(documents(spark, rows), block_bytes=40_000)
    assert_same_rows(result, brute_force.without_earlier_bytes(rows, 50))


def test_word_dedup_handles_skewed_and_edge_case_documents(spark):
    rows = SKEWED_DOCS + EDGE_CASE_DOCUMENTS
    result = remove_repeated_words(documents(spark, rows), block_bytes=40_000)
    assert_same_rows(result, brute_force.without_repeated_words(rows, 35))


def test_dedup_handles_two_letter_texts_with_shared_minimisers(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(120)
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        remove_earlier_seen_bytes(docs, min_bytes=24),
        brute_force.without_earlier_bytes(rows, 24),
    )
    assert_same_rows(
        remove_repeated_words(docs, window=13),
        brute_force.without_repeated_words(rows, 13),
    )


def test_match_requires_min_length_within_one_document(spark):
    text = "".join(map(chr, range(48, 108)))
    rows = [
        (1, text),
        (2, text[:49]),
        (3, text[5:55]),
        (4, text[:30]),
        (5, text[30:]),
        (0, "é" * 60 + "!" + "é" * 60),
    ]
    removed = remove_earlier_seen_bytes(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert dict(removed.collect()) == {0: 0, 1: 0, 2: 0, 3: 50, 4: 0, 5: 0}


@pytest.mark.parametrize("operator", [remove_earlier_seen_bytes, remove_repeated_words])
def test_dedup_handles_empty_input_and_null_text(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert operator(documents(spark, [(None, None)])).first()[:4] == (None, 0, 0, [])


@pytest.mark.parametrize("operator", [remove_earlier_seen_bytes, remove_repeated_words])
def test_buckets_stay_balanced_when_a_third_of_documents_share_a_passage(
    spark, tmp_path, monkeypatch, operator
):
    original_judge_bucket = minimisers._judge_bucket

    def record_bucket_size(batches, rule):
        (tmp_path / str(batches["bucket"][0])).write_text(
            str(flatten_lists(batches["sizes"]).sum())
        )
        return original_judge_bucket(batches, rule)

    monkeypatch.setattr(minimisers, "_judge_bucket", record_bucket_size)
    rows = [
        (doc_id, f"{random_text(doc_id, 20)} {PASSAGE} {random_text(-doc_id, 20)}")
        for doc_id in range(600)
    ]
    rows += [(doc_id, random_text(doc_id // 2, 300)) for doc_id in range(600, 1_800)]
    operator(documents(spark, rows)).collect()
    bucket_sizes = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 1.25 * min(bucket_sizes)


@pytest.mark.parametrize(
    ("operator", "by_brute_force", "window"),
    [
        (remove_earlier_seen_bytes, brute_force.without_earlier_bytes, 50),
        (remove_repeated_words, brute_force.without_repeated_words, 35),
    ],
)
def test_blocks_respect_size_limit_when_a_third_of_rows_are_identical(
    spark, tmp_path, monkeypatch, operator, by_brute_force, window
):
    original_block_cls = minimisers._Block

    def record_block_size(rows, rule, buckets):
        (tmp_path / str(rows["block"][0])).write_text(
            str(sum(map(len, rows["text"].to_pylist())))
        )
        return original_block_cls(rows, rule, buckets)

    monkeypatch.setattr(minimisers, "_Block", record_block_size)
    rows = [(doc_id, random_text(doc_id, 60)) for doc_id in range(400)]
    rows += (
        [(500, f"{random_text(7, 40)} {PASSAGE}")] * 403
        + [(None, COPIED)] * 401
        + [(501, random_text("pair", 40))] * 2
    )
    rows += [(None, None)] * 3
    assert_same_rows(
        operator(documents(spark, rows), block_bytes=60_000),
        by_brute_force(rows, window),
    )
    assert max(int(file.read_text()) for file in tmp_path.iterdir()) <= 60_000


def test_passage_is_shuffled_once_per_block_when_ids_are_null(
    spark, tmp_path, monkeypatch
):
    original_judge_bucket = minimisers._judge_bucket

    def record_copy_count(batches, rule):
        remote_batches = batches.filter(
            batches["block"].to_numpy() != batches["bucket"].to_numpy()
        )
        (tmp_path / str(batches["bucket"][0])).write_text(
            str(flatten_lists(remote_batches["places"]).max(initial=0))
        )
        return original_judge_bucket(batches, rule)

    monkeypatch.setattr(minimisers, "_judge_bucket", record_copy_count)
    rows = [(None, text) for _, text in SKEWED_DOCS]
    assert_same_rows(
        remove_repeated_words(documents(spark, rows)),
        brute_force.without_repeated_words(rows, 35),
    )
    assert max(int(file.read_text()) for file in tmp_path.iterdir()) == 1


def test_texts_are_shuffled_once(spark, tiny_dir, capsys):
    result = remove_repeated_words(jobs.read_documents(spark, tiny_dir))
    result.collect()
    result.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1


def test_jobs_report_digests_of_deduplicated_text(spark, tiny_dir, sample_documents):
    byte_reference = brute_force.without_earlier_bytes(sample_documents, 50)
    expected = [
        (*counts, len(spans), sha256(deduped).hexdigest())
        for *counts, spans, deduped in byte_reference
    ]
    assert_same_rows(jobs.earlier_seen_bytes(spark, tiny_dir), expected)
    word_reference = brute_force.without_repeated_words(sample_documents, 35)
    expected = [
        (*counts, sha256(deduped.encode()).hexdigest())
        for *counts, _, deduped in word_reference
    ]
    assert_same_rows(jobs.repeated_passages(spark, tiny_dir), expected)
