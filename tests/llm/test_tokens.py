"""Test the caching encoder against the reference tokenizer, and lossless round trips through token files."""

import io
import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    documents,
    random_text,
)
from wardsight.llm import jobs, token_files, tokens
from wardsight.llm.planes import compress_chunk, read_chunk
from wardsight.llm.token_files import read_token_files, write_token_files
from wardsight.llm.tokens import Encoder, tokenizer_file

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "a",
    "Word",
    "É",
    "ÿ",
    "×",
    "İ",
    "Σ",
    "é",
    "̸",
    "7",
    "42",
    "'",
    "'s",
]
EDGE_CASE_FRAGMENTS += [
    "'ll",
    ".",
    "...",
    "!",
    "(",
    " ",
    "\u0085",
    " ",
    " ",
    "　",
    "\x1c",
    "\x00",
    "日本",
    "😀",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|", "à", "í"]


@cache
def definition(name):
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


@cache
def tokenizer(name):
    return Tokenizer.from_str(definition(name))


@cache
def encoder(name):
    return Encoder(definition(name))


def reference_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_fragment_encoding_matches_reference_tokenizer(name, texts):
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_encoder_handles_edge_case_pairs_and_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 1_000)
    for first in EDGE_CASE_FRAGMENTS:
        texts = [
            first + second + third
            for second in EDGE_CASE_FRAGMENTS
            for third in (" x", "  y", ".", "\n\nz")
        ]
        assert encode_texts(encoder(name), texts) == [
            reference_token_ids(name, text) for text in texts
        ]


def test_unrecognised_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(definition(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    config = json.dumps(config)
    assert encode_texts(Encoder(config), [text]) == [
        Tokenizer.from_str(config).encode(text).ids
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_planes_round_trip(plane_bits, values):
    source = io.BytesIO(2 * compress_chunk(np.array(values, np.uint32), plane_bits))
    assert read_chunk(source).tolist() == read_chunk(source).tolist() == values


def test_planes_improve_compression_and_detect_corruption():
    ids = np.random.default_rng(0).integers(0, 1_024, 50_000).astype(np.uint32)
    chunk = bytearray(compress_chunk(ids))
    assert len(chunk) < 0.75 * len(zstandard.compress(ids.tobytes()))
    # Flip a bit to simulate corruption.
    chunk[1_000] ^= 1
    with pytest.raises(zstandard.ZstdError):
        read_chunk(io.BytesIO(chunk))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_in_id_order(spark, tmp_path, plane_bits):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, random_text(doc_id, doc_id)) for doc_id in range(200)
    ]
    path = f"{tmp_path}/with space"
    write_token_files(
        documents(spark, rows),
        path,
        tokenizer_file(BYTE_BPE),
        70_000,
        1_000,
        plane_bits,
    )
    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, ids_to_bytes([*reference_token_ids(BYTE_BPE, text), 70_000]))
        for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    subset_df = read_token_files(spark, path, actual[90].start, actual[120].start)
    assert sorted(subset_df.collect(), key=lambda row: row.start) == actual[90:121]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, rows), path, tokenizer_file(BYTE_BPE), 0)


def test_duplicate_rows_are_spread_across_shards(spark, tmp_path, planned_as_large):
    rows = sorted(
        [(doc_id, random_text(doc_id, 3)) for doc_id in [*range(200), *[77] * 2_000]]
    )
    write_token_files(
        documents(spark, rows, partitions=16),
        str(tmp_path),
        tokenizer_file(BYTE_BPE),
        0,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, ids_to_bytes([*reference_token_ids(BYTE_BPE, text), 0]))
        for doc_id, text in rows
    ]
    assert [(row.doc_id, row.ids) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    shard_sizes = [
        shard.shard_ids for shard in spark.read.parquet(f"{tmp_path}/shards").collect()
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 4


def test_task_failure_during_write_does_not_corrupt_corpus(
    spark, tmp_path, monkeypatch
):
    def fail_on_first_attempt(ids, plane_bits):
        if TaskContext.get().attemptNumber() == 0 and len(ids) < 100:
            raise OSError("A failure made up for the test")
        return compress_chunk(ids, plane_bits)

    monkeypatch.setattr(token_files, "compress_chunk", fail_on_first_attempt)
    rows = [(doc_id, random_text(doc_id, 50)) for doc_id in range(30)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_file(BYTE_BPE),
        end_id=0,
        chunk_ids=100,
    )
    assert (
        len(list(tmp_path.glob("ids/*.bin")))
        > spark.read.parquet(f"{tmp_path}/shards").count()
    )
    expected = [
        (doc_id, ids_to_bytes([*reference_token_ids(BYTE_BPE, text), 0]))
        for doc_id, text in rows
    ]
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file(BYTE_BPE), 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_export_reports_offset_and_checksum_per_document(
    spark, tiny_dir, sample_documents
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_documents):
        ids = [*reference_token_ids(BYTE_BPE, text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert_same_rows(jobs.token_export(spark, tiny_dir), expected)
