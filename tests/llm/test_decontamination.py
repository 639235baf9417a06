"""Test phrase search, proximity search and the contamination report against a brute-force scan."""

import random
from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    documents,
    random_text,
)
from tests.support import read_parquet_table
from wardsight.llm import jobs
from wardsight.llm.decontamination import contamination, drop_contaminated
from wardsight.llm.phrase_index import PhraseIndex
from wardsight.runtime import create_literal_df

QUESTION = random_text("question", 30)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"{QUESTION} {random_text('longer', 10)}"),
    (2, "Short, item"),
    (3, "spam " * 20),
    (4, None),
    (5, "?!"),
    (None, random_text("no id", 13)),
    (6, random_text("one text of a repeated id", 14)),
]
CONTAMINATED_DOCS = [
    (
        1,
        f"{random_text(1, 40)} {QUESTION.replace(' ', ',_ ').replace('a', 'A')} {random_text(2, 5)}",
    ),
    (2, random_text("question", 12)),
    (3, f"{random_text('question', 13)} {random_text(3, 247)}"),
    (4, f"{random_text('question', 13)} {random_text(3, 248)}"),
    (5, "a SHORT-item"),
    (6, "ends short"),
    (7, "item starts"),
]


def proximity_matches(words, phrase, slop):
    for start in range(len(words)):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in window if word == term), None) for term in phrase
        ]
        if None not in positions and positions[0] == start:
            yield start, positions[-1] + 1


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_all_matches_within_slop(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [
        (i, " ".join(rng.choices("aaabbc", k=rng.randrange(40)))) for i in range(40)
    ]
    queries = [
        (f"q{i}", " ".join(rng.choices("abcd", [4, 4, 4, 1], k=1 + i % 5)))
        for i in range(20)
    ]
    index = PhraseIndex.build(
        documents(spark, rows), f"{tmp_path}/index", segment_bytes=2_000
    )
    matches_df = index.search(
        create_literal_df(spark, queries, "query_id string, text string"),
        slop=slop,
        block_bytes=200,
    )
    expected = [
        (doc_id, query_id, *span)
        for doc_id, text in rows
        for query_id, phrase in queries
        for span in proximity_matches(text.split(), phrase.split(), slop)
    ]
    assert_same_rows(matches_df.drop("row"), expected)


def test_contamination_handles_edge_case_documents_and_items(spark, tmp_path):
    rows = CONTAMINATED_DOCS + EDGE_CASE_DOCUMENTS
    docs = documents(spark, rows)
    benchmark_df = create_literal_df(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    )
    expected = list(brute_force.measure_contamination(rows, BENCHMARK_ITEMS))
    assert [row[-1] for row in expected[:7]] == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
    ]
    index = PhraseIndex.build(docs, f"{tmp_path}/index")
    assert_same_rows(contamination(index, benchmark_df), expected)
    assert_same_rows(
        contamination(index, benchmark_df.limit(0)),
        brute_force.measure_contamination(rows, []),
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, report in zip(rows, expected) if not report[-1]],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_contamination_handles_corpus_without_words(spark, tmp_path, rows):
    index = PhraseIndex.build(documents(spark, rows), f"{tmp_path}/index")
    report_df = contamination(
        index, create_literal_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )
    assert_same_rows(report_df, [(doc_id, 0, 0, [], False) for doc_id, _ in rows])


def test_job_matches_brute_force(spark, tiny_dir, sample_documents):
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_table(tiny_dir, "benchmark").to_pylist()
    ]
    expected = [
        (
            *fields,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, item_ids, is_contaminated in brute_force.measure_contamination(
            sample_documents, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, tiny_dir), expected)
