"""Test DartMinHash signatures against theory, and near-duplicate clusters against an all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    documents,
    replace_random_words,
    random_text,
)
from wardsight.llm import jobs
from wardsight.llm.components import connected_components
from wardsight.llm.darts import WeightedSets, dart_signatures
from wardsight.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wardsight.llm.ragged import mix64
from wardsight.runtime import create_literal_df


def compute_signatures(weights, signature_size):
    set_indices, elements = np.nonzero(weights)
    sets = WeightedSets(
        set_indices,
        mix64(elements.astype(np.uint64) + 1),
        weights[set_indices, elements],
    )
    return dart_signatures(sets, len(weights), signature_size)


def expected_rows(docs):
    return [
        (doc_id, root_id, doc_id == root_id)
        for doc_id, root_id in brute_force.near_duplicate_clusters(docs).items()
    ]


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 500), (40, 0.01), (5_000, 3)]
)
def test_signature_collision_rate_matches_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    left, right = compute_signatures(weights, 2_048)
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )


def test_signature_of_union_is_elementwise_minimum():
    weights = np.array([[2.5, 0, 0], [0, 40, 0.3], [2.5, 40, 0.3], [0, 0, 0]])
    left, right, union, empty = compute_signatures(weights, 64)
    assert (
        (union == np.minimum(left, right)).all()
        and np.isfinite(union).all()
        and np.isinf(empty).all()
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(100), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 900)),
        (950, 950),
        (961, 960),
        (960, 961),
    ]
    roots = brute_force.find_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_clusters_match_brute_force_near_threshold(spark):
    rng, rows = random.Random(2), []
    for group in range(12):
        # Each text is an edit of an earlier one, so edges form chains that comparing only against each bucket's
        # representative would miss.
        texts = [random_text(group, 200)]
        for i in range(14):
            texts.append(
                replace_random_words(
                    rng.choice(texts), 100 * group + i, rng.randint(3, 6)
                )
            )
        rows += texts
    rows += [
        f"{random_text('boilerplate', 60)} {random_text(i, 6 + i % 9)}"
        for i in range(100, 180)
    ]
    rows += [random_text("copied", 90)] * 150 + [
        random_text("copied", 90).upper().replace("É", "é").replace("SS", "ß")
    ]
    rows = list(enumerate(rng.sample(rows, len(rows))))
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)), expected_rows(rows)
    )


def test_edge_case_rows_get_expected_clusters(spark):
    boundary_rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "WORD\n"),
        (4, "spam " * 2_500),
        (5, "spam " * 9),
    ]
    docs = documents(spark, EDGE_CASE_DOCUMENTS + boundary_rows)
    duplicate_to_root = {2: 1, 1002: 1001, 1004: 3, 1007: 4}
    ids = {doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS + boundary_rows} - {None}
    expected_non_null = [
        (doc_id, duplicate_to_root.get(doc_id, doc_id), doc_id not in duplicate_to_root)
        for doc_id in ids
    ]
    assert_same_rows(
        cluster_near_duplicates(docs), expected_non_null + [(None, None, True)] * 2
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in [None, None, *ids.difference(duplicate_to_root)]],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)


def test_job_matches_brute_force(spark, tiny_dir, sample_documents):
    assert_same_rows(
        jobs.near_duplicates(spark, tiny_dir), expected_rows(sample_documents)
    )
