"""Test text metrics against brute force, and the label model against known accuracies and labelled documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    documents,
    random_text,
)
from wardsight.llm import jobs
from wardsight.llm.label_model import BAD, fit_label_model
from wardsight.llm.quality import measure_texts, score_quality

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def make_article(seed):
    return "\n".join(
        f"{random_text(f'{seed}.{line}', 20).lower().capitalize()}."
        for line in range(5)
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark, capsys):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "1",
        "10",
        "#<",
        "\x01",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        " ",
        "😀",
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(300)
    ]
    rows += [(300 + count, "a " * count) for count in range(6)]
    metrics_df = measure_texts(documents(spark, rows))
    assert_same_rows(
        metrics_df.select(BASE_COLUMNS),
        [(doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in rows],
    )
    metrics_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not re.search(
        "Python|Arrow|Generate|hashpartitioning", plan
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((100_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((100_000, 5)) < 0.6)
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.class_shares[1] == pytest.approx(0.7, abs=0.015)


def test_tolerates_single_rule_failure_but_rejects_low_quality_text(spark):
    high_quality = [make_article(i) for i in range(80)]
    unpunctuated = [make_article(i).replace(".", "") for i in range(80, 86)]
    low_quality = [
        make_article(i).replace(" ", "### ").replace(".", "***") for i in range(90, 100)
    ]
    low_quality += [
        make_article(i).upper().replace(" ", "!! ").replace(".", "!!")
        for i in range(100, 110)
    ]
    scored_df = score_quality(
        documents(spark, enumerate(high_quality + unpunctuated + low_quality))
    ).documents
    rows = sorted(scored_df.collect())
    assert [row.kept for row in rows] == [True] * 86 + [False] * 20
    assert all(BAD in row.votes for row in rows[80:]) and not any(
        row.base_failed for row in rows
    )


def test_keeps_all_clean_rows_and_rejects_rows_failing_base_rules(spark):
    rows = [(i, make_article(i)) for i in range(50)] + [
        (None, make_article(0)),
        (0, make_article(0)),
    ]
    scored_df = score_quality(
        documents(spark, rows + [(60, None), (61, ""), (62, "Fine words. " * 40)])
    ).documents
    expected = [(doc_id, False, True) for doc_id, _ in rows] + [
        (doc_id, True, False) for doc_id in (60, 61, 62)
    ]
    assert_same_rows(scored_df.select("doc_id", "base_failed", "kept"), expected)
    assert score_quality(documents(spark, [])).documents.collect() == []


def test_job_agrees_with_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    result = (
        jobs.quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert result.kept[result.is_good].mean() >= 0.99
    assert result.kept[~result.is_good].mean() <= 0.05
