"""Test n-gram features, the FTRL optimiser and calibration in isolation, and language ID on held-out texts."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text
from wardsight.llm import jobs
from wardsight.llm.ftrl import FtrlOptimiser, solve_temperature, softmax
from wardsight.llm.language_id import CharacterNgrams, fit_language_model

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne"],
    "bb": ["ke", "la", "mo", "ni"],
    "cc": ["да", "не", "то", "ka"],
}


def test_ngram_counts_match_reference_per_text():
    texts = ["Banana, É", "", "abc" * 100_000, "end"]
    features = CharacterNgrams().counts(pa.array(texts, pa.binary()))
    for text, (_, counts) in zip(texts, features.vectors()):
        padded = f"  {text.lower().replace(',', ' ')}  "
        ngrams = Counter(
            padded[start : start + size]
            for start in range(len(padded) - 2)
            for size in (1, 2, 3)
        )
        assert sorted(counts) == sorted(ngrams.values())


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(0)
    optimiser = FtrlOptimiser(l1=0, l2=0)
    state, (weights, grad_sq_sum) = np.zeros((2, 6, 3)), np.zeros((2, 6, 3))
    for _ in range(50):
        features = rng.permutation(6)[:3]
        values = rng.random(3)
        label = rng.integers(3)
        optimiser.step(state, label, features, values)
        gradient = np.outer(
            values, softmax(values @ weights[features]) - np.eye(3)[label]
        )
        grad_sq_sum[features] += gradient**2
        weights[features] -= (
            optimiser.alpha
            / (optimiser.beta + np.sqrt(grad_sq_sum[features]))
            * gradient
        )
    np.testing.assert_allclose(optimiser.weights(*state), weights)
    assert (
        FtrlOptimiser(l1=np.median(np.abs(state[0]))).weights(*state) == 0
    ).mean() == 0.5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert solve_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_distinguishes_similar_languages_and_marks_letterless_text_undetermined(spark):
    languages = list(SYLLABLES)
    rows = [(i, random_text(i, 30, SYLLABLES[languages[i % 3]])) for i in range(600)]
    lang_col = when(
        col("doc_id").between(0, 299) | (col("doc_id") == 1001),
        lit(languages)[col("doc_id") % 3],
    )
    mixed_language_doc = (
        700,
        f"{random_text(0, 300, SYLLABLES['aa'])} {random_text(0, 90_000, SYLLABLES['cc'])}",
    )
    docs = documents(
        spark,
        [*rows, mixed_language_doc, (701, "12 + 3 = 15 😀"), *EDGE_CASE_DOCUMENTS],
    ).withColumn("lang", lang_col)
    model = fit_language_model(docs, rows_per_language=60)
    predictions = model.identify(docs).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        predictions_by_id[i].lang_pred == languages[i % 3] for i in range(300, 600)
    )
    assert predictions_by_id[700].lang_pred == "cc"
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        701,
        1001,
        1002,
        1003,
    }
    assert (model.weights == 0).mean() > 0.99
    filtered_df = model.keep_recognised(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.score >= 0.5 for row in predictions
    )


@pytest.mark.parametrize(("label", "expected"), [(None, "und"), ("aa", "aa")])
def test_handles_fewer_than_two_languages(spark, label, expected):
    docs = documents(spark, [(1, "text"), (2, None)]).withColumn(
        "lang", lit(label).cast("string")
    )
    assert sorted(fit_language_model(docs).identify(docs).collect()) == [
        (1, expected, 1),
        (2, "und", 0),
    ]
    assert fit_language_model(docs.limit(0)).identify(docs.limit(0)).collect() == []


def test_job_is_accurate_without_held_out_label_leakage(spark, data_dir, tmp_path):
    docs = jobs.read_documents(spark, data_dir)
    result = (
        jobs.document_languages(spark, data_dir)
        .join(docs, "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    assert list(result.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and held_out.score.mean() >= 0.95

    is_held_out = col("doc_id").isin(held_out.doc_id.tolist())
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_result = (
        jobs.document_languages(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    assert list(rerun_result.score) == list(result.score)
