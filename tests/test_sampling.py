"""Samples, splits and folds have exact sizes, are unbiased, and do not depend on row order or file layout."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from tests.support import read_parquet_table
from wardsight.operators.ranking import with_shuffled_index
from wardsight.operators.sampling import (
    balanced_sample,
    sample_with_replacement,
    assign_group_folds,
    holdout_split,
)
from wardsight.plans import sampling as jobs


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "id", f"int(id >= {n_negative}) AS label"
    )


@pytest.mark.parametrize(
    ("rows", "share", "held_out"),
    [
        (11, 0.3, 4),
        (10, 0.3, 3),
        (100, 0.07, 7),
        (1, 0.3, 1),
        (0, 0.3, 0),
        (100_001, 0.3, 30_001),
    ],
)
def test_split_holds_out_exact_fraction(spark, rows, share, held_out):
    split_sizes = dict(
        holdout_split(spark.range(rows), "id", share).groupBy("split").count().collect()
    )
    assert (split_sizes.get("test", 0), split_sizes.get("train", 0)) == (
        held_out,
        rows - held_out,
    )


def test_split_is_uniform_and_varies_by_seed(spark):
    first_ids, second_ids = (
        {
            row.id
            for row in holdout_split(spark.range(20_000), "id", seed=seed)
            .where("split = 'test'")
            .collect()
        }
        for seed in (1, 2)
    )
    assert all(
        520 < count < 680
        for count in Counter(key // 2_000 for key in first_ids).values()
    )
    assert len(first_ids & second_ids) == pytest.approx(0.3 * len(first_ids), rel=0.1)


def test_balanced_sample_indexes_rows_in_class_order(spark):
    rows = (
        balanced_sample(make_labelled_df(spark, 5, 3), "id", "label")
        .orderBy("row_index")
        .collect()
    )
    assert [(row.row_index, row.label) for row in rows] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert len({row.id for row in rows}) == 6


def test_balanced_sample_is_capped_at_default_size(spark):
    sample_pdf = balanced_sample(
        make_labelled_df(spark, 70_000, 30_000), "id", "label"
    ).toPandas()
    assert sorted(sample_pdf.row_index) == list(range(40_000))
    assert sample_pdf.id.is_unique
    assert sample_pdf[sample_pdf.label == 0].id.mean() == pytest.approx(
        35_000, rel=0.02
    )


def test_balanced_sample_with_empty_or_undersized_class(spark):
    assert balanced_sample(make_labelled_df(spark, 5, 0), "id", "label").count() == 0
    with pytest.raises(ValueError, match="Cannot draw 4 rows per class"):
        balanced_sample(make_labelled_df(spark, 5, 3), "id", "label", rows_per_class=4)


def test_sample_with_replacement_is_uniform(spark):
    sampled_rows = sample_with_replacement(
        make_labelled_df(spark, 0, 10), "id", "label", 5_000
    ).collect()
    assert sorted(row.draw for row in sampled_rows) == list(range(1, 5_001))
    counts = Counter(row.id for row in sampled_rows)
    assert len(counts) == 10
    assert all(420 < count < 580 for count in counts.values())
    assert (
        sample_with_replacement(
            make_labelled_df(spark, 4, 0), "id", "label", 3, classes=[1]
        ).count()
        == 0
    )


def test_shuffled_index_is_contiguous_and_avoids_broadcast(spark, capsys):
    indexed_df = with_shuffled_index(
        make_labelled_df(spark, 3_000, 2_000), "id", "label", 42, "place"
    )
    indices = sorted((row.label, row.place) for row in indexed_df.collect())
    assert indices == [
        (label, index)
        for label, size in enumerate((3_000, 2_000))
        for index in range(size)
    ]
    indexed_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_group_folds_stay_balanced_without_splitting_skewed_group(spark):
    df = spark.range(3_000).select(
        when(col("id") % 3 == 0, -1).otherwise(floor(sqrt("id"))).alias("group")
    )
    assignment = assign_group_folds(df, "group", 4).toPandas()
    fold_sizes = assignment.groupby("fold").row_count.sum()
    assert assignment.group.is_unique
    assert list(fold_sizes.index) == [0, 1, 2, 3]
    assert fold_sizes.max() - fold_sizes.min() <= assignment.row_count.max()


@pytest.mark.parametrize(
    "job", [jobs.balanced_sample, jobs.holdout_split, jobs.explanation_cohort]
)
def test_sampling_depends_only_on_keys_and_labels(spark, tiny_dir, awkward_dir, job):
    assert sorted(job(spark, tiny_dir).collect()) == sorted(
        job(spark, awkward_dir).collect()
    )


def test_sampling_jobs_write_full_rows(spark, tiny_dir, tmp_path):
    jobs.explanation_cohort(spark, tiny_dir, str(tmp_path))
    assert read_parquet_table(tmp_path, "cohort").shape == (2_000, 122)
    folds = jobs.admission_grouped_folds(
        spark, tiny_dir, str(tmp_path), group="micro_specimen_id", folds=3
    ).collect()
    test_counts = (
        read_parquet_table(tmp_path, "tests")
        .to_pandas()
        .groupby(["micro_specimen_id", "fold"])
        .size()
    )
    assert dict(test_counts) == {(row[0], row.fold): row.test_count for row in folds}
