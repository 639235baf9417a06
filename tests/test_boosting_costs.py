"""Test how much data boosting caches and collects to the driver, which determines how it scales."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD, cloudpickle

from wardsight.models.boosting import BoostingSettings, fit_boosted_trees
from wardsight.models.catalog import PLAIN_BOOSTING_SETTINGS
from wardsight.operators.blocks import RowBlocks

NUM_ROWS = 20_000
LABS = [f"lab_{i}" for i in range(12)]
FLAGS = [f"flag_{i}" for i in range(30)]
FEW_TREES_SETTINGS = BoostingSettings(max_trees=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def frame():
    """Generate random lab and flag features, with a label probability that depends on two of the flags."""
    rng = np.random.default_rng(8)
    values = np.column_stack(
        [
            rng.normal(size=(NUM_ROWS, len(LABS))),
            rng.integers(0, 2, (NUM_ROWS, len(FLAGS))),
        ]
    )
    frame = pd.DataFrame(values, columns=[*LABS, *FLAGS])
    frame["label"] = (
        rng.random(NUM_ROWS) < np.where(frame.flag_7 > frame.flag_26, 0.8, 0.2)
    ).astype("int32")
    return frame.reset_index()


@pytest.fixture
def cached_bytes(monkeypatch):
    """Record the total serialised size of the cached blocks for each fit."""
    sizes, original_run = [], RowBlocks.run

    def run_and_record_size(blocks, fit):
        sizes.append(blocks._blocks.map(cloudpickle.dumps).map(len).sum())
        return original_run(blocks, fit)

    monkeypatch.setattr(RowBlocks, "run", run_and_record_size)
    return sizes


def fit(spark, frame, settings, **options):
    df = spark.createDataFrame(frame).checkpoint()
    return fit_boosted_trees(df, [*LABS, *FLAGS], "label", "index", settings, **options)


def test_flags_are_bit_packed_in_cache_and_remain_distinguishable(
    spark, frame, cached_bytes
):
    (tree,) = fit(spark, frame, replace(FEW_TREES_SETTINGS, max_trees=1, depth=2)).trees
    assert set(max(tree, key=lambda leaf: leaf.weight).tests) == {
        ("flag_7", 0.0, None),
        ("flag_26", None, 0.0),
    }
    assert cached_bytes[0] < 30 * NUM_ROWS


def test_per_key_features_are_cached_once_and_produce_same_trees(
    spark, frame, cached_bytes
):
    keyed = frame.loc[np.maximum(np.arange(NUM_ROWS) // 10, 600)].reset_index(drop=True)
    keyed[["lab_3", "flag_26"]] = frame[["lab_3", "flag_26"]]
    keyed["label"] = (
        (keyed.flag_7 > keyed.flag_26) ^ (keyed.lab_0 > keyed.lab_3 + 1)
    ).astype("int32")
    # Rows that share a key may still have different values for a per-key feature.
    keyed.loc[::500, "lab_0"] = 9.0
    keyed = keyed.sample(frac=1, random_state=0).sort_values(
        "index", key=lambda keys: keys // 100
    )
    per_key = {*LABS, *FLAGS} - {"lab_3", "flag_26"}
    assert fit(
        spark,
        keyed,
        replace(FEW_TREES_SETTINGS, min_rows_per_task=7_000),
        per_key=per_key,
    ) == fit(spark, keyed, FEW_TREES_SETTINGS)
    assert cached_bytes[0] < 0.65 * cached_bytes[1]


@pytest.fixture
def fetched_bytes(monkeypatch):
    """Record the serialised size of each ``RDD.collect`` result."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(cloudpickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def test_only_best_splits_are_collected_to_driver(spark, frame, fetched_bytes):
    # The duplicate feature and the original are evaluated in different tasks; the original must win the tie.
    tied = frame.assign(flag_29=frame.flag_7)
    fitted = fit(spark, tied, replace(FEW_TREES_SETTINGS, min_rows_per_task=500))
    assert (
        len(fetched_bytes) > 3 * FEW_TREES_SETTINGS.depth
        and max(fetched_bytes) < 10_000
    )
    assert fitted == fit(spark, tied, FEW_TREES_SETTINGS)
    assert "flag_29" not in fitted.model().features


def test_early_stopping_collects_losses_but_not_histograms(spark, frame, fetched_bytes):
    early_stopping_settings = BoostingSettings(learning_rate=1.0, depth=2, patience=2)
    fitted = fit(
        spark, frame, replace(early_stopping_settings, min_rows_per_task=5_000)
    )
    assert len(fitted.losses) == fitted.best_size + 2 and max(fetched_bytes) < 10_000
    assert fitted == fit(spark, frame, early_stopping_settings)


def test_plain_boosting_collects_no_histograms_and_allows_empty_tasks(
    spark, frame, fetched_bytes
):
    df = spark.createDataFrame(frame[:4_000]).coalesce(1)
    settings = replace(PLAIN_BOOSTING_SETTINGS, max_trees=2)
    fitted = fit_boosted_trees(
        df, LABS, "label", "index", replace(settings, min_rows_per_task=1_000)
    )
    assert max(fetched_bytes) < 10_000
    assert fitted == fit_boosted_trees(df, LABS, "label", "index", settings)
