"""Tests for the classifiers on a separable synthetic dataset and on held-out sample rows."""

from dataclasses import replace
from datetime import datetime

import pytest
from pytest import approx
from fleetwear.learning import inspection, queries
from fleetwear.learning.splits import DATASET_SPLITS, TimeSplit
from fleetwear.schemas import DATASET, ERROR_FEATURES, KEY_SCHEMA
from fleetwear.sources.tables import load
from tests.samples import make_separable_dataset

SPLIT = DATASET_SPLITS[-1]


@pytest.fixture(scope="module")
def planted(table):
    return table(make_separable_dataset(), DATASET)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return load(spark, data_dir, "training_set")


def test_time_split_bounds_are_exclusive(table):
    times = [
        datetime(2015, 9, day, hour) for day, hour in [(6, 0), (6, 1), (18, 1), (18, 2)]
    ]
    assignments = (
        table([(1, time) for time in times], KEY_SCHEMA).select(SPLIT.side()).collect()
    )
    assert [subset for (subset,) in assignments] == ["train", "gap", "gap", "test"]
    with pytest.raises(ValueError, match="overlaps"):
        TimeSplit("2015-02-01", "2015-01-01")


def test_tuning_breaks_ties_by_choosing_smallest_model(planted):
    rows = inspection.tune_hyperparameters(
        planted, queries.TUNING_SPLIT, depths=(2, 1), round_counts=(3, 2)
    ).collect()
    assert {row.macro_recall for row in rows} == {1}
    assert {row.validation_rows for row in rows} == {
        planted.filter(queries.TUNING_SPLIT.in_test()).count()
    }
    assert {row[:2]: row.chosen for row in rows} == {
        (1, 2): True,
        (1, 3): False,
        (2, 2): False,
        (2, 3): False,
    }
