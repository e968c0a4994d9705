"""Tests for the model queries at their full settings, evaluated on held-out rows of the sample tables."""

import pandas as pd
import pytest
from pytest import approx

from fleetwear.features.sql import HORIZON_LABELS
from fleetwear.learning import queries as learning
from fleetwear.learning.splits import TimeSplit
from fleetwear.schemas import COMPONENTS, LABELS
from fleetwear.sources.tables import load
from tests.comparing import assert_same_rows, run_sql

# Random guessing gives a mean recall of 0.2.
MIN_MEAN_RECALL = 0.6


@pytest.fixture
def training_set(data_dir):
    return run_sql(data_dir, "FROM training_set").to_pandas()


def train_test_label_counts(
    dataset: pd.DataFrame, split: TimeSplit
) -> tuple[pd.Series, pd.Series]:
    """Return the row count per label for the training set and the test set."""
    test_mask = (dataset.datetime > split.test_after) & (
        dataset.datetime < (split.test_before or "2200")
    )
    return tuple(
        dataset.failure[mask].value_counts()[LABELS]
        for mask in (dataset.datetime < split.train_before, test_mask)
    )


def assert_valid_summary(
    summary: pd.DataFrame, dataset: pd.DataFrame, split: TimeSplit
) -> None:
    summary, (train_counts, test_counts) = summary.set_index("label").loc[
        LABELS
    ], train_test_label_counts(dataset, split)
    assert (list(summary.train_rows), list(summary.test_rows)) == (
        list(train_counts),
        list(test_counts),
    )
    assert summary.predicted_rows.sum() == test_counts.sum()
    assert list(summary.recall) == approx(list(summary.correct_rows / test_counts))
    assert summary.recall.mean() >= MIN_MEAN_RECALL


def assert_valid_predictions(
    predictions_df, input_dir: str, dataset_sql: str, splits
) -> None:
    test_set_queries = [
        f"SELECT {split_number} AS split, machineid, datetime, failure FROM rows WHERE datetime > '{split.test_after}'"
        for split_number, split in enumerate(splits, 1)
    ]
    actual = predictions_df.toArrow()
    expected = run_sql(
        input_dir,
        f"WITH rows AS MATERIALIZED ({dataset_sql}) {' UNION ALL '.join(test_set_queries)}",
    )
    assert_same_rows(actual.drop_columns("predicted_failure"), expected)
    assert_min_recall(actual.to_pandas())


def assert_min_recall(predictions: pd.DataFrame) -> None:
    labelled = predictions.query("failure in @LABELS")
    recall = (
        (labelled.failure == labelled.predicted_failure)
        .groupby([labelled.split, labelled.failure])
        .mean()
    )
    assert recall.groupby("split").mean().min() >= MIN_MEAN_RECALL


def test_tune_failure_classifier(spark, data_dir, training_set):
    grid = learning.tune_failure_classifier(spark, data_dir).toPandas()
    train_counts, validation_counts = train_test_label_counts(
        training_set, learning.TUNING_SPLIT
    )
    assert (list(grid.train_rows), list(grid.validation_rows)) == (
        [train_counts.sum()] * 6,
        [validation_counts.sum()] * 6,
    )
    assert list(grid.macro_recall[grid.chosen]) == [grid.macro_recall.max()]
    assert grid.macro_recall.max() >= MIN_MEAN_RECALL
