"""Model queries over the training set in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetwear.features.labels import with_horizon_label
from fleetwear.learning import inspection
from fleetwear.learning.baseline import fit_odds_ratios
from fleetwear.learning.ranking import rank_by_risk
from fleetwear.learning.splits import DATASET_SPLITS, TimeSplit
from fleetwear.learning.thresholds import compute_threshold_curve
from fleetwear.schemas import NUMERIC_PREDICTORS
from fleetwear.session import run_concurrently
from fleetwear.sources.tables import read_feature_inputs, load

FIRST_SPLIT = DATASET_SPLITS[0]
LAST_SPLIT = DATASET_SPLITS[-1]

# Validation ends where the last split's test period starts, so that period cannot leak into tuning.
TUNING_SPLIT = TimeSplit(
    FIRST_SPLIT.train_before, FIRST_SPLIT.test_after, test_before=LAST_SPLIT.test_after
)


def tune_failure_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune the tree depth and number of boosting rounds on a validation period."""
    return inspection.tune_hyperparameters(
        load(spark, sf_dir, "training_set"), TUNING_SPLIT
    )


def logistic_failure_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the odds ratios of a logistic regression that predicts whether any component fails."""
    return fit_odds_ratios(
        load(spark, sf_dir, "training_set").filter(LAST_SPLIT.in_train()),
        NUMERIC_PREDICTORS,
    )
