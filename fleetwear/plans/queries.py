"""End-to-end jobs run on the tables in a data directory. Output is written to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwear.features.labels import HORIZON_BINS
from fleetwear.learning.splits import DATASET_SPLITS
from fleetwear.plans.backfill import (
    MAX_CONCURRENT_MONTHS,
    FeatureBackfill,
    monthly_summary,
)
from fleetwear.plans.feature_job import DEFAULT_PERIOD, run_feature_job
from fleetwear.plans.scoring_job import run_backtest_job, score_features
from fleetwear.schemas import KEYS
from fleetwear.sources.tables import InputPaths, read_feature_inputs, load, table_path
