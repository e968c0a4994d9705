"""Profiling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from fleetwear.learning.splits import DATASET_SPLITS
from fleetwear.operators.correlation import compute_correlations
from fleetwear.profiling import audits
from fleetwear.schemas import KEYS, NUMERIC_PREDICTORS, SENSORS
from fleetwear.sources.tables import load


def reading_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the periods when a machine had no readings while others reported. Each invalidates a day of features."""
    return audits.find_reading_gaps(load(spark, sf_dir, "telemetry"))


def duplicate_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the (machine, timestamp) keys with multiple readings, and how much those readings differ."""
    return audits.find_duplicate_readings(load(spark, sf_dir, "telemetry"))


def unmatched_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the events with a missing key, an unknown code or no matching reading."""
    table_names = ["telemetry", "error_log", "maintenance", "failures"]
    return audits.find_unusable_events(
        *[load(spark, sf_dir, name) for name in table_names]
    )


def label_leak_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often a replacement at the same timestamp as a failure leaks the label."""
    return audits.audit_label_leakage(
        load(spark, sf_dir, "maintenance"), load(spark, sf_dir, "failures")
    )


def feature_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each machine's bins and failures are in the dataset, and why the other bins are dropped."""
    return audits.compute_coverage(
        load(spark, sf_dir, "telemetry"), load(spark, sf_dir, "failures")
    )


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise correlations of the numeric predictors, to identify redundant features."""
    correlations = compute_correlations(
        load(spark, sf_dir, "training_set"), NUMERIC_PREDICTORS
    )
    return correlations.withColumnsRenamed(
        {"column_a": "predictor_a", "column_b": "predictor_b"}
    )
