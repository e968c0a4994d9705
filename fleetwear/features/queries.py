"""Feature queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwear.features import events, labels, sensors
from fleetwear.operators import reshape
from fleetwear.schemas import FEATURES, KEYS
from fleetwear.sources.tables import Inputs, read_feature_inputs, load


def sensor_stats_3h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each sensor per machine and 3-hour bin."""
    return sensors.compute_stats_3h(load(spark, sf_dir, "telemetry"))


def first_reading_per_bin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample the readings to each sensor's first non-null value per machine and bin."""
    return sensors.get_first_values_per_bin(load(spark, sf_dir, "telemetry"))


def rolling_sensor_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's 24-tick rolling mean and standard deviation at every reading."""
    return sensors.compute_rolling_stats(load(spark, sf_dir, "telemetry"))


def sensor_stats_24h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rolling statistics sampled once per bin, excluding the warm-up period."""
    return sensors.compute_stats_24h(load(spark, sf_dir, "telemetry"))


def telemetry_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 16 sensor features for bins where all of them are non-null."""
    return sensors.build_sensor_features(load(spark, sf_dir, "telemetry"))


def sensor_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings more than four standard deviations from the machine's mean over the previous 24 ticks."""
    return sensors.detect_anomalies(load(spark, sf_dir, "telemetry"))


def volt_matrix_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the voltages of all machines into one row per timestamp."""
    return reshape.pivot_by_machine(load(spark, sf_dir, "telemetry"), "volt")


def dense_volt_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the voltage for every combination of machine and timestamp, with nulls for missing readings."""
    return reshape.dense_grid(load(spark, sf_dir, "telemetry"), "volt")


def volt_matrix_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return `volt_matrix_by_time` sharded for large fleets: one row per timestamp and range of 1,024 machine IDs."""
    return reshape.pivot_by_machine(
        load(spark, sf_dir, "telemetry"), "volt", reshape.SHARD_WIDTH
    )


def volt_cells_and_absences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a sparse `dense_volt_grid` for large fleets: one row per non-null cell or run of consecutive nulls."""
    return reshape.cells_and_absences(load(spark, sf_dir, "telemetry"), "volt")


def error_counts_per_instant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each error code per machine and timestamp."""
    return events.count_errors(load(spark, sf_dir, "error_log"))


def errors_on_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the error counts at every reading timestamp, filling missing counts with zero."""
    reading_times_df = events.distinct_reading_times(load(spark, sf_dir, "telemetry"))
    return events.with_error_counts(reading_times_df, load(spark, sf_dir, "error_log"))


def error_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each machine's 24-tick rolling error counts, sampled once per bin."""
    return events.rolling_error_counts(
        load(spark, sf_dir, "telemetry"), load(spark, sf_dir, "error_log")
    )


def last_replacement_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each component's latest replacement time as of every reading or replacement."""
    return events.get_last_replacements(
        load(spark, sf_dir, "telemetry"), load(spark, sf_dir, "maintenance")
    )


def component_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days since each component was last replaced, as of every reading or replacement."""
    return events.compute_component_ages(
        load(spark, sf_dir, "telemetry"), load(spark, sf_dir, "maintenance")
    )


def horizon_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training set's labels, backfilled over the day leading up to each failure."""
    labeled_df = labels.with_horizon_label(load(spark, sf_dir, "training_set"))
    return labeled_df.select(*KEYS, "failure", "horizon_label")


def backfill_across_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each missing feature in the training set from the columns to its right."""
    return reshape.fill_from_right(
        load(spark, sf_dir, "training_set").select(*KEYS, *FEATURES), FEATURES
    )
