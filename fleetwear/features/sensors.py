"""Sensor statistics per 3-hour bin and over rolling windows.

Readings are first averaged per machine, timestamp and sensor, so every timestamp has equal weight regardless of
its number of readings. Hot machines, which report far more often than the rest, are pre-aggregated before the main
shuffle to limit skew. Rows with a null machine ID or timestamp are ignored, and NaN is treated as null.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, stddev_samp
from pyspark.sql.group import GroupedData

from fleetwear.functions.time import BIN_WIDTH, bin_end
from fleetwear.functions.values import first_present, nan_to_null, explode_rows
from fleetwear.operators.rolling import (
    WINDOW_TICKS,
    repartition_readings,
    prepare_rolling_blocks,
    lag_sql,
    add_rolling_stats,
)
from fleetwear.operators.sizing import per_instant, thin
from fleetwear.operators.ticks import TickAxis
from fleetwear.schemas import KEYS, SENSOR_FEATURES, SENSORS, STATS_24H, feature_names


def sensor_mean_aggs(sensors: Sequence[str] = SENSORS) -> list[Column]:
    """Return aggregate expressions for the mean of each sensor."""
    return [avg(nan_to_null(name)).alias(name) for name in sensors]


def average_per_timestamp(
    telemetry: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Average each sensor per machine and timestamp."""
    return per_instant(telemetry.select(*KEYS, *sensors), *sensor_mean_aggs(sensors))


def preaggregate_hot_machines(telemetry: DataFrame) -> tuple[DataFrame, int]:
    """Return the readings, with hot machines averaged per timestamp, and the number of partitions they need."""
    return thin(telemetry.select(*KEYS, *SENSORS), *sensor_mean_aggs())


def mean_and_stddev_aggs(
    columns: Sequence[str] = SENSORS, suffix: str = "3h"
) -> list[Column]:
    """Return aggregate expressions for the column means, followed by the sample standard deviations.

    The standard deviation is null for groups with fewer than two values.
    """
    means = [avg(name).alias(f"{name}mean_{suffix}") for name in columns]
    return means + [stddev_samp(name).alias(f"{name}sd_{suffix}") for name in columns]


def first_non_null_aggs(columns: Sequence[str], order_by: str) -> list[Column]:
    """Return aggregate expressions for the first non-null value of each column, selected independently."""
    return [first_present(name, order_by).alias(name) for name in columns]


def resample(df: DataFrame, width: timedelta = BIN_WIDTH) -> GroupedData:
    """Group by machine and bin [T - width, T), setting `datetime` to T. Expects one row per machine and timestamp.

    Repartitions first because a bin's few rows are in different partitions, so map-side aggregation would only
    widen the shuffled rows.
    """
    return (
        df.withColumn("datetime", bin_end("datetime", width))
        .repartition(*KEYS)
        .groupBy(*KEYS)
    )


def resample_blocks(rolling_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate rolling statistics per machine and bin. No shuffle is needed, as a bin never spans two blocks."""
    grouped = rolling_df.filter("own").groupBy(
        "machineid", "block", col("bin").alias("datetime")
    )
    return grouped.agg(*aggregates).drop("block")


def compute_stats_3h(telemetry: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each sensor per machine and bin."""
    return resample(average_per_timestamp(telemetry)).agg(*mean_and_stddev_aggs())


def get_first_values_per_bin(telemetry: DataFrame) -> DataFrame:
    """Return each sensor's first non-null value per machine and bin."""
    averaged_df = average_per_timestamp(telemetry).withColumn(
        "read_at", col("datetime")
    )
    return resample(averaged_df).agg(*first_non_null_aggs(SENSORS, "read_at"))


def _partition_into_blocks(
    telemetry: DataFrame, history: int = WINDOW_TICKS - 1
) -> DataFrame:
    axis = TickAxis.of(telemetry)
    readings_df, num_partitions = preaggregate_hot_machines(telemetry)
    averaged_df = (
        repartition_readings(readings_df, axis, num_partitions)
        .groupBy(*KEYS)
        .agg(*sensor_mean_aggs())
    )
    return prepare_rolling_blocks(averaged_df, axis, history, tasks=num_partitions)


def compute_rolling_stats(telemetry: DataFrame) -> DataFrame:
    """Compute each sensor's 24-tick rolling mean and sample standard deviation per machine and timestamp."""
    return (
        add_rolling_stats(_partition_into_blocks(telemetry), SENSORS)
        .filter("own")
        .select(*KEYS, *STATS_24H)
    )


def compute_stats_24h(telemetry: DataFrame) -> DataFrame:
    """Compute each sensor's rolling statistics for the first complete window that ends in each bin.

    Bins without a complete `volt` window are treated as warm-up and dropped.
    """
    bins_df = resample_blocks(
        add_rolling_stats(_partition_into_blocks(telemetry), SENSORS),
        *first_non_null_aggs(STATS_24H, "tick"),
    )
    return bins_df.filter(col("voltmean_24h").isNotNull())


def compute_bin_features(
    blocks_df: DataFrame, count_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the 16 sensor features and rolling sums of `count_columns` per bin from block-partitioned rows."""
    rolling_columns = STATS_24H + feature_names(list(count_columns), "count")
    return resample_blocks(
        add_rolling_stats(blocks_df, SENSORS, count_columns),
        *mean_and_stddev_aggs(),
        *first_non_null_aggs(rolling_columns, "tick"),
    )


def has_all_features(columns: Sequence[str] = SENSOR_FEATURES) -> Column:
    """Return a predicate that is true when all feature columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def build_sensor_features(
    telemetry: DataFrame, complete_only: bool = True
) -> DataFrame:
    """Build the 16 sensor features per machine and bin. The row at time T uses only readings before T."""
    bins_df = compute_bin_features(_partition_into_blocks(telemetry))
    return bins_df.filter(has_all_features()) if complete_only else bins_df


def detect_anomalies(
    telemetry: DataFrame, threshold: float = 4.0, min_stddev: float = 1e-6
) -> DataFrame:
    """Return readings more than `threshold` standard deviations from the mean of the previous 24 ticks.

    A baseline requires all 24 values and is skipped if the sensor was stuck (standard deviation below `min_stddev`).
    """
    rolling_df = add_rolling_stats(
        _partition_into_blocks(telemetry, history=WINDOW_TICKS), SENSORS
    )
    baseline_exprs = [f"{lag_sql(name, 1)} AS {name}" for name in STATS_24H]
    has_baseline_expr = f"own AND {lag_sql('tick', 1)} = tick - 1 AS has_baseline"
    unpivot_exprs = [
        {
            "sensor": f"'{name}'",
            "reading": name,
            "baseline_mean": f"{name}mean_24h",
            "baseline_sd": f"{name}sd_24h",
        }
        for name in SENSORS
    ]
    return (
        rolling_df.selectExpr(*KEYS, *SENSORS, *baseline_exprs, has_baseline_expr)
        .filter("has_baseline")
        .select(*KEYS, explode_rows(unpivot_exprs))
        .withColumn("z_score", expr("try_divide(reading - baseline_mean, baseline_sd)"))
        .filter((col("baseline_sd") >= min_stddev) & (F.abs("z_score") > threshold))
    )
