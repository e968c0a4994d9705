"""Data quality audits for what the feature job silently averages, drops or leaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from fleetwear.features.events import distinct_reading_times
from fleetwear.features.sensors import has_all_features, build_sensor_features
from fleetwear.functions.time import BIN_WIDTH, DAY, HOUR, bin_end, elapsed, floor_time
from fleetwear.functions.values import has_keys, nan_to_null
from fleetwear.operators.joins import look_up, prefilter
from fleetwear.operators.reshape import values_to_df
from fleetwear.operators.ticks import TickAxis
from fleetwear.operators.timeline import (
    forward_fill,
    assign_overlapping_blocks,
    following_window,
)
from fleetwear.reliability.lifetimes import COMPONENT_KEYS, component_timeline
from fleetwear.schemas import COMPONENTS, ERROR_CODES, KEYS, SENSORS, STATS_3H
from fleetwear.sources.scratch import materialize


def find_reading_gaps(telemetry: DataFrame) -> DataFrame:
    """Return the gaps between a machine's consecutive readings during which other machines reported."""
    reading_ticks = TickAxis.of(telemetry).locate(distinct_reading_times(telemetry))
    fill_input = reading_ticks.selectExpr(
        *KEYS, "tick", "datetime AS last_seen", "tick AS last_tick"
    )
    return (
        forward_fill(fill_input, ["machineid"], ["last_seen", "last_tick"], strict=True)
        .filter("tick - last_tick > 1")
        .select(
            "machineid",
            "last_seen",
            col("datetime").alias("next_seen"),
            expr("tick - last_tick - 1").alias("missed_ticks"),
            elapsed("last_seen", "datetime", HOUR).alias("gap_hours"),
        )
    )


def find_duplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Return duplicate (machine, timestamp) keys with their total and distinct row counts and each sensor's range."""
    reading_counts = (
        telemetry.filter(has_keys())
        .groupBy(*KEYS, *[nan_to_null(name).alias(name) for name in SENSORS])
        .count()
    )
    return (
        reading_counts.groupBy(*KEYS)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            *[(F.max(name) - F.min(name)).alias(f"{name}_spread") for name in SENSORS],
        )
        .filter("row_count > 1")
    )


def find_unusable_events(
    telemetry: DataFrame, errors: DataFrame, maintenance: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return the events that cannot contribute to a feature or label, each with the first applicable reason.

    'no_key' and 'unknown_code' apply to all three logs. A failure is 'off_grid' unless it falls on the end of
    a bin. 'no_reading' marks an error with no reading at its timestamp, or a failure with no reading in its bin.
    """

    def validate_events(
        events: DataFrame, table_name: str, code_col: str, valid_codes: list[str]
    ) -> DataFrame:
        is_valid_code = coalesce(col(code_col).isin(valid_codes), lit(False))
        reason = when(~has_keys(), "no_key").when(~is_valid_code, "unknown_code")
        return events.select(
            lit(table_name).alias("table_name"),
            *KEYS,
            col(code_col).alias("code"),
            reason.alias("reason"),
        )

    def find_invalid_or_unmatched(
        events: DataFrame, reading_keys: DataFrame
    ) -> DataFrame:
        valid_events = events.filter("reason IS NULL")
        event_keys = valid_events.select(*KEYS).distinct()
        unmatched_keys = event_keys.join(
            prefilter(reading_keys, event_keys, KEYS, sieve=True).distinct(),
            KEYS,
            "anti",
        )
        reasons = materialize(
            unmatched_keys.select(
                struct(*KEYS).alias("instant"), lit("no_reading").alias("reason")
            )
        )
        checked_events = look_up(
            valid_events.drop("reason").withColumn("instant", struct(*KEYS)),
            reasons,
            "instant",
        )
        return events.unionByName(checked_events.drop("instant")).filter(
            "reason IS NOT NULL"
        )

    off_grid = when(col("datetime") != floor_time("datetime", BIN_WIDTH), "off_grid")
    checked_failures = validate_events(
        failures, "failures", "failure", COMPONENTS
    ).withColumn("reason", coalesce("reason", off_grid))
    readings = telemetry.filter(has_keys()).select(*KEYS)
    return (
        validate_events(maintenance, "maintenance", "comp", COMPONENTS)
        .filter("reason IS NOT NULL")
        .unionByName(
            find_invalid_or_unmatched(
                validate_events(errors, "error_log", "errorid", ERROR_CODES), readings
            )
        )
        .unionByName(
            find_invalid_or_unmatched(
                checked_failures, readings.withColumn("datetime", bin_end("datetime"))
            )
        )
    )


def audit_label_leakage(maintenance: DataFrame, failures: DataFrame) -> DataFrame:
    """Count each component's failures by how soon they are followed by a replacement.

    A replacement at the same timestamp (`same_instant`) leaks the label: the component's age is 0 in the labelled row.
    """
    days_to_replacement = elapsed(
        "failed_at", F.min("replaced_at").over(following_window(COMPONENT_KEYS)), DAY
    )
    replacement_delays = (
        assign_overlapping_blocks(component_timeline(maintenance, failures), ahead=DAY)
        .withColumn("wait", days_to_replacement)
        .filter("own AND failed_at IS NOT NULL")
        .unionByName(
            values_to_df(failures.sparkSession, "comp", COMPONENTS),
            allowMissingColumns=True,
        )
    )
    counts = replacement_delays.groupBy("comp").agg(
        expr("count(failed_at) AS failure_count"),
        expr("count_if(wait = 0) AS same_instant"),
        expr("count_if(wait > 0 AND wait <= 1) AS within_day"),
    )
    return counts.selectExpr(
        "*",
        "failure_count - same_instant - within_day AS later_or_never",
        "try_divide(same_instant, failure_count) AS leak_share",
    )


def compute_coverage(telemetry: DataFrame, failures: DataFrame) -> DataFrame:
    """Count each machine's bins, dropped bins by reason, feature rows, and total and labelled failure timestamps."""
    bins = build_sensor_features(telemetry, complete_only=False).select(
        *KEYS,
        has_all_features(STATS_3H).alias("has_stats"),
        has_all_features().alias("is_kept"),
    )
    failure_keys = (
        failures.filter(has_keys()).select(*KEYS, lit(True).alias("failed")).distinct()
    )
    return (
        bins.join(failure_keys, KEYS, "full")
        .groupBy("machineid")
        .agg(
            expr("count(has_stats) AS bin_count"),
            expr("count_if(NOT has_stats) AS short_bins"),
            expr("count_if(has_stats AND NOT is_kept) AS no_window_bins"),
            expr("count_if(is_kept) AS feature_rows"),
            expr("count(failed) AS failure_times"),
            expr("count_if(failed AND is_kept) AS labelled_times"),
        )
        .filter("bin_count > 0")
    )
