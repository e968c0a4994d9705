"""Operator-facing evaluation of predictions: alarm episodes and warning lead times."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, expr, lit, when

from fleetwear.functions.time import BIN_WIDTH, DAY, HOUR, elapsed, period_number
from fleetwear.functions.values import has_keys, explode_rows
from fleetwear.operators.timeline import assign_overlapping_blocks
from fleetwear.schemas import COMPONENTS

_SERIES_KEYS = ["split", "machineid", "comp"]


def _build_event_timeline(predictions: DataFrame) -> DataFrame:
    """Return one row per split, machine, component and event time, flagged as `predicted`, `failed` or both."""
    event_specs = [
        {"comp": "predicted_failure", "is_prediction": "true"},
        {"comp": "failure", "is_prediction": "false"},
    ]
    is_component_event = col("predicted_failure").isin(COMPONENTS) | col(
        "failure"
    ).isin(COMPONENTS)
    return (
        predictions.filter(has_keys() & is_component_event)
        .select("split", "machineid", "datetime", explode_rows(event_specs))
        .filter(col("comp").isin(COMPONENTS))
        .groupBy(*_SERIES_KEYS, "datetime")
        .agg(
            bool_or("is_prediction").alias("predicted"),
            bool_or(~col("is_prediction")).alias("failed"),
        )
    )


def group_alarm_episodes(
    predictions: DataFrame,
    max_gap: timedelta = BIN_WIDTH,
    grace_period: timedelta = DAY,
) -> DataFrame:
    """Sessionize each component's predicted failures into episodes of alarms at most `max_gap` apart.

    `came_true` is set if the component failed from the episode's start through `grace_period` after its end.

    Events are pre-aggregated into time slots of width `max_gap`, which bounds the rows per series and day. This is
    safe because all alarms in a slot belong to one episode, and only the slot's first and last failures are needed.
    """
    if grace_period < max_gap:
        raise ValueError(
            "the grace period must not be shorter than the gap within an episode"
        )
    alarm_time, failure_time = (
        when(col(flag), col("datetime")) for flag in ("predicted", "failed")
    )
    slots = (
        _build_event_timeline(predictions)
        .groupBy(*_SERIES_KEYS, period_number("datetime", max_gap).alias("slot"))
        .agg(
            F.min(alarm_time).alias("first_alarm"),
            F.max(alarm_time).alias("last_alarm"),
            count(alarm_time).alias("alarms"),
            F.min(failure_time).alias("first_failure"),
            F.max(failure_time).alias("last_failure"),
        )
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    preceding_window = series_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = series_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_slot_failures = [
        when(col(name) >= col("first_alarm"), col(name))
        for name in ("first_failure", "last_failure")
    ]
    continues_episode = F.max("last_alarm").over(preceding_window) + lit(
        max_gap
    ) >= col("first_alarm")
    sessionized_slots = (
        slots.withColumn(
            "next_failure",
            coalesce(
                *same_slot_failures, F.min("first_failure").over(following_window)
            ),
        )
        .filter("alarms > 0")
        .withColumn("starts", when(continues_episode, 0).otherwise(1))
        .withColumn("episode", F.sum("starts").over(series_window.orderBy("slot")))
    )
    is_true_positive = F.min("next_failure") <= F.max("last_alarm") + lit(grace_period)
    return (
        sessionized_slots.groupBy(*_SERIES_KEYS, "episode")
        .agg(
            F.min("first_alarm").alias("started_at"),
            F.max("last_alarm").alias("ended_at"),
            F.sum("alarms").alias("point_count"),
            coalesce(is_true_positive, lit(False)).alias("came_true"),
        )
        .drop("episode")
    )


def compute_warning_lead_times(
    predictions: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Return each failure's warning count within `lookback` and the lead time of its earliest warning.

    A warning is a prediction that names the failed component. To avoid a range join, each failure emits markers
    at the start and end of its lookback period, which are sorted by time with the warnings. The difference in the
    running count between the markers is the warning count, and the next warning after the start is the earliest.
    """
    start_role, warning_role, end_role = range(3)
    marker_specs = [
        {
            "moment": "period_start",
            "role": f"{start_role}",
            "applies": "own AND failed",
        },
        {"moment": "datetime", "role": f"{warning_role}", "applies": "predicted"},
        {"moment": "datetime", "role": f"{end_role}", "applies": "own AND failed"},
    ]
    timeline = (
        assign_overlapping_blocks(_build_event_timeline(predictions), back=lookback)
        .withColumn("period_start", col("datetime") - lit(lookback))
        .select(*_SERIES_KEYS, "block", "datetime", explode_rows(marker_specs))
        .filter("applies")
    )
    warning_time = when(col("role") == warning_role, col("datetime"))
    block_window = Window.partitionBy(*_SERIES_KEYS, "block")
    window_columns = {
        "so_far": count(warning_time).over(block_window.orderBy("moment", "role")),
        "next_warning": F.min(warning_time).over(
            block_window.orderBy(desc("moment"), desc("role"))
        ),
    }
    return (
        timeline.withColumns(window_columns)
        .filter(col("role") != warning_role)
        .groupBy(
            "split", "machineid", "datetime", col("comp").alias("failure"), "block"
        )
        .agg(
            expr("max(so_far) - min(so_far) AS warning_count"),
            F.min("next_warning").alias("first_warning"),
        )
        .withColumn(
            "lead_hours",
            when(col("warning_count") > 0, elapsed("first_warning", "datetime", HOUR)),
        )
        .drop("block", "first_warning")
    )
