"""Failure precursors: error events and sensor trends in the day before a failure."""

from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from fleetwear.features.sensors import average_per_timestamp
from fleetwear.functions.time import DAY, HOUR, to_calendar_date, elapsed, period_number
from fleetwear.functions.values import has_keys, explode_rows
from fleetwear.operators.joins import prefilter
from fleetwear.operators.timeline import (
    assign_overlapping_blocks,
    following_window,
    preceding_window,
)
from fleetwear.reliability.rates import distinct_failures
from fleetwear.schemas import COMPONENTS, ERROR_CODES, KEYS, SENSORS


def compute_precursor_rates(
    errors: DataFrame, failures: DataFrame, horizon: timedelta = DAY
) -> DataFrame:
    """Count errors followed by a failure and failures preceded by an error, per error code and component.

    An error precedes a failure on the same machine if the failure is strictly later by at most `horizon`.
    Duplicate rows count once. Only the nearest event of each type matters, so no error-to-failure join is needed.
    """
    event_time = col("datetime")
    horizon_interval = lit(horizon)
    column_by_code = {
        **dict.fromkeys(ERROR_CODES, "errorid"),
        **dict.fromkeys(COMPONENTS, "failure"),
    }
    timeline = (
        errors.unionByName(failures, allowMissingColumns=True)
        .filter(has_keys())
        .groupBy(*KEYS)
        .agg(
            *[
                F.max(when(col(column) == code, event_time)).alias(code)
                for code, column in column_by_code.items()
            ]
        )
    )
    preceding = preceding_window(["machineid"], strict=True)
    following = following_window(["machineid"], strict=True)
    horizon_flags = {
        **{
            f"after_{code}": F.max(code).over(preceding)
            >= event_time - horizon_interval
            for code in ERROR_CODES
        },
        **{
            f"before_{comp}": F.min(comp).over(following)
            <= event_time + horizon_interval
            for comp in COMPONENTS
        },
    }
    pair_aggs = [
        {
            "errorid": f"'{code}'",
            "comp": f"'{comp}'",
            "error_count": f"count({code})",
            "errors_followed": f"count(IF(before_{comp}, {code}, NULL))",
            "failure_count": f"count({comp})",
            "failures_preceded": f"count(IF(after_{code}, {comp}, NULL))",
        }
        for code, comp in product(ERROR_CODES, COMPONENTS)
    ]
    counts = (
        assign_overlapping_blocks(timeline, horizon, horizon)
        .withColumns(horizon_flags)
        .filter("own")
        .agg(explode_rows(pair_aggs))
    )
    return counts.selectExpr(
        "*",
        "try_divide(errors_followed, error_count) AS followed_share",
        "try_divide(failures_preceded, failure_count) AS preceded_share",
    )


def sensor_profile(
    telemetry: DataFrame, failures: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Average each sensor by component and `hours_before` failure, rounded up to whole hours.

    The range join is binned on machine and clock hour, which keeps the rows per join key low and produces few
    candidate pairs outside the lookback window.
    """
    failed_at = col("failed_at")
    window_start = col("failed_at") - lit(lookback)
    failure_events = distinct_failures(failures).withColumnRenamed(
        "datetime", "failed_at"
    )
    lookback_days = failure_events.withColumn(
        "day",
        explode(
            sequence(
                unix_date(to_calendar_date(window_start)),
                unix_date(to_calendar_date(failed_at)),
            )
        ),
    )
    telemetry_with_day = telemetry.withColumn(
        "day", unix_date(to_calendar_date("datetime"))
    )
    candidate_readings = prefilter(
        telemetry_with_day, lookback_days, ["machineid", "day"], sieve=True
    )
    readings = average_per_timestamp(candidate_readings).withColumn(
        "hour", period_number("datetime", HOUR)
    )
    lookback_hours = failure_events.withColumn(
        "hour",
        explode(
            sequence(period_number(window_start, HOUR), period_number(failed_at, HOUR))
        ),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast `lookback_hours`.
    return (
        readings.join(lookback_hours.hint("merge"), ["machineid", "hour"])
        .filter((col("datetime") >= window_start) & (col("datetime") < failed_at))
        .groupBy(
            "comp",
            ceil(elapsed("datetime", failed_at, HOUR))
            .cast("int")
            .alias("hours_before"),
        )
        .agg(
            count("*").alias("pair_count"),
            *[avg(sensor).alias(sensor) for sensor in SENSORS],
        )
    )
