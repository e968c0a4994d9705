"""Event log features: rolling error counts and component ages.

Codes must match exactly, duplicate rows are each counted, and rows with a null machine ID or timestamp are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lit, when

from fleetwear.features.sensors import first_non_null_aggs, resample_blocks
from fleetwear.functions.time import (
    BIN_WIDTH,
    DAY,
    Time,
    ceil_time,
    elapsed,
    timestamp_literal,
)
from fleetwear.functions.values import code_count_aggs, has_keys
from fleetwear.operators.rolling import (
    repartition_by_machine,
    repartition_readings,
    prepare_rolling_blocks,
    add_rolling_stats,
)
from fleetwear.operators.sizing import thin
from fleetwear.operators.ticks import TickAxis
from fleetwear.operators.timeline import forward_fill, repartition_by_block
from fleetwear.schemas import COMPONENTS, ERROR_CODES, ERROR_FEATURES, KEYS

# Ages are only reported after this time. Earlier replacements are still used to compute them.
AGE_CUTOFF = "2015-01-01"


def count_errors(errors: DataFrame) -> DataFrame:
    """Count errors per machine and timestamp, with one column per error code."""
    return (
        errors.filter(has_keys())
        .groupBy(*KEYS)
        .agg(*code_count_aggs("errorid", ERROR_CODES))
    )


def distinct_reading_times(telemetry: DataFrame) -> DataFrame:
    """Return the distinct (machine, timestamp) keys of the readings, regardless of sensor values."""
    return telemetry.filter(has_keys()).select(*KEYS).distinct()


def with_error_counts(df: DataFrame, errors: DataFrame) -> DataFrame:
    """Left join error counts on machine and exact timestamp, filling missing counts with zero."""
    return df.join(count_errors(errors), KEYS, "left").fillna(0, ERROR_CODES)


def union_with_error_counts(readings: DataFrame, errors: DataFrame) -> DataFrame:
    """Union readings with the output of `count_errors` so that they can share a shuffle."""
    return readings.unionByName(count_errors(errors), allowMissingColumns=True)


def aggregate_per_reading_time(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate `union_with_error_counts` output to one row per machine and reading time, with its error counts."""
    count_aggs = [expr(f"coalesce(sum({code}), 0) AS {code}") for code in ERROR_CODES]
    has_reading = expr(f"bool_or({ERROR_CODES[0]} IS NULL) AS was_read")
    return (
        df.groupBy(*KEYS)
        .agg(has_reading, *aggregates, *count_aggs)
        .filter("was_read")
        .drop("was_read")
    )


def rolling_error_counts(telemetry: DataFrame, errors: DataFrame) -> DataFrame:
    """Count errors per machine and bin over the earliest window of 24 consecutive ticks that ends in the bin."""
    axis = TickAxis.of(telemetry)
    reading_times, num_partitions = thin(telemetry.select(*KEYS))
    blocks = prepare_rolling_blocks(
        aggregate_per_reading_time(
            repartition_readings(
                union_with_error_counts(reading_times, errors), axis, num_partitions
            )
        ),
        axis,
        tasks=num_partitions,
    )
    complete_windows = add_rolling_stats(blocks, counts=ERROR_CODES).filter(
        col(ERROR_FEATURES[0]).isNotNull()
    )
    return resample_blocks(
        complete_windows, *first_non_null_aggs(ERROR_FEATURES, "tick")
    )


def get_last_replacements(telemetry: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Return each component's replacement count and latest replacement time at every reading or maintenance time."""
    replacement_counts = maintenance.groupBy(*KEYS).agg(
        *code_count_aggs("comp", COMPONENTS, "_count")
    )
    count_aggs = [
        expr(f"coalesce(sum({comp}_count), 0) AS {comp}_count") for comp in COMPONENTS
    ]
    events, num_partitions = thin(
        telemetry.select(*KEYS).unionByName(
            replacement_counts, allowMissingColumns=True
        ),
        *count_aggs,
    )
    timeline = (
        repartition_by_block(events, ["machineid"], num_partitions)
        .groupBy(*KEYS, "_block")
        .agg(*count_aggs)
    )
    replacement_times = {
        f"{comp}_at": when(col(f"{comp}_count") > 0, col("datetime"))
        for comp in COMPONENTS
    }
    return forward_fill(
        timeline.withColumns(replacement_times), ["machineid"], list(replacement_times)
    )


def compute_component_ages(
    telemetry: DataFrame, maintenance: DataFrame, cutoff: Time = AGE_CUTOFF
) -> DataFrame:
    """Return fractional days since each component was replaced, at every reading or maintenance time after `cutoff`.

    The age is 0 at the time of replacement, and null if the component has no prior replacement on that machine.
    """
    ages = [elapsed(f"{comp}_at", "datetime", DAY).alias(comp) for comp in COMPONENTS]
    return (
        get_last_replacements(telemetry, maintenance)
        .filter(_is_after_cutoff(cutoff))
        .select(*KEYS, *ages)
    )


def with_component_ages(
    bins: DataFrame,
    maintenance: DataFrame,
    cutoff: Time = AGE_CUTOFF,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add component ages as of the bin's end to one row per machine and 3-hour bin. Ages are null up to `cutoff`.

    A replacement logged at the same timestamp as a failure leaks the label as an age of 0;
    `fleetwear.profiling.audits.audit_label_leakage` measures how often this happens.

    Replacements are also pre-aggregated to one row per bin. This caps each machine at 16 rows per day regardless
    of log volume, so a window partitioned by machine is safe. The window needs a single shuffle, which `bins`
    skips if it has already been through `repartition_by_machine` with the same `num_partitions`.
    """
    latest_time_aggs = [
        F.max(when(col("comp") == comp, col("datetime"))).alias(comp)
        for comp in COMPONENTS
    ]
    replacements = (
        maintenance.filter(has_keys() & col("comp").isin(COMPONENTS))
        .groupBy("machineid", ceil_time("datetime", BIN_WIDTH).alias("known_at"))
        .agg(*latest_time_aggs)
        .withColumnRenamed("known_at", "datetime")
    )
    timeline = bins.withColumn("is_bin", lit(True)).unionByName(
        repartition_by_machine(replacements, num_partitions), allowMissingColumns=True
    )
    machine_window = Window.partitionBy("machineid").orderBy(
        "datetime", asc_nulls_first("is_bin")
    )
    running_window = machine_window.rowsBetween(Window.unboundedPreceding, 0)
    ages = {
        comp: when(
            _is_after_cutoff(cutoff),
            elapsed(F.max(comp).over(running_window), "datetime", DAY),
        )
        for comp in COMPONENTS
    }
    return timeline.withColumns(ages).filter("is_bin").drop("is_bin")


def _is_after_cutoff(cutoff: Time) -> Column:
    return col("datetime") > timestamp_literal(cutoff)
