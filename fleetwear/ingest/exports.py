"""Table exports: a time range of a dataset as CSV, and globally sorted readings as Parquet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lpad

from fleetwear.functions.time import Time, in_range
from fleetwear.functions.values import nan_to_null
from fleetwear.operators.ordering import sort_and_number
from fleetwear.schemas import KEYS, SENSORS
from fleetwear.sources.scratch import store
from fleetwear.sources.tables import write_dataset

_RANGE_PARTITION_COLUMN = "part-range"


def export_period(dataset: DataFrame, path: str, start: Time, end: Time) -> None:
    """Write the rows from `start` to `end` inclusive as CSV, overwriting any output. Dates are treated as midnight."""
    write_dataset(dataset.filter(in_range("datetime", start, end)), path)


def export_sorted(telemetry: DataFrame, path: str) -> DataFrame:
    """Write and return all readings with a `row_no` ordered by machine, timestamp and sensor values, nulls last.

    Reading the Parquet files in path order yields the rows in sorted order. A machine with many rows is split
    across several files.
    """
    readings_df = telemetry.select(
        *KEYS, *[nan_to_null(name).alias(name) for name in SENSORS]
    )
    numbered_df = sort_and_number(
        readings_df, [asc_nulls_last(name) for name in readings_df.columns], "row_no"
    )
    partitioned_df = numbered_df.withColumn(
        _RANGE_PARTITION_COLUMN, range_partition_name(col("_range"))
    ).drop("_range")
    return store(
        partitioned_df.sortWithinPartitions(_RANGE_PARTITION_COLUMN, "row_no"),
        path,
        _RANGE_PARTITION_COLUMN,
    ).drop(_RANGE_PARTITION_COLUMN)


def range_partition_name(range_id: Column) -> Column:
    """Return the zero-padded partition directory name for a range.

    Spark pads its own part file numbers to only five digits, so larger numbers do not sort lexicographically.
    """
    return lpad(range_id.cast("string"), 10, "0")
