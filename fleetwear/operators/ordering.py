"""Row numbers and running totals that avoid moving a whole table or group into a single partition.

Rows are range-partitioned by the sort key. Each partition is processed independently and then offset by the
total of the preceding partitions. Spark picks range boundaries by sampling, so the partitioned data is
checkpointed to ensure that a retried task sees the same partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetwear.operators.joins import broadcast_if_small, shuffle_partitions
from fleetwear.sources.scratch import checkpoint

# Groups known to have at most this many rows are sorted in a single task.
MAX_SMALL_GROUP_ROWS = 1_000_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Each task shuffles only its top row per key."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    )
    return df.withColumn("_recency", row_number).filter("_recency = 1").drop("_recency")


def sort_and_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort the rows, prepend a 1-based row number and append the range partition id as `_range`."""
    # Break ties by input position so that a long run of equal sort keys can be split across partitions.
    sorted_df = df.withColumn("_arrival", monotonically_increasing_id()).orderBy(
        *order_by, "_arrival"
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    partitioned_df = checkpoint(sorted_df.withColumns(position_cols).drop("_arrival"))
    cumulative_rows = F.sum("_rows").over(Window.orderBy("_range"))
    partition_offsets = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select("_range", (cumulative_rows - col("_last_id")).alias("_shift"))
    )
    row_number = (col("_id") + col("_shift")).alias(output_col)
    offsets = broadcast_if_small(partition_offsets, shuffle_partitions(df))
    return partitioned_df.join(offsets, "_range").select(
        row_number, *df.columns, "_range"
    )


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    totals: Mapping[str, str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add cumulative sums per group, including the current row. `order_by` must be unique within a group.

    `totals` maps each output column to the column it sums. Pass `max_group_size`, if known, to skip range
    partitioning when all groups are small.
    """
    if max_group_size is not None and max_group_size <= MAX_SMALL_GROUP_ROWS:
        running_window = (
            Window.partitionBy(*by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: F.sum(source).over(running_window)
                for name, source in totals.items()
            }
        )

    partitioned_df = checkpoint(
        df.repartitionByRange(*by, order_by).withColumn("_range", spark_partition_id())
    )
    range_keys = [*by, "_range"]
    prior_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[F.sum(source).alias(name) for name, source in totals.items()])
        .select(
            *range_keys,
            *[
                coalesce(F.sum(name).over(prior_ranges), lit(0)).alias(name)
                for name in totals
            ],
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(source).over(running_window)
        for name, source in totals.items()
    }
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumns(running_totals)
        .drop("_range")
    )
