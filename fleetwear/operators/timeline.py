"""Lookback and lookahead operations over `datetime` that avoid sorting a key's whole history in one task.

Time is split into blocks, and windows are partitioned by key and block. Callers must first reduce their input to
one row per key and timestamp, so a block holds at most one row per second regardless of key skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc, coalesce, col, desc, explode, last, lit, sequence

from fleetwear.functions.time import period_number
from fleetwear.functions.values import first_present, last_present

BLOCK_DURATION = timedelta(days=14)


def repartition_by_block(
    df: DataFrame, by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add `_block` and repartition by key and block. Later fills reuse the partitioning if this column is kept."""
    return df.withColumn(
        "_block", period_number("datetime", BLOCK_DURATION)
    ).repartition(num_partitions, *by, "_block")


def forward_fill(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Fill each row with its key's latest non-null value at or before its timestamp, with no lookback limit.

    With `strict`, the row's own value is excluded. Applied to the union of two tables, this is an as-of join.
    """
    return _fill(df, by, columns, strict, from_past=True)


def backward_fill(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Fill each row with its key's earliest non-null value at or after its timestamp. See `forward_fill`."""
    return _fill(df, by, columns, strict, from_past=False)


def _fill(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    strict: bool,
    from_past: bool,
) -> DataFrame:
    """Fill within each block, falling back to the value carried over from earlier (or later) blocks."""
    if "_block" in df.columns:
        blocks = df.withColumnRenamed("_block", "block")
    else:
        blocks = df.withColumn("block", period_number("datetime", BLOCK_DURATION))
    boundary_agg = last_present if from_past else first_present
    cross_block_window = _directional_window(by, "block", from_past, strict=True)
    carryover_df = (
        blocks.groupBy(*by, "block")
        .agg(*[boundary_agg(name, "datetime").alias(name) for name in columns])
        .select(
            *by,
            "block",
            *[
                last(name, True).over(cross_block_window).alias(f"_{name}")
                for name in columns
            ],
        )
    )
    in_block_window = _directional_window([*by, "block"], "datetime", from_past, strict)
    filled_cols = {
        name: coalesce(last(name, True).over(in_block_window), f"_{name}")
        for name in columns
    }
    return (
        blocks.join(carryover_df, [*by, "block"], "left")
        .withColumns(filled_cols)
        .select(*df.drop("_block").columns)
    )


def assign_overlapping_blocks(
    df: DataFrame, back: timedelta = timedelta(0), ahead: timedelta = timedelta(0)
) -> DataFrame:
    """Assign rows to overlapping blocks so that each row's block holds all rows from `back` before to `ahead` after it.

    Rows near a boundary are copied into the adjacent block. Adds `block` and `own`, which is false for the copies.
    For a bounded time range this takes a single shuffle, whereas the fills need an aggregation and a join.
    """
    time = col("datetime")
    block_ids = sequence(
        period_number(time - lit(ahead), BLOCK_DURATION),
        period_number(time + lit(back), BLOCK_DURATION),
    )
    return df.withColumn("block", explode(block_ids)).withColumn(
        "own", col("block") == period_number(time, BLOCK_DURATION)
    )


def preceding_window(by: Sequence[str], strict: bool = False) -> WindowSpec:
    """Return a window over a key's earlier rows in the block, including the current row unless `strict`."""
    return _directional_window([*by, "block"], "datetime", True, strict)


def following_window(by: Sequence[str], strict: bool = False) -> WindowSpec:
    """Return a window over a key's later rows in the block, including the current row unless `strict`."""
    return _directional_window([*by, "block"], "datetime", False, strict)


def _directional_window(
    partition_by: Sequence[str], order_by: str, ascending: bool, strict: bool
) -> WindowSpec:
    # Spark updates a growing frame incrementally but recomputes a shrinking one, so lookaheads sort descending.
    window = Window.partitionBy(*partition_by).orderBy(
        asc(order_by) if ascending else desc(order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1 if strict else 0)
