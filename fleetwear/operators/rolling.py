"""Trailing window aggregations over consecutive ticks, per machine.

Each machine's history is split into blocks of ticks, and each block also gets copies of the ticks just before it.
Windows are partitioned by machine and block, which bounds the partition size regardless of data skew. A 3-hour
bin always belongs to a single block, so aggregating the window results by bin needs no additional shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetwear.operators.ticks import TickAxis

# Rolling window length: one day of hourly readings.
WINDOW_TICKS = 24

# At this block size, about 1% of rows are duplicated into a second block.
BLOCK_TICKS = 2048

_BLOCK_WINDOW_SPEC = "PARTITION BY machineid, block ORDER BY tick"


def assign_blocks(
    df: DataFrame, lookback: int = WINDOW_TICKS - 1, block_ticks: int = BLOCK_TICKS
) -> DataFrame:
    """Replicate each row into every `block` that reads it, with `own` true in the block that owns it.

    Requires `tick` and `bin_tick` columns. A block owns the bins that start in it, and also reads the `lookback`
    ticks before them.
    """
    if lookback > block_ticks:
        raise ValueError(
            f"a block of {block_ticks} ticks is shorter than a history of {lookback}"
        )
    owner, current, overlap = (
        f"floor(({tick}) / {block_ticks})"
        for tick in ("bin_tick", "tick", f"tick + {lookback}")
    )
    block_ids = f"array_distinct(array({owner}, {current}, {overlap}))"
    return df.withColumn("block", expr(f"explode({block_ids})")).withColumn(
        "own", expr(f"block = {owner}")
    )


def repartition_readings(readings: DataFrame, axis: TickAxis, tasks: int) -> DataFrame:
    """Repartition pre-reduced readings so that aggregating by machine and time and joining the axis need no shuffle.

    A small axis bounds the number of timestamps per machine, so each machine's rows go to a single partition and
    no later step on them needs a shuffle.
    """
    return readings.repartition(tasks, "machineid" if axis.is_small else "datetime")


def repartition_by_machine(df: DataFrame, tasks: int | None) -> DataFrame:
    """Co-partition rows with readings already in `tasks` partitions by machine, so that their union needs no shuffle."""
    return df.repartition(tasks, "machineid") if tasks else df


def prepare_rolling_blocks(
    readings: DataFrame,
    axis: TickAxis,
    lookback: int = WINDOW_TICKS - 1,
    block_ticks: int = BLOCK_TICKS,
    tasks: int | None = None,
) -> DataFrame:
    """Add `tick`, `bin`, `block` and `own` for rolling windows. Expects one row per machine and timestamp."""
    return join_blocks(
        readings, assign_blocks(axis.ticks, lookback, block_ticks), axis, tasks
    )


def join_blocks(
    readings: DataFrame, blocks: DataFrame, axis: TickAxis, tasks: int | None = None
) -> DataFrame:
    """Like `prepare_rolling_blocks`, but for preassigned blocks. Repartitions into `tasks` if the axis is large."""
    joined_df = readings.join(
        axis.hint(blocks.select("datetime", "tick", "bin", "block", "own")), "datetime"
    )
    return (
        joined_df.repartition(tasks, "machineid", "block")
        if tasks and not axis.is_small
        else joined_df
    )


def lag_sql(expression: str, offset: int) -> str:
    """Return SQL that lags an expression by `offset` rows within a machine's block."""
    return f"lag({expression}, {offset}) OVER ({_BLOCK_WINDOW_SPEC})"


def add_rolling_stats(
    blocks: DataFrame,
    measures: Sequence[str] = (),
    counts: Sequence[str] = (),
    length: int = WINDOW_TICKS,
    suffix: str = "24h",
) -> DataFrame:
    """Add rolling statistics over each row's tick and the preceding `length - 1` ticks.

    Each measure gets a mean and a sample standard deviation, `<name>mean_<suffix>` and `<name>sd_<suffix>`, which
    are null unless it has a value at every tick in the window. Each integer count column gets a sum, `<name>count`,
    which is null unless the machine has a row at every tick in the window.

    Spark recomputes a sliding frame for every row, so this pools short windows into longer ones instead: by
    default six values, then four windows of six. That takes a third of the steps and is as accurate as a direct sum.
    """
    if length < 2:
        raise ValueError(f"a window needs at least two ticks, but got {length}")
    short_length = max(size for size in range(1, 7) if length % size == 0)

    # A rolling sum is the difference of two running totals. These are computed within the two pooling passes.
    totals = [
        f"sum({name}) OVER ({_BLOCK_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING) AS {name}_total"
        for name in counts
    ]
    sums = [
        f"{name}_total - {lag_sql(f'{name}_total - {name}', length - 1)} AS {name}_sum"
        for name in counts
    ]
    is_contiguous = f"tick - {lag_sql('tick', length - 1)} = {length - 1} AS unbroken"

    values = blocks.selectExpr("*", *[f"{name} AS {name}_mean" for name in measures])
    short_windows = _pool(
        values, measures, width=1, parts=short_length, alongside=totals
    )
    windows = _pool(
        short_windows,
        measures,
        width=short_length,
        parts=length // short_length,
        alongside=[is_contiguous, *sums],
    )
    stat_exprs = {
        **{f"{name}mean_{suffix}": f"{name}_mean" for name in measures},
        **{
            f"{name}sd_{suffix}": f"sqrt({name}_variance * {length} / {length - 1})"
            for name in measures
        },
        **{f"{name}count": f"double({name}_sum)" for name in counts},
    }
    masked_exprs = [
        f"IF(unbroken, {sql}, NULL) AS {name}" for name, sql in stat_exprs.items()
    ]
    return windows.selectExpr(*blocks.columns, *masked_exprs)


def _pool(
    windows: DataFrame,
    measures: Sequence[str],
    width: int,
    parts: int,
    alongside: list[str],
) -> DataFrame:
    """Extend each `<name>_mean` and `<name>_variance` from `width` rows to `width * parts` rows in one pass.

    The combined variance is the mean of the parts' variances plus the variance of their means. The means are
    expressed as offsets from the most recent one, so constant values give exactly 0. A null in any part gives null.
    """
    lags = range(width, width * parts, width)
    lag_exprs, pooled_cols = {}, {}
    for name in measures:
        mean, variance = f"{name}_mean", f"{name}_variance"
        offsets = {
            f"{name}_offset{lag}": f"{lag_sql(mean, lag)} - {mean}" for lag in lags
        }
        variances = {
            f"{variance}{lag}": lag_sql(variance, lag) for lag in lags if width > 1
        }
        lag_exprs |= offsets | variances

        shift = _divided_sum_sql(offsets, parts)
        between_var = f"{_divided_sum_sql([f'{offset} * {offset}' for offset in offsets], parts)} - {shift} * {shift}"
        within_var = _divided_sum_sql(
            [variance, *variances] if width > 1 else [], parts
        )
        pooled_cols |= {
            mean: expr(f"{mean} + {shift}"),
            variance: expr(f"{between_var} + {within_var}"),
        }
    aliased_exprs = [f"{sql} AS {name}" for name, sql in lag_exprs.items()]
    return windows.selectExpr("*", *aliased_exprs, *alongside).withColumns(pooled_cols)


def _divided_sum_sql(terms: Iterable[str], divisor: int) -> str:
    return f"(({' + '.join(terms) or '0D'}) / {divisor})"
