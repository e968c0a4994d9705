"""The fleet's time axis: the distinct timestamps at which any machine reported, numbered as ticks.

Rolling features are measured in ticks, not hours. A tick that one machine misses leaves a gap in that machine's
windows, whereas an hour that the whole fleet misses is not a tick and leaves no gap.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number

from fleetwear.functions.time import bin_end, timestamp_literal
from fleetwear.functions.values import has_keys
from fleetwear.sources.scratch import materialize

# Broadcast threshold: eleven years of hourly ticks, or about 3 MB. A longer axis uses a shuffle join.
BROADCAST_TICKS = 100_000


@dataclass(frozen=True)
class TickAxis:
    """`ticks` maps each `datetime` to its 0-based `tick`, its 3-hour `bin` and the bin's first tick, `bin_tick`."""

    ticks: DataFrame
    size: int
    is_small: bool

    @classmethod
    def of(
        cls, readings: DataFrame, broadcast_limit: int = BROADCAST_TICKS
    ) -> "TickAxis":
        """Build the axis from the readings that have both key columns set."""
        return cls.of_times(readings.filter(has_keys()), broadcast_limit)

    @classmethod
    def of_times(
        cls, df: DataFrame, broadcast_limit: int = BROADCAST_TICKS
    ) -> "TickAxis":
        """Build the axis from the non-null values of the `datetime` column."""
        ticks = materialize(_assign_ticks(df.select("datetime").dropna().distinct()))
        size = ticks.count()
        return cls(ticks, size, size <= broadcast_limit)

    def hint(self, per_tick_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with a few rows per tick, if the axis is small."""
        return broadcast(per_tick_df) if self.is_small else per_tick_df

    def locate(self, df: DataFrame) -> DataFrame:
        """Join the axis columns on `datetime`, dropping rows whose timestamp is not a tick."""
        return df.join(self.hint(self.ticks), "datetime")

    def step_back(self, time: datetime, num_ticks: int) -> datetime:
        """Return the earliest of the `num_ticks` ticks preceding `time`, or `time` itself if there are none."""
        earlier_ticks = self.ticks.filter(col("datetime") < timestamp_literal(time))
        return (
            earlier_ticks.orderBy(desc("datetime"))
            .limit(num_ticks)
            .agg(F.min("datetime"))
            .first()[0]
            or time
        )


def _assign_ticks(distinct_times: DataFrame) -> DataFrame:
    """Number the timestamps bin by bin. Only the bin counts (eight per day) go through a single partition."""
    binned_times = distinct_times.withColumn("bin", bin_end("datetime"))
    bin_offset = F.sum("count").over(Window.orderBy("bin")) - col("count")
    bins = (
        binned_times.groupBy("bin").count().select("bin", bin_offset.alias("bin_tick"))
    )
    tick = (
        col("bin_tick")
        + row_number().over(Window.partitionBy("bin").orderBy("datetime"))
        - 1
    )
    return binned_times.join(bins, "bin").select(
        "datetime", tick.alias("tick"), "bin", "bin_tick"
    )
