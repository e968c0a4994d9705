"""Append-only feature rows, finalized by a watermark and computed from bounded state."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType

from fleetwear.features.events import AGE_CUTOFF
from fleetwear.features.table import build_features
from fleetwear.functions.time import BIN_WIDTH, SECOND, Time, timestamp_literal
from fleetwear.functions.values import nan_to_null
from fleetwear.incremental.feeds import ALLOWED_LATENESS, objection, split_feed
from fleetwear.operators.rolling import WINDOW_TICKS
from fleetwear.operators.ticks import TickAxis
from fleetwear.schemas import (
    COMPONENTS,
    FEED_TABLES,
    FEEDS,
    SENSORS,
    feature_schema,
    build_schema,
)
from fleetwear.session import run_concurrently
from fleetwear.sources.stored import BatchLog, Handover
from fleetwear.sources.tables import small_table

_FEED_SCHEMA = build_schema(
    FEEDS["telemetry"], errorid=StringType(), comp=StringType(), kind=StringType()
)
_QUARANTINE_SCHEMA = build_schema(
    build_schema(table_name=StringType()),
    FEEDS["telemetry"],
    code=StringType(),
    reason=StringType(),
)


@dataclass(frozen=True)
class _WatermarkState:
    """State carried between batches.

    `frontier` is the watermark: feature rows at or before it are final. `open_rows` holds the input rows still
    needed to compute later features.
    """

    frontier: datetime | None
    open_rows: DataFrame


class FinalFeatureLog:
    """Append-only log that emits the feature row at time T once ingestion time passes T + `allowed_lateness`.

    The watermark depends only on `arrived_at`, so one sender's clock skew cannot advance or delay another machine's
    rows. Rows rejected by `objection` are quarantined in `set_aside`. If batches are processed in arrival order, all
    other rows are on time, and the closed log equals the feature table built from them. Otherwise, rows that belong
    to an already finalized feature row are quarantined with the reason 'overtaken'.

    The state between batches holds only the inputs after the watermark, the 23 ticks before it, and each
    component's latest replacement. Batch IDs must be consecutive, starting at 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        machines: DataFrame,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
        age_cutoff: Time = AGE_CUTOFF,
    ):
        schema = feature_schema(machines.drop("machineid").schema)
        self.path = path
        self.set_aside = BatchLog(spark, f"{path}/set-aside", _QUARANTINE_SCHEMA)
        self._features = BatchLog(spark, f"{path}/features", schema)
        self._closing = BatchLog(spark, f"{path}/closing", schema)
        self._state = Handover(spark, f"{path}/state", _FEED_SCHEMA)
        self._spark = spark
        self._lateness = allowed_lateness
        self._build = partial(build_features, machines=machines, age_cutoff=age_cutoff)

    def read(self) -> DataFrame:
        """Return all finalized feature rows."""
        return self._features.read().unionByName(self._closing.read())

    def apply(self, batch: int, feed: DataFrame) -> None:
        """Process the next batch of the feed and append the newly finalized rows. Committed batches are skipped."""
        if self._features.has(batch):
            return
        if self._closing.has(0):
            raise ValueError(f"the log at {self.path} has been closed")
        prev_state = self.state_after(batch - 1)
        rejection_reason = coalesce(
            objection(self._lateness),
            when(_is_finalized(prev_state.frontier), "overtaken"),
        )
        input_df = prev_state.open_rows.unionByName(
            feed.filter(rejection_reason.isNull())
        )
        input_tables = split_feed(input_df)
        axis, batch_watermark = run_concurrently(
            self._spark,
            [partial(TickAxis.of, input_tables[0]), partial(self._overdue, feed)],
        )
        watermark = max(
            filter(None, [prev_state.frontier, batch_watermark]), default=None
        )
        write_jobs = [
            partial(
                self.set_aside.write,
                batch,
                _format_quarantined_rows(feed.withColumn("reason", rejection_reason)),
            ),
            partial(
                self._state.leave,
                batch,
                _prune_state_rows(input_df, axis, watermark),
                watermark and str(watermark),
            ),
        ]
        run_concurrently(self._spark, write_jobs)
        if watermark == prev_state.frontier:
            finalized_df = small_table(self._spark, [], self._features.schema)
        else:
            finalized_df = self._build(
                *input_tables,
                first=prev_state.frontier and prev_state.frontier + BIN_WIDTH,
                last=watermark,
                axis=axis,
            )
        self._features.write(batch, finalized_df)

    def close(self) -> None:
        """Mark the feed as complete and finalize all remaining rows. This operation is idempotent."""
        if not self._closing.has(0):
            state = self.state_after(self._features.next_batch() - 1)
            first_open_bin = state.frontier and state.frontier + BIN_WIDTH
            self._closing.write(
                0, self._build(*split_feed(state.open_rows), first=first_open_bin)
            )

    def state_after(self, batch: int) -> _WatermarkState:
        """Load the state saved by `batch`, which must be one of the two most recent batches."""
        if batch < 0:
            return _WatermarkState(None, small_table(self._spark, [], _FEED_SCHEMA))
        if not (saved_state := self._state.left_by(batch)):
            raise ValueError(f"the state of batch {batch} is needed, but is not stored")
        open_rows, watermark = saved_state
        return _WatermarkState(
            watermark and datetime.fromisoformat(watermark), open_rows
        )

    def _overdue(self, feed: DataFrame) -> datetime | None:
        """Return the batch's watermark: the latest bin end that future on-time arrivals cannot affect."""
        max_arrived_at = feed.agg(F.max("arrived_at")).first()[0]
        if max_arrived_at is None:
            return None
        cutoff = max_arrived_at - self._lateness - SECOND
        return cutoff - (cutoff - datetime.min) % BIN_WIDTH


def _format_quarantined_rows(validated_df: DataFrame) -> DataFrame:
    """Select the rows with a rejection `reason` and format them for troubleshooting clock and gateway issues."""
    table_name = coalesce(
        *[when(col("kind") == kind, name) for kind, name in FEED_TABLES.items()]
    )
    output_columns = {
        "table_name": table_name,
        "code": coalesce("errorid", "comp"),
        **{s: nan_to_null(s) for s in SENSORS},
    }
    return validated_df.filter("reason IS NOT NULL").withColumns(output_columns)


def _is_finalized(watermark: datetime | None) -> Column:
    """Return a predicate that is true for input rows belonging to a finalized feature row.

    The feature row at time T uses readings before T and replacements at or before T.
    """
    if watermark is None:
        return lit(False)
    event_time = col("datetime")
    cutoff = timestamp_literal(watermark)
    return when(col("kind") == "maintenance", event_time <= cutoff).otherwise(
        event_time < cutoff
    )


def _prune_state_rows(
    df: DataFrame, axis: TickAxis, watermark: datetime | None
) -> DataFrame:
    if watermark is None:
        return df
    is_finalized_replacement = (col("kind") == "maintenance") & _is_finalized(watermark)
    in_open_window = col("datetime") >= timestamp_literal(
        axis.step_back(watermark, WINDOW_TICKS - 1)
    )
    last_replacements_df = (
        df.filter(is_finalized_replacement & col("comp").isin(COMPONENTS))
        .groupBy("kind", "machineid", "comp")
        .agg(F.max("datetime").alias("datetime"))
    )
    return df.filter(in_open_window & ~is_finalized_replacement).unionByName(
        last_replacements_df, allowMissingColumns=True
    )
