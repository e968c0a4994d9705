"""Incremental interval join of failures to their preceding errors, where either side may arrive first."""

import math
from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, pmod
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from fleetwear.functions.time import DAY, HOUR, elapsed, period_number
from fleetwear.incremental.ledger import rows_per_day
from fleetwear.operators.sizing import tasks_for
from fleetwear.schemas import ERRORS, FAILURES, build_schema
from fleetwear.session import run_concurrently
from fleetwear.sources.stored import BatchLog

# Number of salt buckets for the errors of each machine and period. Failures are replicated only to non-empty buckets.
_PAIRING_TASKS = 32

_PAIRS_SCHEMA = build_schema(
    machineid=LongType(),
    failed_at=TimestampNTZType(),
    failure=StringType(),
    error_at=TimestampNTZType(),
    errorid=StringType(),
    lead_hours=DoubleType(),
)


class ErrorPairLog:
    """Append-only log of distinct pairs of a failure and an error on the same machine up to `lookback` before it."""

    def __init__(self, spark: SparkSession, path: str, lookback: timedelta = DAY):
        self.pairs = BatchLog(spark, f"{path}/pairs", _PAIRS_SCHEMA)
        self._logs = BatchLog(spark, f"{path}/errors", ERRORS), BatchLog(
            spark, f"{path}/failures", FAILURES
        )
        self._spark, self._within = spark, lookback

    def apply(self, batch: int, events: DataFrame) -> None:
        """Process the next batch of events with an `errorid` or a `failure`. Committed batches are skipped."""
        if self.pairs.has(batch):
            return
        if batch != self.pairs.next_batch():
            raise ValueError(
                f"the events before batch {batch} are needed, but are not stored; use a new folder"
            )
        error_days, failure_days = run_concurrently(
            self._spark,
            [partial(_append_new_events, log, batch, events) for log in self._logs],
        )
        lookback_days = math.ceil(self._within / DAY)
        day_ordinals = {
            day.toordinal() + offset
            for day in {*error_days, *failure_days}
            for offset in range(-lookback_days, lookback_days + 1)
        }
        days = {
            date.fromordinal(ordinal)
            for ordinal in day_ordinals
            if 1 <= ordinal <= date.max.toordinal()
        }
        errors, failures = (
            _union_with_history(log, batch, days, log.batch(batch))
            for log in self._logs
        )
        self.pairs.write(batch, self._new_pairs(errors, failures))

    def _new_pairs(self, errors: DataFrame, failures: DataFrame) -> DataFrame:
        """Return the pairs in which the failure or the error is new.

        Joining on machine and period limits each row's comparisons to two periods instead of the full history.
        """
        join_keys = ["machineid", "period", "salt"]
        num_partitions = tasks_for(errors.union(failures))
        salt = pmod(F.hash("error_at", "errorid"), lit(_PAIRING_TASKS))
        keyed_errors_df = errors.withColumnsRenamed(
            {"datetime": "error_at", "is_new": "new_error"}
        )
        keyed_errors_df = keyed_errors_df.withColumns(
            {"period": period_number("error_at", self._within), "salt": salt}
        )
        period = period_number("failed_at", self._within)
        lead_hours = elapsed("error_at", "failed_at", HOUR)
        return (
            failures.withColumnRenamed("datetime", "failed_at")
            .withColumn("period", explode(array(period - 1, period)))
            .join(
                keyed_errors_df.select(*join_keys).distinct().hint("merge"),
                ["machineid", "period"],
            )
            .repartition(num_partitions, *join_keys)
            .join(
                keyed_errors_df.repartition(num_partitions, *join_keys).hint("merge"),
                join_keys,
            )
            .filter(
                expr("is_new OR new_error")
                & (lead_hours > 0)
                & (lead_hours <= self._within / HOUR)
            )
            .withColumn("lead_hours", lead_hours)
        )


def _append_new_events(
    log: BatchLog, batch: int, events: DataFrame
) -> Collection[date]:
    """Deduplicate events against the log and append the new ones, dropping rows with nulls in the log's columns.

    Returns the dates of all valid incoming events, including duplicates.
    """
    incoming_df = events.select(*log.schema.names).dropna()
    days = rows_per_day(incoming_df)
    # groupBy collapses a hot key's duplicates before the shuffle, whereas an anti-join would send them all to one task.
    deduplicated_df = (
        _union_with_history(log, batch, days, incoming_df)
        .groupBy(*log.schema.names)
        .agg(F.min("is_new").alias("is_new"))
    )
    log.write(batch, deduplicated_df.filter("is_new"))
    return days


def _union_with_history(
    log: BatchLog, batch: int, days: Collection[date], new_df: DataFrame
) -> DataFrame:
    history_df = log.read(days, through=batch - 1).withColumn("is_new", lit(False))
    return history_df.unionByName(new_df.withColumn("is_new", lit(True)))
