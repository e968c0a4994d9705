"""Resumable month-by-month backfill of the feature table, so that a long history can be built over several runs."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from fleetwear.features.events import AGE_CUTOFF
from fleetwear.features.table import build_features, first_reading_needed
from fleetwear.functions.time import BIN_WIDTH, Time, as_datetime, in_range, month_start
from fleetwear.operators.ticks import TickAxis
from fleetwear.schemas import ERROR_FEATURES, FEATURE_TABLE
from fleetwear.session import run_concurrently
from fleetwear.sources import filesystem
from fleetwear.sources.scratch import materialize
from fleetwear.sources.tables import small_table

MAX_CONCURRENT_MONTHS = 4


class FeatureBackfill:
    """A persisted feature table partitioned by the calendar month of `datetime`.

    A month is marked finished only after all its rows are written. Windows and ages look back across month
    boundaries, so the union of all months equals the full feature table. A month must be rebuilt if its inputs
    have received new data since it was written.
    """

    def __init__(self, spark: SparkSession, path: str, age_cutoff: Time = AGE_CUTOFF):
        self._spark = spark
        self._path = path
        self._age_cutoff = age_cutoff

    def finished_months(self) -> list[date]:
        """Return the first day of each fully written month."""
        return [
            date.fromisoformat(month)
            for month in filesystem.list_finished_partitions(
                self._spark, self._path, "month"
            )
        ]

    def run(
        self,
        telemetry: DataFrame,
        errors: DataFrame,
        maintenance: DataFrame,
        machines: DataFrame,
        redo: Collection[date] = (),
        max_months: int | None = None,
    ) -> list[date]:
        """Build the unfinished months and those in `redo`, oldest first, and return the months built.

        `max_months` limits the number of months per run; the next run resumes from there.
        """
        axis = TickAxis.of(telemetry)
        months = {
            month
            for (month,) in axis.ticks.select(month_start("bin")).distinct().collect()
        }
        pending = sorted(
            months - set(self.finished_months()) | {day.replace(day=1) for day in redo}
        )[:max_months]
        if not pending:
            return []
        # Partition the readings by month in a single scan to avoid a full scan for every month.
        required_readings = telemetry.filter(
            in_range(
                "datetime",
                first_reading_needed(axis, pending[0]),
                _last_bin(pending[-1]),
            )
        )
        readings_by_month = materialize(
            required_readings.withColumn("month", month_start("datetime")), "month"
        )

        def build_month(month: date) -> None:
            lookback_month = first_reading_needed(axis, month).date().replace(day=1)
            readings = readings_by_month.filter(
                col("month").between(lookback_month, month)
            )
            period = month, _last_bin(month)
            features = build_features(
                readings, errors, maintenance, machines, *period, axis, self._age_cutoff
            )
            features.write.parquet(self._folder(month), mode="overwrite")
            filesystem.mark_finished(self._spark, self._folder(month))

        run_concurrently(
            self._spark,
            [partial(build_month, month) for month in pending],
            at_once=MAX_CONCURRENT_MONTHS,
        )
        return pending

    def read(self) -> DataFrame:
        """Read the rows of all finished months."""
        partition_paths = [self._folder(month) for month in self.finished_months()]
        return (
            self._spark.read.parquet(*partition_paths)
            if partition_paths
            else small_table(self._spark, [], FEATURE_TABLE)
        )

    def _folder(self, month: date) -> str:
        return f"{self._path}/month={month}"


def _last_bin(month: date) -> datetime:
    return as_datetime((month + timedelta(days=31)).replace(day=1)) - BIN_WIDTH


def monthly_summary(features: DataFrame) -> DataFrame:
    """Return summary statistics per machine and month, for sanity-checking a backfill."""
    return features.groupBy(
        "machineid", month_start("datetime").alias("month_start")
    ).agg(
        count("*").alias("feature_rows"),
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
        avg("voltmean_24h").alias("mean_volt_24h"),
        F.sum(expr(" + ".join(ERROR_FEATURES))).alias("error_total"),
        F.max("comp1").alias("max_comp1"),
    )
