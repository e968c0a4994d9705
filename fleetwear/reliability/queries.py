"""Reliability queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwear.reliability import lifetimes, precursors, rates
from fleetwear.sources.tables import load


def component_lifetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each installed component's lifetime and whether it ended in failure or replacement."""
    return lifetimes.compute_lifetimes(
        load(spark, sf_dir, "maintenance"), load(spark, sf_dir, "failures")
    )


def component_weibull_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per component, for use in setting replacement intervals."""
    return lifetimes.fit_weibull(component_lifetimes(spark, sf_dir))


def failure_rates_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failures per 1,000 monitored hours for each machine model and component."""
    return rates.failure_rates(
        *[load(spark, sf_dir, name) for name in ("telemetry", "failures", "machines")]
    )


def error_precursors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well each error code predicts each component's failure within 24 hours."""
    return precursors.compute_precursor_rates(
        load(spark, sf_dir, "error_log"), load(spark, sf_dir, "failures")
    )


def pre_failure_sensor_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly sensor averages over the 24 hours before a failure, per component."""
    return precursors.sensor_profile(
        load(spark, sf_dir, "telemetry"), load(spark, sf_dir, "failures")
    )
