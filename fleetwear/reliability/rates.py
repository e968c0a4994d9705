"""Failure rates by machine model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from fleetwear.functions.time import HOUR, period_number
from fleetwear.functions.values import has_keys, explode_rows
from fleetwear.operators.joins import look_up
from fleetwear.schemas import COMPONENTS, KEYS
from fleetwear.sources.scratch import materialize


def distinct_failures(failures: DataFrame) -> DataFrame:
    """Return failures of known components, deduplicated by machine, timestamp and `comp`."""
    valid_failures = failures.filter(has_keys() & col("failure").isin(COMPONENTS))
    return valid_failures.select(*KEYS, col("failure").alias("comp")).distinct()


def failure_rates(
    telemetry: DataFrame, failures: DataFrame, machines: DataFrame
) -> DataFrame:
    """Compute failures per 1,000 monitored hours for each model and component.

    A monitored hour is a clock hour in which a machine has a reading. A failure counts if it falls between the
    machine's first and last readings, inclusive. Machines missing from `machines` are grouped under a null model.
    """
    exposure = (
        telemetry.filter(has_keys())
        .groupBy("machineid")
        .agg(
            count_distinct(period_number("datetime", HOUR)).alias("hours"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
        )
    )
    exposure_with_model = materialize(
        exposure.join(machines.select("machineid", "model"), "machineid", "left")
    )
    monitored_failures = look_up(
        distinct_failures(failures), exposure_with_model, "machineid"
    ).filter("datetime BETWEEN first_at AND last_at")
    component_aggs = [
        {
            "comp": f"'{comp}'",
            "machine_count": "count(hours)",
            "monitored_hours": "sum(hours)",
            "failure_count": f"count_if(comp = '{comp}')",
        }
        for comp in COMPONENTS
    ]
    return (
        exposure_with_model.unionByName(
            monitored_failures.select("model", "comp"), allowMissingColumns=True
        )
        .groupBy("model")
        .agg(explode_rows(component_aggs))
        .withColumn("per_1000_hours", expr("1000 * failure_count / monitored_hours"))
    )
