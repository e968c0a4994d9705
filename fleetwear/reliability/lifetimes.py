"""Component lifetimes and Weibull survival model fitting."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    least,
    lit,
    log,
    map_from_arrays,
    when,
)

from fleetwear.functions.time import DAY, elapsed
from fleetwear.functions.values import has_keys
from fleetwear.operators.timeline import backward_fill
from fleetwear.schemas import COMPONENTS, KEYS
from fleetwear.sources.scratch import cached
from fleetwear.sources.tables import small_table

COMPONENT_KEYS = ["machineid", "comp"]

_WEIBULL_FIT_SCHEMA = "comp string, failed_lives long, censored_lives long, weibull_shape double, weibull_scale double"
_MAX_ITERATIONS = 200


def component_events(maintenance: DataFrame, failures: DataFrame) -> DataFrame:
    """Union the maintenance and failure logs, copying each event's timestamp to `replaced_at` or `failed_at`."""
    replacement_events = maintenance.selectExpr(
        *KEYS, "comp", "datetime AS replaced_at"
    )
    failure_events = failures.selectExpr(
        *KEYS, "failure AS comp", "datetime AS failed_at"
    )
    return replacement_events.unionByName(
        failure_events, allowMissingColumns=True
    ).filter(has_keys() & col("comp").isin(COMPONENTS))


def component_timeline(maintenance: DataFrame, failures: DataFrame) -> DataFrame:
    """Aggregate `component_events` to one row per machine, component and timestamp."""
    grouped_events = component_events(maintenance, failures).groupBy(
        *COMPONENT_KEYS, "datetime"
    )
    return grouped_events.agg(
        F.max("replaced_at").alias("replaced_at"), F.max("failed_at").alias("failed_at")
    )


def compute_lifetimes(maintenance: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one row per component installation, with its lifetime and outcome.

    The outcome is 'failed' or 'replaced', whichever happens first, or 'open' if neither has happened. A failure
    must be strictly after the installation, and takes precedence over a replacement with the same timestamp.
    """
    timeline = component_timeline(maintenance, failures).withColumn(
        "installed_at", col("replaced_at")
    )
    with_next_events = backward_fill(
        timeline, COMPONENT_KEYS, ["replaced_at", "failed_at"], strict=True
    )
    ended_at = least("replaced_at", "failed_at")
    outcome = (
        when(ended_at.isNull(), "open")
        .when(ended_at == col("failed_at"), "failed")
        .otherwise("replaced")
    )
    return with_next_events.filter("installed_at IS NOT NULL").select(
        *COMPONENT_KEYS,
        "installed_at",
        ended_at.alias("ended_at"),
        outcome.alias("outcome"),
        elapsed("installed_at", ended_at, DAY).alias("life_days"),
    )


@dataclass
class _WeibullShapeSolver:
    """Newton solver for the Weibull shape that falls back to bisection when a step leaves the current bracket.

    With the scale profiled out, the gradient of the negative log-likelihood is strictly increasing in the shape,
    so its root is unique. Lifetimes are normalized as x = ln(lifetime / longest) so exp(shape * x) cannot overflow.
    """

    failed: int
    longest: float
    failed_mean: float
    shape: float = 1.0
    low: float = 0.0
    high: float = math.inf
    scale: float | None = None

    def step(self, sums: Row, tolerance: float) -> None:
        """Run one iteration from the sums of exp(shape * x) times 1, x and x squared. Set `scale` on convergence."""
        weighted_mean = sums.s1 / sums.s0
        gradient = weighted_mean - self.failed_mean - 1 / self.shape
        newton_step = gradient / (sums.s2 / sums.s0 - weighted_mean**2 + self.shape**-2)
        if min(abs(newton_step), self.high - self.low) <= tolerance * self.shape:
            self.scale = self.longest * (sums.s0 / self.failed) ** (1 / self.shape)
            return
        self.low, self.high = (
            (self.low, self.shape) if gradient > 0 else (self.shape, self.high)
        )
        next_shape = self.shape - newton_step
        self.shape = (
            next_shape
            if self.low < next_shape < self.high
            else (self.low + self.high) / 2
        )


def fit_weibull(lifetimes: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Fit a maximum-likelihood Weibull shape and scale (in days) per component to `compute_lifetimes` output.

    Lifetimes ending in replacement are right-censored and open ones are excluded. The parameters are null unless
    the component has at least two distinct times to failure. Each iteration runs a single distributed aggregation
    shared by all components.
    """
    lifetime_counts = (
        lifetimes.filter("life_days IS NOT NULL")
        .groupBy("comp", "life_days")
        .agg(
            count("*").alias("lives"),
            count_if(col("outcome") == "failed").alias("failed"),
        )
    )
    with cached(lifetime_counts):
        totals = {
            row.comp: row
            for row in _aggregate_lifetime_totals(lifetime_counts).collect()
        }
        solvers = {
            comp: _WeibullShapeSolver(
                row.failed, row.longest, row.failed_log_mean - math.log(row.longest)
            )
            for comp, row in totals.items()
            if row.failed_lengths >= 2
        }
        for _ in range(_MAX_ITERATIONS):
            unconverged = {
                comp: solver for comp, solver in solvers.items() if solver.scale is None
            }
            if not unconverged:
                break
            for sums in _weighted_sums(lifetime_counts, unconverged).collect():
                unconverged[sums.comp].step(sums, tolerance)
        else:
            raise RuntimeError(
                f"the Weibull fit did not settle in {_MAX_ITERATIONS} steps"
            )

    def build_result_row(comp: str) -> tuple:
        counts = (
            (totals[comp].failed, totals[comp].censored) if comp in totals else (0, 0)
        )
        params = (
            (solvers[comp].shape, solvers[comp].scale)
            if comp in solvers
            else (None, None)
        )
        return comp, *counts, *params

    return small_table(
        lifetimes.sparkSession,
        [build_result_row(comp) for comp in COMPONENTS],
        _WEIBULL_FIT_SCHEMA,
    )


def _aggregate_lifetime_totals(lifetime_counts: DataFrame) -> DataFrame:
    return lifetime_counts.groupBy("comp").agg(
        expr("sum(failed) AS failed"),
        expr("sum(lives - failed) AS censored"),
        expr("count_if(failed > 0) AS failed_lengths"),
        expr("max(life_days) AS longest"),
        expr("try_divide(sum(failed * ln(life_days)), sum(failed)) AS failed_log_mean"),
    )


def _weighted_sums(
    lifetime_counts: DataFrame, solvers: dict[str, _WeibullShapeSolver]
) -> DataFrame:
    def look_up_by_component(values: list[float]) -> Column:
        return map_from_arrays(lit(list(solvers)), lit(values))[col("comp")]

    x = log(
        col("life_days")
        / look_up_by_component([solver.longest for solver in solvers.values()])
    )
    weight = col("lives") * exp(
        look_up_by_component([solver.shape for solver in solvers.values()]) * x
    )
    return (
        lifetime_counts.filter(x.isNotNull())
        .groupBy("comp")
        .agg(
            F.sum(weight).alias("s0"),
            F.sum(weight * x).alias("s1"),
            F.sum(weight * x * x).alias("s2"),
        )
    )
