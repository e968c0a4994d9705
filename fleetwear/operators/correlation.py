"""Pairwise Pearson correlations computed in a single scan, using the rows where both columns have a value."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_MOMENTS_SCHEMA = (
    "a long, b long, n long, co double, mean_a double, mean_b double, squares_a double, squares_b double, "
    "low_a double, low_b double, high_a double, high_b double"
)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_a`, `column_b`, `row_count` and `correlation` for each pair of columns.

    `column_a` precedes `column_b` in `columns`. Nulls and NaNs are ignored. The correlation is null if either
    column is constant over the pair's rows.

    Spark's `corr` would update one aggregate per pair for every row, and MLlib's correlation matrix does not
    support missing values. Instead, each task runs a few matrix products per batch and emits one row per pair.
    """
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    pair_window = "OVER (PARTITION BY a, b)"
    partial_moments = numeric_df.mapInArrow(
        _partition_moments, _PARTIAL_MOMENTS_SCHEMA
    ).selectExpr(
        "*",
        *[
            f"mean_{x} - try_divide(sum(n * mean_{x}) {pair_window}, sum(n) {pair_window}) AS off_{x}"
            for x in "ab"
        ],
    )
    all_pairs = df.sparkSession.range(1, len(columns), numPartitions=1).selectExpr(
        "explode(sequence(0L, id - 1)) AS a", "id AS b", "0L AS n"
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{x} + n * off_{x} * off_{x}))" for x in "ab"
    )
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    correlations = (
        partial_moments.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("row_count"),
            expr(
                f"IF({both_vary}, try_divide(sum(co + n * off_a * off_b), {denominator}), NULL)"
            ).alias("r"),
        )
    )
    column_names = lit(list(columns))
    return correlations.select(
        *[column_names[col(x).cast("int")].alias(f"column_{x}") for x in "ab"],
        "row_count",
        expr("IF(abs(r) > 1, signum(r), r)").alias("correlation"),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _batch_moments(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.triu_indices(len(total["n"]), 1)
        columns = {
            "a": a,
            "b": b,
            "n": total["n"][a, b].astype(np.int64),
            "co": total["co"][a, b],
        }
        for name in ("mean", "squares", "low", "high"):
            columns |= {f"{name}_a": total[name][a, b], f"{name}_b": total[name][b, a]}
        yield pa.RecordBatch.from_pydict(columns)


def _batch_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Return moment matrices where entry (i, j) describes column i over the rows in which i and j are both present."""
    valid_mask = ~np.isnan(values)
    weights = valid_mask.astype(float)
    column_means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        weights.sum(axis=1, keepdims=True), 1
    )
    centred = np.where(valid_mask, values - column_means, 0.0)
    n = weights @ weights.T
    offset = centred @ weights.T / np.maximum(n, 1)
    return {
        "n": n,
        "mean": column_means + offset,
        "squares": np.square(centred) @ weights.T - n * np.square(offset),
        "co": centred @ centred.T - n * offset * offset.T,
        "low": _pairwise_min(np.where(valid_mask, values, np.inf), valid_mask),
        "high": -_pairwise_min(np.where(valid_mask, -values, np.inf), valid_mask),
    }


def _pairwise_min(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return a matrix where entry (i, j) is the minimum of column i over the rows in which column j is present.

    This equals the column's overall minimum unless j is missing in that row, so only those pairs are recomputed.
    """
    minimums = np.repeat(values.min(axis=1, keepdims=True), len(values), axis=1)
    for other, column in np.argwhere(~valid_mask[:, values.argmin(axis=1)]):
        minimums[column, other] = values[column].min(
            where=valid_mask[other], initial=np.inf
        )
    return minimums


def _merge_moments(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge two sets of moments using the parallel algorithm of Chan, Golub and LeVeque."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_fraction = right["n"] / np.maximum(n, 1)
    weight = left["n"] * right_fraction
    return {
        "n": n,
        "mean": left["mean"] + delta * right_fraction,
        "squares": left["squares"] + right["squares"] + weight * np.square(delta),
        "co": left["co"] + right["co"] + weight * delta * delta.T,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }
