"""Pairwise comparison of the splits' models on the cases that both scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from fleetwear.functions.values import has_keys
from fleetwear.schemas import KEYS, LABELS


def compare_splits(predictions: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Count the shared cases that both, one or neither split predicted correctly, per split pair and actual label.

    A case is a distinct (machine, time, label). It has one result per split, which is correct if any of that
    split's rows for the case is correct. Cases with identical results are pre-aggregated, so split pairs are
    generated for a few distinct patterns rather than for every case.
    """
    case_keys = [*KEYS, "label"]
    case_results = (
        predictions.filter(has_keys() & col("failure").isin(*labels))
        .groupBy(*KEYS, col("failure").alias("label"), "split")
        .agg(
            bool_or(col("predicted_failure").eqNullSafe(col("failure"))).alias(
                "is_right"
            )
        )
    )
    pattern_counts = (
        case_results.groupBy(*case_keys)
        .agg(sort_array(collect_list(struct("split", "is_right"))).alias("verdicts"))
        .groupBy("label", "verdicts")
        .agg(count("*").alias("cases"))
    )
    split_pairs = pattern_counts.withColumn("a", explode("verdicts")).withColumn(
        "b", explode("verdicts")
    )
    count_conditions = {
        "shared_cases": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    return (
        split_pairs.filter("a.split < b.split")
        .groupBy(
            col("a.split").alias("split_a"), col("b.split").alias("split_b"), "label"
        )
        .agg(
            *[
                expr(f"sum(IF({condition}, cases, 0))").alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
