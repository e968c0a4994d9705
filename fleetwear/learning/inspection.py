"""Model inspection: feature importances, staged evaluation per boosting round and hyperparameter tuning."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, desc, expr, lit, row_number

from fleetwear.evaluation.metrics import Evaluation
from fleetwear.learning.classifier import (
    Boosting,
    FailureClassifier,
    detector_folder,
    labelled,
)
from fleetwear.learning.splits import TimeSplit
from fleetwear.operators.reshape import values_to_df
from fleetwear.schemas import NO_FAILURE
from fleetwear.session import run_concurrently
from fleetwear.sources.scratch import new_folder
from fleetwear.sources.tables import small_table

_NODES_SCHEMA = "detector int, tree int, node int, feature int, improvement double, prediction double"


def extract_tree_nodes(spark: SparkSession, classifier: FailureClassifier) -> DataFrame:
    """Return one row per tree node, with `feature` set to -1 for leaves.

    The classifier is saved first because PySpark exposes node data only in saved models.
    """
    path = new_folder(spark, "trees")
    classifier.save(spark, path)
    node_dfs = [
        spark.read.parquet(f"{detector_folder(path, detector_idx)}/data").selectExpr(
            str(detector_idx),
            "treeID",
            "nodeData.id",
            "nodeData.split.featureIndex",
            "nodeData.gain * nodeData.impurityStats[0]",
            "nodeData.prediction",
        )
        for detector_idx in range(len(classifier.detectors))
    ]
    return reduce(DataFrame.union, node_dfs, small_table(spark, [], _NODES_SCHEMA))


def compute_feature_importances(
    spark: SparkSession, classifier: FailureClassifier
) -> DataFrame:
    """Return each predictor's share of the total split gain across all detectors, and its rank.

    The gain of a categorical predictor is summed over its one-hot columns. Ties are broken by name.
    """
    predictor_col = lit(classifier.encoder.origins)[col("feature")].alias("predictor")
    splits_df = (
        extract_tree_nodes(spark, classifier)
        .where("feature >= 0")
        .select(predictor_col, "improvement")
    )
    importances_df = (
        splits_df.unionByName(
            values_to_df(spark, "predictor", classifier.encoder.predictors),
            allowMissingColumns=True,
        )
        .groupBy("predictor")
        .agg(F.sum("improvement").alias("gain"))
        .selectExpr(
            "predictor",
            "coalesce(try_divide(gain, sum(gain) OVER ()), 0D) AS importance",
        )
    )
    rank = row_number().over(Window.orderBy(desc("importance"), "predictor"))
    return importances_df.withColumn("importance_rank", rank)


def staged_confusion_counts(
    classifier: FailureClassifier, subsets: dict[str, DataFrame]
) -> DataFrame:
    """Count the labeled rows of each subset (`side`) by `failure` and `predicted_failure` after each `round_no`.

    All rounds are evaluated in a single pass. MLlib predicts each row's leaf index in every tree; tasks then
    accumulate the leaf values tree by tree and emit only aggregated counts.
    """
    tagged_dfs = [
        df.withColumn("_side", lit(subset_idx))
        for subset_idx, df in enumerate(subsets.values())
    ]
    leaves_df = _predict_leaf_indices(
        classifier,
        labelled(reduce(DataFrame.unionByName, tagged_dfs), classifier.components),
    )
    leaf_values = _extract_leaf_values(leaves_df.sparkSession, classifier)
    labels = classifier.labels
    output_labels = [NO_FAILURE, *classifier.detectors]
    counter = _make_confusion_counter(
        leaf_values,
        (classifier.settings.rounds, len(subsets), len(labels), len(output_labels)),
    )
    counts_df = leaves_df.mapInArrow(
        counter, "tree int, side int, actual int, named int, rows long"
    )
    return counts_df.select(
        lit(list(subsets))[col("side")].alias("side"),
        (col("tree") + 1).alias("round_no"),
        lit(labels)[col("actual")].alias("failure"),
        lit(output_labels)[col("named")].alias("predicted_failure"),
        "rows",
    )


def _predict_leaf_indices(classifier: FailureClassifier, df: DataFrame) -> DataFrame:
    """Return each row's subset index (`side`), label index (`actual`) and per-tree leaf indices for each detector."""
    df = classifier.encoder.with_vector(df)
    leaf_cols = []
    for idx, detector in enumerate(classifier.detectors.values()):
        disabled_outputs = dict.fromkeys(
            [detector.rawPredictionCol, detector.probabilityCol], ""
        )
        param_map = {
            **disabled_outputs,
            detector.predictionCol: f"_named{idx}",
            detector.leafCol: f"_leaves{idx}",
        }
        df = detector.transform(df, param_map)
        leaf_cols.append(
            vector_to_array(col(f"_leaves{idx}"), "float32").alias(f"leaves{idx}")
        )
    label_idx = array_position(lit(classifier.labels), col("failure")) - 1
    return df.select(col("_side").alias("side"), label_idx.alias("actual"), *leaf_cols)


def _make_confusion_counter(
    leaf_values: list[np.ndarray], shape: tuple[int, int, int, int]
) -> Callable:
    """Build a `mapInArrow` function that aggregates the output of `_predict_leaf_indices`.

    It counts rows by tree, subset, actual label and the label predicted by the ensemble up to that tree.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_ids, counts = np.arange(shape[0]), np.zeros(shape, np.int64)
        for batch in batches:
            # 'none' comes first with a margin of 0, so it is predicted unless a component has a positive margin.
            margins = [np.zeros((batch.num_rows, len(tree_ids)))]
            for idx, values in enumerate(leaf_values):
                leaf_indices = (
                    batch[f"leaves{idx}"]
                    .flatten()
                    .to_numpy()
                    .astype(int)
                    .reshape(-1, len(tree_ids))
                )
                margins.append(values[tree_ids, leaf_indices].cumsum(axis=1))
            subset_idx, label_idx = (
                batch[name].to_numpy()[:, None] for name in ("side", "actual")
            )
            flat_indices = np.ravel_multi_index(
                (tree_ids, subset_idx, label_idx, np.argmax(margins, axis=0)), shape
            )
            counts += np.bincount(flat_indices.ravel(), minlength=counts.size).reshape(
                shape
            )
        nonzero_indices = [axis.astype(np.int32) for axis in counts.nonzero()]
        yield pa.record_batch(
            [*nonzero_indices, counts[counts > 0]],
            ["tree", "side", "actual", "named", "rows"],
        )

    return count_partition


def _extract_leaf_values(
    spark: SparkSession, classifier: FailureClassifier
) -> list[np.ndarray]:
    """Return a tree-by-leaf matrix of margin contributions for each detector.

    MLlib indexes leaves from left to right, which matches node ID order, and does not apply the learning rate
    to the first tree.
    """
    leaves: pd.DataFrame = (
        extract_tree_nodes(spark, classifier)
        .where("feature < 0")
        .toPandas()
        .sort_values("node")
    )
    leaves["leaf"] = leaves.groupby(["detector", "tree"]).cumcount()
    leaves["value"] = leaves["prediction"] * np.where(
        leaves["tree"] == 0, 1.0, classifier.settings.rate
    )
    return [
        group.pivot(index="tree", columns="leaf", values="value").to_numpy()
        for _, group in leaves.groupby("detector")
    ]


def count_misclassified_by_round(
    classifier: FailureClassifier, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return total and misclassified row counts for train and test, with the model truncated at each `round_no`."""
    confusion_df = staged_confusion_counts(
        classifier, {"train": train_df, "test": test_df}
    )
    rounds_df = values_to_df(
        train_df.sparkSession, "round_no", range(1, classifier.settings.rounds + 1)
    )
    agg_exprs = [
        expr(f"sum(IF(side = '{subset}' AND {condition}, rows, 0)) AS {subset}_{name}")
        for name, condition in {
            "rows": "true",
            "wrong": "failure != predicted_failure",
        }.items()
        for subset in ("train", "test")
    ]
    return (
        confusion_df.unionByName(rounds_df, allowMissingColumns=True)
        .groupBy("round_no")
        .agg(*agg_exprs)
    )


def tune_hyperparameters(
    dataset: DataFrame,
    split: TimeSplit,
    depths: Sequence[int] = (2, 3, 4),
    round_counts: Sequence[int] = (50, 100),
    base_params: Boosting = Boosting(),
) -> DataFrame:
    """Grid-search tree depth and round count by macro recall on the split's test set, marking the best as `chosen`.

    Ties are broken by fewer rounds, then lower depth. A model with fewer rounds is a prefix of one with more,
    so each depth is fitted only once.
    """
    spark = dataset.sparkSession
    candidates = [
        replace(base_params, depth=depth, rounds=max(round_counts)) for depth in depths
    ]
    classifiers = FailureClassifier.fit_each(
        dataset.where(split.in_train()), candidates
    )

    def evaluate(classifier: FailureClassifier) -> DataFrame:
        staged_df = staged_confusion_counts(
            classifier, {"validation": dataset.where(split.in_test())}
        )
        return (
            staged_df.where(col("round_no").isin(*round_counts))
            .unionByName(
                values_to_df(spark, "round_no", round_counts), allowMissingColumns=True
            )
            .withColumns(
                {
                    "tree_depth": lit(classifier.settings.depth),
                    "round_count": col("round_no"),
                }
            )
        )

    confusion_df = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(evaluate, c) for c in classifiers]),
    )
    grid_cols = ["tree_depth", "round_count"]
    scores_df = (
        Evaluation(confusion_df, by=grid_cols, weight="rows")
        .class_metrics()
        .groupBy(*grid_cols)
        .agg(
            lit(sum(classifiers[0].train_rows.values()))
            .cast("long")
            .alias("train_rows"),
            F.sum("actual_rows").alias("validation_rows"),
            avg("recall").alias("macro_recall"),
        )
    )
    rank_window = Window.orderBy(desc("macro_recall"), "round_count", "tree_depth")
    return scores_df.withColumn("chosen", row_number().over(rank_window) == 1)
