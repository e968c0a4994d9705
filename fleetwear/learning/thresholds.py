"""Precision and recall by probability threshold, for choosing an alarm threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, posexplode, sequence

from fleetwear.functions.values import safe_divide
from fleetwear.learning.classifier import FailureClassifier, labelled
from fleetwear.operators.reshape import values_to_df


def compute_threshold_curve(
    classifier: FailureClassifier, test_df: DataFrame
) -> DataFrame:
    """Return true and false positive counts, precision and recall per `comp` and `threshold_pct` from 0 to 100.

    A labeled row is predicted positive when its probability for the component is at least the threshold. Rows are
    scored once and bucketed by the highest threshold they meet, so the cumulative sums run only over bucket counts.
    """
    scored_df = classifier.score(
        labelled(test_df, classifier.components), "probabilities"
    )
    probabilities_df = scored_df.select(
        "failure", posexplode("probabilities").alias("label_no", "chance")
    ).filter("label_no > 0")
    rounded_pct = F.round(100 * col("chance")).cast("int")
    bucketed_df = probabilities_df.select(
        lit(classifier.labels)[col("label_no")].alias("comp"),
        (rounded_pct - (col("chance") < rounded_pct / 100).cast("int")).alias(
            "threshold_pct"
        ),
        "failure",
    )
    components_df = values_to_df(test_df.sparkSession, "comp", classifier.components)
    thresholds_df = components_df.withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(100)))
    )
    counts_df = (
        bucketed_df.unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("comp", "threshold_pct")
        .agg(
            expr("count_if(failure = comp) AS failed"),
            expr("count_if(failure != comp) AS sound"),
        )
    )
    component_window = Window.partitionBy("comp")
    cumulative_window = component_window.orderBy(desc("threshold_pct"))
    curve_df = counts_df.select(
        "comp",
        "threshold_pct",
        F.sum("failed").over(component_window).alias("failure_rows"),
        F.sum("sound").over(component_window).alias("other_rows"),
        F.sum("failed").over(cumulative_window).alias("caught_rows"),
        F.sum("sound").over(cumulative_window).alias("false_alarms"),
    )
    metrics = {
        "precision": safe_divide("caught_rows", "alarms"),
        "recall": safe_divide("caught_rows", "failure_rows"),
    }
    return (
        curve_df.withColumn("alarms", expr("caught_rows + false_alarms"))
        .withColumns(metrics)
        .drop("alarms")
    )
