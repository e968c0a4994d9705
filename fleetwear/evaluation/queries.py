"""Evaluation queries over the `prediction_log` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from fleetwear.evaluation import alarms, comparison
from fleetwear.evaluation.metrics import Evaluation
from fleetwear.functions.time import to_calendar_date
from fleetwear.sources.tables import load


def _load_split_evaluation(spark: SparkSession, sf_dir: str) -> Evaluation:
    return Evaluation(load(spark, sf_dir, "prediction_log"))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows by actual and predicted label for each split."""
    return _load_split_evaluation(spark, sf_dir).confusion_matrix()


def class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return precision, recall and F1 per split and label."""
    return _load_split_evaluation(spark, sf_dir).class_metrics()


def accuracy_and_macro_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return accuracy and macro-averaged precision, recall and F1 per split."""
    return _load_split_evaluation(spark, sf_dir).accuracy_and_macro()


def one_vs_all_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pooled one-vs-all confusion counts, average accuracy and the micro-averaged score per split."""
    return _load_split_evaluation(spark, sf_dir).one_vs_all()


def kappa_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Cohen's kappa (chance-corrected accuracy) per split."""
    return _load_split_evaluation(spark, sf_dir).kappa()


def naive_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metrics for the majority-class and random-guess baselines."""
    return _load_split_evaluation(spark, sf_dir).baselines()


def evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all 23 metrics per split and label. See `evaluation_table` for the same values in a display layout."""
    return _load_split_evaluation(spark, sf_dir).report()


def evaluation_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 23 titled metric rows per split, with one column for each of the five labels."""
    return _load_split_evaluation(spark, sf_dir).report_table()


def recall_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one recall column per label, to check that model quality is stable across splits."""
    return _load_split_evaluation(spark, sf_dir).recall_table()


def weekly_metrics_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return precision and recall by week (starting Monday) and machine model, to find underperforming segments."""
    predictions = load(spark, sf_dir, "prediction_log").filter("datetime IS NOT NULL")
    weekly_predictions = predictions.withColumn(
        "week_start", trunc(to_calendar_date("datetime"), "week")
    )
    return (
        Evaluation(weekly_predictions, by=["split", "week_start", "model"])
        .class_metrics()
        .drop("f1")
    )


def compare_splits_on_shared_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the splits' models pairwise on the cases both scored, to show whether retraining helped."""
    return comparison.compare_splits(load(spark, sf_dir, "prediction_log"))


def alarm_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group predicted failures into alarm episodes and flag the true positives."""
    return alarms.group_alarm_episodes(load(spark, sf_dir, "prediction_log"))


def failure_warning_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lead time between each failure and the first warning for its component."""
    return alarms.compute_warning_lead_times(load(spark, sf_dir, "prediction_log"))
