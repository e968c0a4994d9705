"""Classification metrics from rows with an actual `failure` and a `predicted_failure`.

The input is scanned once, with partial aggregation before the shuffle. Everything else is computed from one row
per group and label. Labels must match exactly. A group's confusion matrix covers only rows where both values are
known labels; precision and recall also count rows outside the matrix as errors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, struct, when

from fleetwear.functions.values import explode_rows, safe_divide, to_sql_literals
from fleetwear.schemas import LABELS

# Display title for each metric, in report order.
METRIC_TITLES = {
    "accuracy": "accuracy",
    "precision": "precision",
    "recall": "recall",
    "f1": "F1",
    "macro_precision": "macro precision",
    "macro_recall": "macro recall",
    "macro_f1": "macro F1",
    "average_accuracy": "average accuracy",
    "micro_prf": "micro-averaged precision/recall/F1",
    "majority_accuracy": "majority class accuracy",
    "majority_recall": "majority class recall",
    "majority_precision": "majority class precision",
    "majority_f1": "majority class F1",
    "expected_accuracy": "expected accuracy",
    "kappa": "kappa",
    "random_accuracy": "random guess accuracy",
    "random_precision": "random guess precision",
    "random_recall": "random guess recall",
    "random_f1": "random guess F1",
    "weighted_accuracy": "random weighted guess accuracy",
    "weighted_precision": "random weighted guess precision",
    "weighted_recall": "random weighted guess recall",
    "weighted_f1": "random weighted guess F1",
}
BASELINE_METRICS = [
    name
    for name in METRIC_TITLES
    if name.startswith(("majority_", "random_", "weighted_"))
]
COUNT_COLUMNS = ["actual_rows", "predicted_rows", "correct_rows"]


def precision_and_recall() -> dict[str, Column]:
    """Return precision and recall expressions over a label's `COUNT_COLUMNS`; each is 0 if its denominator is 0."""
    return {
        "precision": safe_divide("correct_rows", "predicted_rows"),
        "recall": safe_divide("correct_rows", "actual_rows"),
    }


class Evaluation:
    """Classification metrics per group of predictions, such as per split.

    `weight` names a column holding the number of predictions each row represents. By default, each row counts once.
    """

    def __init__(
        self,
        predictions: DataFrame,
        by: Sequence[str] = ("split",),
        labels: Sequence[str] = LABELS,
        weight: str | None = None,
    ):
        self.by, self.labels = list(by), list(labels)
        self._places = {
            index: to_sql_literals([label])
            for index, label in enumerate(self.labels, 1)
        }
        # Encode each label as its 1-based index; unknown values and nulls map to 0.
        encoded_df = predictions.selectExpr(
            *self.by,
            f"coalesce(array_position(array({to_sql_literals(labels)}), failure), 0) AS actual",
            f"coalesce(array_position(array({to_sql_literals(labels)}), predicted_failure), 0) AS predicted",
            f"bigint({weight or 1}) AS weight",
        )
        self._groups = encoded_df.groupBy(*self.by)

    def confusion_matrix(self) -> DataFrame:
        """Return the `row_count` for every pair of `actual` and `predicted` labels, including zero counts."""
        cells = [
            {
                "actual": actual,
                "predicted": predicted,
                "row_count": _rows(f"actual = {i} AND predicted = {j}"),
            }
            for i, actual in self._places.items()
            for j, predicted in self._places.items()
        ]
        return self._groups.agg(explode_rows(cells))

    def _per_label(self) -> DataFrame:
        count_exprs = [
            {
                "label": label,
                "place": f"{index}",
                "actual_rows": _rows(f"actual = {index}"),
                "predicted_rows": _rows(f"predicted = {index}"),
                "correct_rows": _rows(f"actual = {index} AND predicted = {index}"),
                "matrix_actual": _rows(f"actual = {index} AND predicted > 0"),
                "matrix_predicted": _rows(f"actual > 0 AND predicted = {index}"),
            }
            for index, label in self._places.items()
        ]
        f1 = expr("try_divide(2 * precision * recall, precision + recall)")
        return (
            self._groups.agg(explode_rows(count_exprs))
            .withColumns(precision_and_recall())
            .withColumn("f1", f1)
        )

    def class_metrics(self) -> DataFrame:
        """Return per-label counts, precision and recall (0 for a zero denominator), and F1 (null if both are 0)."""
        return self._per_label().select(
            *self.by, "label", *COUNT_COLUMNS, "precision", "recall", "f1"
        )

    def _everything(self) -> DataFrame:
        """Return all metrics per group and label, with group-level metrics repeated on each row."""
        num_labels = len(self.labels)
        over_clause = f"OVER (PARTITION BY {', '.join(self.by) or 'true'})"
        totals = self._per_label().selectExpr(
            "*",
            f"sum(matrix_actual) {over_clause} AS matrix_rows",
            f"sum(correct_rows) {over_clause} AS tp",
            f"sum(matrix_actual - correct_rows) {over_clause} AS fn",
            f"sum(matrix_predicted - correct_rows) {over_clause} AS fp",
            f"avg(precision) {over_clause} AS macro_precision",
            f"avg(recall) {over_clause} AS macro_recall",
            f"IF(count(f1) {over_clause} = {num_labels}, avg(f1) {over_clause}, NULL) AS macro_f1",
            f"max_by(place, struct(matrix_actual, -place)) {over_clause} AS commonest",
        )
        proportions = totals.selectExpr(
            "*",
            f"{num_labels} * matrix_rows - tp - fn - fp AS tn",
            "try_divide(tp, matrix_rows) AS accuracy",
            "try_divide(matrix_actual, matrix_rows) AS p",
            "try_divide(matrix_predicted, matrix_rows) AS q",
            "CASE WHEN matrix_rows > 0 THEN IF(place = commonest, 1D, 0D) END AS majority_recall",
        )
        scores = proportions.selectExpr(
            "*",
            f"try_divide(tp + tn, {num_labels} * matrix_rows) AS average_accuracy",
            "try_divide(tp, tp + fn) AS micro_prf",
            f"sum(p * q) {over_clause} AS expected_accuracy",
            "majority_recall * p AS majority_accuracy",
            "majority_recall * p AS majority_precision",
            "majority_recall * 2 * p / (p + 1) AS majority_f1",
            f"1D / {num_labels} AS random_accuracy",
            "p AS random_precision",
            f"1D / {num_labels} AS random_recall",
            f"2 * p / ({num_labels} * p + 1) AS random_f1",
            f"sum(p * p) {over_clause} AS weighted_accuracy",
            "p AS weighted_precision",
            "p AS weighted_recall",
            "p AS weighted_f1",
        )
        return scores.withColumn(
            "kappa",
            expr("try_divide(accuracy - expected_accuracy, 1 - expected_accuracy)"),
        )

    def _per_group(self, *columns: str) -> DataFrame:
        return self._everything().filter("place = 1").select(*self.by, *columns)

    def accuracy_and_macro(self) -> DataFrame:
        """Return confusion matrix accuracy and macro averages. Macro F1 is null if any label's F1 is null."""
        return self._per_group(
            "accuracy", "macro_precision", "macro_recall", "macro_f1"
        )

    def one_vs_all(self) -> DataFrame:
        """Return one-vs-all confusion counts summed over all labels, and the metrics derived from them."""
        return self._per_group("tp", "fn", "fp", "tn", "average_accuracy", "micro_prf")

    def kappa(self) -> DataFrame:
        """Return Cohen's kappa, which measures how far accuracy exceeds the agreement expected by chance."""
        return self._per_group("matrix_rows", "accuracy", "expected_accuracy", "kappa")

    def baselines(self) -> DataFrame:
        """Return majority-class (ties go to the first label), uniform random and weighted random baseline metrics."""
        return self._everything().select(*self.by, "label", *BASELINE_METRICS)

    def report(self) -> DataFrame:
        """Return all 23 metrics as columns, with one row per group and label."""
        return self._everything().select(*self.by, "label", *METRIC_TITLES)

    def report_table(self) -> DataFrame:
        """Return all 23 metrics as numbered and titled rows, pivoted to one column per label."""
        metric_structs = array(
            *[
                struct(lit(title), col(name).alias("value"))
                for name, title in METRIC_TITLES.items()
            ]
        )
        unpivoted_df = self.report().select(
            *self.by, "label", posexplode(metric_structs)
        )
        grouped = unpivoted_df.groupBy(
            *self.by,
            (col("pos") + 1).alias("metric_no"),
            col("col.col1").alias("metric"),
        )
        return grouped.pivot("label", self.labels).agg(F.max("col.value"))

    def recall_table(self) -> DataFrame:
        """Return one row per group, with a `recall_<label>` column for each label."""
        recall_aggs = [
            F.max(when(col("label") == label, col("recall"))).alias(f"recall_{label}")
            for label in self.labels
        ]
        return self._per_label().groupBy(*self.by).agg(*recall_aggs)


def _rows(condition: str) -> str:
    return f"coalesce(sum(IF({condition}, weight, 0)), 0)"
