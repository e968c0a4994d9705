"""Reference DuckDB SQL for the evaluation queries, run against views named after the tables."""

from fleetwear.evaluation.metrics import BASELINE_METRICS
from fleetwear.features.sql import HAS_KEYS, expand_template
from fleetwear.schemas import COMPONENTS, LABELS

COMPONENT_LIST = f"[{expand_template(repr('@'), COMPONENTS)}]"
LABEL_LIST = f"[{expand_template(repr('@'), LABELS)}]"

LABEL_SCORES = """
count(*) FILTER (failure = label) AS actual_rows,
count(*) FILTER (predicted_failure = label) AS predicted_rows,
count(*) FILTER (failure = label AND predicted_failure = label) AS correct_rows,
coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS "precision",
coalesce(correct_rows / nullif(actual_rows, 0), 0) AS recall
"""

ROWS_PER_LABEL = f"""
SELECT *, unnest({LABEL_LIST}) AS label,
       list_contains({LABEL_LIST}, failure) AND list_contains({LABEL_LIST}, predicted_failure) AS in_matrix
FROM prediction_log
"""

CONFUSION_MATRIX = f"""
SELECT split, label AS actual, predicted,
       count(*) FILTER (failure = label AND predicted_failure = predicted) AS row_count
FROM (SELECT *, unnest({LABEL_LIST}) AS predicted FROM ({ROWS_PER_LABEL})) GROUP BY 1, 2, 3
"""

CLASS_METRICS = f"""
SELECT split, label, {LABEL_SCORES}, 2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM ({ROWS_PER_LABEL}) GROUP BY split, label
"""

_MARGINS = f"""
SELECT split, label, count(*) FILTER (in_matrix) AS n,
       count(*) FILTER (in_matrix AND failure = label) AS a,
       count(*) FILTER (in_matrix AND predicted_failure = label) AS g,
       count(*) FILTER (failure = label AND predicted_failure = label) AS d,
       a / nullif(n, 0) AS p, g / nullif(n, 0) AS q
FROM ({ROWS_PER_LABEL}) GROUP BY split, label
"""

ACCURACY_AND_MACRO_METRICS = f"""
SELECT split, sum(d) / nullif(max(n), 0) AS accuracy, avg("precision") AS macro_precision,
       avg(recall) AS macro_recall, CASE WHEN count(f1) = 5 THEN avg(f1) END AS macro_f1
FROM ({CLASS_METRICS}) JOIN ({_MARGINS}) USING (split, label) GROUP BY split
"""

ONE_VS_ALL_METRICS = f"""
SELECT split, sum(d)::BIGINT AS tp, sum(a - d)::BIGINT AS fn, sum(g - d)::BIGINT AS fp,
       sum(n + d - a - g)::BIGINT AS tn,
       (tp + tn) / nullif(5 * max(n), 0) AS average_accuracy, tp / nullif(tp + fn, 0) AS micro_prf
FROM ({_MARGINS}) GROUP BY split
"""

KAPPA_BY_SPLIT = f"""
SELECT split, max(n) AS matrix_rows, sum(d) / nullif(max(n), 0) AS accuracy, sum(p * q) AS expected_accuracy,
       (accuracy - expected_accuracy) / nullif(1 - expected_accuracy, 0) AS kappa
FROM ({_MARGINS}) GROUP BY split
"""

NAIVE_BASELINES = f"""
SELECT split, label, top * p AS majority_accuracy, top + 0 * p AS majority_recall,
       top * p AS majority_precision, top * 2 * p / (p + 1) AS majority_f1,
       1 / 5 AS random_accuracy, p AS random_precision, 1 / 5 AS random_recall,
       2 * p / (5 * p + 1) AS random_f1, sum(p * p) OVER (PARTITION BY split) AS weighted_accuracy,
       p AS weighted_precision, p AS weighted_recall, p AS weighted_f1
FROM (
    SELECT *, (row_number() OVER w = 1)::INT AS top FROM ({_MARGINS})
    WINDOW w AS (PARTITION BY split ORDER BY a DESC, list_position({LABEL_LIST}, label))
)
"""

EVALUATION_REPORT = f"""
SELECT split, label, k.accuracy, "precision", recall, f1, macro_precision, macro_recall, macro_f1,
       average_accuracy, micro_prf, {expand_template("@", BASELINE_METRICS[:4])}, expected_accuracy, kappa,
       {expand_template("@", BASELINE_METRICS[4:])}
FROM ({CLASS_METRICS}) JOIN ({NAIVE_BASELINES}) USING (split, label)
JOIN ({ACCURACY_AND_MACRO_METRICS}) USING (split)
JOIN ({ONE_VS_ALL_METRICS}) USING (split)
JOIN ({KAPPA_BY_SPLIT}) k USING (split)
"""

RECALL_BY_SPLIT = f"""
SELECT split, {expand_template("max(recall) FILTER (label = '@') AS recall_@", LABELS)}
FROM ({CLASS_METRICS}) GROUP BY split
"""

WEEKLY_METRICS_BY_MODEL = f"""
SELECT split, date_trunc('week', datetime)::DATE AS week_start, model, label, {LABEL_SCORES}
FROM ({ROWS_PER_LABEL}) WHERE datetime IS NOT NULL GROUP BY 1, 2, 3, 4
"""

COMPARE_SPLITS_ON_SHARED_ROWS = f"""
WITH verdicts AS (
    SELECT split, machineid, datetime, failure, count(*) FILTER (predicted_failure = failure) > 0 AS ok
    FROM prediction_log WHERE {HAS_KEYS} AND failure IN {LABEL_LIST} GROUP BY 1, 2, 3, 4
)
SELECT a.split AS split_a, b.split AS split_b, failure AS label, count(*) AS shared_cases,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
FROM verdicts a JOIN verdicts b USING (machineid, datetime, failure) WHERE a.split < b.split GROUP BY 1, 2, 3
"""

ALARM_EPISODES = f"""
WITH points AS (
    SELECT DISTINCT split, machineid, predicted_failure AS comp, datetime
    FROM prediction_log WHERE {HAS_KEYS} AND predicted_failure IN {COMPONENT_LIST}
), flagged AS (
    SELECT *, coalesce(epoch(datetime - lag(datetime) OVER w) > 10800, true) AS starts FROM points
    WINDOW w AS (PARTITION BY split, machineid, comp ORDER BY datetime)
), episodes AS (
    SELECT split, machineid, comp, started_at, max(datetime) AS ended_at, count(*) AS point_count
    FROM (
        SELECT *, max(CASE WHEN starts THEN datetime END) OVER w AS started_at FROM flagged
        WINDOW w AS (PARTITION BY split, machineid, comp ORDER BY datetime)
    ) GROUP BY ALL
)
SELECT *, EXISTS (
    FROM prediction_log p WHERE p.split = e.split AND p.machineid = e.machineid AND p.failure = e.comp
     AND p.datetime BETWEEN started_at AND ended_at + INTERVAL 24 HOUR
) AS came_true
FROM episodes e
"""

FAILURE_WARNING_TIMES = f"""
SELECT f.*, count(DISTINCT w.datetime) AS warning_count, max(epoch(f.datetime - w.datetime)) / 3600 AS lead_hours
FROM (
    SELECT DISTINCT split, machineid, datetime, failure
    FROM prediction_log WHERE {HAS_KEYS} AND failure IN {COMPONENT_LIST}
) f
LEFT JOIN prediction_log w ON w.split = f.split AND w.machineid = f.machineid
 AND w.predicted_failure = f.failure AND w.datetime BETWEEN f.datetime - INTERVAL 24 HOUR AND f.datetime
GROUP BY 1, 2, 3, 4
"""
