"""DuckDB reference SQL for the profiling queries, run against views named after the tables."""

from fleetwear.evaluation.sql import COMPONENT_LIST, LABEL_LIST
from fleetwear.features.sql import (
    ERRORS_ON_READINGS,
    FEATURE_TABLE,
    HAS_KEYS,
    NAN_TO_NULL,
    SENSOR_STATS_3H,
    TELEMETRY_FEATURES,
    INSTANT_MEANS_WITH_TICKS,
    expand_template,
)
from fleetwear.reliability.sql import DISTINCT_FAILURES
from fleetwear.schemas import (
    ERROR_CODES,
    FEATURES,
    LABELS,
    NUMERIC_PREDICTORS,
    SENSORS,
    STATS_3H,
)

_UNION = " UNION ALL "

_LOG_COUNTS = f"""
SELECT '@' AS table_name, count(*) AS row_count, count(*) FILTER (NOT ({HAS_KEYS})) AS keyless_rows,
       count(DISTINCT machineid) AS machine_count, min(datetime) AS first_at, max(datetime) AS last_at
FROM @
"""

INPUT_ROW_COUNTS = f"""
{expand_template(_LOG_COUNTS, ["telemetry", "error_log", "maintenance", "failures"], _UNION)}
UNION ALL
SELECT 'machines', count(*), count(*) - count(machineid), count(DISTINCT machineid), NULL, NULL FROM machines
"""

CATEGORY_VOCABULARIES = """
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       count(*) AS row_count
FROM (
    SELECT 'errorid' AS column_name, errorid AS category FROM error_log
    UNION ALL SELECT 'comp', comp FROM maintenance
    UNION ALL SELECT 'failure', failure FROM failures
    UNION ALL SELECT 'model', model FROM machines
) WHERE category IS NOT NULL GROUP BY 1, 2
"""

_SUMMARY = f"""
SELECT '@' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x - lowest) AS sd,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT x, min(x) OVER () AS lowest FROM (SELECT {NAN_TO_NULL} AS x FROM described))
"""


def _describe(query: str, columns: list[str]) -> str:
    return f"WITH described AS MATERIALIZED ({query}) {expand_template(_SUMMARY, columns, _UNION)}"


DESCRIBE_TELEMETRY = _describe("FROM telemetry", SENSORS)
DESCRIBE_ERROR_COUNTS = _describe(ERRORS_ON_READINGS, ERROR_CODES)
DESCRIBE_FEATURES = _describe(FEATURE_TABLE, NUMERIC_PREDICTORS)
DESCRIBE_TRAINING_SET = _describe(
    "FROM training_set", ["machineid", *NUMERIC_PREDICTORS]
)

PREVIEW_TRAINING_SET = f"""
SELECT row_number() OVER (ORDER BY machineid, datetime, failure, {expand_template("@", FEATURES)}, model, age)::INT
         AS row_no, *
FROM (SELECT * REPLACE ({expand_template(f"{NAN_TO_NULL} AS @", FEATURES)}) FROM training_set) QUALIFY row_no <= 5
"""

READING_GAPS = f"""
SELECT machineid, lag(datetime) OVER w AS last_seen, datetime AS next_seen,
       tick - lag(tick) OVER w - 1 AS missed_ticks, epoch(datetime - lag(datetime) OVER w) / 3600 AS gap_hours
FROM ({INSTANT_MEANS_WITH_TICKS}) WINDOW w AS (PARTITION BY machineid ORDER BY datetime) QUALIFY missed_ticks > 0
"""

DUPLICATE_READINGS = f"""
SELECT machineid, datetime, count(*) AS row_count, count(DISTINCT [{expand_template(NAN_TO_NULL, SENSORS)}]) AS distinct_rows,
       {expand_template(f"max({NAN_TO_NULL}) - min({NAN_TO_NULL}) AS @_spread", SENSORS)}
FROM telemetry WHERE {HAS_KEYS} GROUP BY 1, 2 HAVING count(*) > 1
"""

UNMATCHED_EVENTS = f"""
SELECT * FROM (
    SELECT * EXCLUDE (codes), CASE
        WHEN NOT ({HAS_KEYS}) THEN 'no_key'
        WHEN code IS NULL OR NOT list_contains(codes, code) THEN 'unknown_code'
        WHEN table_name = 'failures' AND datetime != time_bucket(INTERVAL 3 HOUR, datetime) THEN 'off_grid'
        WHEN table_name = 'error_log' AND NOT EXISTS (
            FROM telemetry t WHERE t.machineid = e.machineid AND t.datetime = e.datetime) THEN 'no_reading'
        WHEN table_name = 'failures' AND NOT EXISTS (
            FROM telemetry t WHERE t.machineid = e.machineid
             AND t.datetime >= e.datetime - INTERVAL 3 HOUR AND t.datetime < e.datetime) THEN 'no_reading'
    END AS reason
    FROM (
        SELECT 'error_log' AS table_name, machineid, datetime, errorid AS code, {ERROR_CODES} AS codes
        FROM error_log
        UNION ALL SELECT 'maintenance', machineid, datetime, comp, {COMPONENT_LIST} FROM maintenance
        UNION ALL SELECT 'failures', machineid, datetime, failure, {COMPONENT_LIST} FROM failures
    ) e
) WHERE reason IS NOT NULL
"""

LABEL_LEAK_AUDIT = f"""
SELECT comp, count(machineid) AS failure_count, count(*) FILTER (wait = 0) AS same_instant,
       count(*) FILTER (wait BETWEEN 1 AND 86400) AS within_day,
       count(machineid) FILTER (wait IS NULL OR wait > 86400) AS later_or_never,
       same_instant / nullif(failure_count, 0) AS leak_share
FROM (SELECT unnest({COMPONENT_LIST}) AS comp) LEFT JOIN (
    SELECT *, epoch((SELECT min(m.datetime) FROM maintenance m WHERE m.machineid = f.machineid
                     AND m.comp = f.comp AND m.datetime >= f.datetime) - datetime) AS wait
    FROM ({DISTINCT_FAILURES}) f
) USING (comp) GROUP BY comp
"""

FEATURE_COVERAGE = f"""
WITH failed AS (SELECT DISTINCT machineid, datetime, true AS is_failure FROM failures WHERE {HAS_KEYS})
SELECT machineid, count(*) AS bin_count,
       count(*) FILTER ({expand_template("@ IS NULL", STATS_3H, " OR ")}) AS short_bins,
       bin_count - short_bins - count(kept) AS no_window_bins, count(kept) AS feature_rows,
       (SELECT count(*) FROM failed WHERE failed.machineid = b.machineid) AS failure_times,
       count(*) FILTER (kept AND is_failure) AS labelled_times
FROM ({SENSOR_STATS_3H}) b
LEFT JOIN (SELECT machineid, datetime, true AS kept FROM ({TELEMETRY_FEATURES})) USING (machineid, datetime)
LEFT JOIN failed USING (machineid, datetime) GROUP BY b.machineid
"""

_SPLIT_BOUNDS = """[
    {'split': 1, 'train_end': TIMESTAMP '2015-08-15 01:00:00', 'test_start': TIMESTAMP '2015-08-26 01:00:00'},
    {'split': 2, 'train_end': TIMESTAMP '2015-08-16 01:00:00', 'test_start': TIMESTAMP '2015-09-05 01:00:00'},
    {'split': 3, 'train_end': TIMESTAMP '2015-09-06 01:00:00', 'test_start': TIMESTAMP '2015-09-18 01:00:00'}
]"""

_SPLIT_ASSIGNMENTS = f"""
SELECT *, CASE WHEN datetime < train_end THEN 'train' WHEN datetime > test_start THEN 'test' ELSE 'gap' END
            AS side
FROM (SELECT *, unnest({_SPLIT_BOUNDS}, recursive := true) FROM training_set WHERE datetime IS NOT NULL)
"""

TIME_SPLIT_SIZES = f"""
SELECT split, side, count(datetime) AS row_count, count(DISTINCT machineid) AS machine_count,
       {expand_template("count(*) FILTER (failure = '@') AS @_rows", LABELS)},
       count(datetime) FILTER (failure IS NULL OR failure NOT IN {LABEL_LIST}) AS other_rows
FROM (SELECT split, unnest(['train', 'gap', 'test']) AS side FROM (SELECT unnest([1, 2, 3]) AS split))
LEFT JOIN ({_SPLIT_ASSIGNMENTS}) USING (split, side) GROUP BY split, side
"""

TRAIN_TEST_DRIFT = f"""
WITH numbers AS (
    SELECT split, side, unnest({NUMERIC_PREDICTORS}) AS predictor, unnest([{expand_template(NAN_TO_NULL, NUMERIC_PREDICTORS)}]) AS x
    FROM ({_SPLIT_ASSIGNMENTS})
), shares AS (
    SELECT *, {expand_template("count(*) FILTER (side = '@') OVER w / nullif(count(*) FILTER (side = '@') OVER whole, 0)",
                    ["train", "test"], " - ")} AS gap
    FROM numbers WHERE x IS NOT NULL WINDOW whole AS (PARTITION BY split, predictor), w AS (whole ORDER BY x)
)
SELECT split, predictor, {expand_template("count(*) FILTER (side = '@') AS @_count", ["train", "test"])},
       {expand_template("avg(x) FILTER (side = '@') AS @_mean", ["train", "test"])}, max(abs(gap)) AS ks_distance
FROM (SELECT split, unnest({NUMERIC_PREDICTORS}) AS predictor FROM (SELECT unnest([1, 2, 3]) AS split))
LEFT JOIN shares USING (split, predictor) GROUP BY split, predictor
"""

FEATURE_CORRELATIONS = f"""
SELECT {NUMERIC_PREDICTORS}[a] AS predictor_a, {NUMERIC_PREDICTORS}[b] AS predictor_b, count(x + y) AS row_count,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(x, y) END AS correlation
FROM (
    SELECT a, b, numbers[a] AS x, numbers[b] AS y
    FROM (
        SELECT *, unnest(range(1, b)) AS a
        FROM (SELECT [{expand_template(NAN_TO_NULL, NUMERIC_PREDICTORS)}] AS numbers, unnest(range(2, 27)) AS b
              FROM (FROM training_set UNION ALL BY NAME SELECT NULL AS failure))
    )
) GROUP BY a, b
"""
