"""Batch DuckDB SQL equivalents of the streaming jobs' final results, over views named after the tables."""

from fleetwear.evaluation.sql import COMPONENT_LIST, LABEL_SCORES, ROWS_PER_LABEL
from fleetwear.features.sql import BIN_END, HAS_KEYS, NAN_TO_NULL, expand_template
from fleetwear.incremental.sql import on_time_features_sql
from fleetwear.ingest.sql import INGEST_TELEMETRY_CSV
from fleetwear.schemas import ERROR_CODES, SENSORS

_NEXT_BIN_ENDS = (
    f"unnest(generate_series({BIN_END}, {BIN_END} + INTERVAL 27 HOUR, INTERVAL 3 HOUR))"
)
_IN_24H_WINDOW = "datetime >= t - INTERVAL 26 HOUR AND datetime < t - INTERVAL 2 HOUR"

CLOCK_SENSOR_STATS_24H = f"""
SELECT machineid, t AS datetime,
       {expand_template("CASE WHEN count(@) = 24 THEN avg(@) END AS @mean_24h", SENSORS)},
       {expand_template("CASE WHEN count(@) = 24 THEN stddev_samp(@) END AS @sd_24h", SENSORS)}
FROM (
    SELECT *, {_NEXT_BIN_ENDS} AS t
    FROM (SELECT machineid, date_trunc('hour', datetime) AS datetime, {expand_template(f"avg({NAN_TO_NULL}) AS @", SENSORS)}
          FROM telemetry WHERE {HAS_KEYS} GROUP BY 1, 2)
) WHERE {_IN_24H_WINDOW} GROUP BY machineid, t HAVING count(volt) = 24
"""

CLOCK_ERROR_COUNTS_24H = f"""
SELECT machineid, t AS datetime, {expand_template("count(*) FILTER (errorid = '@') AS @count", ERROR_CODES)}
FROM (SELECT *, {_NEXT_BIN_ENDS} AS t FROM error_log WHERE {HAS_KEYS} AND errorid IN {ERROR_CODES})
WHERE {_IN_24H_WINDOW} GROUP BY machineid, t
"""

COMPONENT_STATE = f"""
SELECT *, last_failed_at IS NOT NULL AND (last_replaced_at IS NULL OR last_replaced_at < last_failed_at)
            AS awaiting_repair
FROM (SELECT machineid, comp, max(datetime) AS last_replaced_at FROM maintenance WHERE {HAS_KEYS} GROUP BY 1, 2)
FULL JOIN (
    SELECT machineid, failure AS comp, max(datetime) AS last_failed_at FROM failures WHERE {HAS_KEYS} GROUP BY 1, 2
) USING (machineid, comp)
WHERE comp IN {COMPONENT_LIST}
"""

ERRORS_BEFORE_FAILURES = """
SELECT DISTINCT machineid, f.datetime AS failed_at, failure, e.datetime AS error_at, errorid,
       epoch(f.datetime - e.datetime) / 3600 AS lead_hours
FROM failures f JOIN error_log e USING (machineid)
WHERE failure IS NOT NULL AND errorid IS NOT NULL
  AND e.datetime < f.datetime AND e.datetime >= f.datetime - INTERVAL 24 HOUR
"""

DAILY_METRICS = f"""
SELECT split, datetime::DATE AS scored_date, label, {LABEL_SCORES}
FROM ({ROWS_PER_LABEL}) WHERE datetime IS NOT NULL GROUP BY 1, 2, 3 HAVING actual_rows + predicted_rows > 0
"""

DAILY_READINGS_OF_DISTINCT_FILES = f"""
WITH csv_files AS (SELECT DISTINCT ON (file_name, csv_text) * FROM main.csv_files WHERE kind = 'telemetry')
SELECT machineid, datetime::DATE AS reading_date, count(*) AS row_count,
       min(datetime) AS first_at, max(datetime) AS last_at, {expand_template("avg(@) AS @", SENSORS)}
FROM ({INGEST_TELEMETRY_CSV}) GROUP BY 1, 2
"""

FINAL_FEATURES = on_time_features_sql(48)

_NULL_SENSORS = expand_template("NULL", SENSORS)

QUARANTINED_ROWS = f"""
SELECT *, CASE WHEN NOT ({HAS_KEYS}) THEN 'no_key'
               WHEN datetime < arrived_at - INTERVAL 48 HOUR THEN 'late'
               WHEN datetime > arrived_at + INTERVAL 1 HOUR THEN 'ahead' END AS reason
FROM (
    SELECT 'telemetry_feed' AS table_name, arrived_at, datetime, machineid, {expand_template(f"{NAN_TO_NULL} AS @", SENSORS)},
           NULL::VARCHAR AS code
    FROM telemetry_feed
    UNION ALL SELECT 'error_feed', arrived_at, datetime, machineid, {_NULL_SENSORS}, errorid FROM error_feed
    UNION ALL SELECT 'maintenance_feed', arrived_at, datetime, machineid, {_NULL_SENSORS}, comp FROM maintenance_feed
) WHERE reason IS NOT NULL
"""
