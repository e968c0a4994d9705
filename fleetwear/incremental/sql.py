"""DuckDB reference SQL for the late-data queries, as full rebuilds. Expects a view named after each input table."""

from fleetwear.features.sql import (
    BIN_END,
    FEATURE_TABLE,
    HAS_KEYS,
    SENSOR_STATS_3H,
    TELEMETRY_FEATURES,
    expand_template,
)
from fleetwear.schemas import SENSOR_FEATURES

_WITH_LATE_READINGS = (
    "WITH telemetry AS (FROM main.telemetry UNION ALL BY NAME FROM late_telemetry)"
)

STATS_WITH_LATE_READINGS = f"""
SELECT * FROM ({_WITH_LATE_READINGS} {SENSOR_STATS_3H})
LEFT JOIN (
    SELECT machineid, {BIN_END} AS datetime, max(delivery) AS last_delivery FROM late_telemetry GROUP BY 1, 2
) USING (machineid, datetime)
"""

FEATURE_CHANGES_FROM_LATE_READINGS = f"""
SELECT machineid, datetime,
       CASE WHEN old.machineid IS NULL THEN 'insert' WHEN new.machineid IS NULL THEN 'delete'
            WHEN {expand_template("abs(new.@ - old.@) > 1e-9", SENSOR_FEATURES, " OR ")} THEN 'update' END AS action,
       {expand_template("new.@", SENSOR_FEATURES)}
FROM ({TELEMETRY_FEATURES}) old
FULL JOIN ({_WITH_LATE_READINGS} {TELEMETRY_FEATURES}) new USING (machineid, datetime)
WHERE action IS NOT NULL
"""


def on_time_features_sql(lateness_hours: int) -> str:
    """Return SQL that builds the feature table from the feed rows that arrived on time."""
    is_on_time = f"datetime BETWEEN arrived_at - INTERVAL {lateness_hours} HOUR AND arrived_at + INTERVAL 1 HOUR"
    return f"""
WITH telemetry AS (FROM telemetry_feed WHERE {is_on_time}),
     error_log AS (FROM error_feed WHERE {is_on_time}),
     maintenance AS (FROM maintenance_feed WHERE {is_on_time})
{FEATURE_TABLE}"""


def _lateness_tradeoff_sql(lateness_hours: int) -> str:
    late_filter = (
        f"WHERE {HAS_KEYS} AND datetime < arrived_at - INTERVAL {lateness_hours} HOUR"
    )
    return f"""
SELECT {lateness_hours} AS lateness_hours,
       (SELECT count(*) FROM telemetry_feed {late_filter}) AS late_readings,
       (SELECT count(*) FROM error_feed {late_filter}) AS late_errors,
       (SELECT count(*) FROM maintenance_feed {late_filter}) AS late_replacements,
       count(*) AS feature_rows, count(DISTINCT machineid) AS machine_count
FROM ({on_time_features_sql(lateness_hours)})
"""


LATENESS_TRADEOFF = "UNION ALL".join(
    _lateness_tradeoff_sql(hours) for hours in (1, 6, 24, 48, 168)
)
