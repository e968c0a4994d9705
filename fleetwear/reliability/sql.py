"""DuckDB reference SQL for the reliability queries, run against views named after the tables."""

from fleetwear.evaluation.sql import COMPONENT_LIST
from fleetwear.features.sql import HAS_KEYS, INSTANT_MEANS, expand_template
from fleetwear.schemas import ERROR_CODES, SENSORS

DISTINCT_FAILURES = f"""
SELECT DISTINCT machineid, datetime, failure AS comp FROM failures
WHERE {HAS_KEYS} AND failure IN {COMPONENT_LIST}
"""

COMPONENT_LIFETIMES = f"""
SELECT machineid, comp, datetime AS installed_at, least(replaced_at, failed_at) AS ended_at,
       CASE WHEN ended_at IS NULL THEN 'open' WHEN ended_at = failed_at THEN 'failed' ELSE 'replaced' END
         AS outcome,
       epoch(ended_at - datetime) / 86400 AS life_days
FROM (
    SELECT *,
        (SELECT min(m.datetime) FROM maintenance m
         WHERE m.machineid = l.machineid AND m.comp = l.comp AND m.datetime > l.datetime) AS replaced_at,
        (SELECT min(f.datetime) FROM failures f
         WHERE f.machineid = l.machineid AND f.failure = l.comp AND f.datetime > l.datetime) AS failed_at
    FROM (SELECT DISTINCT * FROM maintenance WHERE {HAS_KEYS} AND comp IN {COMPONENT_LIST}) l
)
"""

FAILURE_RATES_BY_MODEL = f"""
SELECT model, comp, count(*) AS machine_count, sum(hours)::BIGINT AS monitored_hours,
       sum((SELECT count(*) FROM ({DISTINCT_FAILURES}) f
            WHERE f.machineid = m.machineid AND f.comp = m.comp
              AND f.datetime BETWEEN first_at AND last_at))::BIGINT AS failure_count,
       1000 * failure_count / monitored_hours AS per_1000_hours
FROM (
    SELECT machineid, count(DISTINCT date_trunc('hour', datetime)) AS hours,
           min(datetime) AS first_at, max(datetime) AS last_at, unnest({COMPONENT_LIST}) AS comp
    FROM telemetry WHERE {HAS_KEYS} GROUP BY machineid
) m LEFT JOIN machines USING (machineid) GROUP BY model, comp
"""

ERROR_PRECURSORS = f"""
WITH e AS (SELECT DISTINCT * FROM error_log WHERE {HAS_KEYS}), f AS ({DISTINCT_FAILURES}), pairs AS (
    SELECT errorid, comp, count(DISTINCT e) AS followed, count(DISTINCT f) AS preceded
    FROM e JOIN f ON e.machineid = f.machineid
    WHERE f.datetime > e.datetime AND f.datetime <= e.datetime + INTERVAL 24 HOUR GROUP BY 1, 2
)
SELECT errorid, comp,
       (SELECT count(*) FROM e WHERE e.errorid = g.errorid) AS error_count,
       coalesce(followed, 0) AS errors_followed,
       (SELECT count(*) FROM f WHERE f.comp = g.comp) AS failure_count,
       coalesce(preceded, 0) AS failures_preceded,
       errors_followed / nullif((SELECT count(*) FROM e WHERE e.errorid = g.errorid), 0) AS followed_share,
       failures_preceded / nullif((SELECT count(*) FROM f WHERE f.comp = g.comp), 0) AS preceded_share
FROM (SELECT errorid, unnest({COMPONENT_LIST}) AS comp FROM (SELECT unnest({ERROR_CODES}) AS errorid)) g
LEFT JOIN pairs USING (errorid, comp)
"""

PRE_FAILURE_SENSOR_PROFILE = f"""
SELECT comp, ceil(epoch(f.datetime - r.datetime) / 3600)::INT AS hours_before, count(*) AS pair_count,
       {expand_template("avg(@) AS @", SENSORS)}
FROM ({DISTINCT_FAILURES}) f JOIN ({INSTANT_MEANS}) r USING (machineid)
WHERE r.datetime < f.datetime AND r.datetime >= f.datetime - INTERVAL 24 HOUR GROUP BY 1, 2
"""
