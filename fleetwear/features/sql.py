"""DuckDB reference SQL for the feature queries. Expects a view named after each input table."""

from collections.abc import Iterable

from fleetwear.schemas import (
    COMPONENTS,
    ERROR_CODES,
    FEATURES,
    SENSOR_FEATURES,
    SENSORS,
    STATS_24H,
)


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for `@` in a SQL template and join the results with `separator`."""
    return separator.join(template.replace("@", str(name)) for name in names)


HAS_KEYS = "machineid IS NOT NULL AND datetime IS NOT NULL"
BIN_END = "(time_bucket(INTERVAL 3 HOUR, datetime) + INTERVAL 3 HOUR)"

# Detect NaN by string comparison: DuckDB evaluates numeric predicates against Parquet statistics, which exclude NaN.
NAN_TO_NULL = "(CASE WHEN @::VARCHAR NOT LIKE '%nan' THEN @::DOUBLE END)"

INSTANT_MEANS = f"""
SELECT machineid, datetime, {expand_template(f"avg({NAN_TO_NULL}) AS @", SENSORS)}
FROM telemetry WHERE {HAS_KEYS} GROUP BY ALL
"""

INSTANT_MEANS_WITH_TICKS = (
    f"SELECT *, dense_rank() OVER (ORDER BY datetime) AS tick FROM ({INSTANT_MEANS})"
)

SENSOR_STATS_3H = f"""
SELECT machineid, {BIN_END} AS datetime,
       {expand_template("avg(@) AS @mean_3h", SENSORS)}, {expand_template("stddev_samp(@) AS @sd_3h", SENSORS)}
FROM ({INSTANT_MEANS}) GROUP BY 1, 2
"""

FIRST_READING_PER_BIN = f"""
SELECT machineid, {BIN_END} AS datetime,
       {expand_template("first(@ ORDER BY datetime) FILTER (@ IS NOT NULL) AS @", SENSORS)}
FROM ({INSTANT_MEANS}) GROUP BY 1, 2
"""

ROLLING_SENSOR_STATS = f"""
SELECT machineid, datetime,
       {expand_template("CASE WHEN count(@) OVER w = 24 THEN avg(@) OVER w END AS @mean_24h", SENSORS)},
       {expand_template("CASE WHEN count(@) OVER w = 24 THEN stddev_samp(@) OVER w END AS @sd_24h", SENSORS)}
FROM ({INSTANT_MEANS_WITH_TICKS})
WINDOW w AS (PARTITION BY machineid ORDER BY tick RANGE 23 PRECEDING)
"""

SENSOR_STATS_24H = f"""
SELECT machineid, {BIN_END} AS datetime,
       {expand_template("first(@ ORDER BY datetime) FILTER (@ IS NOT NULL) AS @", STATS_24H)}
FROM ({ROLLING_SENSOR_STATS}) r GROUP BY 1, 2 HAVING count(r.voltmean_24h) > 0
"""

TELEMETRY_FEATURES = f"""
SELECT * FROM ({SENSOR_STATS_3H}) JOIN ({SENSOR_STATS_24H}) USING (machineid, datetime)
WHERE {expand_template("@ IS NOT NULL", SENSOR_FEATURES, " AND ")}
"""

SENSOR_ANOMALIES = f"""
SELECT * EXCLUDE (known), (reading - baseline_mean) / baseline_sd AS z_score
FROM (
    SELECT machineid, datetime, sensor, reading, count(*) OVER w AS known,
           avg(reading) OVER w AS baseline_mean, stddev_samp(reading) OVER w AS baseline_sd
    FROM (UNPIVOT ({INSTANT_MEANS_WITH_TICKS}) ON {expand_template("@", SENSORS)} INTO NAME sensor VALUE reading)
    WINDOW w AS (PARTITION BY machineid, sensor ORDER BY tick RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
WHERE known = 24 AND baseline_sd >= 1e-6 AND abs(z_score) > 4
"""

_VOLT_CELLS = (
    f"SELECT machineid, datetime, volt FROM ({INSTANT_MEANS}) WHERE volt IS NOT NULL"
)

VOLT_MATRIX_BY_TIME = f"""
WITH cells AS ({_VOLT_CELLS})
SELECT datetime, list(machineid ORDER BY machineid) AS machine_ids, list(volt ORDER BY machineid) AS volts,
       (SELECT count(DISTINCT machineid) FROM cells) - count(*) AS absent_machines
FROM cells GROUP BY datetime
"""

DENSE_VOLT_GRID = f"""
WITH cells AS ({_VOLT_CELLS})
SELECT * FROM (
    SELECT machineid, unnest((SELECT list(DISTINCT datetime) FROM cells)) AS datetime
    FROM (SELECT DISTINCT machineid FROM cells)
) LEFT JOIN cells USING (machineid, datetime)
"""

VOLT_MATRIX_SHARDS = f"""
WITH cells AS (SELECT *, machineid - (machineid & 1023) AS shard FROM ({_VOLT_CELLS}))
SELECT datetime, shard, list(machineid ORDER BY machineid) AS machine_ids, list(volt ORDER BY machineid) AS volts,
       fleet - count(*) AS absent_machines
FROM cells JOIN (SELECT shard, count(DISTINCT machineid) AS fleet FROM cells GROUP BY shard) USING (shard)
GROUP BY datetime, shard, fleet
"""

VOLT_CELLS_AND_ABSENCES = f"""
SELECT machineid, min(datetime) AS first_at, max(datetime) AS last_at, count(*) AS ticks, volt
FROM (SELECT *, count(volt) OVER (PARTITION BY machineid ORDER BY datetime) AS filled FROM ({DENSE_VOLT_GRID}))
GROUP BY machineid, filled, volt
"""

ERROR_COUNTS_PER_INSTANT = f"""
SELECT machineid, datetime, {expand_template("count(*) FILTER (errorid = '@') AS @", ERROR_CODES)}
FROM error_log WHERE {HAS_KEYS} GROUP BY ALL
"""

ERRORS_ON_READINGS = f"""
SELECT machineid, datetime, {expand_template("count(*) FILTER (errorid = '@') AS @", ERROR_CODES)}
FROM (SELECT DISTINCT machineid, datetime FROM telemetry WHERE {HAS_KEYS})
LEFT JOIN error_log USING (machineid, datetime) GROUP BY ALL
"""

ERROR_FEATURES = f"""
SELECT machineid, {BIN_END} AS datetime, {expand_template("arg_min(@, datetime)::DOUBLE AS @count", ERROR_CODES)}
FROM (
    SELECT machineid, datetime, count(*) OVER w AS known, {expand_template("sum(@) OVER w AS @", ERROR_CODES)}
    FROM (SELECT *, dense_rank() OVER (ORDER BY datetime) AS tick FROM ({ERRORS_ON_READINGS}))
    WINDOW w AS (PARTITION BY machineid ORDER BY tick RANGE 23 PRECEDING)
)
WHERE known = 24 GROUP BY 1, 2
"""

LAST_REPLACEMENT_TIMES = f"""
SELECT *, {expand_template("max(CASE WHEN @_count > 0 THEN datetime END) OVER w AS @_at", COMPONENTS)}
FROM (
    SELECT machineid, datetime, {expand_template("count(*) FILTER (comp = '@') AS @_count", COMPONENTS)}
    FROM (SELECT machineid, datetime FROM telemetry UNION SELECT machineid, datetime FROM maintenance)
    LEFT JOIN maintenance USING (machineid, datetime) WHERE {HAS_KEYS} GROUP BY ALL
)
WINDOW w AS (PARTITION BY machineid ORDER BY datetime)
"""

COMPONENT_AGE = f"""
SELECT machineid, datetime, {expand_template("epoch(datetime - @_at) / 86400 AS @", COMPONENTS)}
FROM ({LAST_REPLACEMENT_TIMES}) WHERE datetime > '2015-01-01'
"""

_COMPONENT_AGE_EXPR = "CASE WHEN f.datetime > '2015-01-01' THEN epoch(f.datetime - last_@.datetime) / 86400 END AS @"
_LAST_REPLACEMENT_JOIN = f"""
ASOF LEFT JOIN (SELECT * FROM maintenance WHERE comp = '@' AND {HAS_KEYS}) last_@
  ON last_@.machineid = f.machineid AND last_@.datetime <= f.datetime"""

FEATURE_TABLE = f"""
SELECT f.*, {expand_template(_COMPONENT_AGE_EXPR, COMPONENTS)}, model, age
FROM (SELECT * FROM ({TELEMETRY_FEATURES}) LEFT JOIN ({ERROR_FEATURES}) USING (machineid, datetime)) f
{expand_template(_LAST_REPLACEMENT_JOIN, COMPONENTS, "")}
LEFT JOIN machines m ON m.machineid = f.machineid
"""

LABELED_DATASET = f"""
SELECT f.*, coalesce(failure, 'none') AS failure
FROM ({FEATURE_TABLE}) f LEFT JOIN failures USING (machineid, datetime)
"""

LATEST_MACHINE_FEATURES = f"""
SELECT *, epoch(max(datetime) OVER () - datetime) / 3600 AS stale_hours
FROM ({FEATURE_TABLE}) QUALIFY datetime = max(datetime) OVER (PARTITION BY machineid)
"""

HORIZON_LABELS = f"""
SELECT machineid, datetime, failure, coalesce(nullif(failure, 'none'), (
    SELECT later.failure FROM training_set later
    WHERE later.machineid = t.machineid AND later.failure IN ({expand_template("'@'", COMPONENTS)})
      AND later.datetime BETWEEN t.datetime AND t.datetime + INTERVAL 21 HOUR
    ORDER BY later.datetime, later.failure LIMIT 1
), 'none') AS horizon_label
FROM training_set t WHERE {HAS_KEYS}
"""

_BACKFILL_EXPRS = [
    f"coalesce({expand_template(NAN_TO_NULL, FEATURES[i : i + 8])}) AS {name}"
    for i, name in enumerate(FEATURES)
]

BACKFILL_ACROSS_COLUMNS = (
    f"SELECT machineid, datetime, {', '.join(_BACKFILL_EXPRS)} FROM training_set"
)
