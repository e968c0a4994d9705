"""Reference DuckDB SQL for the output of the feature jobs, written against views named after the tables."""

from fleetwear.features.sql import FEATURE_TABLE, LABELED_DATASET, expand_template
from fleetwear.schemas import ERROR_FEATURES

_IN_PERIOD = "datetime BETWEEN '2015-06-15 01:00:00' AND '2015-10-15 01:00:00'"

DATASET_OF_PERIOD = f"SELECT * FROM ({LABELED_DATASET}) WHERE {_IN_PERIOD}"

HORIZON_DATASET_OF_PERIOD = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE}),
     hits AS (FROM failures SEMI JOIN features USING (machineid, datetime) WHERE failure IS NOT NULL)
SELECT f.*, coalesce(hits.failure, (
    SELECT later.failure FROM hits later
    WHERE later.machineid = f.machineid AND later.datetime BETWEEN f.datetime AND f.datetime + INTERVAL 21 HOUR
    ORDER BY later.datetime, later.failure LIMIT 1
), 'none') AS failure
FROM features f LEFT JOIN hits USING (machineid, datetime) WHERE {_IN_PERIOD}
"""

MONTHLY_FEATURE_SUMMARY = f"""
SELECT machineid, date_trunc('month', datetime)::DATE AS month_start, count(*) AS feature_rows,
       min(datetime) AS first_at, max(datetime) AS last_at, avg(voltmean_24h) AS mean_volt_24h,
       sum({expand_template("@", ERROR_FEATURES, " + ")}) AS error_total, max(comp1) AS max_comp1
FROM ({FEATURE_TABLE}) GROUP BY 1, 2
"""
