"""DuckDB SQL reference implementation of the encoding query, over views named after the tables."""

from fleetwear.features.sql import NAN_TO_NULL, expand_template
from fleetwear.schemas import NUMERIC_PREDICTORS

DESIGN_MATRIX = f"""
SELECT CASE WHEN datetime < '2015-08-15 01:00:00' THEN 'train' ELSE 'test' END AS side, machineid, datetime,
       list_concat([{expand_template(f"coalesce({NAN_TO_NULL}, -1)", NUMERIC_PREDICTORS)}],
                   [(level IS NOT DISTINCT FROM model)::DOUBLE FOR level IN levels]) AS predictors,
       failure
FROM (
    SELECT *, (SELECT list(DISTINCT model ORDER BY model) FROM training_set
               WHERE datetime < '2015-08-15 01:00:00' AND model IS NOT NULL) AS levels
    FROM training_set
)
WHERE datetime < '2015-08-15 01:00:00' OR datetime > '2015-08-26 01:00:00'
"""
