"""DuckDB SQL reference implementations of the ingestion queries, over views named after the tables."""

from fleetwear.features.sql import LABELED_DATASET, NAN_TO_NULL, expand_template
from fleetwear.schemas import FEATURES, INPUTS, SENSORS

_COLUMNS = [
    "datetime",
    "machineid",
    *SENSORS,
    "errorid",
    "comp",
    "failure",
    "model",
    "age",
]
_REQUIRED_COLUMNS_BY_KIND = " ".join(
    f"WHEN '{kind}' THEN {schema.names}" for kind, schema in INPUTS.items()
)

_FIELDS = """[
    CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(',' || @, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)
]"""

_VALIDATED_FILES = f"""
SELECT *, CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
               WHEN needed IS NULL OR NOT list_has_all(header, needed) THEN 'bad_header' END AS problem
FROM (
    SELECT *, regexp_split_to_array(csv_text, '\\r?\\n') AS lines, CASE kind {_REQUIRED_COLUMNS_BY_KIND} END AS needed,
           {expand_template(_FIELDS, ["lower(regexp_replace(lines[1], '^' || chr(65279), ''))"])} AS header
    FROM csv_files
)
"""

_FIELD_TEXT = """
CASE WHEN list_contains(needed, '@') AND fields[list_position(header, '@')] NOT IN ('', 'NA', 'NaN')
     THEN fields[list_position(header, '@')] END AS @"""
_IS_INVALID_DECIMAL = r"""
NOT regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR isinf(try_cast(@ AS DOUBLE))"""

_VALIDATED_LINES = f"""
SELECT *, CASE
    WHEN len(fields) != len(header) THEN 'field_count'
    WHEN machineid IS NULL OR (kind != 'machines' AND datetime IS NULL) THEN 'no_key'
    WHEN datetime != coalesce(strftime(try_cast(datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '') THEN 'bad_time'
    WHEN NOT regexp_full_match(machineid, '[+-]?[0-9]+') OR try_cast(machineid AS BIGINT) IS NULL
      OR NOT regexp_full_match(age, '[+-]?[0-9]+') OR (age IS NOT NULL AND try_cast(age AS INT) IS NULL)
      OR {expand_template(_IS_INVALID_DECIMAL, SENSORS, " OR ")} THEN 'bad_number'
END AS reason
FROM (
    SELECT *, {expand_template(_FIELD_TEXT, _COLUMNS)}
    FROM (
        SELECT *, {expand_template(_FIELDS, ["raw_line"])} AS fields
        FROM (SELECT file_id, kind, header, needed, generate_subscripts(lines, 1) AS line_no,
                     unnest(lines) AS raw_line
              FROM ({_VALIDATED_FILES}) WHERE problem IS NULL)
        WHERE line_no > 1 AND raw_line != ''
    )
)
"""

VALIDATE_CSV_FILES = f"""
SELECT file_id, f.kind, coalesce(problem, CASE WHEN count(reason) > 0 THEN 'bad_lines' ELSE 'ok' END) AS status,
       count(line_no) AS data_lines, count(reason) AS bad_lines
FROM ({_VALIDATED_FILES}) f LEFT JOIN ({_VALIDATED_LINES}) USING (file_id) GROUP BY file_id, f.kind, problem
"""

QUARANTINE_CSV_LINES = f"SELECT file_id, line_no, kind, reason, raw_line FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

INGEST_TELEMETRY_CSV = f"""
SELECT file_id, line_no, datetime::TIMESTAMP AS datetime, machineid::BIGINT AS machineid,
       {expand_template("@::DOUBLE AS @", SENSORS)}
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL AND kind = 'telemetry'
"""

INGEST_EVENT_CSV = f"""
SELECT file_id, line_no, kind, datetime::TIMESTAMP AS datetime, machineid::BIGINT AS machineid,
       coalesce(errorid, comp, failure) AS code
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL AND kind IN ('errors', 'maintenance', 'failures')
"""

_LATEST_ENTRIES = f"""
SELECT DISTINCT ON (machineid) *
FROM (SELECT machineid::BIGINT AS machineid, model, age::INT AS age, file_id, line_no
      FROM ({_VALIDATED_LINES}) WHERE reason IS NULL AND kind = 'machines')
ORDER BY file_id DESC, line_no DESC
"""

MERGED_MACHINE_REGISTER = f"""
SELECT machineid, {expand_template("CASE WHEN file_id IS NULL THEN old.@ ELSE new.@ END AS @", ["model", "age"])}, file_id,
       CASE WHEN file_id IS NULL THEN 'keep' WHEN old.machineid IS NULL THEN 'insert' ELSE 'update' END AS action
FROM machines old FULL JOIN ({_LATEST_ENTRIES}) new USING (machineid)
"""

LANDED_FILES_DATASET = f"""
WITH telemetry AS MATERIALIZED ({INGEST_TELEMETRY_CSV}),
     logged AS MATERIALIZED ({INGEST_EVENT_CSV}),
     error_log AS (SELECT datetime, machineid, code AS errorid FROM logged WHERE kind = 'errors'),
     maintenance AS (SELECT datetime, machineid, code AS comp FROM logged WHERE kind = 'maintenance'),
     failures AS (SELECT datetime, machineid, code AS failure FROM logged WHERE kind = 'failures'),
     machines AS ({_LATEST_ENTRIES})
{LABELED_DATASET}
"""

EXPORTED_DATASET = f"""
SELECT * REPLACE ({expand_template(f"{NAN_TO_NULL} AS @", FEATURES)}, {expand_template("nullif(@, '') AS @", ["model", "failure"])})
FROM training_set WHERE datetime BETWEEN '2015-06-15 01:00:00' AND '2015-10-15 01:00:00'
"""

SORTED_TELEMETRY = f"""
SELECT row_number() OVER (ORDER BY machineid, datetime, {expand_template("@", SENSORS)}) AS row_no, *
FROM (SELECT machineid, datetime, {expand_template(f"{NAN_TO_NULL} AS @", SENSORS)} FROM telemetry)
"""
