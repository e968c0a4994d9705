"""Column names, categorical values and table schemas for the fleet data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEYS = ["machineid", "datetime"]

# Machine sensors, error codes and components, plus the class labels in report order.
SENSORS = ["volt", "rotate", "pressure", "vibration"]
ERROR_CODES = ["error1", "error2", "error3", "error4", "error5"]
COMPONENTS = ["comp1", "comp2", "comp3", "comp4"]
NO_FAILURE = "none"
LABELS = [NO_FAILURE, *COMPONENTS]


def feature_names(columns: list[str], *suffixes: str) -> list[str]:
    """Return `<column><suffix>` for every combination, grouped by suffix."""
    return [column + suffix for suffix in suffixes for column in columns]


STATS_3H = feature_names(SENSORS, "mean_3h", "sd_3h")
STATS_24H = feature_names(SENSORS, "mean_24h", "sd_24h")
SENSOR_FEATURES = STATS_3H + STATS_24H
ERROR_FEATURES = feature_names(ERROR_CODES, "count")
FEATURES = SENSOR_FEATURES + ERROR_FEATURES + COMPONENTS
NUMERIC_PREDICTORS = [*FEATURES, "age"]


def build_schema(*parts: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields in `parts`, followed by `columns`."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def uniform_schema(data_type: DataType, names: Iterable[str]) -> StructType:
    """Build a schema in which every column has the same type."""
    return build_schema(**dict.fromkeys(names, data_type))


KEY_SCHEMA = build_schema(machineid=LongType(), datetime=TimestampNTZType())
_LOG_KEY_SCHEMA = build_schema(datetime=TimestampNTZType(), machineid=LongType())

TELEMETRY = build_schema(_LOG_KEY_SCHEMA, uniform_schema(DoubleType(), SENSORS))
ERRORS = build_schema(_LOG_KEY_SCHEMA, errorid=StringType())
MAINTENANCE = build_schema(_LOG_KEY_SCHEMA, comp=StringType())
FAILURES = build_schema(_LOG_KEY_SCHEMA, failure=StringType())

# Attribute columns required in the machines table by default. Jobs can override them.
ATTRIBUTES = build_schema(model=StringType(), age=IntegerType())


def machine_schema(attributes: StructType) -> StructType:
    return build_schema(build_schema(machineid=LongType()), attributes)


def feature_schema(attributes: StructType) -> StructType:
    return build_schema(KEY_SCHEMA, uniform_schema(DoubleType(), FEATURES), attributes)


def dataset_schema(attributes: StructType) -> StructType:
    return build_schema(feature_schema(attributes), failure=StringType())


MACHINES = machine_schema(ATTRIBUTES)
FEATURE_TABLE = feature_schema(ATTRIBUTES)
DATASET = dataset_schema(ATTRIBUTES)

# Schemas of the five raw inputs, keyed by file kind.
INPUTS = {
    "telemetry": TELEMETRY,
    "errors": ERRORS,
    "maintenance": MAINTENANCE,
    "failures": FAILURES,
    "machines": MACHINES,
}

# Schemas of the three streaming inputs. The first column is the row's arrival time on the collector's clock.
FEEDS = {
    kind: build_schema(build_schema(arrived_at=TimestampNTZType()), INPUTS[kind])
    for kind in ("telemetry", "errors", "maintenance")
}
FEED_TABLES = {
    "telemetry": "telemetry_feed",
    "errors": "error_feed",
    "maintenance": "maintenance_feed",
}

# Schemas of the tables in a data directory, each stored as `<name>.parquet`.
TABLES = {
    "telemetry": TELEMETRY,
    "error_log": ERRORS,
    "maintenance": MAINTENANCE,
    "failures": FAILURES,
    "machines": MACHINES,
    **{name: FEEDS[kind] for kind, name in FEED_TABLES.items()},
    "late_telemetry": build_schema(build_schema(delivery=IntegerType()), TELEMETRY),
    "csv_files": build_schema(
        file_id=LongType(),
        kind=StringType(),
        file_name=StringType(),
        csv_text=StringType(),
    ),
    "training_set": DATASET,
    "training_archives": build_schema(
        archive_id=LongType(), file_name=StringType(), zip_bytes=BinaryType()
    ),
    "prediction_log": build_schema(
        build_schema(split=IntegerType()),
        KEY_SCHEMA,
        uniform_schema(StringType(), ["model", "failure", "predicted_failure"]),
    ),
}
