"""Read input tables with their declared schemas and write labelled datasets as CSV."""

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fleetwear import schemas
from fleetwear.functions.csv import has_value, parse, try_parse
from fleetwear.functions.time import TIME_FORMAT
from fleetwear.functions.values import nan_to_null, to_sql_literals
from fleetwear.sources import filesystem
from fleetwear.sources.scratch import materialize

# Use a header row, escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marker file for a CSV directory whose values contain line breaks, which makes its part files non-splittable.
_HAS_LINE_BREAKS = "_HAS_LINE_BREAKS"

# Gzip is not splittable, so cap each part file at about 80 MB of text. Higher levels gain little on numeric data.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 200_000,
}


class SchemaError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a known table from a data folder using its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_feature_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load the telemetry, error log, maintenance and machines tables from a data folder."""
    return [
        load(spark, folder, name)
        for name in ("telemetry", "error_log", "maintenance", "machines")
    ]


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that scanning it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a summary whose size is independent of the data and return it as a local relation, like `small_table`."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file, directory or glob contains Parquet, based on magic bytes rather than the extension."""
    sample_file = filesystem.first_data_file(spark, path)
    if sample_file is None:
        raise FileNotFoundError(f"no data at {path}")
    return filesystem.read_bytes(spark, sample_file, 4) == b"PAR1"


def read_table(
    spark: SparkSession, path: str, schema: StructType, others: bool = False
) -> DataFrame:
    """Read Parquet, CSV with a header, or a named catalog table, and conform it to `schema`.

    Columns are matched by name, ignoring order and case. A missing column raises `SchemaError`, and a malformed
    timestamp or number fails the read with an error that quotes the value. CSV is parsed eagerly into a scratch
    table, so every line is validated before a job writes anything and later scans are columnar.

    If `others` is true, extra columns are appended. For CSV, those containing only numbers get a numeric type.
    """
    if (
        re.fullmatch(r"\w+(\.\w+)*", path)
        and not filesystem.exists(spark, path)
        and spark.catalog.tableExists(path)
    ):
        return _conform_to_schema(spark.table(path), schema, path, others)
    if is_parquet(spark, path):
        return _conform_to_schema(spark.read.parquet(path), schema, path, others)
    parsed_df = materialize(read_csv(spark, path, schema, others))
    return _infer_numeric_types(parsed_df, parsed_df.columns[len(schema) :])


def read_csv(
    spark: SparkSession, path: str, schema: StructType, others: bool = False
) -> DataFrame:
    """Read CSV like `read_table`, but parse the rows lazily.

    Spark applies one header to all files, so files with different headers are read separately and unioned by name.
    """
    options = {**_CSV_DIALECT, "mode": "FAILFAST"}
    if filesystem.glob(spark, f"{path}/{_HAS_LINE_BREAKS}"):
        options |= {"multiLine": True, "lineSep": "\n"}
    dfs = []
    header_groups = _group_files_by_header(spark, path)
    for header, files in header_groups:
        column_names = [
            name or f"unnamed{index}"
            for index, name in enumerate(next(csv.reader([header])))
        ]
        raw_df = (
            spark.read.options(**options)
            .schema(schemas.uniform_schema(StringType(), column_names))
            .csv(path)
        )
        group_df = (
            raw_df.where(f"_metadata.file_path IN ({to_sql_literals(files)})")
            if len(header_groups) > 1
            else raw_df
        )
        dfs.append(
            _conform_to_schema(
                group_df, schema, files[0] if len(files) == 1 else path, others
            )
        )
    if not dfs:
        raise SchemaError(f"{path} has no header")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Group file paths by header line, scanning only the first block of each file."""
    lines_df = spark.read.text(path).where(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("position")
    )
    headers_df = numbered_df.groupBy("file_path").agg(
        min_by("value", "position").alias("header")
    )
    return sorted(headers_df.groupBy("header").agg(collect_list("file_path")).collect())


def _conform_to_schema(
    df: DataFrame, schema: StructType, path: str, others: bool
) -> DataFrame:
    source_fields = {field.name.lstrip("\ufeff").lower(): field for field in df.schema}
    missing = [name for name in schema.names if name.lower() not in source_fields]
    if missing:
        raise SchemaError(
            f"{path} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    cast_exprs = [
        f"{_cast_sql(source_fields.pop(field.name.lower()), field, path)} AS `{field.name}`"
        for field in schema
    ]
    return df.selectExpr(
        *cast_exprs, *[f"`{field.name}`" for field in source_fields.values() if others]
    )


def _infer_numeric_types(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to the narrowest numeric type that fits all its values, if there is one."""
    casts = [
        (name, try_parse(f"`{name}`", dtype))
        for dtype in (DoubleType(), LongType())
        for name in string_columns
    ]
    if not casts:
        return df
    checks = [
        f"every({expr} IS NOT NULL) FILTER (WHERE {has_value(f'`{name}`')})"
        for name, expr in casts
    ]
    checks_df = df.selectExpr(*checks)
    return df.withColumns(
        {
            name: F.expr(expr)
            for (name, expr), is_valid in zip(casts, checks_df.first())
            if is_valid
        }
    )


def _cast_sql(source_field: StructField, target_field: StructField, path: str) -> str:
    column = f"`{source_field.name}`"
    if source_field.dataType == StringType() and target_field.dataType != StringType():
        return parse(
            column, target_field.dataType, f"column {target_field.name} of {path}"
        )
    return f"CAST({column} AS {target_field.dataType.simpleString()})"


def read_machines(
    spark: SparkSession, path: str, attributes: StructType = schemas.ATTRIBUTES
) -> DataFrame:
    """Read a machines table that has at least the given attributes. Each of its columns becomes a feature."""
    return read_table(spark, path, schemas.machine_schema(attributes), others=True)


def read_dataset(
    spark: SparkSession, path: str, attributes: StructType = schemas.ATTRIBUTES
) -> DataFrame:
    """Read a labelled dataset from a table or CSV, with the given machine attributes and any extra columns."""
    return read_table(spark, path, schemas.dataset_schema(attributes), others=True)


def write_dataset(dataset: DataFrame, path: str, compress: bool = False) -> None:
    """Write CSV part files with a header, overwriting existing output. If `compress` is true, gzip them.

    Null, NaN and empty strings become empty fields; all other values round-trip through `read_dataset`. String
    columns are scanned a second time to detect line breaks, so persist the dataset if it is expensive to compute.
    """
    filesystem.check_safe_to_overwrite(dataset.sparkSession, path)
    cleaned_df = dataset.withColumns(
        {name: nan_to_null(name) for name, dtype in dataset.dtypes if dtype == "double"}
    )
    writer = cleaned_df.write.options(
        **_CSV_DIALECT, timestampNTZFormat=TIME_FORMAT, emptyValue="", lineSep="\n"
    )
    writer.options(**(_GZIP_OPTIONS if compress else {})).csv(path, mode="overwrite")
    concatenated_text = concat_ws(
        "", *[name for name, dtype in dataset.dtypes if dtype == "string"]
    )
    if dataset.where(concatenated_text.rlike(r"[\r\n]")).count():
        filesystem.write_text(dataset.sparkSession, f"{path}/{_HAS_LINE_BREAKS}", "")


@dataclass(frozen=True)
class Inputs:
    """The five raw input tables of a fleet."""

    telemetry: DataFrame
    errors: DataFrame
    maintenance: DataFrame
    failures: DataFrame
    machines: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


@dataclass(frozen=True)
class InputPaths:
    """Paths to the five raw inputs, each either a Parquet table or CSV with a header."""

    telemetry: str
    errors: str
    maintenance: str
    failures: str
    machines: str

    @classmethod
    def in_folder(cls, folder: str) -> "InputPaths":
        names = ["telemetry", "error_log", "maintenance", "failures", "machines"]
        return cls(*[table_path(folder, name) for name in names])


def read_inputs(
    spark: SparkSession, paths: InputPaths, attributes: StructType = schemas.ATTRIBUTES
) -> Inputs:
    """Read the five raw inputs. See `read_machines` for `attributes`."""
    log_names = [name for name in schemas.INPUTS if name != "machines"]
    logs = {
        name: read_table(spark, getattr(paths, name), schemas.INPUTS[name])
        for name in log_names
    }
    return Inputs(**logs, machines=read_machines(spark, paths.machines, attributes))
