"""Parse raw CSV files stored as a table of `file_id`, `kind`, `file_name` and the full `csv_text`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    when,
)

from fleetwear.functions.csv import LINE_END
from fleetwear.schemas import INPUTS, KEYS
from fleetwear.sources.csv_lines import parse_chunks

CHUNK_LINES = 10_000


def parse_files(
    files: DataFrame, kinds: Sequence[str] | None = None, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Parse files into one row per line, optionally filtering by `kinds`. See `parse_chunks` for the output.

    Files with null or empty text are rejected as 'empty'. Each line requires a machine ID, and a timestamp if its
    schema has one.
    """
    if kinds is not None:
        files = files.filter(col("kind").isin(*kinds))
    text = coalesce("csv_text", lit(""))
    chunks = (
        files.select("file_id", "kind", split(text, LINE_END).alias("lines"))
        .withColumn(
            "first_line_no", explode(sequence(lit(1), size("lines"), lit(chunk_lines)))
        )
        .withColumn(
            "problem", expr("IF(size(lines) = 1 AND lines[0] = '', 'empty', NULL)")
        )
        .withColumn("header", col("lines")[0])
        .withColumn("lines", F.slice("lines", col("first_line_no"), chunk_lines))
    )
    return parse_file_chunks(chunks, kinds)


def parse_file_chunks(
    chunks: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Apply `parse_chunks` to chunks of raw file lines, using the input schemas for `kinds` (all by default)."""
    return parse_chunks(
        chunks,
        "file_id",
        {kind: INPUTS[kind] for kind in kinds or INPUTS},
        required=KEYS,
    )


def file_statuses(parsed: DataFrame) -> DataFrame:
    """Return each file's status ('empty', 'bad_header', 'bad_lines' or 'ok') and its data and rejected line counts."""
    file_stats = parsed.groupBy("file_id", "kind").agg(
        expr("bool_or(reason = 'empty')").alias("empty"),
        expr("bool_or(reason = 'bad_header')").alias("bad_header"),
        expr("count_if(line_no > 1)").alias("data_lines"),
        expr("count_if(line_no > 1 AND reason IS NOT NULL)").alias("bad_lines"),
    )
    status = (
        when(col("empty"), "empty")
        .when(col("bad_header"), "bad_header")
        .when(col("bad_lines") > 0, "bad_lines")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_id", "kind", status.alias("status"), "data_lines", "bad_lines"
    )
