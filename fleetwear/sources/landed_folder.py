"""Read CSV files of any size from a landing directory.

Spark's text reader divides a large file into input splits read by different tasks and provides no line numbers.
Lines are therefore numbered within each split, then offset by the line count of the preceding splits, so no task
has to hold a whole file in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from fleetwear.operators.joins import look_up
from fleetwear.schemas import INPUTS
from fleetwear.sources.csv_files import parse_file_chunks
from fleetwear.sources.scratch import materialize
from fleetwear.sources.tables import small_table

# Smaller than `csv_files.CHUNK_LINES` because a task buffers up to 128 chunks at once during aggregation.
CHUNK_LINES = 250

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class LandingDirectory:
    """Reader for all `.csv` files (case-insensitive) under a directory. Files are listed once, at construction."""

    def __init__(self, spark: SparkSession, directory: str):
        self._text = spark.read.text(
            directory,
            lineSep="\n",
            pathGlobFilter="*.[cC][sS][vV]",
            recursiveFileLookup=True,
        )
        self._lines = self._text.selectExpr(
            "struct(_metadata.file_path AS file_name, _metadata.file_block_start AS start) AS split",
            "unix_seconds(_metadata.file_modification_time) AS landed_at",
            f"monotonically_increasing_id() % {_ROWS_PER_TASK} AS place",
            "value AS line",
        )

    def files(self) -> DataFrame:
        """Return each file's `file_id`, `kind`, `file_name` and `digest`, scanning once and shuffling a row per split.

        `kind` is the first input kind found in the file name (case-insensitive), or 'unknown'. `digest` is the sum of
        line hashes weighted by line number, so it depends on line order but not on split boundaries. `file_id` combines
        the modification time with a hash of the name and digest, so it increases with arrival time. Empty files get a
        negative ID.
        """
        line_hash = xxhash64("line").cast("decimal(20, 0)")
        hash_sums = F.sum(line_hash).alias("plain"), F.sum(
            line_hash * col("place")
        ).alias("weighted")
        splits = _compute_split_offsets(
            self._lines, F.max("landed_at").alias("landed_at"), *hash_sums
        )
        scanned_files = splits.groupBy("split.file_name").agg(
            F.max("landed_at").alias("landed_at"),
            expr("string(sum(weighted + shift * plain)) AS digest"),
        )
        # Empty files appear only in the file listing. Normalize its `file:///a` URIs to match the scan's `file:/a`.
        file_names = [
            (name.replace(":///", ":/", 1),) for name in self._text.inputFiles()
        ]
        all_files = small_table(
            self._text.sparkSession, file_names, "file_name string"
        ).join(scanned_files, "file_name", "full")
        kind_expr = f"regexp_substr(lower(substring_index(file_name, '/', -1)), '{'|'.join(INPUTS)}')"
        return all_files.fillna({"landed_at": -(1 << 31), "digest": ""}).selectExpr(
            "shiftleft(landed_at, 31) + shiftrightunsigned(xxhash64(file_name, digest), 33) AS file_id",
            f"coalesce({kind_expr}, 'unknown') AS kind",
            "file_name",
            "digest",
        )

    def parse(
        self,
        files: DataFrame,
        kinds: Sequence[str] | None = None,
        chunk_lines: int = CHUNK_LINES,
    ) -> DataFrame:
        """Parse a materialized subset of `files()` with one shuffle. The output matches `csv_files.parse_files`."""
        lines_with_file_name = self._lines.withColumn(
            "file_name", col("split.file_name")
        )
        selected_lines = look_up(
            lines_with_file_name, files.select("file_name", "file_id"), "file_name"
        ).filter("file_id IS NOT NULL")
        # Materialize the lines with their positions, because a rescan could produce different splits.
        lines = materialize(selected_lines.select("file_id", "split", "place", "line"))
        numbered_lines = look_up(
            lines,
            materialize(_compute_split_offsets(lines).select("split", "shift")),
            "split",
        ).selectExpr(
            "file_id",
            "place + shift AS line_no",
            r"regexp_replace(line, r'\r\z', '') AS line",
        )
        headers = numbered_lines.filter("line_no = 1").selectExpr(
            "file_id", "line AS header"
        )
        files_with_headers = materialize(
            files.select("file_id", "kind").join(headers, "file_id", "left")
        )

        first_line_no = expr(
            f"line_no - (line_no - 1) % {chunk_lines} AS first_line_no"
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "line")))[
            "line"
        ].alias("lines")
        chunks = look_up(
            numbered_lines.groupBy("file_id", first_line_no).agg(sorted_lines),
            files_with_headers,
            "file_id",
        )
        empty_chunk_exprs = (
            "1L AS first_line_no",
            "array('') AS lines",
            "'' AS header",
            "'empty' AS problem",
        )
        empty_file_chunks = files_with_headers.filter("header IS NULL").selectExpr(
            "file_id", "kind", *empty_chunk_exprs
        )
        parsed = parse_file_chunks(
            chunks.withColumn("problem", lit(None).cast("string")), kinds
        )
        return parsed.unionByName(parse_file_chunks(empty_file_chunks, kinds))


def _compute_split_offsets(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `extra_aggs` and `shift`, the offset from a line's `place` to its line number, for each `split`.

    The window runs over only one row per split.
    """
    split_stats = lines.groupBy("split").agg(
        count("*").alias("lines"), F.max("place").alias("last_place"), *extra_aggs
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("split.file_name").orderBy("split.start")
    )
    return split_stats.withColumn("shift", cumulative_line_count - col("last_place"))
