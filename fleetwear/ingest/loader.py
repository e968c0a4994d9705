"""Idempotent loading of landed CSV files into typed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType

from fleetwear.ingest.register import get_latest_entries
from fleetwear.schemas import INPUTS, build_schema
from fleetwear.session import run_concurrently
from fleetwear.sources.csv_files import file_statuses, parse_files
from fleetwear.sources.csv_lines import good_lines, rejects
from fleetwear.sources.landed_folder import LandingDirectory
from fleetwear.sources.scratch import cached, materialize, short_lived_tables, store
from fleetwear.sources.stored import BatchLog
from fleetwear.sources.tables import Inputs

_LINE_LOCATION_SCHEMA = build_schema(file_id=LongType(), line_no=LongType())
_REJECTS_SCHEMA = build_schema(
    _LINE_LOCATION_SCHEMA, kind=StringType(), reason=StringType(), raw_line=StringType()
)
_FILES_SCHEMA = build_schema(
    file_id=LongType(),
    kind=StringType(),
    status=StringType(),
    data_lines=LongType(),
    bad_lines=LongType(),
)
_DIGESTS_SCHEMA = build_schema(
    file_name=StringType(), digest=StringType(), file_id=LongType()
)


class CsvLoader:
    """Maintains a typed table per kind, a rejects table and a manifest of loaded files under one directory.

    The manifest is written last and commits the batch. An interrupted batch is invisible to readers, and the
    next load overwrites it. A directory must always be loaded with the same `kinds`.
    """

    def __init__(
        self, spark: SparkSession, path: str, kinds: Sequence[str] = tuple(INPUTS)
    ):
        self._spark = spark
        self._tables = {
            kind: BatchLog(
                spark,
                f"{path}/{kind}",
                build_schema(_LINE_LOCATION_SCHEMA, INPUTS[kind]),
            )
            for kind in kinds
        }
        self._rejects = BatchLog(spark, f"{path}/rejects", _REJECTS_SCHEMA)
        self._files = BatchLog(spark, f"{path}/files", _FILES_SCHEMA)
        self._digests = BatchLog(spark, f"{path}/digests", _DIGESTS_SCHEMA)
        self._kinds = None if set(kinds) == set(INPUTS) else list(kinds)

    def load(self, files_df: DataFrame) -> None:
        """Load the files whose `file_id` is not yet in the manifest.

        A loader configured for all kinds records files of an unknown kind as invalid. A loader configured for
        a subset skips files of any other kind.
        """
        batch_id = self._files.next_batch()
        new_files_df = self._own(files_df).join(self._files.read(), "file_id", "anti")
        if batch_id == 0 or not new_files_df.isEmpty():
            self.load_batch(batch_id, new_files_df)

    def load_folder(self, source_dir: str) -> None:
        """Load new CSV files from a directory, deduplicated by name and content. Files may be of any size."""
        batch_id = self._files.next_batch()
        landing_dir = LandingDirectory(self._spark, source_dir)
        with short_lived_tables(self._spark):
            new_files_df = self._unseen(
                batch_id, materialize(self._own(landing_dir.files()))
            )
            if batch_id == 0 or not new_files_df.isEmpty():
                self._store(batch_id, landing_dir.parse(new_files_df, self._kinds))

    def first_copies(self, batch_id: int, files_df: DataFrame) -> DataFrame:
        """Deduplicate files by name and content, within the batch and against earlier batches.

        Within the batch, the lowest `file_id` is kept. Only digests are stored and compared, so the contents
        of many duplicates are never shuffled to a single task.
        """
        return self._unseen(
            batch_id,
            files_df.selectExpr("*", "coalesce(sha2(csv_text, 256), '') AS digest"),
        )

    def load_batch(self, batch_id: int, files_df: DataFrame) -> None:
        """Load files as the given batch, unless it is already committed. Each file is parsed once for all tables."""
        if not self._files.has(batch_id):
            self._store(batch_id, parse_files(files_df, self._kinds))

    def rows(self, kind: str) -> DataFrame:
        """Return the valid rows of one kind, with their `file_id` and `line_no`."""
        return self._tables[kind].read(through=self._files.latest())

    def inputs(self) -> Inputs:
        """Return all five tables as feature job inputs, keeping only the latest entry for each machine."""
        tables = {kind: self.rows(kind) for kind in INPUTS}
        tables["machines"] = get_latest_entries(tables["machines"])
        return Inputs(
            **{
                kind: df.drop(*_LINE_LOCATION_SCHEMA.names)
                for kind, df in tables.items()
            }
        )

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their reasons. An invalid file is reported as its line 1."""
        return self._rejects.read(through=self._files.latest())

    def files(self) -> DataFrame:
        """Return the loaded files with their status and line counts."""
        return self._files.read()

    def _own(self, files_df: DataFrame) -> DataFrame:
        return (
            files_df.filter(col("kind").isin(self._kinds)) if self._kinds else files_df
        )

    def _unseen(self, batch_id: int, files_df: DataFrame) -> DataFrame:
        digests_df = files_df.groupBy("file_name", "digest").agg(
            F.min("file_id").alias("file_id")
        )
        previous_digests_df = self._digests.read(through=batch_id - 1)
        self._digests.write(
            batch_id,
            digests_df.join(previous_digests_df, ["file_name", "digest"], "anti"),
        )
        return files_df.drop("digest").join(
            self._digests.batch(batch_id), "file_id", "semi"
        )

    def _store(self, batch_id: int, lines_df: DataFrame) -> None:
        with cached(lines_df) as parsed_df:
            outputs = {
                log: good_lines(parsed_df).filter(col("kind") == kind)
                for kind, log in self._tables.items()
            }
            outputs[self._rejects] = rejects(parsed_df, "file_id")
            run_concurrently(
                self._spark,
                [partial(log.write, batch_id, df) for log, df in outputs.items()],
            )
            self._files.write(batch_id, file_statuses(parsed_df))


def quarantine_bad_lines(files_df: DataFrame, path: str) -> DataFrame:
    """Write the rejected data lines of valid files with their location and reason, overwriting previous output."""
    return store(rejects(parse_files(files_df), "file_id").filter("line_no > 1"), path)
