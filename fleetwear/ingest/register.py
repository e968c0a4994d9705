"""The machine register, maintained by upserting landed machine files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import LongType, StringType

from fleetwear.operators.ordering import get_latest_per_key
from fleetwear.schemas import MACHINES, build_schema
from fleetwear.sources.csv_files import parse_files
from fleetwear.sources.csv_lines import good_lines
from fleetwear.sources.stored import KeyedTable

_ENTRIES_SCHEMA = build_schema(
    MACHINES, file_id=LongType(), line_no=LongType(), action=StringType()
)


def get_latest_entries(lines_df: DataFrame) -> DataFrame:
    """Return the latest entry for each machine, ordered by `file_id` and then `line_no`."""
    return get_latest_per_key(lines_df, ["machineid"], ["file_id", "line_no"])


class MachineRegister:
    """A table with one row per machine, including the source file and line of its values.

    `action` is 'keep' for an initial machine that appears in no file, 'update' for one that does appear in a
    file, and 'insert' for a machine that was not in the initial register.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _ENTRIES_SCHEMA, ["machineid"])

    def create(self, machines: DataFrame) -> None:
        """Initialize the register. Does nothing if it already exists."""
        null_long = lit(None).cast("long")
        self.table.merge(
            0,
            machines.withColumns(
                {"file_id": null_long, "line_no": null_long, "action": lit("keep")}
            ),
        )

    def merge_files(self, files_df: DataFrame) -> None:
        """Upsert the latest valid entry for each machine. Nulls overwrite existing values.

        An entry is applied only if it is newer than the stored one, so files may be replayed or arrive out of order.
        """
        latest_df = get_latest_entries(good_lines(parse_files(files_df, ["machines"])))
        existing_df = self.table.read().selectExpr(
            "machineid", "struct(file_id, line_no) AS source", "action AS was"
        )
        changes_df = (
            latest_df.join(existing_df, "machineid", "left")
            .filter("source.file_id IS NULL OR struct(file_id, line_no) > source")
            .withColumn(
                "action", expr("IF(was IS NULL OR was = 'insert', 'insert', 'update')")
            )
        )
        self.table.merge(self.table.next_batch(), changes_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("line_no")
