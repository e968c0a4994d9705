"""Ingestion and export queries over the tables in a data directory. Output is written to the shared directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fleetwear.ingest import exports
from fleetwear.ingest.loader import CsvLoader, quarantine_bad_lines
from fleetwear.ingest.register import MachineRegister
from fleetwear.plans.feature_job import DEFAULT_PERIOD
from fleetwear.schemas import DATASET
from fleetwear.sources.csv_files import file_statuses, parse_files
from fleetwear.sources.tables import load, read_csv


def validate_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each landed file against the schema for its kind and count its invalid lines."""
    return file_statuses(parse_files(load(spark, sf_dir, "csv_files")))
