"""Queries over the late-arriving rows in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from fleetwear.schemas import FEED_TABLES
from fleetwear.sources.tables import load
