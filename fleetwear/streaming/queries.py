"""Queries that replay a data folder's tables through the streaming jobs and return each job's final result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.time import to_calendar_date
from fleetwear.incremental.final_features import FinalFeatureLog
from fleetwear.learning.queries import LAST_SPLIT
from fleetwear.schemas import FEED_TABLES, KEYS, SENSORS
from fleetwear.sources.tables import load, small_table
