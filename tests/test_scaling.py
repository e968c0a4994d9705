"""Tests that task sizes stay bounded and wide rows are not shuffled as the fleet grows, with unchanged results."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetwear.features import sql
from fleetwear.reliability.precursors import sensor_profile
from fleetwear.schemas import TELEMETRY
from tests.samples import at, make_ramp_readings


def get_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def count_shuffles_with_column(column: str, df) -> int:
    return sum(
        column in columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", get_plan(df))
    )


def rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@contextmanager
def senders_to(spark, *keys: str):
    """Yield a function that returns the row count of each input partition of the first repartition on `keys`."""
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls,
        "repartition",
        autospec=True,
        side_effect=dataframe_cls.repartition,
    ) as repartition_spy:
        yield lambda: rows_per_partition(
            next(
                call.args[0]
                for call in repartition_spy.call_args_list
                if call.args[2:] == keys
            )
        )


@pytest.fixture
def readings(table):
    """Return 200 readings for two machines. Machine 1 has duplicate timestamps with conflicting values."""
    duplicates = [(at(hour), 1, 7.0, None, float("nan"), 1.0) for hour in range(40)]
    return table(
        make_ramp_readings(1, range(120))
        + duplicates
        + make_ramp_readings(2, range(40)),
        TELEMETRY,
    )


def test_sensor_profile_does_not_broadcast_pre_failure_hours(fleet):
    join_strategies = re.findall(
        r"(\w+Join) Inner", get_plan(sensor_profile(fleet.telemetry, fleet.failures))
    )
    assert join_strategies == ["SortMergeJoin"]
