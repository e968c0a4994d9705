"""Tests for the physical plan properties that the queries rely on to scale."""

import io
import re
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from fleetwear.features import queries as features
from fleetwear.features.labels import with_horizon_label
from fleetwear.plans.feature_job import run_feature_job
from fleetwear.profiling import queries as profiling
from fleetwear.profiling.audits import find_unusable_events
from fleetwear.reliability import queries as reliability
from fleetwear.sources.tables import InputPaths, load
from tests.faults import Stop


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")


def get_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return re.sub(r"#\d+L?", "", stdout.getvalue())


@pytest.mark.parametrize(
    "query",
    [
        features.rolling_sensor_stats,
        features.component_age,
        profiling.reading_gaps,
        reliability.error_precursors,
    ],
    ids=lambda query: query.__name__,
)
def test_time_ordered_windows_partition_by_machine_and_block(spark, unruly_dir, query):
    partition_specs = re.findall(
        r"Window .*, \[(.*?)\], \[(?:tick|datetime) ",
        get_plan(query(spark, unruly_dir)),
    )
    assert set(partition_specs) == {"machineid, block"}


def test_feature_job_materializes_readings_without_shuffling_them(
    spark, unruly_dir, tmp_path
):
    with patch(
        "fleetwear.plans.feature_job.materialize", side_effect=Stop
    ) as mock_materialize, pytest.raises(Stop):
        run_feature_job(
            spark, InputPaths.in_folder(unruly_dir), f"{tmp_path}/out", None, None
        )
    assert get_plan(mock_materialize.call_args.args[0]).count("Exchange") == len(
        ["errors"]
    )


def test_error_features_prune_sensor_columns(spark, unruly_dir):
    assert "volt" not in get_plan(features.error_features(spark, unruly_dir))
