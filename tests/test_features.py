"""Tests for hand-computed feature values and feature table invariants."""

from dataclasses import replace
from datetime import datetime

import pytest
from pytest import approx

from fleetwear.features import events, labels, sensors
from fleetwear.operators.rolling import prepare_rolling_blocks
from fleetwear.operators.ticks import TickAxis
from fleetwear.schemas import COMPONENTS, ERRORS, FAILURES, KEY_SCHEMA, TELEMETRY
from tests.comparing import assert_same_rows
from tests.samples import at, make_ramp_readings


def collect_by_time(df, *columns):
    return {row.datetime: tuple(row[name] for name in columns) for row in df.collect()}


def test_bin_uses_first_complete_window(table):
    features_df = sensors.build_sensor_features(table(make_ramp_readings(), TELEMETRY))
    assert collect_by_time(
        features_df, "voltmean_3h", "voltsd_3h", "voltmean_24h", "voltsd_24h"
    ) == {
        at(24): approx((22, 1, 11.5, 50**0.5)),
        at(27): approx((25, 1, 12.5, 50**0.5)),
        at(30): approx((28, 1, 15.5, 50**0.5)),
    }


def test_tick_missing_for_one_machine_invalidates_its_windows(table):
    readings = make_ramp_readings() + make_ramp_readings(2, set(range(30)) - {2})
    stats_df = sensors.compute_stats_24h(table(readings, TELEMETRY)).filter(
        "machineid = 2"
    )
    assert collect_by_time(stats_df, "voltmean_24h") == {
        at(27): approx((14.5,)),
        at(30): approx((15.5,)),
    }


def test_hour_missing_for_all_machines_is_skipped(table):
    stats_df = sensors.compute_stats_24h(
        table(make_ramp_readings(2, set(range(30)) - {2}), TELEMETRY)
    )
    assert collect_by_time(stats_df, "voltmean_24h")[at(27)] == approx((298 / 24,))


def test_readings_with_same_timestamp_are_averaged_before_binning(table):
    readings = make_ramp_readings(hours=range(31)) + [
        (at(21), 1, 27.0, 27.0, 27.0, 27.0)
    ]
    stats = collect_by_time(
        sensors.compute_stats_3h(table(readings, TELEMETRY)), "voltmean_3h", "voltsd_3h"
    )
    assert stats[at(24)] == approx((23, 1))
    assert stats[at(33)] == (30, None)


def test_constant_readings_after_spike_have_exactly_zero_stddev(table):
    readings = [
        (at(hour), 1, *[9999.0 if hour == 0 else 0.1] * 4) for hour in range(25)
    ]
    stats = collect_by_time(
        sensors.compute_rolling_stats(table(readings, TELEMETRY)),
        "voltmean_24h",
        "voltsd_24h",
    )
    assert stats[at(24)] == (0.1, 0.0)


def test_error_counts_ignore_errors_between_ticks(table):
    errors_df = table([(at(hour), 1, "error1") for hour in (0, 0, 4.5, 25)], ERRORS)
    counts_df = events.rolling_error_counts(
        table(make_ramp_readings() * 2, TELEMETRY), errors_df
    )
    assert collect_by_time(counts_df, "error1count", "error5count") == {
        at(24): (2, 0),
        at(27): (0, 0),
        at(30): (1, 0),
    }


@pytest.mark.parametrize("horizon_bins, warning", [(0, "none"), (7, "comp2")])
def test_label_failures_labels_rows_within_horizon(table, horizon_bins, warning):
    features_df = table([(1, at(hour)) for hour in (0, 3, 21, 24, 27)], KEY_SCHEMA)
    failures_df = table(
        [(at(24), 1, "comp4"), (at(24), 1, "comp2"), (at(22), 1, "comp1")], FAILURES
    )
    rows = labels.label_failures(features_df, failures_df, horizon_bins).collect()
    expected = [
        (0, "none"),
        (3, warning),
        (21, warning),
        (24, "comp2"),
        (24, "comp4"),
        (27, "none"),
    ]
    assert sorted((row.datetime, row.failure) for row in rows) == [
        (at(hour), label) for hour, label in expected
    ]


def test_bin_features_support_bins_larger_than_block_size(table):
    telemetry_df = table(
        make_ramp_readings(hours=[minute / 60 for minute in range(0, 720, 2)]),
        TELEMETRY,
    )
    blocks = prepare_rolling_blocks(
        sensors.average_per_timestamp(telemetry_df),
        TickAxis.of(telemetry_df),
        block_ticks=25,
    )
    assert (
        assert_same_rows(
            sensors.compute_bin_features(blocks),
            sensors.build_sensor_features(telemetry_df),
        )
        == 4
    )
