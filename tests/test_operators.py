"""Tests that compare the generic operators with brute-force reference implementations."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, inline, size, spark_partition_id
from pytest import approx

from fleetwear.functions.time import DAY, as_datetime, bin_end, elapsed
from fleetwear.operators import reshape
from fleetwear.operators.correlation import compute_correlations
from fleetwear.operators.ordering import add_running_totals, sort_and_number
from fleetwear.operators.rolling import assign_blocks, add_rolling_stats
from fleetwear.operators.timeline import backward_fill, forward_fill
from tests.comparing import assert_same_rows
from tests.samples import at


def test_time_arithmetic_handles_dst_and_pre_epoch_timestamps(table):
    times = [
        datetime(2015, 3, 8, 2, 30),
        datetime(2015, 11, 1, 3),
        datetime(1969, 12, 31, 22, 59, 59),
    ]
    df = table(
        [(time, time + DAY) for time in times], "a timestamp_ntz, b timestamp_ntz"
    )
    assert list(
        map(tuple, df.select(bin_end("a"), elapsed("a", "b", DAY)).collect())
    ) == [
        (datetime(2015, 3, 8, 3), 1),
        (datetime(2015, 11, 1, 6), 1),
        (datetime(1970, 1, 1), 1),
    ]


def test_as_datetime_accepts_only_dates_and_naive_timestamps():
    assert (
        as_datetime("2015-06-15")
        == as_datetime(date(2015, 6, 15))
        == datetime(2015, 6, 15)
    )
    for text in ("15/06/2015", "2015-06-15 01:00:00+02:00"):
        with pytest.raises(ValueError):
            as_datetime(text)


@pytest.mark.parametrize("length", [2, 7, 24, 40])
def test_rolling_stats_match_brute_force_for_any_window_length(table, length):
    rng = random.Random(length)
    series = {
        tick: (rng.gauss(1e6, 1), rng.randrange(3))
        for tick in range(-60, 160)
        if tick != 20
    }
    series[90] = (None, 1)
    schema = "machineid int, tick long, bin_tick long, x double, n int"
    df = table([(1, tick, tick, *values) for tick, values in series.items()], schema)
    result = (
        add_rolling_stats(
            assign_blocks(df, length - 1, block_ticks=45), ["x"], ["n"], length, "w"
        )
        .where("own")
        .collect()
    )
    assert sorted(row.tick for row in result) == list(series)
    for row in result:
        xs, ns = zip(
            *[series.get(row.tick - lag, (None, None)) for lag in range(length)]
        )
        expected_stats = (
            (None, None)
            if None in xs
            else approx((np.mean(xs), np.std(xs, ddof=1)), rel=1e-9)
        )
        assert (row.xmean_w, row.xsd_w) == expected_stats
        assert row.ncount == (None if None in ns else sum(ns))


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("fill, direction", [(forward_fill, -1), (backward_fill, 1)])
def test_fill_propagates_across_empty_blocks_but_not_across_keys(
    table, fill, direction, strict
):
    rng = random.Random(1)
    rows = [
        (key, at(hour), rng.random() if rng.random() < 0.1 else None)
        for key in range(3)
        for hour in rng.sample(range(9000), 50)
    ]

    def find_nearest_value(key, time):
        distances = [
            ((t - time) * direction, x)
            for k, t, x in rows
            if k == key and x is not None
        ]
        return min(
            [pair for pair in distances if pair[0] >= timedelta(seconds=strict)],
            default=(0, None),
        )[1]

    filled_df = fill(
        table(rows, "key int, datetime timestamp_ntz, x double"), ["key"], ["x"], strict
    )
    assert set(map(tuple, filled_df.collect())) == {
        (key, time, find_nearest_value(key, time)) for key, time, _ in rows
    }


def test_sort_and_number_spreads_skewed_key_across_partitions(spark, configure):
    df = spark.range(3000, numPartitions=3).selectExpr("IF(id < 2900, 5, id % 9) AS x")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_rows = (
        sort_and_number(df, [desc("x")], "n")
        .withColumn("part", spark_partition_id())
        .collect()
    )
    assert [row.n for row in numbered_rows] == list(range(1, 3001))
    assert [row.x for row in numbered_rows] == sorted(
        (row.x for row in df.collect()), reverse=True
    )
    assert len({row.part for row in numbered_rows if row.x == 5}) > 4


@pytest.mark.parametrize("largest_group", [None, 1000])
def test_running_totals(spark, configure, largest_group):
    df = spark.range(1000).selectExpr(
        "IF(id % 10 = 0, 'small', 'large') AS key", "id", "id % 7 AS x"
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = (
        add_running_totals(df, ["key"], "id", {"total": "x"}, largest_group)
        .orderBy("id")
        .collect()
    )
    for key in ("small", "large"):
        group = [row for row in totals if row.key == key]
        assert [row.total for row in group] == list(accumulate(row.x for row in group))


def test_correlations_use_pairwise_complete_rows(table, configure):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": 1e7 + rng.normal(size=90), "b": rng.normal(size=90), "never": math.nan}
    )
    pdf["c"] = (pdf.a - 3 * pdf.b).where(rng.random(90) > 0.3)
    pdf["constant_with_c"] = np.where(pdf.c.isna(), rng.normal(size=90), 0.1)
    df = table(
        list(pdf.itertuples(index=False)), ", ".join(f"{name} double" for name in pdf)
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    pairs = compute_correlations(df.repartition(3), list(pdf)).collect()
    assert len(pairs) == 10
    for pair in pairs:
        complete_pdf = pdf[[pair.column_a, pair.column_b]].dropna()
        assert pair.row_count == len(complete_pdf)
        assert pair.correlation == (
            approx(complete_pdf.corr().iloc[0, 1])
            if complete_pdf.nunique().min() > 1
            else None
        )


def test_fill_from_right_does_not_propagate_filled_values(table):
    df = table(
        [(None, None, math.nan, 4.0, None)],
        "a double, b double, c double, d double, e double",
    )
    assert tuple(reshape.fill_from_right(df, df.columns, limit=2).first()) == (
        None,
        4,
        4,
        4,
        None,
    )


def test_dense_grid_is_independent_of_tile_size(fleet):
    assert_same_rows(
        reshape.dense_grid(fleet.telemetry, "volt", 7),
        reshape.dense_grid(fleet.telemetry, "volt"),
    )


def test_sharded_pivot_matches_unsharded_pivot(fleet):
    def explode_cells(matrix_df):
        return matrix_df.select("datetime", inline(arrays_zip("machine_ids", "volts")))

    sharded_df = reshape.pivot_by_machine(fleet.telemetry, "volt", shard_width=2)
    assert sharded_df.agg(F.max(size("volts"))).first()[0] == 2
    assert sharded_df.select("shard").distinct().count() > 1
    assert_same_rows(
        explode_cells(sharded_df),
        explode_cells(reshape.pivot_by_machine(fleet.telemetry, "volt")),
    )


def test_run_length_encoded_grid_expands_to_dense_grid(fleet):
    grid, runs = (
        transform(fleet.telemetry, "volt").collect()
        for transform in (reshape.dense_grid, reshape.cells_and_absences)
    )
    times = {cell.datetime for cell in grid}
    expanded = {
        (run.machineid, time): run.volt
        for run in runs
        for time in times
        if run.first_at <= time <= run.last_at
    }
    assert expanded == pytest.approx(
        {(cell.machineid, cell.datetime): cell.volt for cell in grid}
    )
    assert sum(run.ticks for run in runs) == len(grid)
