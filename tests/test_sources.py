"""Tests for reading inputs, writing datasets, stored tables and temporary storage. Malformed files are synthetic."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from fleetwear.ingest.exports import export_period, export_sorted, range_partition_name
from fleetwear.schemas import DATASET, ERRORS, FAILURES, MACHINES
from fleetwear.sources.tables import (
    SchemaError,
    read_dataset,
    read_machines,
    read_table,
    write_dataset,
)
from tests.samples import at


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "machines.txt"
    path.write_text('\ufeffAGE,note,"machineID",model\r\n3,x,1," a,""b"\r\nNA,y,2,\r\n')
    assert collect_sorted_rows(read_table(spark, str(path), MACHINES)) == [
        (1, ' a,"b', 3),
        (2, None, None),
    ]


def test_reads_csv_directory_with_differing_column_order(spark, tmp_path):
    (tmp_path / "a b[1].csv").write_text(
        "machineID,model,age,site,load\n1,x,3,north,1\n"
    )
    (tmp_path / "b.csv").write_text(
        "age,rating,MODEL,machineid,load\n4,7,y,2,0.5\n5,NA,z,3,\n"
    )
    (tmp_path / "c.csv").write_text("")
    machines_df = read_machines(spark, str(tmp_path))
    assert dict(machines_df.dtypes[3:]) == {
        "site": "string",
        "load": "double",
        "rating": "bigint",
    }
    assert collect_sorted_rows(
        machines_df.select(*MACHINES.names, "site", "load", "rating")
    ) == [
        (1, "x", 3, "north", 1, None),
        (2, "y", 4, None, 0.5, 7),
        (3, "z", 5, None, None, None),
    ]


def test_reads_catalog_table(spark, table):
    table(
        [(3, "a", 1)], "AGE long, model string, machineID int"
    ).createOrReplaceTempView("register")
    assert collect_sorted_rows(read_table(spark, "register", MACHINES)) == [(1, "a", 3)]


def test_missing_column_or_path_raises(spark, table, tmp_path):
    (tmp_path / "errors.csv").write_text("datetime,unit,errorID\n")
    table([], FAILURES).write.parquet(str(tmp_path / "failures"))
    for source_name, missing_column in [
        ("errors.csv", "machineid"),
        ("failures", "errorid"),
    ]:
        with pytest.raises(SchemaError, match=f"lacks the column.s. {missing_column}"):
            read_table(spark, str(tmp_path / source_name), ERRORS)
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "nothing"), ERRORS)


@pytest.mark.parametrize(
    "time", ["2015-02-30 00:00:00", "01/06/2015 00:00:00", "2015-06-01"]
)
def test_malformed_timestamp_raises_on_read(spark, tmp_path, time):
    (tmp_path / "errors.csv").write_text(
        f"datetime,machineID,errorID\n{time},,error1\n"
    )
    with pytest.raises(
        Exception, match=f"column datetime of .*'{time}' is not a valid"
    ):
        read_table(spark, str(tmp_path / "errors.csv"), ERRORS)


def test_dataset_round_trips_through_csv(spark, table, tmp_path):
    strings = [
        " padded\t",
        'a,"b"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "軸受",
        "NA",
        "NaN",
        "#x",
        " ",
    ]
    doubles = [
        0.1 + 0.2,
        1e-300,
        -1.7976931348623157e308,
        5e-324,
        123456789.123456789,
    ] * 5
    populated_rows = [
        (i, datetime(2015, 3, 8, 2, 30), *doubles, text, i, text)
        for i, text in enumerate(strings)
    ]
    missing_values_row = (None, None, *[math.nan] * 25, "", None, "")
    path = str(tmp_path / "dataset")
    write_dataset(table(populated_rows * 3, DATASET), path)
    write_dataset(table([*populated_rows, missing_values_row], DATASET), path)
    assert collect_sorted_rows(read_dataset(spark, path)) == sorted(
        [*populated_rows, (None,) * 30], key=repr
    )


def test_writers_refuse_to_overwrite_unrelated_files(fleet, table, tmp_path):
    (tmp_path / "readings.csv").write_text("someone else's")
    for path in (tmp_path, tmp_path / "readings.csv"):
        with pytest.raises(FileExistsError, match="readings.csv"):
            write_dataset(table([], DATASET), str(path))
        with pytest.raises(FileExistsError, match="readings.csv"):
            export_sorted(fleet.telemetry, str(path))
    assert (tmp_path / "readings.csv").read_text() == "someone else's"


def test_export_period_includes_both_bounds_and_writes_plain_csv(table, tmp_path):
    rows = [(1, at(hour), *[None] * 25, "", 2, "none") for hour in (17, 18, 20, 21)]
    export_period(
        table(rows, DATASET).coalesce(1),
        str(tmp_path / "out"),
        date(2015, 1, 2),
        "2015-01-02 02:00:00",
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    expected_lines = [f"1,2015-01-02 0{hour}:00:00{',' * 27}2,none" for hour in (0, 2)]
    assert part_file.read_text().splitlines() == [
        ",".join(DATASET.names),
        *expected_lines,
    ]


def test_export_sorted_file_paths_follow_row_order(configure, fleet, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_sorted(fleet.telemetry, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").rglob("*.parquet"))
    row_numbers = [
        row_no
        for part_file in part_files
        for row_no in pq.read_table(part_file)["row_no"].to_pylist()
    ]
    assert len(part_files) > 1
    assert row_numbers == list(range(1, fleet.telemetry.count() + 1))


def test_range_partition_names_sort_in_numeric_order_beyond_five_digits(table):
    partition_ids_df = table([(9,), (99_999,), (100_000,), (2**31 - 1,)], "number int")
    names = [
        name
        for (name,) in partition_ids_df.select(
            range_partition_name(partition_ids_df.number)
        ).collect()
    ]
    assert names == sorted(set(names))
