"""End-to-end job tests, from input files to output files. All malformed files and lines are synthetic."""

import gzip
import os
from datetime import date

import pandas as pd
import pytest

from fleetwear.cli import main
from fleetwear.features.sql import FEATURE_TABLE
from fleetwear.ingest.loader import CsvLoader
from fleetwear.plans.backfill import FeatureBackfill
from fleetwear.plans.sql import DATASET_OF_PERIOD
from fleetwear.schemas import FEED_TABLES
from fleetwear.sources.tables import InputPaths, read_dataset
from fleetwear.streaming.sql import FINAL_FEATURES
from tests.comparing import assert_same_rows, run_sql
from tests.samples import CSV_FILES, at


def test_feature_job_reads_and_writes_csv(spark, unruly_dir, tmp_path, capsys):
    args = [
        "features",
        "--first=2015-06-15 01:00:00",
        "--last=2015-10-15 01:00:00",
        f"--out={tmp_path}/out",
    ]
    for kind, path in vars(InputPaths.in_folder(unruly_dir)).items():
        input_pdf = pd.read_parquet(path, dtype_backend="numpy_nullable").rename(
            columns={"machineid": "machineID"}
        )
        input_pdf.to_csv(tmp_path / f"{kind}.csv", index=False)
        args.append(f"--{kind}={tmp_path}/{kind}.csv")
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-earlier.csv").write_text("from an earlier run")
    main(args)
    expected_sql = f"SELECT * REPLACE (coalesce(nullif(failure, ''), 'none') AS failure) FROM ({DATASET_OF_PERIOD})"
    assert (
        assert_same_rows(
            read_dataset(spark, f"{tmp_path}/out"), run_sql(unruly_dir, expected_sql)
        )
        > 0
    )
    assert {"Input rows", "Errors per reading", "First rows"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_feature_job_gzip_output_matches_uncompressed_output(
    spark, unruly_dir, tmp_path
):
    input_args = [
        f"--{kind}={path}"
        for kind, path in vars(InputPaths.in_folder(unruly_dir)).items()
    ]
    main(["features", *input_args, "--horizon-bins=7", f"--out={tmp_path}", "--plain"])
    plain_parts = [part.read_bytes() for part in tmp_path.glob("part-*")]
    main(["features", *input_args, "--horizon-bins=7", f"--out={tmp_path}"])
    gzip_parts = [part.read_bytes() for part in tmp_path.glob("part-*")]
    decompressed_parts = [gzip.decompress(part) for part in gzip_parts]
    assert all(
        part.startswith(b"machineid,datetime,voltmean_3h,")
        for part in decompressed_parts
    )
    assert sorted(b"".join(decompressed_parts).splitlines()) == sorted(
        b"".join(plain_parts).splitlines()
    )
    assert sum(map(len, gzip_parts)) < sum(map(len, plain_parts)) / 2


def test_final_features_job_runs_from_cli(spark, unruly_dir, tmp_path, capsys):
    args = [
        "final-features",
        "--close",
        f"--machines={unruly_dir}/machines.parquet",
        f"--out={tmp_path}/out",
    ]
    for kind, table_name in FEED_TABLES.items():
        spark.read.parquet(f"{unruly_dir}/{table_name}.parquet").write.parquet(
            f"{tmp_path}/{kind}"
        )
        args.append(f"--{kind}={tmp_path}/{kind}")
    main(args)
    stdout = capsys.readouterr().out
    assert (
        f"{run_sql(unruly_dir, FINAL_FEATURES).num_rows} feature rows stored" in stdout
    )
    assert {"no_key", "late", "ahead"} <= set(stdout.split())


def test_backfill_skips_completed_months_unless_redo_is_requested(
    spark, fleet, unruly_dir, tmp_path
):
    inputs = fleet.telemetry, fleet.errors, fleet.maintenance, fleet.machines
    backfill = FeatureBackfill(spark, str(tmp_path))
    june = date(2015, 6, 1)
    assert backfill.run(*inputs, max_months=2) == [date(2014, 12, 1), date(2015, 1, 1)]
    backfill.read().write.parquet(f"{tmp_path}/month={june}")
    assert june not in backfill.finished_months()
    assert backfill.run(*inputs) == [date(2015, 3, 1), june, date(2015, 10, 1)]
    assert backfill.run(*inputs) == []

    parts_before_redo = set(tmp_path.glob("*/*.parquet"))
    assert backfill.run(*inputs, redo=[june]) == [june]
    assert {
        part.parent.name
        for part in parts_before_redo - set(tmp_path.glob("*/*.parquet"))
    } == {f"month={june}"}
    assert_same_rows(backfill.read(), run_sql(unruly_dir, FEATURE_TABLE))


def test_ingest_loads_each_file_exactly_once_regardless_of_name_or_mtime(
    spark, tmp_path, capsys
):
    (tmp_path / "landed").mkdir()
    for file_name in (
        "telemetry-1.csv",
        "Telemetry-2.csv",
        "site7_telemetry.csv",
        "telemetry-3.CSV",
        "export.csv",
    ):
        (tmp_path / "landed" / file_name).write_text(CSV_FILES[0][3])
    for mtime in (1_000_000, 2_000_000):
        os.utime(tmp_path / "landed" / "telemetry-1.csv", (mtime, mtime))
        main(["ingest", f"--files={tmp_path}/landed", f"--out={tmp_path}/out"])
    assert capsys.readouterr().out.split()[-6:] == [
        "telemetry",
        "bad_lines",
        "4",
        "unknown",
        "bad_header",
        "1",
    ]
    assert CsvLoader(spark, f"{tmp_path}/out").rows("telemetry").count() == 4 * 3
