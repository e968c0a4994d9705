"""Tests for ingesting landed CSV files and zip archives. All malformed files are synthetic."""

import csv
import io
import re
import zipfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from fleetwear.ingest import queries
from fleetwear.ingest.loader import CsvLoader
from fleetwear.ingest.register import MachineRegister
from fleetwear.schemas import MACHINES, TABLES
from fleetwear.sources.csv_files import parse_files
from tests.comparing import assert_same_rows
from tests.samples import CSV_FILES, at, dataset_csv, make_zip

ROW = (1, at(0), *[1.5] * 25, "model1", 3, "none")
CSV_TEXT = dataset_csv([ROW, (None,) * 30])
UNCOMPRESSED_ZIP = make_zip({"dataset.csv": CSV_TEXT}, zipfile.ZIP_STORED)
ARCHIVES = {
    1: UNCOMPRESSED_ZIP,
    2: make_zip(
        {
            "notes.txt": "x",
            "dataset.csv": "\ufeff"
            + CSV_TEXT.upper().replace("\n", "\r\n")
            + "\r\njunk",
        }
    ),
    3: make_zip({"old/dataset.csv": CSV_TEXT}),
    4: make_zip({"dataset.csv": CSV_TEXT.replace("comp4", "part4")}),
    5: make_zip({"dataset.csv": ""}),
    6: UNCOMPRESSED_ZIP.replace(b"model1", b"model2"),
    7: UNCOMPRESSED_ZIP[:-30],
    8: CSV_TEXT.encode(),
    9: None,
    10: None,
    11: UNCOMPRESSED_ZIP,
    12: UNCOMPRESSED_ZIP,
}


@pytest.fixture
def files(table):
    return table(CSV_FILES, TABLES["csv_files"])


@pytest.fixture
def delivered(table):
    return table(
        [(i, f"{i}.zip", content) for i, content in ARCHIVES.items()],
        TABLES["training_archives"],
    )


def test_parse_files_is_independent_of_chunk_size(files):
    assert_same_rows(parse_files(files, chunk_lines=3), parse_files(files))


def test_load_folder_infers_kind_from_file_name(spark, tmp_path):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "errors-3.csv").write_text(CSV_FILES[1][3], newline="")
    (tmp_path / "site" / "readme.txt").write_text("not data")
    loader = CsvLoader(spark, f"{tmp_path}/out", ["errors"])
    loader.load_folder(str(tmp_path))
    assert [row[1:] for row in loader.files().collect()] == [("errors", "ok", 1, 0)]
    assert [row[1:] for row in loader.rows("errors").collect()] == [
        (2, datetime(2015, 6, 1), 7, ' e,"1"')
    ]


def test_machine_upsert_handles_replayed_and_out_of_order_files(
    spark, table, files, tmp_path
):
    register = MachineRegister(spark, str(tmp_path))
    register.create(table([(1, "old", 1), (2, "old", 2)], MACHINES))
    for condition in ("file_id = 7", "file_id = 6", "true"):
        register.merge_files(files.filter(condition))
    expected = [
        (1, None, 4, 7, "update"),
        (2, "old", 2, None, "keep"),
        (50, "newer", None, 6, "insert"),
    ]
    assert sorted(map(tuple, register.read().collect())) == expected
