"""Small synthetic test tables that include the data quality issues found in real fleet data."""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwear.schemas import COMPONENTS, DATASET, ERROR_CODES, FEATURES, LABELS, TABLES

START = datetime(2015, 1, 1, 6)


def at(hours: float, start: datetime = START) -> datetime:
    return start + timedelta(hours=hours)


def make_ramp_readings(machine_id: int = 1, hours=range(30)) -> list[tuple]:
    """Return hourly readings in which every sensor value equals the hour offset."""
    return [(at(hour), machine_id, *[float(hour)] * 4) for hour in hours]


def write_tables(output_dir, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to the directory as Parquet. Tables with no rows provided are written empty."""
    for name, schema in TABLES.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def make_zip(members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def dataset_csv(rows: list[tuple]) -> str:
    lines = [
        ["" if value is None else str(value).replace("nan", "NaN") for value in row]
        for row in rows
    ]
    return "".join(",".join(line) + "\n" for line in [DATASET.names, *lines])


def make_separable_dataset(num_rows: int = 600) -> list[tuple]:
    """Return labelled rows from July to October in which compN fails if and only if errorNcount is at least 2."""
    rng = random.Random(3)
    rows = []
    for i in range(num_rows):
        label = COMPONENTS[i // 3 % 4] if i % 3 == 0 else "none"
        features = {
            name: rng.choice([None, math.nan, *[rng.uniform(0, 50)] * 20])
            for name in FEATURES
        }
        for code, comp in zip(ERROR_CODES, COMPONENTS):
            features[f"{code}count"] = float(
                rng.randint(2, 4) if comp == label else rng.randint(0, 1)
            )
        time = at(i * 2700 // num_rows, datetime(2015, 7, 1, 1))
        model = "model9" if time.month == 10 else rng.choice(["model1", "model2", None])
        rows.append(
            (i % 7, time, *features.values(), model, rng.choice([None, 5]), label)
        )
    return rows


# Synthetic CSV files, deliberately malformed.
_HEADER = "datetime,machineID,volt,rotate,pressure,vibration"
_READINGS = (
    f"{_HEADER}\n"
    "2015-03-08 02:30:00,1,1.5,NA,,NaN\n"
    "\n"
    '"2015-03-08 03:00:00","1",-2,+3.,.5,1e2\n'
    "2015-02-29 00:00:00,1,1,1,1,1\n"
    "2015-03-08 24:00:00,1,1,1,1,1\n"
    "2015-3-8 04:00:00,1,x,1,1,1\n"
    f"{_HEADER}\n"
    "2015-03-08 05:00:00, 1,1,1,1,1\n"
    "2015-03-08 05:00:00,1.0,1,1,1,1\n"
    "2015-03-08 05:00:00,9223372036854775808,1,1,1,1\n"
    "2015-03-08 05:00:00,1,1d,1,1,1\n"
    "2015-03-08 05:00:00,1,Infinity,1,1,1\n"
    "2015-03-08 05:00:00,1,1e999,1,1,1\n"
    "NA,x,1,1,1,1\n"
    "2015-03-08 05:00:00,1,1,1,1\n"
    '2015-03-08 05:00:00,1,"1,1,1,1\n'
    "2015-03-08 06:00:00,-9223372036854775808,1,1,1,1"
)
CSV_FILES = [
    (1, "telemetry", "a.csv", _READINGS),
    (
        2,
        "errors",
        "e.csv",
        '\ufeff"errorID",note,MACHINEID,datetime\r\n" e,""1""",,7,2015-06-01 00:00:00\r\n\r\n',
    ),
    (
        3,
        "maintenance",
        "m.csv",
        "datetime,machineID,comp\n2015-06-01 00:00:00,7,NA\n2015-06-01 00:00:00,,comp1",
    ),
    (4, "failures", "f.csv", "datetime,unit,failure\n2015-06-01 00:00:00,7,comp1\n"),
    (5, "failures", "g.csv", "datetime,machineID,failure"),
    (
        6,
        "machines",
        "r.csv",
        'machineID,model,age\n1,"a, b",3\n50,new,1\n50,newer,\n2,x,2147483648\n',
    ),
    (7, "machines", "s.csv", "age,model,machineID,datetime\n4,,1,junk\n"),
    (8, "telemetry", "empty.csv", ""),
    (9, "telemetry", "null.csv", None),
    (10, "Telemetry", "kind.csv", _READINGS),
    (11, "telemetry", "blank.csv", "\n" + _READINGS),
    (12, "telemetry", "a.csv", _READINGS),
    (13, "telemetry", "b.csv", _READINGS),
]


def make_messy_fleet(seed: int = 11) -> dict[str, list[tuple]]:
    """Return shuffled tables for a small fleet, including off-the-hour readings and a daylight saving transition."""
    rng = random.Random(seed)
    starts = [
        datetime(2014, 12, 30),
        datetime(2015, 3, 7),
        datetime(2015, 6, 13, 12),
        datetime(2015, 10, 13),
    ]
    hours = [at(hour, start) for start in starts for hour in range(66) if hour != 40]
    ticks = sorted(
        hours + [time + timedelta(seconds=rng.randint(1, 3599)) for time in hours[::9]]
    )
    machine_ids = [1, 2, 3, 2**62]

    def make_reading(time: datetime, machine_id: int) -> tuple:
        values = [
            7.1 if machine_id == 3 else round(rng.gauss(100, 9), 2) for _ in range(4)
        ]
        if rng.random() < 0.015:
            values[rng.randrange(4)] = rng.choice([None, math.nan, 9999.0, -99.0])
        return time, machine_id, *values

    def make_event_log(codes: list[str], num_rows: int) -> list[tuple]:
        invalid_codes = [None, "", codes[0].upper(), f"{codes[1]} ", "軸受"]
        times = [
            rng.choice(hours) + timedelta(minutes=rng.choice([0, 0, 0, 0, 20]))
            for _ in range(num_rows)
        ]
        return add_dirty_rows(
            [
                (
                    time,
                    rng.choice([*machine_ids, 9]),
                    rng.choice(codes * 4 + invalid_codes),
                )
                for time in times
            ]
        )

    def add_dirty_rows(
        rows: list[tuple], keys: tuple[int, int] = (0, 1)
    ) -> list[tuple]:
        null_key_rows = [
            row[:key] + (None,) + row[key + 1 :] for row, key in zip(rows, keys * 2)
        ]
        rows = rows + rng.sample(rows, len(rows) // 15) + null_key_rows
        return rng.sample(rows, len(rows))

    def add_arrival_times(rows: list[tuple]) -> list[tuple]:
        delay_hours = [*[0] * 600, 1, 5, 30, 48, 49, 500, -1, -2, -9000]
        return [(at(rng.choice(delay_hours), row[0] or hours[0]), *row) for row in rows]

    def sample_label() -> str | None:
        return rng.choice([*LABELS, *["none"] * 5, *["comp1"] * 3, "Comp2", None])

    telemetry = [
        make_reading(time, m)
        for time in ticks
        for m in machine_ids
        if rng.random() > 0.006
    ]
    telemetry += [make_reading(rng.choice(ticks), 1) for _ in range(600)] + [
        make_reading(at(40, starts[1]), None)
    ]
    late_telemetry = [
        (
            rng.choice([-1, 0, 5]),
            *make_reading(rng.choice(ticks), rng.choice(machine_ids)),
        )
        for _ in range(12)
    ]
    late_telemetry += [(5, *make_reading(at(40, starts[2]), 2))]
    split_bounds = [
        datetime(2015, 8, 15, 1),
        datetime(2015, 8, 26, 1),
        datetime(2015, 10, 15, 1),
    ]
    dataset = make_separable_dataset(150)
    dataset += [
        (1, at(3 * i - 24, bound), *dataset[i][2:-1], sample_label())
        for bound in split_bounds
        for i in range(16)
    ]
    dataset += [
        (2, split_bounds[0], *dataset[0][2:-3], text, 1, text)
        for text in ["", ' a,"b" ', "modèle", "NA"]
    ]
    predictions = [
        (
            split,
            machine_id,
            time,
            rng.choice(["model1", "", None]),
            sample_label(),
            sample_label(),
        )
        for split in (1, 2, 4)
        for machine_id in machine_ids[:2]
        for time in rng.sample(ticks, 120)
    ]
    csv_lines = [
        ",".join(map(str, reading))
        for reading in make_ramp_readings(7, range(3600, 3660))
    ]
    return {
        "telemetry": add_dirty_rows(telemetry),
        "late_telemetry": add_dirty_rows(late_telemetry, keys=(1, 2)),
        "error_log": make_event_log(ERROR_CODES, 260),
        "maintenance": make_event_log(COMPONENTS, 110),
        "failures": make_event_log(COMPONENTS, 220),
        "machines": [
            (1, "model1", 3),
            (2, None, None),
            (3, "model1, refit", 0),
            (8, "model2", 1),
        ],
        "training_set": add_dirty_rows(dataset),
        "prediction_log": add_dirty_rows(predictions, keys=(1, 2))
        + [(7, 1, hours[0], None, "other", "none")],
        "csv_files": [
            *CSV_FILES,
            (14, "telemetry", "c.csv", "\n".join([_HEADER, *csv_lines])),
        ],
        "telemetry_feed": add_arrival_times(add_dirty_rows(telemetry)),
        "error_feed": add_arrival_times(make_event_log(ERROR_CODES, 260)),
        "maintenance_feed": add_arrival_times(make_event_log(COMPONENTS, 110)),
    }
