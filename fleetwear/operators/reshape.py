"""Pivot, unpivot and other reshaping operations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from fleetwear.functions.time import timestamp_literal
from fleetwear.functions.values import has_keys, nan_to_null
from fleetwear.operators.ticks import TickAxis
from fleetwear.operators.timeline import forward_fill
from fleetwear.schemas import KEYS

# Number of machine ids covered by one row of a sharded matrix.
SHARD_WIDTH = 1024

# Maximum number of ticks that a single row can explode into when building the dense grid.
GRID_TILE_TICKS = 4096


def values_to_df(spark: SparkSession, column_name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame, for results that must list every label or column even if it never occurs."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `variable_col` and `value`, dropping nulls and NaNs."""
    numeric_df = df.select(
        *id_cols, *[nan_to_null(column).alias(column) for column in columns]
    )
    return numeric_df.unpivot(
        list(id_cols), list(columns), variable_col, "value"
    ).filter("value IS NOT NULL")


def fill_from_right(df: DataFrame, columns: Sequence[str], limit: int = 7) -> DataFrame:
    """Fill each null or NaN with the nearest original value at most `limit` columns to its right."""
    numeric_df = df.withColumns({name: nan_to_null(name) for name in columns})
    return numeric_df.withColumns(
        {name: coalesce(*columns[i : i + limit + 1]) for i, name in enumerate(columns)}
    )


def _filter_valid_readings(telemetry: DataFrame, sensor: str) -> DataFrame:
    return telemetry.filter(has_keys() & nan_to_null(sensor).isNotNull()).select(
        *KEYS, sensor
    )


def pivot_by_machine(
    telemetry: DataFrame, sensor: str, shard_width: int | None = None
) -> DataFrame:
    """Pivot a sensor to one row per timestamp, with sorted `machine_ids` and their mean values in `<sensor>s`.

    `absent_machines` counts the machines that have a value at some timestamp but not at this one. Each row covers
    the whole fleet unless `shard_width` splits it into id ranges of that size; `shard` is the range's first id.
    """
    readings = _filter_valid_readings(telemetry, sensor)
    shard_start = (
        col("machineid") - pmod("machineid", lit(shard_width))
        if shard_width
        else lit(0)
    )
    shard = when(col("machineid").isNotNull(), shard_start).alias("shard")
    machine_counts = readings.groupBy(shard).agg(
        count_distinct("machineid").alias("fleet")
    )
    pivoted_df = (
        readings.groupBy(*KEYS)
        .agg(avg(sensor).alias("mean"))
        .groupBy("datetime", shard)
        .agg(sort_array(collect_list(struct("machineid", "mean"))).alias("cells"))
    )
    return pivoted_df.join(
        machine_counts if shard_width else broadcast(machine_counts), "shard"
    ).select(
        "datetime",
        *(["shard"] if shard_width else []),
        col("cells.machineid").alias("machine_ids"),
        col("cells.mean").alias(f"{sensor}s"),
        (col("fleet") - size("cells")).alias("absent_machines"),
    )


def dense_grid(
    telemetry: DataFrame, sensor: str, tile_ticks: int = GRID_TILE_TICKS
) -> DataFrame:
    """Return a sensor's time-by-machine matrix in long format, with nulls for missing cells.

    Only populated cells are shuffled. Each is then exploded into itself and the empty cells before the next one.
    A marker row at the start of each tile of a machine's ticks generates that tile's leading empty cells.
    """
    readings = _filter_valid_readings(telemetry, sensor)
    axis = TickAxis.of(readings)
    tile_starts = sequence(lit(0), lit(max(axis.size - 1, 0)), lit(tile_ticks))
    tile_markers = (
        readings.select("machineid").distinct().withColumn("tick", explode(tile_starts))
    )
    anchors = (
        axis.locate(readings)
        .unionByName(tile_markers, allowMissingColumns=True)
        .groupBy("machineid", "tick")
        .agg(avg(sensor).alias("mean"))
        .selectExpr(
            "machineid", "tick AS anchor", f"tick DIV {tile_ticks} AS tile", "mean"
        )
    )
    next_anchor = lead("anchor").over(
        Window.partitionBy("machineid", "tile").orderBy("anchor")
    )
    cells = anchors.withColumn(
        "stop", least(next_anchor, (col("tile") + 1) * tile_ticks, lit(axis.size))
    )
    return (
        cells.withColumn("tick", explode(sequence("anchor", col("stop") - 1)))
        .join(axis.hint(axis.ticks), "tick")
        .select(*KEYS, when(col("tick") == col("anchor"), col("mean")).alias(sensor))
    )


def cells_and_absences(telemetry: DataFrame, sensor: str) -> DataFrame:
    """Return `dense_grid` with its gaps run-length encoded, so that its size grows only with the readings.

    Rows have `machineid`, `first_at`, `last_at`, `ticks` and the sensor value. Each populated cell is a row of
    one tick, and each run of a machine's empty cells is a single row with a null value.
    """
    readings = _filter_valid_readings(telemetry, sensor)
    axis = TickAxis.of(readings)
    cells = axis.locate(readings.groupBy(*KEYS).agg(avg(sensor).alias("mean"))).select(
        *KEYS, "tick", "mean"
    )
    sentinel_cols = {"datetime": timestamp_literal(date.max), "tick": lit(axis.size)}
    sentinels = readings.select("machineid").distinct().withColumns(sentinel_cols)
    padded_cells = cells.unionByName(sentinels, allowMissingColumns=True).withColumn(
        "previous", col("tick")
    )
    gap_struct = "named_struct('first', coalesce(previous + 1, 0), 'last', tick - 1, 'value', double(NULL))"
    cell_struct = "named_struct('first', tick, 'last', tick, 'value', mean)"
    runs = (
        forward_fill(padded_cells, ["machineid"], ["previous"], strict=True)
        .selectExpr("machineid", f"inline(array({gap_struct}, {cell_struct}))")
        .filter("first <= last")
    )
    for bound in ("first", "last"):
        runs = runs.join(
            axis.hint(
                axis.ticks.selectExpr(f"tick AS {bound}", f"datetime AS {bound}_at")
            ),
            bound,
        )
    return runs.selectExpr(
        "machineid",
        "first_at",
        "last_at",
        "last - first + 1 AS ticks",
        f"value AS {sensor}",
    )
