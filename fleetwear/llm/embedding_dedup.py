"""Cluster near-duplicate embeddings using an exact metric range join.

For unit vectors, a cosine similarity of at least c is a Euclidean distance of at most r = sqrt(2 - 2c). Pivots
sampled from the data partition the space into Voronoi cells, and a vector's *home* cell is that of its nearest pivot.
The triangle inequality gives two pruning rules:

- If two matching vectors are in different cells, the segment between them crosses the hyperplane bisecting the two
  pivots, so their distances to that hyperplane sum to at most r. Each vector is therefore replicated, as a *visitor*,
  to every cell whose hyperplane is within r/2, and every matching pair is found in the home cell of one of the two.
- Vectors within r/2 of their home pivot (`tight`) all match each other. If there are enough of them, they form the
  cell's *core*, whose matches are counted without comparisons. This avoids quadratic work on heavily duplicated data.

Cells are joined independently, in pairs of bounded-size blocks. The choice of pivots affects only performance. Pruning
works best on clustered data; on uniform high-dimensional data, any exact join compares a fraction of all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from fleetwear.llm.components import connected_components, merge_roots
from fleetwear.operators.joins import broadcast_if_small
from fleetwear.operators.ordering import get_latest_per_key
from fleetwear.sources.scratch import materialize

MAX_PIVOTS = 1024
BLOCK_ROWS = 8192

_SAMPLES_PER_PIVOT = 8
_TILE_ROWS = 256

# Safety margin applied to every bound, well above floating-point rounding error.
_TOLERANCE = 1e-6


def find_embedding_duplicates(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    pivots: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (the smallest id in its component) and `kept`.

    Two vectors are linked if the cosine similarity of their `embedding`s, in double precision, is at least
    `min_cosine`. Vectors that are null, empty or all zero, or that contain a null or non-finite value, have no links,
    and vectors of different dimensions are never linked. Duplicate ids are resolved by keeping the greatest vector.
    Rows with a null id are dropped and other columns are ignored. `pivots` defaults to sqrt(row count) / 8.
    """
    radius = math.sqrt(2 - 2 * min_cosine)
    keyed_df = vectors_df.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    dim = when(is_finite & exists("vector", lambda x: x != 0), size("vector"))
    points_df = materialize(
        get_latest_per_key(keyed_df, ["id"], ["vector"]).withColumn("width", dim)
    )
    valid_df = points_df.filter("width IS NOT NULL")

    assigned_schema = f"{valid_df.schema.toDDL()}, home int, tight boolean, cells array<int>, visits binary"
    assigned_df = materialize(
        valid_df.mapInArrow(
            partial(_assign_cells, _sample_pivots(valid_df, pivots, radius), radius),
            assigned_schema,
        )
    )
    cell_members_df = _explode_to_cells(assigned_df, block_rows)
    compared_links_df = (
        _replicate_to_block_pairs(cell_members_df, block_rows)
        .groupBy("width", "cell", "low", "high")
        .applyInArrow(
            lambda table: _compare_blocks(min_cosine, table),
            "id long, root long, n_links long",
        )
    )
    core_links_df = cell_members_df.filter("core").selectExpr(
        "id", "core_root AS root", "core_rows - 1 AS n_links"
    )
    links_df = materialize(compared_links_df.unionByName(core_links_df))

    component_id = coalesce("component_id", "id")
    return (
        points_df.join(
            links_df.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(connected_components(links_df.select("id", "root")), "id", "left")
        .select(
            col("id").alias("vec_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("id")).alias("kept"),
        )
    )


def _sample_pivots(
    points_df: DataFrame, num_pivots: int | None, radius: float
) -> np.ndarray:
    """Sample up to `MAX_PIVOTS` unit vectors of the most common dimension, more than `radius` apart, densest first."""
    most_common_dim = (
        points_df.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    if most_common_dim is None:
        return np.ones((1, 1))
    dim, num_rows = most_common_dim
    num_pivots = min(num_pivots or math.ceil(math.sqrt(num_rows) / 8), MAX_PIVOTS)
    sample_size = _SAMPLES_PER_PIVOT * num_pivots
    sampled_df = points_df.filter(col("width") == dim).sample(
        min(1.0, (2 * sample_size + 50) / num_rows), seed=0
    )
    sample = _l2_normalize(
        sampled_df.orderBy(xxhash64("id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    density = np.array(
        [
            (sample @ vector >= _distance_to_cosine(radius / 2)).sum()
            for vector in sample
        ]
    )
    sample, pivots = sample[np.argsort(-density, kind="stable")], []
    while len(sample) and len(pivots) < num_pivots:
        pivots.append(sample[0].copy())
        sample = sample[1:][sample[1:] @ sample[0] < _distance_to_cosine(radius)]
    return np.array(pivots)


def _explode_to_cells(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per vector and assigned cell, with the cell's core, plain (non-core) and visitor row counts."""
    is_home = col("cell") == col("home")
    exploded_df = assigned_df.withColumn("cell", explode("cells")).withColumn(
        "tight", is_home & col("tight")
    )
    core_rows = when(count_if("tight") * 16 >= block_rows, count_if("tight")).otherwise(
        0
    )
    cell_sizes_df = materialize(
        exploded_df.groupBy("width", "cell").agg(
            core_rows.alias("core_rows"),
            (count_if(is_home) - core_rows).alias("plain_rows"),
            count_if(~is_home).alias("visitor_rows"),
            F.min(when(col("tight"), col("id"))).alias("core_root"),
        )
    )
    joined_df = exploded_df.join(
        broadcast_if_small(cell_sizes_df, cell_sizes_df.count()), ["width", "cell"]
    )
    return joined_df.withColumns(
        {"core": col("tight") & (col("core_rows") > 0), "visitor": ~is_home}
    )


def _replicate_to_block_pairs(cell_members_df: DataFrame, block_rows: int) -> DataFrame:
    """Number each cell's plain, core and visitor blocks in that order, and replicate each row to its block's pairs."""
    plain_blocks, core_blocks, visitor_blocks = (
        ceil(col(f"{role}_rows") / block_rows) for role in ("plain", "core", "visitor")
    )

    def choose_by_role(if_core: Column, if_visitor: Column, if_plain: Column) -> Column:
        return (
            when(col("core"), if_core)
            .when(col("visitor"), if_visitor)
            .otherwise(if_plain)
        )

    first_block = choose_by_role(plain_blocks, plain_blocks + core_blocks, lit(0))
    num_blocks = choose_by_role(core_blocks, visitor_blocks, plain_blocks)
    all_blocks = sequence(lit(0), plain_blocks + core_blocks + visitor_blocks - 1)
    partner_blocks = F.filter(
        all_blocks,
        lambda other: (other < plain_blocks)
        | (other < first_block)
        | (other >= first_block + num_blocks),
    )
    block = first_block + pmod(xxhash64("id"), num_blocks)
    passthrough_cols = ["id", "vector", "width", "cell", "home", "visits"]
    paired_df = cell_members_df.select(
        *passthrough_cols,
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    pair_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return paired_df.withColumns(pair_cols).drop("partner")


def _assign_cells(
    pivots: np.ndarray, radius: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector its home and replica cells. Vectors and pivots of different dimensions are zero-padded."""
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    for batch in batches:
        dims = batch["width"].to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            cosines = (
                _l2_normalize(rows["vector"])[:, : pivots.shape[1]] @ pivots[:, :dim].T
            )
            home_cell = cosines.argmax(axis=1)
            home_cosine = cosines.max(axis=1)
            cell_mask = (
                home_cosine[:, None] - cosines
                <= pivot_distances[home_cell] * radius / 2 + _TOLERANCE
            )
            offsets = np.concatenate([[0], cell_mask.sum(axis=1).cumsum()])
            assignment_cols = {
                "home": home_cell.astype(np.int32),
                "tight": home_cosine >= _distance_to_cosine(radius / 2) + _TOLERANCE,
                "cells": pa.ListArray.from_arrays(
                    offsets, cell_mask.nonzero()[1].astype(np.int32)
                ),
                "visits": [bits.tobytes() for bits in np.packbits(cell_mask, axis=1)],
            }
            yield pa.record_batch(
                dict(zip(rows.schema.names, rows.columns)) | assignment_cols
            )


def _compare_blocks(min_cosine: float, table: pa.Table) -> pa.Table:
    """Return each linked vector's link count and component root for one pair of blocks.

    A single-precision prefilter drops the rows and columns of each tile that clearly have no match. If both vectors
    of a pair are replicated to each other's home cell, the pair is counted only in the higher-numbered cell.
    """
    dim, cell, low, high = (
        table[name][0].as_py() for name in ("width", "cell", "low", "high")
    )
    ids, home_cell, block = (table[name].to_numpy() for name in ("id", "home", "block"))
    cell_bitmaps = np.frombuffer(
        b"".join(table["visits"].to_pylist()), np.uint8
    ).reshape(len(table), -1)
    vectors_f64 = _to_scaled_matrix(table["vector"].combine_chunks())
    norms = np.linalg.norm(vectors_f64, axis=1)
    unit_f32 = (vectors_f64 / norms[:, None]).astype(np.float32)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    right_f32 = unit_f32[right].T
    n_links = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for start in range(0, len(left), _TILE_ROWS):
        rows = left[start : start + _TILE_ROWS]
        is_candidate = unit_f32[rows] @ right_f32 >= min_cosine - _TOLERANCE * (dim + 1)
        rows = rows[is_candidate.any(axis=1)]
        columns = right[is_candidate.any(axis=0)]
        is_linked = (
            vectors_f64[rows]
            @ vectors_f64[columns].T
            / np.outer(norms[rows], norms[columns])
            >= min_cosine
        )
        is_linked &= (home_cell[columns] <= cell) | (
            np.unpackbits(cell_bitmaps[rows], axis=1)[:, home_cell[columns]] == 0
        )
        if low == high:
            is_linked &= rows[:, None] < columns
        n_links[rows] += is_linked.sum(axis=1)
        n_links[columns] += is_linked.sum(axis=0)
        new_rows, new_columns = (
            is_linked & (roots[rows, None] != roots[columns])
        ).nonzero()
        roots = merge_roots(roots, rows[new_rows], columns[new_columns])
    return pa.table({"id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two, which prevents overflow when squaring and preserves cosine similarity.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distance_to_cosine(distance: float) -> float:
    return 1 - distance**2 / 2
