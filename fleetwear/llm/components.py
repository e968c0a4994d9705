"""Distributed connected components for graphs of any size, including skewed graphs with one giant component.

Each node is hashed to one of `homes` partitions, called its home partition. The algorithm alternates two steps,
following "Connected Components in MapReduce and Beyond" (Kiveris et al., 2014) and its partition-aware variant
(Park et al., 2016):

- *contraction* shuffles each edge to the home partition of its larger endpoint and merges the edges locally;
- *pointer jumping* shuffles each edge to the home partition of its smaller endpoint and redirects it to that
  endpoint's parent.

Neither step increases the edge count. Within a component, a task attaches the nodes that share a home partition to
the smallest of them, and attaches only that node to the root, so the root of a giant component has one child per
partition rather than per member. Once the remaining root conflicts fit in a single task, that task resolves them,
which avoids a long tail of passes over all edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, create_map, explode, lit

from fleetwear.operators.joins import broadcast_if_small, shuffle_partitions
from fleetwear.sources.scratch import materialize

EDGES_PER_TASK = 500_000

_FOREST_SCHEMA = "node long, parent long, root long, node_home int, parent_home int"


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of a union-find forest in which `roots[i]` is the smallest index connected to `i`."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left_roots = roots[left[is_unmerged]]
        right_roots = roots[right[is_unmerged]]
        left = np.maximum(left_roots, right_roots)
        right = np.minimum(left_roots, right_roots)
        np.minimum.at(roots, left, right)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `id` and `component_id` (the smallest reachable ID) for each node with an edge to another node.

    `edges_df` must have two integer columns and is read twice. Edges are undirected and may be duplicated.
    """
    edges_df = (
        edges_df.toDF("node", "parent")
        .selectExpr("bigint(node)", "bigint(parent)")
        .filter("node != parent")
    )
    num_edges = edges_df.count()
    if not num_edges:
        return edges_df.limit(0).toDF("id", "component_id")
    num_partitions = max(shuffle_partitions(edges_df), num_edges // edges_per_task + 1)
    forest_df = edges_df.mapInArrow(
        partial(_contract_each_batch, num_partitions), _FOREST_SCHEMA
    )
    while True:
        partitioned_df = (
            forest_df.filter("node != parent")
            .repartitionById(num_partitions, "node_home")
            .select("node", "parent")
        )
        forest_df = materialize(
            partitioned_df.mapInArrow(
                partial(_contract_partition, num_partitions), _FOREST_SCHEMA
            )
        )
        # A node has at most one root from each partition.
        roots_df = forest_df.groupBy("node").agg(
            F.min("root").alias("least"), collect_set("root").alias("roots")
        )
        conflicts_df = roots_df.select(explode("roots").alias("root"), "least").filter(
            "root != least"
        )
        if conflicts_df.count() <= edges_per_task:
            merged_df = conflicts_df.repartition(1).mapInArrow(
                partial(_contract_partition, 1), _FOREST_SCHEMA
            )
            merged_df = merged_df.selectExpr("node AS least", "root")
            resolved_df = roots_df.join(
                broadcast_if_small(merged_df, 2 * edges_per_task), "least", "left"
            )
            return resolved_df.selectExpr(
                "node AS id", "coalesce(root, least) AS component_id"
            )
        endpoint_partitions = explode(
            create_map(lit(True), "parent_home", lit(False), "node_home")
        )
        replicated_df = forest_df.filter("node != parent").select(
            "node", "parent", endpoint_partitions.alias("at_parent", "home")
        )
        forest_df = (
            replicated_df.repartitionById(num_partitions, "home")
            .drop("home")
            .mapInArrow(partial(_pointer_jump, num_partitions), _FOREST_SCHEMA)
        )


def _contract_each_batch(
    homes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_partition(homes, [batch])


def _contract_partition(
    homes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        node, parent = (
            values.to_numpy() for values in pa.Table.from_batches(batches).columns
        )
        yield _build_two_level_forest(*_find_local_roots(node, parent), homes)


def _pointer_jump(
    homes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        node, parent, at_parent = (
            values.to_numpy() for values in pa.Table.from_batches(batches).columns
        )
        nodes, roots = _find_local_roots(node[at_parent], parent[at_parent])
        is_root_edge = ~at_parent & np.isin(node, roots)
        jump_targets = nodes.copy()
        np.minimum.at(
            jump_targets,
            np.searchsorted(nodes, node[is_root_edge]),
            parent[is_root_edge],
        )
        is_non_root = nodes != roots
        yield _build_two_level_forest(
            nodes[is_non_root],
            jump_targets[np.searchsorted(nodes, roots[is_non_root])],
            homes,
        )


def _find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    return (
        nodes,
        nodes[
            merge_roots(np.arange(len(nodes)), index[: len(left)], index[len(left) :])
        ],
    )


def _build_two_level_forest(
    nodes: np.ndarray, roots: np.ndarray, homes: int
) -> pa.RecordBatch:
    """Attach each node to the smallest node with the same root and home partition, and that node to the root.

    `nodes` must be sorted in ascending order.
    """
    group_ids = np.unique(roots, return_inverse=True)[1] * homes + _hash_partition(
        nodes, homes
    )
    _, first_indices, group_ids = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    representatives = nodes[first_indices][group_ids]
    parents = np.where(representatives == nodes, roots, representatives)
    partition_ids = {
        "node_home": _hash_partition(nodes, homes),
        "parent_home": _hash_partition(parents, homes),
    }
    return pa.record_batch(
        {"node": nodes, "parent": parents, "root": roots, **partition_ids}
    )


def _hash_partition(nodes: np.ndarray, homes: int) -> np.ndarray:
    """Assign nodes to `homes` partitions by Fibonacci hashing. The multiplier is 2^64 divided by the golden ratio."""
    return (
        (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32) % homes
    ).astype(np.int32)
