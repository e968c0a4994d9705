"""Find connected members within each group, without enumerating all pairs or loading a whole group into one task.

Each group is split into blocks, and one member, the leader, is replicated to every block. A single-block group is
fully resolved by this first pass. In a larger group, the members connected to the leader form the *core* and need no
further comparison with each other. A second pass compares only the non-core (`loose`) blocks with each other and with
the core (`firm`) blocks. A group of near-duplicates therefore takes linear work, and every pair that could merge two
components is still compared.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetwear.llm.skew import skew_aware_join
from fleetwear.sources.scratch import materialize

# A Matcher takes a block's items and returns a predicate that maps (index, candidate indices) to a mask of matches.
MatchPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], MatchPredicate]

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the item size, which also bounds the number of rows per block.
ROW_BYTES = 2 << 10


def find_edges_within_groups(
    members_df: DataFrame, matcher: Matcher, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (`id`, `root`) edges that give each `group` the same connected components as all its matching pairs.

    `members_df` has one row per `group` and `id`, with the `item` to compare and its size in `bytes`.
    """

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(when(condition, col("bytes") + ROW_BYTES).otherwise(0))
        return least(ceil(total_bytes / block_bytes), count_if(condition))

    members_df = materialize(members_df)
    row_count = count("*").alias("rows")
    id_hash = xxhash64("id")
    leader = min_by("id", id_hash).alias("leader")
    groups_df = members_df.groupBy("group").agg(
        row_count, count_blocks(lit(True)).alias("blocks"), leader
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(pmod(id_hash, "blocks"))
    item_type = members_df.schema["item"].dataType.simpleString()
    first_pass_df = materialize(
        skew_aware_join(
            members_df, materialize(groups_df.filter("rows > 1")), "group", "rows"
        )
        .withColumn(
            "block",
            explode(
                when(col("id") == col("leader"), all_blocks).otherwise(assigned_block)
            ),
        )
        .groupBy("group", "block")
        .applyInArrow(
            lambda table: _compare_with_leader(matcher, table),
            f"group long, id long, root long, core boolean, bytes long, item {item_type}",
        )
    )
    edges_df = first_pass_df.filter("id != root").select("group", "id", "root")

    unresolved_df = first_pass_df.filter("item IS NOT NULL")
    is_core = col("core")
    sizes_df = unresolved_df.groupBy("group").agg(
        row_count,
        count_blocks(~is_core).alias("loose"),
        count_blocks(is_core).alias("firm"),
    )
    sizes_df = materialize(sizes_df.filter("loose > 0"))
    if sizes_df.isEmpty():
        return edges_df
    block = when(is_core, col("loose") + pmod(id_hash, "firm")).otherwise(
        pmod(id_hash, "loose")
    )
    partner_blocks = sequence(
        lit(0), col("loose") + when(is_core, 0).otherwise(col("firm")) - 1
    )
    second_pass_df = (
        skew_aware_join(unresolved_df, sizes_df, "group", "rows")
        .select(
            "group",
            "root",
            "item",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda table: _compare_block_pair(matcher, table),
            "group long, id long, root long",
        )
    )
    return edges_df.unionByName(materialize(second_pass_df))


def _compare_with_leader(matcher: Matcher, table: pa.Table) -> pa.Table:
    """Compare a block's rows with each other and the leader. `item` is null in the output for single-block groups."""
    leader, block, num_blocks = (
        table[name][0].as_py() for name in ("leader", "block", "blocks")
    )
    table = table.take(np.argsort(table["id"].to_numpy() != leader, kind="stable"))
    items = table["item"].combine_chunks()
    roots = _merge_component_labels(
        matcher(items), table["id"].to_numpy(), len(table), 0
    )
    component_cols = {
        "group": table["group"],
        "id": table["id"],
        "root": roots,
        "core": roots == leader,
    }
    output_items = items if num_blocks > 1 else pa.nulls(len(table), items.type)
    payload_cols = {"bytes": table["bytes"].cast(pa.int64()), "item": output_items}
    return pa.table(component_cols | payload_cols).slice(1 if block else 0)


def _compare_block_pair(matcher: Matcher, table: pa.Table) -> pa.Table:
    """Compare two blocks, or one block with itself, and return edges between the roots of merged components."""
    table = table.sort_by("block")
    low = table["low"][0].as_py()
    high = table["high"][0].as_py()
    num_sources = int((table["block"].to_numpy() == low).sum())
    old_roots = table["root"].to_numpy()
    new_roots = _merge_component_labels(
        matcher(table["item"].combine_chunks()),
        old_roots,
        num_sources,
        0 if low == high else num_sources,
    )
    merged_roots, first_idx = np.unique(
        old_roots[old_roots != new_roots], return_index=True
    )
    return pa.table(
        {
            "group": table["group"][: len(merged_roots)],
            "id": merged_roots,
            "root": new_roots[old_roots != new_roots][first_idx],
        }
    )


def _merge_component_labels(
    is_match: MatchPredicate, labels: np.ndarray, num_sources: int, first_target: int
) -> np.ndarray:
    """Compare the first `num_sources` rows with later rows, and assign connected rows the same label.

    Pairs that share a label are already connected and are skipped.
    """
    labels = labels.copy()
    for row in range(num_sources):
        start = max(row + 1, first_target)
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(
            matched_labels := labels[candidates[is_match(row, candidates)]]
        ):
            labels[np.isin(labels, matched_labels)] = labels[row]
    return labels
