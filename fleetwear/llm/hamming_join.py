"""A multi-index Hamming self-join of b-bit signatures (based on Norouzi, Punjani and Fleet, 2012).

A signature is a sequence of b-bit symbols, split into chunks. If two signatures differ in at most `radius` symbols,
then by the pigeonhole principle at most `radius // (errors + 1)` chunks differ in more than `errors` symbols. Each
chunk is indexed once for every way to mask out `errors` of its symbols, so the two signatures share a join key in
each of the remaining chunks.

One shared key is enough to produce a candidate pair, so prefix filtering uses the redundancy to prune hot keys. With
keys ordered by frequency, each signature drops its most frequent keys as long as they span fewer chunks than it must
share with any match. The rarest key shared by two matching signatures is never dropped, so no pair is missed, while
keys produced by boilerplate rarely form a bucket.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
)

from fleetwear.llm.group_links import (
    BLOCK_BYTES,
    MatchPredicate,
    find_edges_within_groups,
)
from fleetwear.llm.skew import skew_aware_join
from fleetwear.sources.scratch import materialize

# Number of low bits in a key that store the chunk's symbols. The higher bits identify the chunk and the mask.
_CHUNK_BITS = 48


@dataclass(frozen=True)
class MultiIndex:
    """The signature layout and the maximum Hamming distance for the join.

    With the defaults, the probability that the MinHash signatures of two sets differ by more than `radius` is
    2 in 100,000 at a Jaccard similarity of exactly 0.8, and less than 1 in 10 million at 0.85.
    """

    bits: int = 16
    chunks: int = 24
    chunk_symbols: int = 3
    errors: int = 1
    radius: int = 29

    def __post_init__(self) -> None:
        if (
            self.bits * self.chunk_symbols > _CHUNK_BITS
            or not 0 <= self.errors < self.chunk_symbols
        ):
            raise ValueError(
                f"a chunk has at most {_CHUNK_BITS} bits, and more symbols than errors"
            )
        if self.shared_chunks < 1:
            raise ValueError("this radius needs more chunks, or more errors per chunk")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def shared_chunks(self) -> int:
        """The minimum number of chunks in which two signatures within the radius share a key."""
        return self.chunks - self.radius // (self.errors + 1)

    @property
    def masks(self) -> list[int]:
        """Bitmasks of the chunk bits that must match, one per combination of symbols allowed to differ."""
        symbol_masks = [
            ((1 << self.bits) - 1) << (self.bits * position)
            for position in range(self.chunk_symbols)
        ]
        return [
            sum(required)
            for required in combinations(symbol_masks, self.chunk_symbols - self.errors)
        ]

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Pack a signature's symbols into one integer per chunk."""
        shifts = self.bits * np.arange(self.chunk_symbols)
        return (symbols.astype(np.int64).reshape(self.chunks, -1) << shifts).sum(axis=1)

    def within_radius(self, signatures: pa.Array) -> MatchPredicate:
        shifted_chunks = signatures.flatten().to_numpy()[:, None] >> (
            self.bits * np.arange(self.chunk_symbols)
        )
        symbol_mask = (1 << self.bits) - 1
        symbols = (
            (shifted_chunks & symbol_mask)
            .astype(np.min_scalar_type(symbol_mask))
            .reshape(len(signatures), -1)
        )
        return (
            lambda row, candidates: (symbols[candidates] != symbols[row]).sum(
                axis=1, dtype=np.int16
            )
            <= self.radius
        )


def find_hamming_edges(
    signatures_df: DataFrame, index: MultiIndex, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (`id`, `root`) edges with exactly the same connected components as all pairs within `index.radius`.

    Each edge has a `group`, and for every such pair there is a group whose edges include both ids.
    `signatures_df` must be materialized, with one row per `id` and a `signature` packed by `MultiIndex.pack`.
    """
    masks = index.masks
    chunk_idx = col("pos").cast("long")
    chunk_value = col("col")
    key_prefixes = [
        shiftleft(chunk_idx * len(masks) + mask_idx, _CHUNK_BITS)
        for mask_idx in range(len(masks))
    ]
    masked_keys = [
        prefix + chunk_value.bitwiseAND(mask)
        for prefix, mask in zip(key_prefixes, masks)
    ]
    keys_df = signatures_df.select("id", posexplode("signature")).select(
        "id", explode(array(*masked_keys)).alias("key")
    )
    buckets_df = (
        keys_df.groupBy("key")
        .agg(count("*").alias("rows"), F.min("id").alias("first"))
        .filter("rows > 1")
    )

    bucket = struct(
        "rows",
        "first",
        floor(shiftright("key", _CHUNK_BITS) / len(masks)).alias("chunk"),
    )
    buckets_by_size_desc = sort_array(collect_list(bucket), asc=False)
    cutoff_chunk = get(array_distinct("held.chunk"), index.shared_chunks - 1)
    candidate_groups = F.slice(
        "held.first",
        array_position("held.chunk", cutoff_chunk).cast("int"),
        size("held"),
    )
    # Buckets with the same minimum id usually have the same members, so they are searched as one group.
    groups_df = (
        skew_aware_join(keys_df, materialize(buckets_df), "key", "rows")
        .groupBy("id")
        .agg(buckets_by_size_desc.alias("held"))
        .select("id", array_distinct(candidate_groups).alias("groups"))
        .filter("groups IS NOT NULL")
    )
    members_df = groups_df.join(signatures_df, "id").selectExpr(
        "explode(groups) AS group",
        "id",
        "signature AS item",
        f"{8 * index.chunks} AS bytes",
    )
    return find_edges_within_groups(members_df, index.within_radius, block_bytes)
