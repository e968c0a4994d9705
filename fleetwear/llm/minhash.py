"""Near-duplicate document detection using b-bit MinHash and a multi-index Hamming join.

1. Compute a signature and a fingerprint of each text's shingle set. Documents with identical sets are
   deduplicated to one representative for the remaining steps.
2. Run the Hamming join to find candidate groups of representatives with similar signatures.
3. Verify the candidate pairs in each group on their full shingle sets. Only these texts are shingled again.

Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    max_by,
    struct,
    when,
    xxhash64,
)

from fleetwear.llm.columns import pack, unpack_columns
from fleetwear.llm.components import connected_components
from fleetwear.llm.group_links import (
    BLOCK_BYTES,
    MatchPredicate,
    find_edges_within_groups,
)
from fleetwear.llm.hamming_join import MultiIndex, find_hamming_edges
from fleetwear.llm.skew import skew_aware_join
from fleetwear.operators.joins import broadcast_if_small, prefilter
from fleetwear.operators.ordering import get_latest_per_key
from fleetwear.sources.scratch import materialize

# Maximum false negative rate: the chance that a pair with similarity exactly `min_percent` exceeds the Hamming radius.
MISS_PROBABILITY = 3e-5

_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the Jaccard similarity of two texts' word shingles must be at least `min_percent`.

    Text is split into words on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words`
    words has a single shingle, and a text with no words has none.

    By default, `index` is derived from `min_percent` and `MISS_PROBABILITY`. Passing an index whose radius is too
    small raises `ValueError`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    index: MultiIndex | None = None
    seed: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")
        if self.index is None:
            object.__setattr__(self, "index", _build_multi_index(self.min_percent))
        if self.index.radius < (
            radius := _min_hamming_radius(self.min_percent, self.index.symbols)
        ):
            raise ValueError(
                f"min_percent={self.min_percent} needs a radius of {radius}, not {self.index.radius}"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted hashes of the distinct shingles in a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * self._factors[0] + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: b bits of the minimum shingle under each random permutation."""
        multipliers = self._factors.astype(np.uint32)
        minima = np.full(
            len(multipliers), shingles[0] if len(shingles) else 0, np.uint64
        )
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = shingles[start : start + _SHINGLES_PER_BATCH]
            batch_minima = batch[
                np.multiply.outer(multipliers, batch.astype(np.uint32)).argmin(axis=1)
            ]
            minima = np.where(
                multipliers * batch_minima.astype(np.uint32)
                < multipliers * minima.astype(np.uint32),
                batch_minima,
                minima,
            )
        return self.index.pack(minima * self._factors >> (64 - self.index.bits))

    def confirm(self, texts: pa.Array) -> MatchPredicate:
        """Build a predicate that checks exact Jaccard similarity for pairs within the Hamming radius.

        Every text must contain at least one word.
        """
        shingle_sets = [self.shingles(text) for text in texts.to_pylist()]
        is_within_radius = self.index.within_radius(
            pa.array(map(self.signature, shingle_sets))
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(shingle_ids, np.cumsum(sizes[:-1]))

        def is_match(row: int, other_rows: np.ndarray) -> np.ndarray:
            matches = is_within_radius(row, other_rows)
            if len(candidates := other_rows[matches]):
                in_row = np.zeros(len(vocabulary), bool)
                in_row[shingle_sets[row]] = True
                hits = in_row[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates]
                    )
                ]
                overlap = np.add.reduceat(
                    hits,
                    np.cumsum(sizes[candidates]) - sizes[candidates],
                    dtype=np.int64,
                )
                matches[np.flatnonzero(matches)] = 100 * overlap >= self.min_percent * (
                    sizes[row] + sizes[candidates] - overlap
                )
            return matches

        return is_match

    @cached_property
    def _factors(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            0, 1 << 64, self.index.symbols, np.uint64
        ) | np.uint64(1)


def _build_multi_index(min_percent: int) -> MultiIndex:
    """Build the default index, increasing its radius as needed for the similarity threshold.

    If the radius exceeds what the default chunks support, each symbol becomes its own key, with twice as many bits.
    """
    default_index = MultiIndex()
    num_symbols = default_index.symbols
    radius = _min_hamming_radius(min_percent, default_index.symbols)
    if radius < default_index.chunks * (default_index.errors + 1):
        return MultiIndex(radius=max(radius, default_index.radius))
    while (radius := _min_hamming_radius(min_percent, num_symbols)) == num_symbols:
        num_symbols += default_index.symbols
    return MultiIndex(
        bits=2 * default_index.bits,
        chunks=num_symbols,
        chunk_symbols=1,
        errors=0,
        radius=radius,
    )


def _min_hamming_radius(min_percent: int, num_symbols: int) -> int:
    """Return the smallest radius that satisfies `MISS_PROBABILITY`, given that the matching symbol count is binomial."""
    p = min_percent / 100
    cdf = accumulate(
        math.comb(num_symbols, n) * p**n * (1 - p) ** (num_symbols - n)
        for n in range(num_symbols + 1)
    )
    return num_symbols - next(
        num_equal
        for num_equal, probability in enumerate(cdf)
        if probability > MISS_PROBABILITY
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id`, `kept` and `n_rows`.

    `component_id` is the smallest id in the document's connected component. Null, empty and blank texts never match.
    The `n_rows` rows that share an id count as one document, using the text with the highest hash. Rows with a null
    id are dropped. Other columns are ignored.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("version"),
        col("text").cast("binary"),
    )
    sketch = max_by(struct("n_shingles", "fingerprint", "signature"), "version")
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, resemblance),
            "id long, version long, n_shingles long, fingerprint binary, signature array<long>",
        )
        .groupBy("id")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        .select("id", "n_rows", "sketch.*")
    )
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "signature")]
    by_fingerprint = sketches.groupBy("fingerprint")
    distinct_sets = materialize(
        by_fingerprint.agg(
            count("*").alias("copies"), F.min("id").alias("id"), *sketch_aggs
        )
    )

    candidate_edges = find_hamming_edges(
        distinct_sets.filter("n_shingles > 0").select("id", "signature"),
        resemblance.index,
        block_bytes,
    )
    candidates = candidate_edges.select(
        "group", explode(array("id", "root")).alias("id")
    )
    candidate_texts = get_latest_per_key(
        prefilter(texts, candidates, ["id"]), ["id"], ["version"]
    )
    members = candidate_texts.join(candidates.distinct(), "id")
    members = members.selectExpr("group", "id", "text AS item", "length(text) AS bytes")
    components = connected_components(
        find_edges_within_groups(members, resemblance.confirm, block_bytes).drop(
            "group"
        )
    )

    root = coalesce("component_id", "id").alias("root")
    roots = materialize(
        distinct_sets.join(components, "id", "left").select(
            "fingerprint", "copies", root
        )
    )
    component_id = when(col("n_shingles") > 0, col("root")).otherwise(col("id"))
    return skew_aware_join(
        sketches.drop("signature"), roots, "fingerprint", "copies"
    ).select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per group from `find_near_duplicate_groups`. Rows with a null id are preserved."""
    duplicates = materialize(
        find_near_duplicate_groups(docs, resemblance).filter("NOT kept OR n_rows > 1")
    )
    num_duplicates, num_repeated_ids = duplicates.agg(
        count("*"), count_if("kept")
    ).first()
    packed = pack(docs, doc_id=col("doc_id"), version=xxhash64("text"))
    unique_rows = packed.filter("doc_id IS NOT NULL").join(
        broadcast_if_small(duplicates, num_duplicates), "doc_id", "anti"
    )
    repeated_id_rows = packed.join(
        broadcast_if_small(duplicates.filter("kept"), num_repeated_ids),
        "doc_id",
        "semi",
    )
    deduplicated = get_latest_per_key(repeated_id_rows, ["doc_id"], ["version"])
    return unpack_columns(
        unique_rows.unionByName(deduplicated).unionByName(
            packed.filter("doc_id IS NULL")
        )
    )


def _compute_signatures(
    resemblance: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, fingerprints, signatures = [], [], []
        for text in batch["text"]:
            shingles = resemblance.shingles(text.as_py())
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            signatures.append(resemblance.signature(shingles))
        sketches = {
            "n_shingles": sizes,
            "fingerprint": fingerprints,
            "signature": signatures,
        }
        yield pa.record_batch(
            {"id": batch["id"], "version": batch["version"], **sketches}
        )
