import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from fleetwear.llm import queries
from fleetwear.llm.group_links import ROW_BYTES, find_edges_within_groups
from fleetwear.llm.hamming_join import MultiIndex, find_hamming_edges
from fleetwear.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fleetwear.llm.tables import load
from tests.llm.brute_force import DOCUMENT_SCHEMA, components, generate_text

TEXT_SCHEMA = "doc_id long, text string"


def expected_groups(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0d]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a
        and 0.8 * len(a) <= len(b) + 1 <= len(a) / 0.8 + 2
        and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components(shingles, edges).items()
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = f"v{seed}"
    return " ".join(words)


def test_groups_match_brute_force_across_multiple_blocks(table):
    base_text = generate_text(0, 150)
    shared_prefix = generate_text(1, 70)
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [
        *[mutate_text(base_text, 1 + n % 4, n) for n in range(60)],
        *[base_text] * 150,
        *[f"{shared_prefix} {generate_text(n, 5 + n % 40)}" for n in range(100, 160)],
        *[" ".join(numbered_words[start : start + 100]) for start in range(0, 100, 9)],
        # One pair with a Jaccard similarity of exactly 0.8, then one just below it.
        *[" ".join(f"x{n}" for n in range(length)) for length in (83, 103)],
        *[" ".join(f"y{n}" for n in range(length)) for length in (82, 103)],
        *[
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE\x0b",
            "one two",
            "one\u00a0two",
            "É",
            "é",
            "a a a a a a a",
            "a a a a",
        ],
        *[
            generate_text(2, 30_000),
            mutate_text(generate_text(2, 30_000), 50, 1),
            generate_text(2, 15_000) + " " + generate_text(3, 15_000),
        ],
    ]
    texts = dict(enumerate(random.Random(1).sample(texts, len(texts)), -5))
    groups_df = find_near_duplicate_groups(
        table(texts.items(), TEXT_SCHEMA),
        SimilarityConfig(shingle_words=4),
        block_bytes=30_000,
    )
    assert sorted(groups_df.drop("n_rows").collect()) == expected_groups(texts, 4)


def test_large_duplicate_group_is_split_into_blocks_with_linear_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)
    block_count = spark.sparkContext.accumulator(0)

    def make_match_all_comparator(items):
        block_count.add(len(items) < 200)
        return lambda row, candidates: comparison_count.add(len(candidates)) or np.ones(
            len(candidates), bool
        )

    members_df = spark.range(6000).selectExpr(
        "0L AS group", "id", "id AS item", "8 AS bytes"
    )
    edges = find_edges_within_groups(
        members_df, make_match_all_comparator, block_bytes=100 * ROW_BYTES
    ).collect()
    assert len({edge.root for edge in edges}) == 1
    assert len(edges) == comparison_count.value == 5999 and block_count.value >= 60


def test_query_matches_brute_force(spark, tiny_data_dir):
    texts = dict(
        load(spark, tiny_data_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        queries.near_duplicate_documents(spark, tiny_data_dir).collect()
    ) == expected_groups(texts, 4)


@pytest.mark.parametrize(
    "index",
    [MultiIndex(), MultiIndex(bits=2, chunks=4, chunk_symbols=6, errors=2, radius=8)],
)
def test_hamming_join_connects_exactly_the_pairs_within_radius(table, index):
    rng, rows = np.random.default_rng(5), []
    common_signature = rng.integers(0, 1 << index.bits, index.symbols)
    # The worst case for the index is mismatches that corrupt as many chunks as possible.
    worst_case_positions = np.argsort(
        np.arange(index.symbols) % index.chunk_symbols > index.errors, kind="stable"
    )
    for n in range(120):
        signature = np.where(
            rng.random(index.symbols) < n / 200,
            common_signature,
            rng.integers(0, 1 << index.bits, index.symbols),
        )
        perturbed = signature.copy()
        perturbed[
            (worst_case_positions if n % 3 else rng.permutation(index.symbols))[
                : index.radius + n % 2
            ]
        ] ^= 1
        rows += [signature, perturbed]
    signatures_df = table(
        [(n, index.pack(row).tolist()) for n, row in enumerate(rows)],
        "id long, signature array<long>",
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (rows[a] != rows[b]).sum() <= index.radius
    ]
    actual_edges = (
        find_hamming_edges(signatures_df, index, block_bytes=20_000)
        .drop("group")
        .collect()
    )
    assert components(range(len(rows)), actual_edges) == components(
        range(len(rows)), expected_edges
    )


def test_signature_distances_are_consistent_with_independent_hashes():
    config = SimilarityConfig(shingle_words=1)
    distances = []
    for n in range(1500):
        texts = [
            " ".join(f"{n}-{word}" for word in range(start, start + 90)).encode()
            for start in (0, 10)
        ]
        signature_a, signature_b = (
            config.signature(config.shingles(text)).view(np.uint16) for text in texts
        )
        distances.append((signature_a != signature_b).sum())
    num_symbols = config.index.symbols
    radius = config.index.radius
    assert np.mean(distances) == pytest.approx(0.2 * num_symbols, rel=0.03)
    assert np.std(distances) == pytest.approx(math.sqrt(0.16 * num_symbols), rel=0.08)
    assert (
        sum(
            math.comb(num_symbols, k) * 0.2**k * 0.8 ** (num_symbols - k)
            for k in range(radius + 1, num_symbols + 1)
        )
        < 3e-5
    )


@pytest.mark.parametrize("percent", [60, 30, 4])
def test_lower_thresholds_match_pairs_at_but_not_below_threshold(table, percent):
    texts = []
    for pair_id in range(200):
        words = [f"{pair_id}-{n}" for n in range(100)]
        overlap = percent - pair_id % 2
        texts += [" ".join(words[: overlap + 20]), " ".join(words[20:])]
    groups_df = find_near_duplicate_groups(
        table(list(enumerate(texts)), TEXT_SCHEMA), SimilarityConfig(1, percent)
    )
    dropped_ids = sorted(row.doc_id for row in groups_df.filter("NOT kept").collect())
    assert len(dropped_ids) == 100
    assert dropped_ids == list(range(1, 400, 4))


def test_default_radius_bounds_false_negative_rate_and_invalid_config_is_rejected():
    for percent in range(1, 101):
        index, p = SimilarityConfig(min_percent=percent).index, percent / 100
        insufficient_matches = range(index.symbols - index.radius)
        assert (
            sum(
                math.comb(index.symbols, n) * p**n * (1 - p) ** (index.symbols - n)
                for n in insufficient_matches
            )
            < 3e-5
        )
    assert SimilarityConfig(min_percent=80).index == MultiIndex()
    with pytest.raises(ValueError, match="radius"):
        SimilarityConfig(min_percent=60, index=MultiIndex())
    with pytest.raises(ValueError, match="min_percent"):
        SimilarityConfig(min_percent=0)


def test_drop_near_duplicates_keeps_one_full_row_per_group(table):
    text = generate_text(0, 80)
    rows = [
        (3, text, "a", 1),
        (1, text + " more", "b", 2),
        (1, text + " more", "b", 2),
        (None, text, "c", 3),
    ]
    rows += [
        (5, None, None, None),
        (6, None, "e", 5),
        (7, generate_text(1, 80), "f", 6),
    ]
    deduplicated_df = drop_near_duplicates(
        table(rows, f"{TEXT_SCHEMA}, kept string, version int")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "version"]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        rows[2:], key=str
    )


def test_drop_near_duplicates_handles_empty_input(table):
    assert drop_near_duplicates(table([], DOCUMENT_SCHEMA)).collect() == []


def test_rejects_radius_beyond_pigeonhole_bound():
    with pytest.raises(ValueError, match="radius"):
        MultiIndex(radius=48)
