import random
import re
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from fleetwear.llm import queries
from fleetwear.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    allocate_quotas,
    count_words,
    sample_mixture,
)
from fleetwear.llm.tables import load
from tests.llm.brute_force import get_executed_plan

SIZED_DOCUMENT_SCHEMA = (
    "doc_id long, domain string, lang string, source string, tokens long"
)
LEAF_SCHEMA = "path array<string>, tokens long"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "code": 1, "spam": 0}),
    MixtureLevel("lang", {("web", "en"): 2}),
    MixtureLevel("source"),
]

AVAILABLE_TOKENS = {
    ("web", "en", "big"): 10_000,
    ("web", "en", "small"): 50,
    ("web", "de", "only"): 200,
    ("code", None, "git"): 1000,
    ("spam", "en", "big"): 500,
}


def compute_quotas(table, available_tokens: dict, recipe: MixtureRecipe) -> dict:
    leaves_df = table(
        [(list(path), tokens) for path, tokens in available_tokens.items()], LEAF_SCHEMA
    )
    return {
        tuple(row.path): row.quota
        for row in allocate_quotas(leaves_df, recipe).collect()
    }


@pytest.mark.parametrize(
    "budget, expected",
    [
        # Every leaf has enough tokens.
        (400, [100, 100, 100, 100, 0]),
        # The small source is exhausted, and only its sibling covers the shortfall.
        (1200, [500, 100, 300, 300, 0]),
        # German is also exhausted: English covers the shortfall, and the other domain's share is unchanged.
        (4000, [2500, 100, 400, 1000, 0]),
        # An entire domain is exhausted, then the entire corpus.
        (12_000, [9500, 100, 400, 2000, 0]),
        (10**12, [20_000, 100, 400, 2000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(table, budget, expected):
    assert compute_quotas(
        table, AVAILABLE_TOKENS, MixtureRecipe(LEVELS, budget)
    ) == dict(zip(AVAILABLE_TOKENS, expected))


def test_shortfall_from_many_small_sources_is_reallocated_to_large_sources(spark):
    leaves_df = spark.range(200_000).selectExpr(
        "array(string(id)) AS path", "IF(id < 10, 1000000, 1 + id % 2) AS tokens"
    )
    quotas_df = allocate_quotas(
        leaves_df, MixtureRecipe([MixtureLevel("source")], budget=1_599_970)
    )
    assert sorted(quotas_df.groupBy("tokens", "quota").count().collect()) == [
        (1, 2, 99_995),
        (2, 4, 99_995),
        (1_000_000, 100_000, 10),
    ]


def test_each_leaf_fills_quota_in_seeded_epoch_order(table):
    rng = random.Random(0)
    recipe = MixtureRecipe(LEVELS, max_epochs=2.5, seed=9)
    paths = rng.choices(list(AVAILABLE_TOKENS), [30, 2, 3, 4, 1], k=900)
    rows = [(n, *path, rng.choice([1, 5, 40, 300])) for n, path in enumerate(paths)]
    docs_df = table(rows, SIZED_DOCUMENT_SCHEMA)
    available_tokens = Counter()
    for path, row in zip(paths, rows):
        available_tokens[path] += row[-1]
    hashed_df = docs_df.withColumn("identity", xxhash64("doc_id", "tokens"))
    ranks = dict(
        hashed_df.select(
            "doc_id", array(*[recipe.rank(lit(epoch)) for epoch in range(3)])
        ).collect()
    )

    expected = []
    for path, remaining_quota in compute_quotas(
        table, available_tokens, recipe
    ).items():
        leaf_rows = [row for row in rows if row[1:4] == path]
        ranked_rows = (
            (*row, e, ranks[row[0]][e])
            for e in count()
            for row in sorted(leaf_rows, key=lambda row: ranks[row[0]][e])
        )
        while remaining_quota > 0:
            expected.append(next(ranked_rows))
            remaining_quota -= expected[-1][4]
    mixture_df = sample_mixture(docs_df.repartition(3), recipe, "tokens")
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(mixture_df))
    assert sorted(mixture_df.collect()) == sorted(expected)
    assert {row[5] for row in expected} == {0, 1, 2}


def test_sample_mixture_handles_edge_case_rows(table):
    texts = [
        (1, "a b"),
        (1, "a b"),
        (None, "c\td\ne"),
        (2, ""),
        (3, None),
        (4, "word " * 200_000),
    ]
    schema = "doc_id long, text string, source string, epoch string, path string"
    docs_df = table([(*row, None, "x", "y") for row in texts], schema)
    mixture_df = sample_mixture(
        docs_df,
        MixtureRecipe([MixtureLevel("source")], budget=10**9),
        count_words("text"),
    )
    assert mixture_df.columns == [*docs_df.columns, "rank"]
    assert Counter(
        (row.doc_id, row.epoch, row.path) for row in mixture_df.drop("text").collect()
    ) == {
        (doc_id, epoch, "y"): copies
        for doc_id, copies in {1: 2, None: 1, 4: 1}.items()
        for epoch in (0, 1)
    }
    assert (
        sample_mixture(
            table([], SIZED_DOCUMENT_SCHEMA), MixtureRecipe(LEVELS), "tokens"
        ).collect()
        == []
    )
