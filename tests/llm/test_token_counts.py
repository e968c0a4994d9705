import base64
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from fleetwear.llm.segment_tree import SegmentTree
from fleetwear.llm.token_counts import (
    SPLIT_PATTERN,
    TokenCounter,
    apply_edits,
    index_tokens,
    read_vocabulary,
)
from tests.llm.brute_force import get_executed_plan, generate_text

EDITED_DOCUMENT_SCHEMA = "doc_id long, text string, edits array<struct<start long, removed long, inserted string>>"

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*"al'’re 1.\n\té😀\x1c\x85", "  ", "'ll", " the", "漢字"]),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def count_anew(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.ranks.value.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module", params=[1, 3])
def counter(vocabulary, request):
    return TokenCounter(vocabulary.ranks.value, leaf_pre_tokens=request.param)


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=EDGE_CASE_TEXT,
    edits=st.lists(
        st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 2, 5, 99]), EDGE_CASE_TEXT),
        max_size=8,
    ),
)
def test_incremental_update_matches_full_recount(counter, count_anew, text, edits):
    tree = counter.index(text)
    for relative_start, removed, inserted in edits:
        start = int(relative_start * len(text))
        end = min(start + removed, len(text))
        text = text[:start] + inserted + text[end:]
        counter.update(tree, text, start, end)
        assert tree.nodes[1].tolist() == [
            len(text),
            len(counter.pattern.findall(text)),
            count_anew(text),
        ]
        assert (tree.nodes == SegmentTree.over(tree.leaves).nodes).all()


def test_persisted_index_edit_cost_is_independent_of_text_length(
    spark, table, vocabulary, count_anew, tmp_path
):
    text, rng = generate_text(0, 100_000), random.Random(0)
    edits = [
        (rng.randrange(len(text) - 999), rng.randrange(30), generate_text(n, 3))
        for n in range(10)
    ]
    index_tokens(
        table([(1, text, edits)], EDITED_DOCUMENT_SCHEMA), vocabulary
    ).write.parquet(f"{tmp_path}/indexed")
    edited_twice_df = apply_edits(
        apply_edits(spark.read.parquet(f"{tmp_path}/indexed"), "edits", vocabulary),
        "edits",
        vocabulary,
    )
    assert "Exchange" not in get_executed_plan(edited_twice_df)
    for start, removed, inserted in edits * 2:
        text = text[:start] + inserted + text[start + removed :]
    row = edited_twice_df.first()
    assert (row.text, row.token_index.n_tokens) == (text, count_anew(text))
    assert row.token_index.encoded_chars < 800 * len(edits)


def test_apply_edits_handles_edge_cases(table, vocabulary, count_anew):
    cases = [
        (None, None, None),
        (None, [(5, 5, "new")], "new"),
        ("", [], ""),
        ("<|endoftext|>", [None, (None, 3, "x")], "<|endoftext|>"),
        ("all gone", [(-4, 100, None)], ""),
        ("we'l", [(99, None, "l"), (0, -2, "😀 ")], "😀 we'll"),
        ("a" * 300_000, [(150_000, 1, " ")], "a" * 150_000 + " " + "a" * 149_999),
    ] * 2
    docs_df = table(
        [(None, text, edits, 1, 2) for text, edits, _ in cases],
        f"{EDITED_DOCUMENT_SCHEMA}, token_index int, new int",
    )
    edited_df = apply_edits(index_tokens(docs_df, vocabulary), "edits", vocabulary)
    assert edited_df.columns == docs_df.columns
    assert edited_df.select("text", "token_index.n_tokens", "new").collect() == [
        (expected_text, count_anew(expected_text), 2) for *_, expected_text in cases
    ]
    assert (
        apply_edits(
            index_tokens(table([], EDITED_DOCUMENT_SCHEMA), vocabulary),
            "edits",
            vocabulary,
        ).collect()
        == []
    )


def test_apply_edits_rejects_stale_index(table, vocabulary):
    stale_df = index_tokens(
        table([(1, "before", [])], EDITED_DOCUMENT_SCHEMA), vocabulary
    ).withColumn("text", lit("after"))
    with pytest.raises(PythonException, match="changed after"):
        apply_edits(stale_df, "edits", vocabulary).collect()
