import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwear.llm import qgram_search, queries
from fleetwear.llm.decontamination import drop_contaminated, find_leaks, normalize_text
from fleetwear.llm.qgram_search import QgramIndex, to_code_points
from fleetwear.llm.tables import load
from tests.llm.brute_force import get_executed_plan, generate_text

ITEM_SCHEMA = "item_id long, text string"


def edit_distance(passage: str, text: str, anywhere: bool) -> int:
    row = [0 if anywhere else n for n in range(len(text) + 1)]
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random single-character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(0, 10**9), st.sampled_from(["ab", "abcd", "abcdefgh😀"]))
def test_qgram_filter_has_no_false_negatives(seed, alphabet):
    rng = random.Random(seed)
    passages = ["".join(rng.choices(alphabet, k=rng.randint(8, 40))) for _ in range(4)]
    text = "".join(
        add_typos(p, rng.randint(0, 7), rng)
        + "".join(rng.choices(alphabet, k=rng.randint(0, 9)))
        for p in passages
    )
    index = QgramIndex.of(passages, q=4, edit_percent=15)
    min_edits = {}
    for passage_id, start, end, edits in index.search(to_code_points(text)):
        assert (
            edit_distance(
                passages[passage_id], text[max(start, 0) : end], anywhere=False
            )
            <= edits
        )
        min_edits[passage_id] = min(edits, min_edits.get(passage_id, edits))
    distances = [edit_distance(passage, text, anywhere=True) for passage in passages]
    assert min_edits == {
        n: distance
        for n, distance in enumerate(distances)
        if distance <= index.budgets[n]
    }


def test_search_finds_matches_across_hit_batches(monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 100)
    passage = generate_text(1, 30)[:100]
    matches = QgramIndex.of([passage], 8, 10).search(
        to_code_points((passage + "-" * 37) * 50)
    )
    assert {start for _, start, _, edits in matches if not edits} == set(
        range(0, 137 * 50, 137)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 10**9), st.sampled_from(["ab", "abcd", "abcdefgh😀"]))
def test_windowed_search_matches_brute_force_alignment(seed, alphabet):
    rng = random.Random(seed)
    passages = ["".join(rng.choices(alphabet, k=rng.randint(15, 60))) for _ in range(3)]
    excerpts = [
        passage[rng.randint(0, max(len(passage) - 20, 0)) :][: rng.randint(16, 26)]
        for passage in passages
    ]
    text = "".join(
        add_typos(e, rng.randint(0, 5), rng) + "".join(rng.choices(alphabet, k=3))
        for e in excerpts
    )
    index = QgramIndex.of(passages, q=4, edit_percent=15, window=20)
    min_edits = {}
    for passage_id, _, _, edits in index.search(to_code_points(text)):
        min_edits[passage_id] = min(edits, min_edits.get(passage_id, edits))
    windows_by_passage = [
        [passage[start : start + 20] for start in range(max(len(passage) - 19, 1))]
        for passage in passages
    ]
    distances = [
        min(edit_distance(window, text, anywhere=True) for window in windows)
        for windows in windows_by_passage
    ]
    assert min_edits == {
        n: distance
        for n, distance in enumerate(distances)
        if distance <= index.budgets[n]
    }


def test_finds_excerpt_at_every_offset_within_edit_budget(table):
    item = generate_text(1, 200).replace(" ", "-")
    rows = []
    for offset in range(len(item) - 99):
        for edits in (0, 10, 11):
            # Space the synthetic typos so that they corrupt as many q-grams as possible.
            excerpt = list(item[offset : offset + 100])
            excerpt[7 : 8 * edits : 8] = "#" * edits
            rows.append((offset, edits, f"{'<' * 20}{''.join(excerpt)}{'>' * 20}"))
    docs_df = table(rows, "offset int, edits int, text string")
    benchmark_df = table([(7, item)], ITEM_SCHEMA)
    for row in find_leaks(docs_df, benchmark_df).collect():
        assert [leak.edits for leak in row.leaks] == [row.edits] * (
            row.edits <= 10
        ), row
        assert row.edits or row.leaks == [(7, 20, 120, 0)]
    assert drop_contaminated(docs_df, benchmark_df).collect() == rows[2::3]


def test_item_split_across_adjacent_rows_is_matched_per_row(table):
    item = generate_text(1, 60).replace(" ", "-")
    docs_df = table(
        [(item[:150],), (item[150:300],), (item[300:380],)], "text string"
    ).coalesce(1)
    result = find_leaks(docs_df, table([(7, item)], ITEM_SCHEMA)).collect()
    assert [row.leaks for row in result] == [[(7, 0, 150, 0)], [(7, 0, 150, 0)], []]


@pytest.mark.parametrize("block_chars", [10**6, 700])
def test_leak_offsets_refer_to_original_text(table, block_chars):
    item = generate_text(1, 45, "bb")
    other_item = generate_text(2, 60)
    short_item = "what is the capital of the moon?"
    reformatted_item = item.upper().replace(" ", " \n ")
    texts = {
        1: f"😀ß  {item} {generate_text(3, 50)}",
        2: f"{generate_text(4, 50)} {reformatted_item}",
        3: add_typos(item, 12, random.Random(0)),
        4: f"{generate_text(5, 200_000)} {other_item[90:260]} | {short_item}",
        5: item[:60],
        6: item[60:120],
        7: None,
        8: "",
        9: "yes",
    }
    benchmark_df = table(
        [
            (10, item),
            (10, item),
            (11, other_item),
            (None, short_item),
            (12, None),
            (13, ""),
            (14, "yes"),
        ],
        ITEM_SCHEMA,
    )
    docs_df = table(
        [(*row, "clash") for row in texts.items()],
        "doc_id long, text string, leaks string",
    )
    leaks_by_doc = dict(
        find_leaks(docs_df, benchmark_df, block_chars=block_chars)
        .drop("text")
        .collect()
    )
    assert {
        doc_id: {leak.item_id for leak in leaks}
        for doc_id, leaks in leaks_by_doc.items()
        if leaks
    } == {
        **dict.fromkeys([1, 2, 3], {10}),
        4: {11, None},
    }
    assert leaks_by_doc[1] == [(10, 4, 4 + len(item), 0)]
    assert [texts[2][leak.start : leak.end] for leak in leaks_by_doc[2]] == [
        reformatted_item
    ]
    assert leaks_by_doc[3][0].edits > 0


def test_drop_contaminated_filters_per_row_without_shuffle(table):
    item = generate_text(1, 40)
    rows = [
        (1, item, 0),
        (1, "clean", 1),
        (None, item, 2),
        (None, None, 3),
        (2, "same", 4),
        (2, "same", 4),
    ]
    docs_df = table(rows, "doc_id long, text string, leaks int")
    clean_df = drop_contaminated(docs_df, table([(0, item)], ITEM_SCHEMA))
    assert "Exchange" not in get_executed_plan(clean_df)
    assert clean_df.collect() == [rows[1], *rows[3:]]
    assert drop_contaminated(docs_df, table([], ITEM_SCHEMA)).collect() == rows
    assert (
        drop_contaminated(docs_df.limit(0), table([(0, item)], ITEM_SCHEMA)).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_item(spark, data_dir):
    items = [
        normalize_text(row.text) for row in load(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in load(spark, data_dir, "documents").collect()
    }
    actual = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, data_dir).collect()
    }
    assert any(actual.values())
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
