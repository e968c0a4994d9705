"""Detect benchmark items in a corpus, including partial copies and copies with edits, case or whitespace changes.

A document is contaminated if it contains any window of a benchmark item, at any offset, within an edit distance
threshold. Items are split into passages of bounded length and indexed in blocks of bounded size. Each block is
broadcast for one scan of the corpus, so only the leaks are materialized between passes. Candidate filtering and
alignment are implemented in `qgram_search`.
"""

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fleetwear.llm.columns import pack, unpack_columns
from fleetwear.llm.qgram_search import QgramIndex, to_code_points
from fleetwear.operators.joins import look_up
from fleetwear.sources.scratch import materialize

# Passage characters per block. This size yields an index of about 60 MB.
BLOCK_CHARS = 2_000_000

_WINDOWS_PER_PASSAGE = 1000
_CHARS_PER_BATCH = 1 << 20
_LEAKS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_id", "start", "end", "edits"], pa.int64()))
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for leak detection, applied after case folding and collapsing whitespace.

    A window is any `passage_chars` consecutive characters of an item (about 15 words by default). A shorter item is
    a single window, and items under `min_chars` are ignored as too short to indicate contamination. A match may have
    an edit distance of up to `edit_percent` percent of the window length.
    """

    passage_chars: int = 100
    min_chars: int = 30
    edit_percent: int = 10
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.q <= self.min_chars <= self.passage_chars
            or self.q * self.edit_percent >= 100
        ):
            raise ValueError(
                "q must be at most min_chars, and small enough that the edits spare some q-grams"
            )

    def passages(self, item_text: str | None) -> list[str]:
        """Normalize an item and, if long, split it into overlapping passages with each window in exactly one."""
        text = normalize_text(item_text)
        max_length = _WINDOWS_PER_PASSAGE + self.passage_chars - 1
        starts = range(
            0, max(len(text) - self.passage_chars, 0) + 1, _WINDOWS_PER_PASSAGE
        )
        return [
            text[start : start + max_length]
            for start in starts
            if len(text) >= self.min_chars
        ]


def normalize_text(text: str | None) -> str:
    return " ".join((text or "").casefold().split())


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add or replace the `leaks` column, which lists the spans of `text` that match a benchmark item.

    Each span has the `item_id`, `start` and `end` offsets in code points of the original text, and the `edits` of its
    best-matching window. A row's result depends only on its text. Null or empty texts and items never match, and an
    item without an id matches with a null `item_id`. A benchmark larger than `block_chars` takes one pass per block.
    """
    return unpack_columns(
        _with_leaks(docs_df, benchmark_df, config, block_chars),
        leaks=sort_array("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return, unchanged, the rows for which `find_leaks` reports no leaks."""
    return unpack_columns(
        _with_leaks(docs_df, benchmark_df, config, BLOCK_CHARS).where(
            F.size("leaks") == 0
        )
    )


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig, block_chars: int
) -> DataFrame:
    """Pack each row and attach its leaks, scanning the corpus once per benchmark block.

    Every pass but the last materializes only its leaks, keyed by text digest. The last pass joins them back in.
    """
    empty_leaks = array().cast(from_arrow_type(_LEAKS_TYPE))
    digest = unhex(sha2("text", 256))
    leak_dfs, block_bc = [], None
    for ids_by_passage in _iter_benchmark_blocks(benchmark_df, config, block_chars):
        if block_bc:
            leak = explode(_accumulate_leaks(col("text"), empty_leaks, block_bc)).alias(
                "leak"
            )
            leak_dfs.append(
                materialize(
                    docs_df.select("text", digest.alias("digest"))
                    .select("digest", leak)
                    .distinct()
                )
            )
            block_bc.destroy()
        index = QgramIndex.of(
            list(ids_by_passage), config.q, config.edit_percent, config.passage_chars
        )
        block_bc = docs_df.sparkSession.sparkContext.broadcast(
            (tuple(index), list(ids_by_passage.values()))
        )
    packed_df = pack(docs_df, leaks=empty_leaks)
    if leak_dfs:
        prior_leaks_df = (
            reduce(DataFrame.union, leak_dfs)
            .groupBy("digest")
            .agg(collect_list("leak").alias("leaks"))
        )
        packed_df = look_up(
            pack(docs_df, digest=digest), materialize(prior_leaks_df), "digest"
        )
    return (
        packed_df.withColumn(
            "leaks",
            _accumulate_leaks(
                col("row.text"), coalesce("leaks", empty_leaks), block_bc
            ),
        )
        if block_bc
        else packed_df
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, config: OverlapConfig, block_chars: int
) -> Iterator[dict[str, list[int | None]]]:
    """Yield mappings from benchmark passage to item ids, in blocks of up to `block_chars` characters.

    Each id adds one window length to the block size, which bounds the row count even when items are very short.
    """

    @arrow_udf("array<string>")
    def split_into_passages(item_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(config.passages, item_texts.to_pylist()), pa.list_(pa.string())
        )

    passage = explode(split_into_passages(make_valid_utf8("text"))).alias("passage")
    passages_df = materialize(
        benchmark_df.select(col("item_id").cast("long"), passage).distinct()
    )
    total_chars = passages_df.agg(
        F.sum(length("passage") + config.passage_chars)
    ).first()[0]
    num_buckets = math.ceil((total_chars or 0) / block_chars)
    ids_by_passage, num_chars = defaultdict(list), 0
    for bucket in range(num_buckets):
        for item_id, text in passages_df.where(
            pmod(xxhash64("*"), lit(num_buckets)) == bucket
        ).collect():
            size = len(text) + config.passage_chars
            if ids_by_passage and num_chars + size > block_chars:
                yield ids_by_passage
                ids_by_passage, num_chars = defaultdict(list), 0
            ids_by_passage[text].append(item_id)
            num_chars += size
    if ids_by_passage:
        yield ids_by_passage


def _accumulate_leaks(text: Column, prior_leaks: Column, block_bc: Broadcast) -> Column:
    """Find the leaks for one broadcast block of passages and merge them with those from previous blocks."""

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search_block(texts: pa.Array, prior_leak_lists: pa.Array) -> pa.Array:
        index = QgramIndex(*block_bc.value[0])
        ids_by_passage = block_bc.value[1]
        new_leaks = (
            leaks
            for batch in _groups(texts)
            for leaks in _search_texts(index, ids_by_passage, batch)
        )
        old_leaks = (
            [tuple(leak.values()) for leak in leaks]
            for leaks in prior_leak_lists.to_pylist()
        )
        return pa.array(
            [
                _merge_overlapping_spans(old + new)
                for old, new in zip(old_leaks, new_leaks)
            ],
            _LEAKS_TYPE,
        )

    return search_block(make_valid_utf8(text), prior_leaks)


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    batch, num_chars = [], 0
    for value in texts:
        batch.append(value.as_py() or "")
        num_chars += len(batch[-1])
        if num_chars >= _CHARS_PER_BATCH:
            yield batch
            batch, num_chars = [], 0
    yield batch


def _search_texts(
    index: QgramIndex, ids_by_passage: list[list[int | None]], texts: list[str]
) -> list[list[tuple]]:
    """Search the texts as one string, separated by enough newlines that no match can span two of them."""
    separator = "\n" * index.band_step
    normalized = [normalize_text(text) for text in texts]
    starts = list(
        accumulate((len(text) + len(separator) for text in normalized), initial=0)
    )
    leaks = [[] for _ in texts]
    get_offsets = cache(lambda row: _source_offsets(texts[row]))
    for passage_idx, start, end, edits in index.search(
        to_code_points(separator.join(normalized))
    ):
        row = bisect_right(starts, (start + end) // 2) - 1
        first, last = (
            max(start - starts[row], 0),
            min(end - starts[row], len(normalized[row])) - 1,
        )
        leaks[row] += [
            (item_id, get_offsets(row)[first], get_offsets(row)[last] + 1, edits)
            for item_id in ids_by_passage[passage_idx]
        ]
    return leaks


def _merge_overlapping_spans(leaks: Iterable[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent spans of the same item, keeping the lowest edit count."""
    spans_by_item = defaultdict(list)
    for item_id, start, end, edits in sorted(leaks, key=lambda leak: leak[1:]):
        merged = spans_by_item[item_id]
        if merged and start <= merged[-1][2]:
            _, start, prev_end, prev_edits = merged.pop()
            end = max(end, prev_end)
            edits = min(edits, prev_edits)
        merged.append((item_id, start, end, edits))
    return [leak for merged in spans_by_item.values() for leak in merged]


def _source_offsets(text: str) -> list[int]:
    """Map each character of `normalize_text(text)` to its offset in the original `text`."""
    offsets = []
    for word in re.finditer(r"\S+", text):
        offsets += [
            offset
            for offset, char in enumerate(word[0], word.start())
            for _ in char.casefold()
        ]
        offsets.append(word.end())
    return offsets
