"""Exact token counts that are updated incrementally after edits, without re-encoding whole documents.

Byte-level BPE splits a text into pre-tokens and encodes each independently. Every document stores a segment tree
whose leaves hold the character and token counts of short runs of pre-tokens. The tree locates an edit, and the text
is re-split from just before it until a new pre-token ends on an existing leaf boundary, after which the split cannot
differ. Only the affected leaves and their ancestors are updated. No shuffle is needed.
"""

import base64
import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from fleetwear.llm.columns import to_column, pack, unpack_columns
from fleetwear.llm.segment_tree import SegmentTree
from fleetwear.sources import filesystem

# Standard byte-level BPE pre-tokenization: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_PRE_TOKENS = 32

# An edit can change this many pre-tokens before the one it touches, e.g. when `'l` becomes `'ll`.
_CONTEXT_PRE_TOKENS = 2

_PRE_TOKEN_CACHE_SIZE = 200_000
_ROWS_PER_BATCH = 500
_CHARS, _PRE_TOKENS, _TOKENS = range(3)
_TOKEN_INDEX_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "encoded_chars": pa.int64(), "tree": pa.binary()}
)
_EDIT_RESULT_TYPE = pa.struct({"text": pa.string(), "token_index": _TOKEN_INDEX_TYPE})


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast BPE ranks file and its pre-tokenization `pattern`, which must cover any text without lookbehind."""

    ranks: Broadcast
    pattern: str = SPLIT_PATTERN


def read_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read and broadcast a `.tiktoken` file, by default `byte_bpe_50k.tiktoken` in the local `TOKENIZER_DIR`."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"
    )
    return Vocabulary(
        spark.sparkContext.broadcast(filesystem.read_bytes(spark, path)), pattern
    )


def index_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `token_index` struct for `text`, with fields `n_tokens`, `encoded_chars` and `tree`.

    Persist it with the documents. Null and empty texts have no tokens, and special tokens are treated as plain text.
    """

    @arrow_udf(from_arrow_type(_TOKEN_INDEX_TYPE))
    def build_index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.ranks.value, vocabulary.pattern)
        for texts in batches:
            trees = (counter.index(text.as_py() or "") for text in texts)
            yield from _iter_arrow_batches(
                (
                    (tree.total(_TOKENS), tree.total(_CHARS), tree.to_bytes())
                    for tree in trees
                ),
                _TOKEN_INDEX_TYPE,
            )

    return docs.withColumn("token_index", build_index(make_valid_utf8("text")))


def apply_edits(
    indexed_docs: DataFrame, edits: Column | str, vocabulary: Vocabulary
) -> DataFrame:
    """Apply `edits` to `text` and update `token_index`, whose `encoded_chars` reports how much was re-encoded.

    `edits` is an array of structs applied in order: `inserted` replaces `removed` code points at the zero-based
    `start`. Offsets are clamped to the text, a null count or insertion is empty, and an edit with a null start is
    skipped. Null text is treated as empty and stays null if nothing is inserted. Rows are processed independently.
    """

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_documents(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.ranks.value, vocabulary.pattern)
        for batch in batches:
            yield from _iter_arrow_batches(
                (
                    _apply_document_edits(counter, *[value.as_py() for value in row])
                    for row in zip(*batch)
                ),
                _EDIT_RESULT_TYPE,
            )

    rows = pack(
        indexed_docs,
        new=edit_documents(
            make_valid_utf8("text"), "token_index.tree", to_column(edits)
        ),
    )
    return unpack_columns(
        rows, text=col("new.text"), token_index=col("new.token_index")
    )


class TokenCounter(dict):
    """Builds and updates token count trees. Also acts as a bounded cache from pre-token to token count."""

    def __init__(
        self,
        ranks: bytes,
        pattern: str = SPLIT_PATTERN,
        leaf_pre_tokens: int = LEAF_PRE_TOKENS,
    ):
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=merges, special_tokens={}
        )
        self.pattern = regex.compile(pattern)
        self.leaf_pre_tokens = leaf_pre_tokens

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        count = len(self.encoding.encode_ordinary(pre_token))
        if len(pre_token) <= 64:
            self[pre_token] = count
        return count

    def index(self, text: str) -> SegmentTree:
        pre_tokens = self.pattern.findall(text, concurrent=False)
        return SegmentTree.over(
            self._leaves(pre_tokens, math.ceil(len(pre_tokens) / self.leaf_pre_tokens))
        )

    def update(self, tree: SegmentTree, text: str, start: int, old_end: int) -> int:
        """Update `tree` for `text`, in which `[start, old_end)` was replaced. Return the re-encoded character count."""
        length_delta = len(text) - tree.total(_CHARS)
        edited_leaf = tree.locate(_CHARS, max(start - 1, 0))
        first_leaf = stop_leaf = tree.locate(
            _PRE_TOKENS,
            max(tree.before(_PRE_TOKENS, edited_leaf) - _CONTEXT_PRE_TOKENS, 0),
        )
        boundary = tree.before(_CHARS, first_leaf)
        old_leaves = tree.leaves
        pre_tokens = []
        for match in self.pattern.finditer(text, boundary, concurrent=False):
            pre_tokens.append(match[0])
            if (old_offset := match.end() - length_delta) >= old_end:
                while boundary < old_offset:
                    boundary = boundary + old_leaves.item(stop_leaf, _CHARS)
                    stop_leaf = stop_leaf + 1
                if boundary == old_offset:
                    break
        else:
            stop_leaf = len(old_leaves)
        leaves_needed = math.ceil(len(pre_tokens) / self.leaf_pre_tokens)
        tree.replace(
            first_leaf,
            stop_leaf,
            self._leaves(
                pre_tokens,
                (
                    stop_leaf - first_leaf
                    if leaves_needed <= 2 * (stop_leaf - first_leaf)
                    else leaves_needed
                ),
            ),
        )
        return sum(map(len, pre_tokens))

    def _leaves(self, pre_tokens: list[str], num_leaves: int) -> np.ndarray:
        """Split pre-tokens evenly into `num_leaves` leaves of character, pre-token and token counts."""
        chunks = (
            pre_tokens[
                len(pre_tokens)
                * i
                // num_leaves : len(pre_tokens)
                * (i + 1)
                // num_leaves
            ]
            for i in range(num_leaves)
        )
        counts = [
            (len("".join(chunk)), len(chunk), sum(map(self.__getitem__, chunk)))
            for chunk in chunks
        ]
        return np.array(counts, np.int32).reshape(num_leaves, 3)


def _iter_arrow_batches(
    rows: Iterable[tuple], data_type: pa.DataType
) -> Iterator[pa.Array]:
    """Yield rows as small Arrow arrays, so that a full input batch is never also held as Python objects."""
    return (pa.array(batch, data_type) for batch in batched(rows, _ROWS_PER_BATCH))


def _apply_document_edits(
    counter: TokenCounter,
    text: str | None,
    tree_bytes: bytes | None,
    edits: list[dict] | None,
) -> tuple:
    new_text = text or ""
    tree, encoded_chars = (
        (SegmentTree.from_bytes(tree_bytes, 3), 0)
        if tree_bytes
        else (counter.index(new_text), len(new_text))
    )
    if tree.total(_CHARS) != len(new_text):
        raise ValueError("a text was changed after its token_index was made")
    for edit in edits or []:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(new_text))
            end = min(start + max(edit["removed"] or 0, 0), len(new_text))
            new_text = new_text[:start] + (edit["inserted"] or "") + new_text[end:]
            encoded_chars += counter.update(tree, new_text, start, end)
    return None if text is None and not new_text else new_text, (
        tree.total(_TOKENS),
        encoded_chars,
        tree.to_bytes(),
    )
