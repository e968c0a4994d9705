"""Language identification using a bidirectional GRU over UTF-8 bytes.

The network classifies every byte of a text in fixed-size windows. Document probabilities are averaged over all bytes,
so they also estimate each language's share of a multilingual text. Inference requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from fleetwear.llm.columns import to_column, bind_once
from fleetwear.llm.gru import PAD, ByteGru
from fleetwear.llm.sampling import balanced_sample

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

WINDOW_BYTES = 128

_WINDOWS_PER_BATCH = 2048
_EXCERPT_CHARS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training uses one excerpt from each of up to `max_rows` labelled documents."""

    max_rows: int = 8000
    units: int = 8
    steps: int = 250
    batch_windows: int = 64
    learning_rate: float = 0.05
    seed: int = 7


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. `languages` is empty if there was no labelled training data."""

    languages: tuple[str, ...]
    network: ByteGru

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang` and its `score` from 0 to 1. Ties are broken alphabetically.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        predict_udf = arrow_udf(
            lambda texts: self._pool(texts), "struct<lang string, score double>"
        )
        return predict_udf(self._readable(text))

    def spans(self, text: Column | str) -> Column:
        """Return contiguous byte spans (`lang`, `start`, `end`) by predicted language. An `und` text has no spans."""
        spans_udf = arrow_udf(
            lambda texts: self._runs(texts),
            "array<struct<lang string, start long, end long>>",
        )
        return spans_udf(self._readable(text))

    def _readable(self, text: Column | str) -> Column:
        return (
            when(has_letter(text) & bool(self.languages), to_column(text))
            .otherwise("")
            .cast("binary")
        )

    def _pool(self, texts: pa.Array) -> pa.Array:
        prob_sums = np.zeros((len(texts), len(self.network.bias)))
        for rows, _, tokens in _iter_window_batches(texts):
            np.add.at(prob_sums, rows, self.network.probabilities(tokens).sum(axis=1).T)
        totals = prob_sums.sum(axis=1)
        predicted_langs = np.array([*self.languages, UNDETERMINED], object)[
            np.where(totals > 0, prob_sums.argmax(axis=1), -1)
        ]
        scores = prob_sums.max(axis=1) / np.where(totals > 0, totals, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predicted_langs, pa.string()), scores], ["lang", "score"]
        )

    def _runs(self, texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in texts]
        for rows, lengths, tokens in _iter_window_batches(texts):
            for row, length, labels in zip(
                rows, lengths, self.network.probabilities(tokens).argmax(axis=0).T
            ):
                for label, run in groupby(labels[:length].tolist()):
                    spans = spans_by_row[row]
                    lang = self.languages[label]
                    prev_end = spans[-1]["end"] if spans else 0
                    if not spans or spans[-1]["lang"] != lang:
                        spans.append({"lang": lang, "start": prev_end})
                    spans[-1]["end"] = prev_end + len(list(run))
        return pa.array(
            spans_by_row,
            pa.list_(
                pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )


def has_letter(text: Column | str) -> Column:
    return coalesce(to_column(text).rlike(r"\p{L}"), lit(False))


def fit_language_model(
    docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring duplicates and rows with no language label or no letters.

    The result is deterministic regardless of row order and partitioning.
    """
    text_hash = xxhash64("text")
    num_offsets = greatest(F.length("text") - _EXCERPT_CHARS, lit(0)) + 1
    excerpt = col("text").substr(
        (pmod(text_hash, num_offsets) + 1).cast("int"), lit(_EXCERPT_CHARS)
    )
    excerpts_df = docs_df.select(
        "lang", text_hash.alias("key"), make_valid_utf8(excerpt).alias("text")
    )
    sample_df = balanced_sample(
        excerpts_df, "lang", col("key"), config.max_rows, config.seed
    )
    examples = sorted(sample_df.filter(has_letter("text")).collect())
    excerpts_by_lang = {
        lang: [row.text.encode() for row in rows]
        for lang, rows in groupby(examples, lambda row: row.lang)
    }
    rng = np.random.default_rng(config.seed)
    network = ByteGru.untrained(max(len(excerpts_by_lang), 1), config.units, rng)
    if len(excerpts_by_lang) > 1:
        learning_rates = config.learning_rate * np.minimum(
            1, np.linspace(2, 0.02, config.steps)
        )
        network.train(
            _sample_balanced_batches(
                list(excerpts_by_lang.values()), config.batch_windows, rng
            ),
            learning_rates.tolist(),
        )
    return LanguageModel(tuple(excerpts_by_lang), network)


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is classified as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Texts with no letters are always dropped. A model with no
    languages cannot classify anything, so it keeps all other rows.
    """
    if not model.languages:
        return docs_df.filter(has_letter("text"))
    allowed_langs = list(model.languages if languages is None else languages)
    return docs_df.filter(
        bind_once(
            model.identify("text"),
            lambda pred: pred.lang.isin(allowed_langs) & (pred.score >= min_score),
        )
    )


def _sample_balanced_batches(
    excerpts_by_class: list[list[bytes]], batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels indefinitely, sampling classes uniformly."""
    while True:
        labels = rng.integers(len(excerpts_by_class), size=batch_size)
        windows = []
        for label, excerpt_frac, offset_frac in zip(
            labels, *rng.random((2, batch_size))
        ):
            excerpt = excerpts_by_class[label][
                int(excerpt_frac * len(excerpts_by_class[label]))
            ]
            start = int(offset_frac * max(len(excerpt) - WINDOW_BYTES + 1, 1))
            windows.append(excerpt[start : start + WINDOW_BYTES])
        yield _to_time_major(windows), labels


def _iter_window_batches(
    texts: pa.Array,
) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Split the texts into windows and yield bounded-size batches of (row indices, window lengths, tokens)."""
    rows, windows = [], []
    for row, text in enumerate(value.as_py() for value in texts):
        for start in range(0, len(text), WINDOW_BYTES):
            rows.append(row)
            windows.append(text[start : start + WINDOW_BYTES])
            if len(windows) == _WINDOWS_PER_BATCH:
                yield rows, list(map(len, windows)), _to_time_major(windows)
                rows, windows = [], []
    if windows:
        yield rows, list(map(len, windows)), _to_time_major(windows)


def _to_time_major(windows: list[bytes]) -> np.ndarray:
    tokens = np.full((len(windows), WINDOW_BYTES), PAD, np.int16)
    mask = np.arange(WINDOW_BYTES) < np.array(list(map(len, windows)))[:, None]
    tokens[mask] = np.frombuffer(b"".join(windows), np.uint8)
    return np.ascontiguousarray(tokens.T)
