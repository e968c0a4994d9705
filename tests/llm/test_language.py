import zlib

import numpy as np
import pytest

from fleetwear.llm import queries
from fleetwear.llm.gru import PAD, ByteGru
from fleetwear.llm.language import (
    TrainingConfig,
    fit_language_model,
    filter_by_language,
)
from fleetwear.llm.tables import load
from tests.llm.brute_force import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_document,
    get_executed_plan,
    generate_text,
)

FAST_TRAINING = TrainingConfig(steps=40, batch_windows=16)


@pytest.fixture(scope="module")
def labelled(table):
    rows = [
        make_document(n, generate_text(n, 60, lang), lang)
        for n in range(10)
        for lang in SYLLABLES
    ]
    return table(
        [
            *rows,
            *rows[:5],
            make_document(1, None),
            make_document(2, "", "dd"),
            make_document(None, "words", None),
        ],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(3, 4, rng, np.float64)
    labels = np.array([0, 2, 1])
    symbols = rng.integers(0, 3, (6, 3))
    symbols[4:, 1] = PAD

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(symbols)[labels, :, np.arange(3)].T[symbols != PAD]
        ).mean()

    for weights, gradient in zip(network.weights, network.gradients(symbols, labels)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    network = ByteGru.untrained(3, 4, np.random.default_rng(0))
    unpadded = np.array([[5], [9], [200]])
    padded = np.array([[5], [9], [200], [PAD], [PAD]])
    assert network.probabilities(padded)[:, :3] == pytest.approx(
        network.probabilities(unpadded), abs=1e-6
    )


def test_identify_uses_full_text_and_returns_undetermined_without_letters(table, model):
    mixed_text = generate_text(1, 10_000, "aa") + " " + generate_text(2, 25_000, "cc")
    expected_langs = {
        generate_text(77, 20, "bb"): "bb",
        mixed_text: "cc",
        None: "und",
        "": "und",
        "12 + 3 = 15 😀": "und",
    }
    result_df = table([(text,) for text in expected_langs], "text string").select(
        model.identify("text").alias("found")
    )
    assert "Exchange" not in get_executed_plan(result_df)
    predictions = [row.found for row in result_df.collect()]
    assert [pred.lang for pred in predictions] == list(expected_langs.values())
    assert (
        predictions[0].score > 0.9
        and 0.6 < predictions[1].score < 0.8
        and {pred.score for pred in predictions[2:]} == {0}
    )


def test_spans_cover_mixed_text_and_split_at_language_boundary(table, model):
    first = generate_text(1, 70, "bb")
    second = " " + generate_text(2, 70, "cc")
    texts_df = table([(first + second,), (None,)], "text string")
    (spans,), (null_text_spans,) = texts_df.select(model.spans("text")).collect()
    assert null_text_spans == []
    assert [span.start for span in spans] + [len((first + second).encode())] == [0] + [
        span.end for span in spans
    ]
    assert (spans[0].lang, spans[-1].lang) == ("bb", "cc")
    assert abs(spans[0].end - len(first.encode())) < 30


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = fit_language_model(labelled.repartition(5), FAST_TRAINING)
    assert model.languages == retrained_model.languages == ("aa", "bb", "cc")
    assert all(
        map(np.array_equal, model.network.weights, retrained_model.network.weights)
    )


def test_filter_keeps_only_target_languages_and_preserves_columns(table, model):
    multilingual_text = " ".join(generate_text(5, 100, lang) for lang in SYLLABLES)
    rows = [
        (generate_text(50, 30), "x", 1),
        (generate_text(50, 30), "x", 1),
        (generate_text(51, 30, "bb"), None, 2),
    ]
    rows += [(multilingual_text, "y", 3), (None, "z", 4)]
    docs_df = table(rows, "text string, score string, lang int")
    assert filter_by_language(docs_df, model).collect() == rows[:3]
    assert filter_by_language(docs_df, model, languages=["bb"]).collect() == [rows[2]]


def test_model_without_labels_returns_undetermined_and_drops_only_texts_without_letters(
    table,
):
    model = fit_language_model(table([], DOCUMENT_SCHEMA))
    docs_df = table([("some words",), ("123",)], "text string")
    assert docs_df.select(model.identify("text")).collect() == [(("und", 0.0),)] * 2
    assert filter_by_language(docs_df, model).collect() == [("some words",)]


def test_identifies_language_of_held_out_documents(spark, data_dir):
    result_df = queries.document_languages(spark, data_dir).join(
        load(spark, data_dir, "documents").drop("text"), "doc_id"
    )
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.97
