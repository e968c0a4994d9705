import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fleetwear.llm import queries
from fleetwear.llm.tables import load
from fleetwear.llm.toxicity import (
    fit_cumulative_link,
    fit_severity_model,
    grade_by_intensity,
    sample_labelled_examples,
)
from tests.llm.brute_force import get_executed_plan, generate_text

TEXTS = "doc_id long, text string"
GRADES = "doc_id long, grade int"

# Synthetic insults, keyed by severity grade.
INSULTS = {0: "", 1: "blork", 2: "Snarg!", 5: "VEXXOR"}


def test_cumulative_link_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, 4)) < 0.4
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        *features.nonzero(), ranks, 4, penalty=0.5, steps=400
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_predicted_severity_matches_grade_regardless_of_insult_position(table):
    grades = random.Random(0).choices(list(INSULTS), [5, 1, 1, 1], k=300)
    rows = [
        (n, f"{generate_text(n, 40)} {INSULTS[grade]}", "clash")
        for n, grade in enumerate(grades)
    ]
    docs_df = table(
        [*rows, *rows[:9], (900, None, None), (None, "blork", None)],
        f"{TEXTS}, grade string",
    )
    labels_df = table(
        [*enumerate(grades), (0, grades[0]), (1, None), (900, 2), (None, 1), (901, 1)],
        GRADES,
    )
    model = fit_severity_model(sample_labelled_examples(docs_df, labels_df))
    assert model.grades == list(INSULTS) and model.thresholds == sorted(
        model.thresholds
    )

    texts = [
        (f"{generate_text(999, 50_000)} {insult}",) for insult in INSULTS.values()
    ] + [("",), (None,)]
    scored_df = (
        table(texts, "text string")
        .select(model.predict("text").alias("answer"))
        .select("answer.*")
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    predictions = scored_df.collect()
    assert [row.grade for row in predictions] == [*INSULTS, 0, 0]
    assert [row.severity for row in predictions] == pytest.approx(
        [*INSULTS, 0, 0], abs=0.3
    )
    assert [row.p_toxic > 0.5 for row in predictions] == [
        row.grade > 0 for row in predictions
    ]


def test_binary_labels_are_graded_by_abusive_word_count(table):
    insults = [f"blork{n}" for n in range(6)]
    rows = [
        (n, ["word", *insults[:count]], int(count > 0))
        for n, count in enumerate([0, 0, 0, 2, 3, 5, 6, 6, 6])
    ]
    graded_df = grade_by_intensity(
        table(rows, "version long, terms array<string>, grade int")
    )
    assert [row.grade for row in sorted(graded_df.collect())] == [
        0,
        0,
        0,
        1,
        2,
        2,
        3,
        3,
        3,
    ]


@pytest.mark.parametrize(
    "labels, answer", [([], (0.0, 0, 0.0)), ([(1, 1), (2, 1)], (1.0, 1, 1.0))]
)
def test_empty_or_single_class_labels_give_constant_prediction(table, labels, answer):
    docs_df = table([(1, "some words"), (2, "other words")], TEXTS)
    model = fit_severity_model(
        grade_by_intensity(sample_labelled_examples(docs_df, table(labels, GRADES)))
    )
    assert docs_df.select(model.predict("text")).collect() == [(answer,)] * 2


def test_toxicity_query_flags_held_out_toxic_documents(spark, data_dir, tmp_path):
    labels_df = load(spark, data_dir, "labels")
    load(spark, data_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    held_out_df = labels_df.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "label")
    scored_df = queries.toxicity_severity(spark, str(tmp_path)).join(
        held_out_df, "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[0] < 0.05 and flag_rate_by_label[1] >= 0.5
