"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Features are a binary bag of words over the whole text. Their weights sum to a score, and the probability that the
severity exceeds grade k is the sigmoid of that score minus the k-th ordered threshold. Features are not normalized
by length, so an insult is not diluted in a long text, and an L1 penalty drives the weights of harmless terms to zero.
Feature selection and scoring run in Spark; only model fitting, on a bounded sample, runs on the driver.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    from_json,
    lit,
    lower,
    map_keys,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fleetwear.llm.columns import bind_once
from fleetwear.llm.sampling import balanced_sample
from fleetwear.operators.joins import broadcast_if_small
from fleetwear.operators.ordering import get_latest_per_key
from fleetwear.sources.scratch import materialize


@dataclass(frozen=True)
class FitConfig:
    """Settings for fitting on at most `max_rows` labelled documents and their `max_terms` most informative terms.

    A term's chi-square statistic against the grades must reach `min_chi_square` (p = 0.001 by default). A long text
    contains nearly every term, so even small weights on harmless terms would add up.
    """

    max_rows: int = 20_000
    max_terms: int = 1000
    min_chi_square: float = 10.83
    penalty: float = 0.5
    steps: int = 400
    seed: int = 11


@dataclass(frozen=True)
class SeverityModel:
    """Term weights, the observed grades in ascending order, and the thresholds between adjacent grades."""

    weights: Mapping[str, float]
    grades: Sequence[int]
    thresholds: Sequence[float]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the expected `severity`, the median `grade`, and `p_toxic`, which is P(grade > 0).

        Null or empty text scores 0, like any text with no weighted terms.
        """
        weights = _collection_literal(self.weights, "map<string, double>")
        matched_terms = array_intersect(tokenize(text), map_keys(weights))
        score = aggregate(
            matched_terms, lit(0.0), lambda acc, term: acc + weights[term]
        )

        def build_prediction(score: Column) -> Column:
            tail_probs = [
                lit(1.0),
                *[1 / (1 + exp(threshold - score)) for threshold in self.thresholds],
            ]
            grade_deltas = np.diff(self.grades, prepend=0).tolist()
            severity = sum(
                delta * prob for delta, prob in zip(grade_deltas, tail_probs)
            )
            median = sum(
                delta * (prob > 0.5).cast("int")
                for delta, prob in zip(grade_deltas, tail_probs)
            )
            p_toxic = next(
                (prob for grade, prob in zip(self.grades, tail_probs) if grade > 0),
                lit(0.0),
            )
            return struct(
                severity.alias("severity"),
                median.alias("grade"),
                p_toxic.alias("p_toxic"),
            )

        return bind_once(score, build_prediction)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, config: FitConfig = FitConfig()
) -> DataFrame:
    """Sample the `terms` and `grade` of at most `config.max_rows` documents, given `labels` of `doc_id` and `grade`.

    Rows with no ID, grade or terms are dropped. Identical texts are deduplicated, keeping the highest grade.
    """
    valid_labels = labels.select("doc_id", col("grade").cast("int")).dropna()
    sampled_labels = balanced_sample(
        valid_labels, "grade", col("doc_id"), config.max_rows, config.seed
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, config.max_rows), "doc_id"
    )
    texts = get_latest_per_key(
        texts.withColumn("version", xxhash64("text")), ["doc_id"], ["grade", "version"]
    )
    examples = get_latest_per_key(texts, ["version"], ["grade"]).withColumn(
        "terms", array_distinct(tokenize("text"))
    )
    return materialize(examples.select("version", "terms", "grade")).filter(
        size("terms") > 0
    )


def grade_by_intensity(
    examples: DataFrame, steps: Sequence[int] = (3, 6), config: FitConfig = FitConfig()
) -> DataFrame:
    """Refine binary labels: a positive example gains a grade for each cutoff in `steps` its abusive term count reaches.

    A term is abusive if it occurs in at least three examples and at least 95% of those are positive.
    """
    binary_examples = examples.withColumn("grade", (col("grade") > 0).cast("int"))
    abusive_stats = _term_counts(binary_examples, [1]).filter(
        "holders >= 3 AND reaching[0] >= 0.95 * holders"
    )
    abusive_terms = [
        row.term
        for row in abusive_stats.orderBy(desc("holders"), "term")
        .limit(config.max_terms)
        .collect()
    ]
    abusive_count = size(
        array_intersect("terms", _collection_literal(abusive_terms, "array<string>"))
    )
    increment = bind_once(
        abusive_count,
        lambda count: sum((count >= cutoff).cast("int") for cutoff in steps),
    )
    return binary_examples.withColumn(
        "grade", when(col("grade") > 0, 1 + increment).otherwise(0)
    )


def fit_severity_model(
    examples: DataFrame, config: FitConfig = FitConfig()
) -> SeverityModel:
    """Fit the model to the output of `sample_labelled_examples`.

    If there is only one grade, the model always predicts it. If there are no examples, it always predicts 0.
    """
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return SeverityModel({}, list(grade_counts) or [0], [])
    terms = _select_informative_terms(examples, grade_counts, config)
    vocabulary = _collection_literal(terms, "array<string>")
    term_indices = transform(
        array_intersect("terms", vocabulary),
        lambda term: array_position(vocabulary, term) - 1,
    )
    sample = (
        examples.select(
            "version", "grade", term_indices.cast("array<int>").alias("terms")
        )
        .toArrow()
        .sort_by("version")
    )
    features = sample["terms"].combine_chunks()
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    coo_indices = (
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy(),
    )
    weights, thresholds = fit_cumulative_link(
        *coo_indices, ranks, len(terms), config.penalty, config.steps
    )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return SeverityModel(nonzero_weights, grades.tolist(), thresholds.tolist())


def fit_cumulative_link(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    ranks: np.ndarray,
    num_features: int,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the L1-penalized likelihood, using proximal Adam updates.

    `row_indices` and `feature_indices` describe a sparse binary matrix in COO format, and `ranks` holds each row's
    zero-based grade index. Each threshold after the first is parameterized as the log of its distance from the
    previous one, which keeps the thresholds ordered.
    """
    params = np.zeros(num_features + ranks.max())
    weights = params[:num_features]
    spacing = params[num_features:]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    grade_counts = np.bincount(ranks)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([spacing[0], *np.exp(spacing[1:])])

    for step, learning_rate in enumerate(np.linspace(0.3, 0.003, steps), 1):
        scores = np.bincount(row_indices, weights[feature_indices], len(ranks))
        bounds = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        p_below = 0.5 + 0.5 * np.tanh((bounds[ranks] - scores) / 2)
        p_above = 0.5 + 0.5 * np.tanh((scores - bounds[ranks + 1]) / 2)
        gap_term = grade_counts / np.expm1(np.diff(bounds))
        threshold_grad = (np.bincount(ranks, p_below) + gap_term)[1:] - (
            np.bincount(ranks, p_above) + gap_term
        )[:-1]
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.exp(spacing[1:])]
        gradient = np.concatenate(
            [
                np.bincount(
                    feature_indices, (p_above - p_below)[row_indices], num_features
                ),
                spacing_grad,
            ]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = learning_rate / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.1)
        params -= step_size * first_moment / (1 - 0.9**step)
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size[:num_features] * penalty, 0
        )
    return weights, compute_thresholds()


def _select_informative_terms(
    examples: DataFrame, grade_counts: Mapping[int, int], config: FitConfig
) -> list[str]:
    """Select the terms with the highest chi-square statistic at any grade threshold."""
    grades = sorted(grade_counts)[1:]
    num_examples = sum(grade_counts.values())
    doc_freq = col("holders")

    def chi_square(index: int, min_grade: int) -> Column:
        base_rate = (
            sum(count for grade, count in grade_counts.items() if grade >= min_grade)
            / num_examples
        )
        residual = col("reaching")[index] - doc_freq * base_rate
        return try_divide(
            residual**2,
            doc_freq * (1 - doc_freq / num_examples) * base_rate * (1 - base_rate),
        )

    max_chi_square = array_max(
        array(*[chi_square(index, min_grade) for index, min_grade in enumerate(grades)])
    )
    significant_terms = _term_counts(examples, grades).filter(
        (doc_freq > 1) & (max_chi_square >= config.min_chi_square)
    )
    return [
        row.term
        for row in significant_terms.orderBy(max_chi_square.desc(), "term")
        .limit(config.max_terms)
        .collect()
    ]


def _term_counts(examples: DataFrame, grades: Sequence[int]) -> DataFrame:
    """Count the examples containing each `term`, in total (`holders`) and at or above each grade (`reaching`)."""
    counts_at_or_above = array(*[count_if(col("grade") >= grade) for grade in grades])
    occurrences = examples.select("grade", explode("terms").alias("term"))
    return occurrences.groupBy("term").agg(
        F.count("*").alias("holders"), counts_at_or_above.alias("reaching")
    )


def _collection_literal(value: object, schema: str) -> Column:
    """Encode a large list or mapping as a single literal."""
    return from_json(lit(json.dumps(value)), schema)
