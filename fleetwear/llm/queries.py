"""Predefined corpus queries over a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fleetwear.llm.decontamination import find_leaks
from fleetwear.llm.embedding_dedup import find_embedding_duplicates
from fleetwear.llm.language import fit_language_model
from fleetwear.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from fleetwear.llm.mixing import count_words, sample_mixture
from fleetwear.llm.policy import (
    URL_RULES,
    classify_document_form,
    build_training_recipe,
)
from fleetwear.llm.secret_scan import DETECTORS, scan_secrets
from fleetwear.llm.tables import load
from fleetwear.llm.toxicity import (
    fit_severity_model,
    grade_by_intensity,
    sample_labelled_examples,
)
from fleetwear.llm.url_filter import RULE_SCHEMA, apply_url_rules
from fleetwear.sources.tables import small_table


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's duplicate group and its number of neighbours with cosine similarity of at least 0.95."""
    return find_embedding_duplicates(load(spark, sf_dir, "embeddings"), min_cosine=0.95)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule, and whether the page is allowed."""
    pages = load(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, small_table(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected severity from 0 (clean) to 3, using a model trained on binary toxicity labels."""
    docs = load(spark, sf_dir, "documents")
    labels = load(spark, sf_dir, "labels").withColumnRenamed("toxic", "grade")
    model = fit_severity_model(
        grade_by_intensity(sample_labelled_examples(docs, labels))
    )
    predictions = docs.select(
        "doc_id", model.predict("text").alias("predicted")
    ).select("doc_id", "predicted.*")
    return predictions.withColumn("toxic", col("grade") > 0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. 20% of the documents are held out of training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = load(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = docs.select(
        "doc_id", "held_out", model.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind and verdict, spans, and a digest of the high-confidence spans.

    Each document is treated as a repository, and its source as the owner.
    """

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if detector.certain
    ]
    docs = load(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return scan_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *[count_findings("kind", kind) for kind in high_confidence_kinds],
        sha2(
            format_spans(
                F.filter(
                    "secrets", lambda finding: finding.kind.isin(high_confidence_kinds)
                )
            ),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        *[
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ],
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matched item count and spans (`item_id:start:end`)."""
    docs_with_leaks = find_leaks(
        load(spark, sf_dir, "documents").select("doc_id", "text"),
        load(spark, sf_dir, "benchmark"),
    )
    spans = transform(
        "leaks", lambda leak: concat_ws(":", leak.item_id, leak.start, leak.end)
    )
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        array_min("leaks.edits").alias("min_edits"),
        array_join(spans, ",").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity of at least 0.8 on 4-word shingles."""
    return find_near_duplicate_groups(
        load(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    ).drop("n_rows")
