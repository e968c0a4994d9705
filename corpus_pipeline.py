"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output and the table directory. Its result is materialized
as Parquet on the cluster's shared storage, so losing an executor recomputes at most part of one stage.

Run with `python corpus_pipeline.py --tables FOLDER --out FOLDER`, or pass the same arguments to `spark-submit`.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetwear.llm.decontamination import drop_contaminated
from fleetwear.llm.language import fit_language_model, filter_by_language
from fleetwear.llm.minhash import SimilarityConfig, drop_near_duplicates
from fleetwear.llm.mixing import count_words, sample_mixture
from fleetwear.llm.policy import classify_document_form, build_training_recipe
from fleetwear.llm.secret_scan import redact_live_secrets
from fleetwear.llm.tables import load
from fleetwear.session import build_session
from fleetwear.sources import filesystem
from fleetwear.sources.scratch import materialize_steps, short_lived_tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop documents that match no known language."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look live, preserving example values shared by many sources."""
    return redact_live_secrets(docs, owner="source", repository="doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights, returning one row per document and epoch it is used in."""
    word_count = count_words("text")
    return sample_mixture(
        docs, build_training_recipe(classify_document_form(word_count)), word_count
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's Parquet output is deleted once the next is written."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(load(spark, sf_dir, "documents"), steps)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="PATH",
        help="holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="PATH",
        help="a new folder for the mix, as Parquet",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    if filesystem.exists(spark, options.out):
        parser.error(f"{options.out} exists already")
    with short_lived_tables(spark):
        run(spark, options.tables).write.parquet(options.out)
    print(f"{spark.read.parquet(options.out).count()} rows in the training mix")


if __name__ == "__main__":
    main()
