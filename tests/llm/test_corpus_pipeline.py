import pytest

import corpus_pipeline
from tests.llm.brute_force import DOCUMENT_SCHEMA, make_document, generate_text

BENCHMARK_ITEM = generate_text(1000, 40)


def write_corpus(table, folder, rows) -> str:
    table(rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table([(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    mixture_df = corpus_pipeline.run(spark, write_corpus(table, tmp_path, []))
    assert mixture_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "rank",
    ]
    assert mixture_df.collect() == []


def test_cli_writes_mixture_refuses_overwrite_and_cleans_up_scratch_tables(
    spark, table, tmp_path, scratch_tables
):
    rows = [make_document(n, generate_text(n % 6, 150)) for n in range(12)]
    argv = [f"--tables={write_corpus(table, tmp_path, rows)}", f"--out={tmp_path}/mix"]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assert (
        sorted(row[:5] for row in spark.read.parquet(f"{tmp_path}/mix").collect())
        == rows[:6]
    )
    assert scratch_tables() == 0
