"""Column lists and a loader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetwear.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "embeddings": ["vec_id", "embedding"],
    "pages": ["page_id", "url", "html"],
    "benchmark": ["item_id", "text"],
    "labels": ["doc_id", "toxic"],
}


def load(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` and select the columns listed in `TABLE_COLUMNS`."""
    return spark.read.parquet(table_path(corpus_dir, name)).select(TABLE_COLUMNS[name])
