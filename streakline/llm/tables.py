"""Schemas and loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from streakline.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. It may have wider types or more columns than ``CORPUS_SCHEMAS`` lists."""
    return spark.read.parquet(table_path(data_dir, table_name))
