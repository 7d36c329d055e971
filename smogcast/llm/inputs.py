"""Schemas and reader for the corpus tables, each a Parquet file or directory named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from smogcast.sources.inputs import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )
