"""Corpus table schemas. Each table is a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id long, quality int, toxic int",
    # Evaluation items that must not leak into the training data.
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``. It must have the columns in ``CORPUS_SCHEMAS``; extra columns are preserved."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
