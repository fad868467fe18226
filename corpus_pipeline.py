"""Pipeline from raw documents to token files: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage reads the previous stage's full output, which is materialized as Parquet before the stage starts.

The first four stages only filter and sort rows, so all columns pass through unchanged, regardless of their names.
Texts are never truncated. A null text is scored as an empty string and is never flagged as a duplicate or as
contaminated; if kept, it is tokenized to just the EOS token. Rows that share an id are kept or dropped together, and
a row with a null id is never treated as a duplicate. A null source is mixed like any other small source. With no
labels, the quality filter rejects nothing, and with no documents every stage's output is empty.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.decontamination import remove_documents
from reelwright.llm.mixing import mix_sources, compute_tempered_weights
from reelwright.llm.near_duplicates import drop_near_duplicates
from reelwright.llm.queries import (
    EOS_TOKEN_ID,
    QUALITY_THRESHOLD,
    default_tokenizer_file,
    train_quality_classifier,
    compute_token_digests,
)
from reelwright.llm.staging import discard, stage
from reelwright.llm.tables import read_corpus_table
from reelwright.llm.token_store import write_tokens
from reelwright.session import build_session
from reelwright.workspace import output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rule ensemble classifies as low quality."""
    return train_quality_classifier(docs, sf_dir).keep_good(docs, QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage from a benchmark item."""
    return remove_documents(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources to their target weights and sort the documents into training order."""
    return mix_sources(docs, compute_tempered_weights(docs))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids in the documents' storage order and return each document's location in the output."""
    input_file = F.input_file_name()
    sort_key = F.struct(
        F.length(input_file),
        input_file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    keyed_docs = docs.select("doc_id", "text", sort_key.alias("stored_at"))
    return compute_token_digests(
        write_tokens(
            keyed_docs,
            output_folder(spark, output),
            default_tokenizer_file(),
            EOS_TOKEN_ID,
            order=["stored_at"],
        )
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Without ``output``, the token files last only for the session."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staged = []
    *filter_stages, (_, write) = STAGES
    for _, transform in filter_stages:
        previous_staged = staged
        staged = [stage(transform(spark, docs, sf_dir))]
        discard(*previous_staged)
        docs = staged[0].rows
    return write(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds the tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="the folder for the token files")
    arguments = parser.parse_args()
    written = run(build_session(), arguments.data_dir, arguments.output)
    written.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
