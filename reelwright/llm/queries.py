"""Queries that run each operator on the full tables of a data directory, using the corpus build settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.chat import (
    format_best_branches,
    messages_from_turns,
    parse_conversations,
)
from reelwright.llm.decontamination import find_overlaps
from reelwright.llm.embedding_dedup import group_similar_vectors
from reelwright.llm.katz import fit_katz
from reelwright.llm.labelled import in_fold
from reelwright.llm.line_dedup import dedup_lines
from reelwright.llm.mixing import schedule_sources, compute_tempered_weights
from reelwright.llm.near_duplicates import group_near_duplicates
from reelwright.llm.quality import QualityClassifier, fit_quality
from reelwright.llm.tables import read_corpus_table
from reelwright.llm.token_store import TokenStore, write_tokens
from reelwright.llm.toxicity import fit_toxicity
from reelwright.workspace import output_folder

EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# The held-out test fold for each model, as (fold index, number of folds).
_QUALITY_TEST = (0, 5)
_TOXICITY_TEST = (1, 3)
_LANGUAGE_TEST = (0, 10)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, then parse them back and compute digests of the turns and the loss mask."""
    conversations = parse_conversations(
        format_best_branches(messages_from_turns(turns))
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    loss_text = F.array_join("loss_texts", "")
    return conversations.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.char_length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )


def compute_token_digests(store: TokenStore) -> DataFrame:
    """Return each document's offset and length in ``store``, and the checksum of its token ids."""
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on the ``docs`` that have quality labels in ``data_dir``, excluding the test fold."""
    return fit_quality(
        docs,
        _load_training_labels(docs.sparkSession, data_dir, "quality", _QUALITY_TEST),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text with turn markers, along with the spans to train on."""
    return format_best_branches(
        messages_from_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents as directly addressable codes, and return their offsets and checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = write_tokens(
        docs,
        output_folder(spark, output),
        tokenizer_file or default_tokenizer_file(),
        EOS_TOKEN_ID,
    )
    return compute_token_digests(store)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_toxicity(
        docs, _load_training_labels(spark, data_dir, "toxic", _TOXICITY_TEST)
    )
    return _to_predictions(classifier.score(docs), _TOXICITY_TEST, TOXICITY_THRESHOLD)


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.95."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap with benchmark items, and a digest of the matching item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_overlaps(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high-quality training text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return _to_predictions(
        train_quality_classifier(docs, data_dir).score(docs),
        _QUALITY_TEST,
        QUALITY_THRESHOLD,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_katz(docs.filter(~_is_held_out(_LANGUAGE_TEST)), order)
    train_tokens = F.lit(model.statistics.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(_LANGUAGE_TEST).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_size = docs.select(
        "doc_id", "text", F.octet_length("text").cast("long").alias("bytes")
    )
    bytes_removed = F.coalesce(F.col("bytes") - F.octet_length("text"), F.lit(0))
    return dedup_lines(docs_with_size).select(
        "doc_id", "text", bytes_removed.alias("bytes_removed")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that weights each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return schedule_sources(docs, compute_tempered_weights(docs))


def _is_held_out(test_fold: tuple[int, int]) -> Column:
    return in_fold(F.col("doc_id"), *test_fold)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label: str, test_fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(test_fold)).select(
        "doc_id", F.col(label).alias("label")
    )


def _to_predictions(
    scored: DataFrame, test_fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(test_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
