"""Finding and removing passages of test items in training documents.

Words are runs of ASCII letters, digits and anything outside ASCII, with A-Z in lower case. The items' word windows
are broadcast under their hashes. Every document position probes that table where it is read, and a probe that
finds its hash is verified word for word. Only hits are shuffled, and no Python runs on the executors.

In all functions here, a null or empty text has no words and is never hit, and an item without words has no window.
Texts of any length are scanned whole. Repeated items count once; an item with a null id hits but isn't listed.
Without items, every document is clean, and no documents give no rows. Other columns are ignored or, where documents
are returned, left alone.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.documents import (
    DOCUMENT_KEY_BYTES,
    document_key,
    apply_text_edits,
    remove_at_positions,
)
from reelwright.llm.staging import get_broadcast_threshold, broadcast_if_small, stage

WINDOW_WORDS = 10

# ASCII letters and digits, and everything outside ASCII.
_WORD_CHARS = r"\p{Alnum}\P{ASCII}"
_WINDOW_OVERHEAD_BYTES = 64


def find_overlaps(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """What each document shares with ``items`` (``item_id``, ``text``). Rows equal in id and text give one row.

    A window is any ``window`` consecutive words of an item, or the whole of a shorter item. The result has
    ``doc_id``, ``n_words``, ``hit_words`` (the places, from 0, of all words inside an occurrence of a window) and
    ``item_ids`` (the items of those windows), both in ascending order.
    """
    return _compute_overlaps(docs, items, window).select(
        "document.doc_id", "n_words", "hit_words", "item_ids"
    )


def remove_documents(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs`` in which no window of an item occurs."""
    hit = stage(
        _compute_overlaps(docs, items, window)
        .filter(F.size("hit_words") > 0)
        .select("document")
    )
    keys = broadcast_if_small(hit.rows, hit.count * DOCUMENT_KEY_BYTES)
    return docs.join(keys, document_key(docs) == keys["document"], "left_anti")


def remove_spans(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """All rows of ``docs``, with each hit word and the separators before it cut out of the text."""
    found = (
        _compute_overlaps(docs, items, window)
        .filter(F.size("hit_words") > 0)
        .select("document", "hit_words")
    )
    hit = stage(found, bytes=F.sum(DOCUMENT_KEY_BYTES + 4 * F.size("hit_words")))
    edits = broadcast_if_small(hit.rows, hit.metrics["bytes"] or 0)
    pieces = F.regexp_extract_all(
        docs["text"], F.lit(f"[^{_WORD_CHARS}]*+[{_WORD_CHARS}]+|[^{_WORD_CHARS}]+"), 0
    )
    return apply_text_edits(
        docs, edits, F.array_join(remove_at_positions(pieces, edits["hit_words"]), "")
    )


def _extract_words(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(
        F.coalesce(lowered, F.lit("")), F.lit(f"[{_WORD_CHARS}]+"), 0
    )


def _explode_word_positions(rows: DataFrame, key: Column) -> DataFrame:
    """A row for each ``place`` in a text's ``words``, and one with a null place for a text without any.

    Generated code passes the arrays by reference, so they aren't copied for each place.
    """
    worded = rows.select(key, _extract_words(rows["text"]).alias("words"))
    hashed = worded.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    return hashed.select("*", F.posexplode_outer("hashes").alias("place", "first_hash"))


def _slice_window(array: str) -> Column:
    return F.slice(array, F.col("place") + 1, F.col("length"))


def _compute_overlaps(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    starts = _explode_word_positions(items, items["item_id"]).withColumn(
        "length", F.least(F.size("words"), F.lit(window))
    )
    windows = stage(
        starts.filter(F.col("place") + F.col("length") <= F.size("words")).select(
            "item_id",
            "length",
            F.xxhash64(_slice_window("hashes")).alias("hash"),
            F.array_join(_slice_window("words"), " ").alias("passage"),
        ),
        bytes=F.sum(F.octet_length("passage") + _WINDOW_OVERHEAD_BYTES),
        lengths=F.collect_set("length"),
    )
    lengths = sorted(windows.metrics["lengths"]) or [window]
    # Windows that are too many for one broadcast are sent in parts, each with a scan of its own.
    parts = ceil(
        (windows.metrics["bytes"] or 1) / get_broadcast_threshold(docs.sparkSession)
    )
    part_of = F.pmod(F.xxhash64("hash", "item_id"), F.lit(parts))
    *earlier, last = (
        _find_window_matches(docs, windows.rows.filter(part_of == part), lengths)
        for part in range(parts)
    )
    hits = reduce(DataFrame.union, (stage(scan).rows for scan in earlier), last)

    def united(arrays: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays)))).alias(
            arrays
        )

    return hits.groupBy("document", "n_words").agg(
        united("hit_words"), united("item_ids")
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """A row for each occurrence of one of ``windows``, and at least one for every document."""
    by_passage = windows.groupBy(
        "hash", "passage", F.col("length").alias("passage_words")
    )
    table = by_passage.agg(F.collect_set("item_id").alias("item_ids"))
    probes = _explode_word_positions(
        docs, document_key(docs).alias("document")
    ).withColumn("length", F.explode(F.lit(lengths)))
    end = F.col("place") + F.col("length")
    # As this takes its length from the table, it can't become a join key, and words are joined only after a hit.
    found = F.array_join(
        F.slice("words", F.col("place") + 1, F.col("passage_words")), " "
    )
    is_verified = (F.col("passage_words") >= F.col("length")) & (
        found == F.col("passage")
    )
    probed = probes.join(
        F.broadcast(table),
        (F.xxhash64(_slice_window("hashes")) == F.col("hash")) & is_verified,
        "left",
    )
    is_hit = F.col("hash").isNotNull()
    return probed.filter(is_hit | (F.coalesce("place", F.lit(0)) == 0)).select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.when(is_hit, F.sequence("place", end - 1)).alias("hit_words"),
        "item_ids",
    )
