"""Vectorized Arrow and NumPy helpers for processing batches of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Fixed cost added to each row's text size, so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row that brings its ``text`` size to ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy()
                + np.int64(_ROW_OVERHEAD_BYTES)
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start ... start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        hashes = splitmix64_mix(hashes + column.astype(np.uint64, copy=False))
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, split on ASCII whitespace with A-Z lowercased."""

    hashes: np.ndarray  # Hash of each distinct word
    places: np.ndarray  # Dictionary index of each word occurrence, in order
    lengths: np.ndarray  # Word count of each text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return cls(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
            ),
            encoded.indices.to_numpy(),
            np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
        )


class WordCache:
    """Caches the results of ``compute`` for the first ``capacity`` words seen, which cover the frequent ones."""

    def __init__(
        self,
        compute: Callable[[list], Iterable],
        capacity: int = 500_000,
        max_word_length: int = 48,
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest_word = max_word_length
        self._known: dict = {}

    def __call__(self, words: Sequence) -> list:
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            miss_indices, self._compute([words[i] for i in miss_indices])
        ):
            values[i] = value
        new_entries = (
            (words[i], values[i])
            for i in miss_indices
            if len(words[i]) <= self._longest_word
        )
        self._known.update(islice(new_entries, self._capacity - len(self._known)))
        return values


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter for use in tasks that calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                *broadcast_state.value["arguments"]
            )
        return broadcast_state.value["built"]

    return get_or_create
