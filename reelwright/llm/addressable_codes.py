"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 holds the lowest bits of every value, level 1 the next bits of the values that need more, and so on.
Each level has a bitmap of continuation bits, and the number of set bits before a value is its index in the
next level. A rank directory gives that number in constant time, so a value can be read without decoding others.
"""

from collections.abc import Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_WIDTHS = (1, 2, 4, 8)
LEVEL_TYPE = "struct<width int, chunks binary, continues binary, ranks binary>"

_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK


class Level(NamedTuple):
    """One level of the encoding. All fields are little-endian, including chunk and bit order within a byte."""

    width: int  # bits per chunk
    chunks: bytes
    continues: bytes  # one continuation bit per chunk, padded to a multiple of 512; empty in the last level
    ranks: bytes  # number of set bits before each 512-bit block, as a 32-bit integer


def encode(values: np.ndarray, widths: Sequence[int]) -> list[Level]:
    """Encode unsigned 32-bit ``values`` into levels, repeating the last of ``widths`` as needed."""
    levels = []
    for width in chain(widths, repeat(widths[-1])):
        chunks = _pack(values, width)
        values = values >> width
        continues = values > 0
        if not continues.any():
            break
        bitmap = np.packbits(
            np.pad(continues, (0, -len(continues) % _BITS_PER_RANK)), bitorder="little"
        )
        set_bits = (
            np.bitwise_count(bitmap.view("<u8"))
            .reshape(-1, _WORDS_PER_RANK)
            .sum(axis=1)
        )
        ranks = (np.cumsum(set_bits) - set_bits).astype("<u4")
        levels.append(Level(width, chunks, bitmap.tobytes(), ranks.tobytes()))
        values = values.compress(continues)
    return [*levels, Level(width, chunks, b"", b"")]


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values, in order."""
    level, *remaining_levels = levels
    values = _unpack(level, count).astype(np.uint32)
    if remaining_levels:
        bits = np.unpackbits(
            np.frombuffer(level.continues, np.uint8), bitorder="little"
        )
        continuation_indices = np.flatnonzero(bits.view(bool))
        values[continuation_indices] |= (
            decode(remaining_levels, len(continuation_indices)) << level.width
        )
    return values


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``, with at most one rank query per value and level."""
    level, *remaining_levels = levels
    values = _unpack_at(level.chunks, level.width, indices).astype(np.uint32)
    if remaining_levels:
        continues = _unpack_at(level.continues, 1, indices).astype(bool)
        values[continues] |= (
            decode_at(remaining_levels, _rank(level, indices[continues])) << level.width
        )
    return values


def _pack(values: np.ndarray, width: int) -> bytes:
    chunks_per_byte = 8 // width
    chunks = np.pad(
        values.astype(np.uint8) & (2**width - 1), (0, -len(values) % chunks_per_byte)
    )
    return sum(
        chunks[i::chunks_per_byte] << (i * width) for i in range(chunks_per_byte)
    ).tobytes()


def _unpack(level: Level, count: int) -> np.ndarray:
    packed = np.frombuffer(level.chunks, np.uint8)
    chunks = [
        packed >> shift & (2**level.width - 1) for shift in range(0, 8, level.width)
    ]
    return np.stack(chunks, axis=1).ravel()[:count]


def _unpack_at(packed: bytes, width: int, indices: np.ndarray) -> np.ndarray:
    byte_index, shift = np.divmod(indices * width, 8)
    return np.frombuffer(packed, np.uint8)[byte_index] >> shift & (2**width - 1)


def _rank(level: Level, indices: np.ndarray) -> np.ndarray:
    """Count the continuation bits set before each of ``indices``."""
    block_index, offset = np.divmod(indices, _BITS_PER_RANK)
    words = np.frombuffer(level.continues, "<u8").reshape(-1, _WORDS_PER_RANK)[
        block_index
    ]
    bits_before = np.clip(
        offset[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
    ).astype(np.uint64)
    rank_in_block = np.bitwise_count(words << (64 - bits_before)).sum(
        axis=1, dtype=np.int64
    )
    return np.frombuffer(level.ranks, "<u4")[block_index] + rank_in_block
