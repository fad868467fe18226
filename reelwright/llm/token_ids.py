"""Batch encoding of texts to token ids with the ``tokenizers`` library.

A byte-level BPE tokenizer encodes each word independently, so texts are split at word boundaries and each distinct
piece is encoded once. This produces the same ids many times faster. Other tokenizers encode whole texts.
"""

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from reelwright.llm.batches import WordCache, split_bytes, to_bytes_and_offsets
from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SPACES = b" \n"
_PUNCTUATION = b".,!?;:#$%&*"
# Matches pieces that the byte-level pre-tokenizer never splits: runs of Latin, Greek or Cyrillic letters.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+")
# Byte-level alphabet: printable bytes map to themselves, and the rest to consecutive code points from U+0100.
_BYTE_TO_CODEPOINT = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class TextEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_wordwise_encoding(self._tokenizer)
        self._ids_of = WordCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text's ids."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = split_bytes(data, boundaries).dictionary_encode()
        distinct_ids = pa.array(
            self._ids_of(pieces.dictionary.to_numpy(False).tolist()), pa.large_binary()
        )
        ids, piece_offsets = to_bytes_and_offsets(distinct_ids.take(pieces.indices))
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        encoded = []
        for piece in pieces:
            text = piece.decode(errors="replace")
            if self._by_word and _PLAIN_WORD.fullmatch(text):
                ids = [
                    token.id
                    for token in tokenize(
                        piece.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                ]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            encoded.append(array("I", ids).tobytes())
        return encoded


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets in UTF-8 ``data`` that no byte-level token spans.

    Boundaries fall before a space that follows a visible character, and before punctuation after an ASCII letter.
    """
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(_SPACES)], byte_classes[list(_PUNCTUATION)] = 1, 2
    offsets = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(byte_classes), np.uint8) > 0
    )
    prev1, prev2, prev3 = (data[np.maximum(offsets - lag, 0)] for lag in (1, 2, 3))
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three starting with E1, E2 or E3.
    may_be_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    after_visible = (prev1 > 0x20) & ((prev1 < 0x7F) | ~may_be_space)
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = np.where(
        byte_classes[data[offsets]] == 1, after_visible, after_letter
    )
    return is_boundary
