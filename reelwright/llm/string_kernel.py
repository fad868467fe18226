"""A support vector machine with the gap-weighted subsequence kernel (Lodhi et al., 2002).

Word similarity is based on shared letter subsequences, each down-weighted by the number of letters it skips, so a
word with inserted letters stays close to the original. The kernel of two sentences is the sum over all their word
pairs. The Nyström method (Williams and Seeger, 2001) restricts the model to the span of a set of landmark words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.batches import lengths_to_offsets, concat_ranges, splitmix64_mix
from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of bits in the feature hash that identifies a subsequence.
KEY_BITS = 22

_NOT_LETTERS = re.compile(r"[^\w ]|[\d_]")
# Longer words are split into overlapping windows, and longer sentences into several sentences.
_WORD_LETTERS = 48
_WORD_OVERLAP = 16
_SENTENCE_TOKENS = 12
_WORDS_AT_ONCE, _SENTENCES_AT_ONCE = 1024, 512
_NEWTON_STEPS = 12


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of small non-negative integers."""
    pairs = np.stack([right, left], axis=1, dtype="<i4").view("<i8").ravel()
    pairs.sort()
    is_new = np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]
    return pairs.view("<i4")[1::2][is_new], pairs.view("<i4")[::2][is_new]


@dataclass(frozen=True)
class Sentences:
    """The sentences of a batch of texts, each stored as a set of tokens. Tokens are split on ASCII whitespace."""

    tokens: list[str]  # distinct tokens
    members: np.ndarray  # indices into ``tokens``, concatenated across sentences
    bounds: np.ndarray  # sentence offsets into ``members``
    texts: np.ndarray  # index of each sentence's source text

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        tokenized = pc.ascii_split_whitespace(texts)
        encoded = tokenized.values.dictionary_encode()
        text_offsets = tokenized.offsets.to_numpy()
        token_ids = encoded.indices.to_numpy()
        positions = np.arange(len(encoded), dtype=np.int32)
        ends_sentence = pc.match_substring_regex(
            encoded.dictionary, "[.?]$|[^!]!$"
        ).to_numpy(False)
        is_first = np.concatenate([[True], ends_sentence[token_ids]])
        is_first[text_offsets] = True
        is_first = (
            positions - np.maximum.accumulate(positions * is_first[:-1])
        ) % _SENTENCE_TOKENS == 0
        sentence_ids, members = distinct_pairs(
            np.cumsum(is_first, dtype=np.int32) - 1, token_ids
        )
        tokens = [
            token.decode(errors="replace")
            for token in encoded.dictionary.cast(pa.large_binary()).to_numpy(False)
        ]
        text_ids = (
            np.searchsorted(text_offsets, np.flatnonzero(is_first), side="right") - 1
        )
        return cls(
            tokens, members, lengths_to_offsets(np.bincount(sentence_ids)), text_ids
        )

    def __len__(self) -> int:
        return len(self.texts)

    def take(self, indices: np.ndarray) -> "Sentences":
        lengths = np.diff(self.bounds)[indices]
        token_ids, members = np.unique(
            self.members[concat_ranges(self.bounds[indices], lengths)],
            return_inverse=True,
        )
        return Sentences(
            [self.tokens[i] for i in token_ids],
            members,
            lengths_to_offsets(lengths),
            self.texts[indices],
        )

    def reduce(self, ufunc: np.ufunc, token_values: np.ndarray) -> np.ndarray:
        """Aggregate the token values of each sentence with ``ufunc``."""
        return ufunc.reduceat(token_values[self.members], self.bounds[:-1])


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per token and one column per subsequence."""

    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of ``length`` letters with up to ``max_gaps`` skips, weighted by ``decay`` per skip.

    Word boundaries count as letters. Case and non-letter characters are ignored.
    """

    length: int = 4
    max_gaps: int = 3
    decay: float = 0.7

    def features(self, tokens: Sequence[str]) -> Iterator[Features]:
        """Yield the tokens' feature vectors, L2-normalized per word, in batches of bounded size."""
        for start in range(0, len(tokens), _WORDS_AT_ONCE):
            for batch in self._token_features(tokens[start : start + _WORDS_AT_ONCE]):
                yield batch._replace(rows=start + batch.rows)

    def dot(self, tokens: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each token's features with ``weights``, a dense vector indexed by key."""
        products = np.zeros(len(tokens))
        for batch in self.features(tokens):
            np.add.at(products, batch.rows, batch.values * weights[batch.keys])
        return products

    def _token_features(self, tokens: Sequence[str]) -> Iterator[Features]:
        # The spaces around each word act as its boundary markers.
        normalized = _NOT_LETTERS.sub("", " ".join(["", *tokens, ""]).lower())
        letters = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
        spaces = np.flatnonzero(letters == ord(" "))
        sizes = np.diff(spaces) + 1
        stride = _WORD_LETTERS - _WORD_OVERLAP
        n_words = np.maximum(sizes - _WORD_OVERLAP - 1, 0) // stride + 1
        token_ids = np.repeat(np.arange(len(tokens)), n_words)
        offsets = stride * concat_ranges(np.zeros_like(n_words), n_words)
        starts = spaces[token_ids] + offsets
        lengths = np.minimum(sizes[token_ids] - offsets, _WORD_LETTERS)
        for start in range(0, len(token_ids), _WORDS_AT_ONCE):
            batch = slice(start, start + _WORDS_AT_ONCE)
            features = self._word_features(
                letters[concat_ranges(starts[batch], lengths[batch])], lengths[batch]
            )
            yield features._replace(rows=token_ids[batch][features.rows])

    def _word_features(self, letters: np.ndarray, lengths: np.ndarray) -> Features:
        letters, word_ids = letters.astype(np.uint64), np.repeat(
            np.arange(len(lengths)), lengths
        )
        remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
        hashes = [
            (splitmix64_mix(letters << 8 | pos) >> (64 - KEY_BITS)).view(np.int64)
            for pos in range(self.length)
        ]
        entries = []
        for gaps in range(self.max_gaps + 1):
            last_offset = self.length + gaps - 1
            starts = np.flatnonzero(remaining > last_offset)
            endpoint_key = (
                word_ids[starts] << KEY_BITS
                | hashes[0][starts] ^ hashes[-1][starts + last_offset]
            )
            for inner_offsets in combinations(range(1, last_offset), self.length - 2):
                key = endpoint_key
                for letter_hashes, offset in zip(hashes[1:], inner_offsets):
                    key = key ^ letter_hashes[starts + offset]
                entries.append(key << 8 | gaps)
        ordered = np.sort(np.concatenate(entries))
        is_new = np.diff(ordered >> 8, prepend=-1) > 0
        values = np.bincount(
            np.cumsum(is_new) - 1,
            (self.decay ** np.arange(self.max_gaps + 1))[ordered & 255],
        )
        unique_keys = ordered[is_new] >> 8
        rows = unique_keys >> KEY_BITS
        return Features(
            rows,
            unique_keys & (2**KEY_BITS - 1),
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )


class Nystroem:
    """A feature map for sentences whose inner products equal the kernel within the span of the ``landmarks``."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]):
        self._kernel, self._size = kernel, len(landmarks)
        entries = Features(*map(np.concatenate, zip(*kernel.features(landmarks))))
        self._entries = Features(
            *(column[np.argsort(entries.keys, kind="stable")] for column in entries)
        )
        key_deltas = np.diff(self._entries.keys, prepend=-1, append=2**KEY_BITS)
        self._key_bounds = np.repeat(
            np.arange(len(key_deltas), dtype=np.int32), key_deltas
        )
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(landmarks).astype(np.float64)
        )
        self._whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

    def similarities(self, tokens: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``tokens`` and the landmarks."""
        matrix = np.zeros(len(tokens) * self._size, np.float32)
        for rows, keys, values in self._kernel.features(tokens):
            counts = self._key_bounds[keys + 1] - self._key_bounds[keys]
            matches = concat_ranges(self._key_bounds[keys], counts)
            indices = np.repeat(rows * self._size, counts) + self._entries.rows[matches]
            np.add.at(
                matrix,
                indices,
                (np.repeat(values, counts) * self._entries.values[matches]).astype(
                    np.float32
                ),
            )
        return matrix.reshape(len(tokens), self._size)

    def coordinates(self, sentences: Sentences) -> np.ndarray:
        embeddings = np.empty((len(sentences), self._whitening.shape[1]), np.float32)
        for indices in np.array_split(
            np.arange(len(sentences)), len(sentences) // _SENTENCES_AT_ONCE + 1
        ):
            batch = sentences.take(indices)
            embeddings[indices] = (
                batch.reduce(np.add, self.similarities(batch.tokens)) @ self._whitening
            )
        return embeddings

    def key_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert coefficients to per-subsequence weights, so scoring time doesn't grow with the landmark count."""
        rows, keys, values = self._entries
        return np.bincount(
            keys, (self._whitening @ coefficients)[rows] * values, 2**KEY_BITS
        ).astype(np.float32)


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[float, np.ndarray]:
    """Return the bias and weights that minimize ``|w|² / 2 + cost * squared hinge loss``, using Newton's method."""
    signs, weights = np.where(is_positive, 1, -1).astype(np.float32), np.zeros(
        1 + features.shape[1], np.float32
    )

    def hinge_losses(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - signs * (candidate[0] + features @ candidate[1:]))

    def loss(candidate: np.ndarray) -> float:
        return float(
            candidate @ candidate / 2 + cost * (hinge_losses(candidate) ** 2).sum()
        )

    for _ in range(_NEWTON_STEPS):
        support = np.flatnonzero(hinge_losses(weights))
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = 0.0
        for batch in np.array_split(support, len(support) // _SENTENCES_AT_ONCE + 1):
            rows = np.insert(features[batch], 0, 1, axis=1)
            hessian = hessian + rows.T @ rows
            rhs = rhs + (signs[batch] @ rows).astype(np.float64)
        step = np.linalg.solve(hessian, rhs).astype(np.float32) - weights
        previous_loss, weights = loss(weights), min(
            (weights + step / 2**i for i in range(6)), key=loss
        )
        if loss(weights) > 0.999 * previous_loss:
            break
    return float(weights[0]), weights[1:]
