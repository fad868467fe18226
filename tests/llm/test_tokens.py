import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwright.llm.addressable_codes import CHUNK_WIDTHS, decode_at, decode, encode
from reelwright.llm.queries import default_tokenizer_file
from reelwright.llm.token_ids import TextEncoder
from reelwright.llm.token_store import TokenStore, write_tokens
from tests.llm.support import documents, random_text, read_rows
from tests.support import sample_dir, table, collect_sorted_tuples

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　aZé×ßяω1.,!#'-😀漢́\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    return TextEncoder(tokenizer.to_str())


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def reference_encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@deterministic_settings
@given(
    st.integers(0, 2000),
    st.integers(0, 32),
    st.lists(st.sampled_from(CHUNK_WIDTHS), min_size=1, max_size=4),
)
def test_codes_round_trip_and_support_random_access(count, bits, widths):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype(np.uint32)
    levels = encode(values, widths)
    positions = rng.permutation(count)
    assert decode(levels, count).tolist() == values.tolist()
    assert decode_at(levels, positions).tolist() == values[positions].tolist()


def test_encoded_levels_match_worked_example():
    low, middle, high = encode(np.array([0x05, 0x1FF, 0xABCD, 0], np.uint32), (8, 4))
    assert (low.chunks, low.continues[0], low.ranks) == (
        b"\x05\xff\xcd\x00",
        0b0110,
        bytes(4),
    )
    assert (middle.chunks, middle.continues[0]) == (b"\xb1", 0b10)
    assert (high.chunks, high.continues) == (b"\x0a", b"")


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == reference_encode(tokenizer, texts)


def test_encoder_matches_reference_on_unicode_and_sample_documents(tokenizer, encoder):
    texts = [
        f" a{chr(codepoint)}b{chr(codepoint)} \n{chr(codepoint)}."
        for codepoint in range(0x3100)
    ]
    texts += [text for (text,) in read_rows(sample_dir("sf0.001"), "documents", "text")]
    assert encode_texts(encoder, texts) == reference_encode(tokenizer, texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(default_tokenizer_file()), "word_bpe_49k.json")
    )
    texts = ["Don't  SPLIT, me.", ""]
    assert encode_texts(
        TextEncoder(word_tokenizer.to_str()), texts
    ) == reference_encode(word_tokenizer, texts)


def test_token_store_supports_sequential_and_random_access(
    spark, as_if_huge, tokenizer, tmp_path
):
    rng = Random(3)
    edge_cases = [
        (None, "no id"),
        (-2, None),
        (-1, ""),
        (0, "a"),
        (0, "a"),
        (0, "b"),
        (1, random_text(rng, 15_000)),
    ]
    rows = edge_cases + [(n, random_text(rng, 3)) for n in range(2, 200)]
    shuffled_df = documents(spark, rng.sample(rows, len(rows)))
    write_tokens(
        shuffled_df,
        str(tmp_path),
        default_tokenizer_file(),
        end_id=2,
        segment_bytes=5000,
    )

    store, stream, expected = TokenStore.open(spark, str(tmp_path)), [], []
    for (doc_id, _), ids in zip(
        rows, reference_encode(tokenizer, [text or "" for _, text in rows])
    ):
        expected.append(
            (doc_id, len(stream), len(ids) + 1, np.array([*ids, 2], "<u4").tobytes())
        )
        stream += [*ids, 2]
    assert collect_sorted_tuples(store.documents()) == expected

    valid_positions = sorted(
        {0, len(stream) - 1, *rng.sample(range(len(stream)), 3000)}
    )
    positions_df = table(
        spark,
        [(position,) for position in (*valid_positions, 0, -1, len(stream), None)],
        "position long",
    )
    assert collect_sorted_tuples(store.tokens_at(positions_df)) == [
        (position, stream[position]) for position in valid_positions
    ]


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), default_tokenizer_file(), end_id=2
    )
    assert TokenStore.open(spark, str(tmp_path)).documents().isEmpty()
    with pytest.raises(ValueError, match="width"):
        write_tokens(
            documents(spark, []),
            str(tmp_path),
            default_tokenizer_file(),
            end_id=2,
            widths=(3,),
        )
