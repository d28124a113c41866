import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from piecework.llm.arrays import sizes_to_offsets
from piecework.llm.piece_model import SentencePieceModel
from piecework.llm.queries import TOKENIZER_FILE, load_default_tokenizer
from piecework.llm.tokenizer import decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "the", "in", "e", " ", "   ", "\n", "▁", "=", "*", "é", "<s>", "𝔘"]
)
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(TEXT_FRAGMENT_STRATEGY, max_size=60).map("".join)
)
TOKEN_ID_STRATEGY = st.one_of(
    st.integers(0, 300), st.integers(0, 31_999), st.just(28_705)
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_default_tokenizer(spark)


def encode_texts(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(texts)
    return [sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.one_of(TEXT_STRATEGY.map(str.encode), st.binary()), min_size=1, max_size=5
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_bytes(tokenizer, library, texts):
    assert encode_texts(tokenizer, texts) == [library.encode(text) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(TOKEN_ID_STRATEGY, max_size=8), min_size=1, max_size=4))
def test_decode_matches_sentencepiece_for_arbitrary_token_ids(
    tokenizer, library, sequences
):
    token_ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.int64
    )
    decoded = tokenizer.decode(
        token_ids, sizes_to_offsets([len(sequence) for sequence in sequences])
    )
    assert [text.decode() for text in decoded] == [
        library.decode(sequence) for sequence in sequences
    ]


@pytest.mark.parametrize("unit", [" ", "a", "=", "thereon", "ab ", "漢"])
def test_encode_matches_sentencepiece_for_repeated_substrings(tokenizer, library, unit):
    texts = [unit * count + "end" for count in (*range(40), 252, 253, 256, 257, 30_000)]
    assert encode_texts(tokenizer, [text.encode() for text in texts]) == library.encode(
        texts
    )


def test_documents_round_trip_through_encode_and_decode(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 400_000)]
    docs_df = with_conflicting_columns(documents(spark, texts))
    encoded_df = encode(docs_df, tokenizer, also_decode=True).withColumnRenamed(
        "decoded", "at_once"
    )
    for row, text in zip(
        collect_sorted(decode(encoded_df, tokenizer)), texts, strict=True
    ):
        assert row.token_ids == library.encode(text or "")
        assert row.decoded == row.at_once == (text or "")
        assert_columns_preserved(row, ["token_ids"])


def test_decode_handles_null_and_out_of_range_token_ids(spark, tokenizer):
    token_ids = [None, [], [None, -1, 2**20]]
    tokens_df = create_df(
        spark, "doc_id long, token_ids array<int>", enumerate(token_ids)
    )
    assert [row.decoded for row in collect_sorted(decode(tokens_df, tokenizer))] == [
        "",
        "",
        " ⁇ " * 3,
    ]


def test_handles_empty_input(spark, tokenizer):
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).isEmpty()


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="is not BPE"):
        SentencePieceModel.parse(b"")
