import random
import sys
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from buycast.llm import tokens, utf8
from buycast.llm.splitting import iter_matches
from buycast.llm.transducer import MergeTransducer, pack_token_ids
from buycast.operators.frames import create_small_df
from tests.llm import corpus

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(tokenizer):
    kwargs = {"pat_str": tokenizer.pattern, "mergeable_ranks": tokenizer.ranks}
    return tiktoken.Encoding("own", special_tokens={}, **kwargs).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_tiktoken_encoder(tokenizer)


@settings(max_examples=400, deadline=None, database=None)
@given(st.text() | st.text(" \n\t\x1c\x85'sthe=-.0é"))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = tokenizer.encode(text).tolist()
    assert ids == expected_ids(text) and tokenizer.decode(ids) == text


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    expected = bytes(
        make_tiktoken_encoder(tokens.Tokenizer(BYTE_VOCAB, pattern))(all_chars)
    ).decode()
    assert not set(iter_matches(regex.compile(pattern), all_chars)) ^ set(expected)


@pytest.mark.parametrize("repeats", [1, 20_000])
def test_recently_assigned_code_points_are_split_as_symbols(
    tokenizer, expected_ids, repeats
):
    text = "it\ua7ce's 1\U00011de0't \U000323b0're " * repeats
    ids = tokenizer.encode(text).tolist()
    assert ids == expected_ids(text) and tokenizer.decode(ids) == text


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    words = [bytes(word) for n in range(2, 6) for word in product(b"ab", repeat=n)]
    custom_tokenizer = tokens.Tokenizer(
        BYTE_VOCAB | {w: 256 + n for n, w in enumerate(rng.sample(words, 35))}
    )
    reference_encode = make_tiktoken_encoder(custom_tokenizer)
    for length in range(150):
        text = "".join(rng.choices("ab", k=length))
        assert custom_tokenizer.encode(text).tolist() == reference_encode(text)


def test_lookahead_does_not_grow_with_input_length(tokenizer):
    lookaheads = []
    for n_repeats in (500, 20_000):
        transducer = MergeTransducer(tokenizer.ranks)
        for unit in (b"a", b"=", b"the", b"01"):
            transducer.encode(unit * n_repeats)
        lookaheads.append(transducer.lookahead)
    assert lookaheads[0] == lookaheads[1] < 500


def test_state_eviction_does_not_change_encoding(tokenizer, expected_ids):
    word = "".join(random.Random(0).choices("etaoinshr", k=2000))
    transducer = MergeTransducer(tokenizer.ranks, max_states=3)
    assert transducer.encode(word.encode()) == pack_token_ids(expected_ids(word))


@settings(max_examples=400, database=None)
@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5")
    )
)
def test_invalid_utf8_decoding_matches_standard_library(ids):
    byte_tokenizer = tokens.Tokenizer(BYTE_VOCAB)
    assert (
        byte_tokenizer.decode(ids)
        == "".join(byte_tokenizer.decode_stream(ids))
        == bytes(ids).decode(errors="replace")
    )


def test_decode_stream_emits_character_on_its_last_byte():
    assert list(tokens.Tokenizer(BYTE_VOCAB).decode_stream("a€".encode())) == [
        "a",
        "",
        "",
        "€",
    ]


def test_edge_case_documents_round_trip(
    spark, odd_docs, no_docs, tokenizer, expected_ids
):
    actual = tokens.decode_tokens(
        tokens.encode_texts(odd_docs, tokenizer), tokenizer
    ).collect()
    assert actual == tokens.encode_and_decode(odd_docs, tokenizer).collect()
    for row, text in zip(actual, corpus.EDGE_CASE_TEXTS, strict=True):
        assert row.token_ids == expected_ids(text or "") and row.decoded == (text or "")
    assert tokens.encode_texts(no_docs, tokenizer).collect() == []

    invalid_ids = create_small_df(
        spark, [(None,), ([None, -1],)], "token_ids array<int>"
    )
    decoded = [
        row.decoded for row in tokens.decode_tokens(invalid_ids, tokenizer).collect()
    ]
    assert decoded == ["", utf8.REPLACEMENT_CHAR * 2]
