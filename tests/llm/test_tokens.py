import pickle
from functools import cache
from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shoplake.llm import tokens
from shoplake.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpora import generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aZs t\n\r\t'.,!<|>7é\u0301\u00a0\u2003\u3000\x85\x1c\x00Σ漢😀",
    "'re",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@cache
def pair(name):
    return Encoder(get_tokenizer_path(name), 7), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert pair(name)[0].cuts_texts
    assert_same_ids(*pair(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_special_tokens_as_text_after_pickling(name):
    encoder = pickle.loads(
        pickle.dumps(Encoder(get_tokenizer_path(name), 7, specials_as_text=True))
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    texts = ["<|endoftext|>", "one.<|endoftext|>two  <|endoftext|>\nthree"]
    assert_same_ids(encoder, tokenizer, texts)
    assert (
        tokenizer.token_to_id("<|endoftext|>") not in encoder.encode(pa.array(texts))[0]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_uncached_words_are_tokenized_as_one_string_and_cached_individually(name):
    encoder = Encoder(get_tokenizer_path(name), 7)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    # Synthetic words; normalization changes the length of some and strips characters from others.
    suffixes = [
        "s",
        "e\u0301",
        "\u0130",
        "\u1100\u1161",
        "😀",
        " ",
        "\t\n",
        "<|endoftext|>",
    ]
    words = [f" w{number}{suffix}" for number in range(20) for suffix in suffixes]
    assert_same_ids(encoder, pair(name)[1], ["".join(words)])
    assert_same_ids(encoder, pair(name)[1], words)
    assert [
        text for call in tokenizer_spy.encode.call_args_list for text in call.args[0]
    ] == ["".join(words)]


def test_encodes_correctly_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 4_000)
    encoder = Encoder(get_tokenizer_path(TOKENIZER_FILES[0]), 7)
    for seed in range(8):
        assert_same_ids(encoder, pair(TOKENIZER_FILES[0])[1], [generate_text(seed)])


def test_does_not_split_texts_when_tokenizer_merges_across_spaces(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "unsplit.json"))
    encoder = Encoder(str(tmp_path / "unsplit.json"), 7)
    assert not encoder.cuts_texts
    assert_same_ids(
        encoder, tokenizer, [generate_text(1), None, generate_text(1), "a.b"]
    )
