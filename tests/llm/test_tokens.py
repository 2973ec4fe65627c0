"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_token_ids, prose
from tillworks.llm.queries import VOCABULARY_FILE
from tillworks.llm.tokens import Encoding

WHITESPACE_CHARS = [" ", "\n", "\x0b", "\x1c", "\x85", "\u00a0"]
# Characters that change, or affect adjacent characters, under Unicode normalization or lowercasing.
UNICODE_FRAGMENTS = ["J", "\u030c", "\u0301", "ΟΔΟΣ", "İ", "\u0958", "\u1f71", "Été"]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *UNICODE_FRAGMENTS,
    "'s",
    "'",
    "it's",
    "<|endoftext|>",
    "12",
    "?!",
    "~",
    "😀",
    "\0",
]
TEXTS = st.none() | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def by_word():
    return Encoding.from_file(VOCABULARY_FILE, end_id=7, by_word=True)


def encode_texts(encoding, texts):
    batches = [pa.record_batch({"text": pa.array(texts, pa.string())})]
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoding.encode(batches)
        for start, end in pairwise(offsets)
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=5))
def test_generated_texts_match_reference(by_word, texts):
    assert encode_texts(by_word, texts) == [
        reference_token_ids(text, 7) for text in texts
    ]


def test_all_edge_case_fragment_triples_match_reference(by_word):
    texts = ["".join(fragments) for fragments in product(EDGE_CASE_FRAGMENTS, repeat=3)]
    assert encode_texts(by_word, texts) == [
        reference_token_ids(text, 7) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(by_word, monkeypatch):
    monkeypatch.setattr("tillworks.llm.tokens.MEMO_BYTES", 2000)
    for seed in (1, 2, 1):
        assert encode_texts(by_word, [prose(seed, 300)]) == [
            reference_token_ids(prose(seed, 300), 7)
        ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    vocabulary_file = "byte_bpe_50k.json"
    texts = ["Two  words\n", None]
    assert encode_texts(Encoding.from_file(vocabulary_file, end_id=0), texts) == [
        reference_token_ids(text, 0, vocabulary_file) for text in texts
    ]
    with pytest.raises(ValueError, match="white space"):
        Encoding.from_file(vocabulary_file, end_id=0, by_word=True)
