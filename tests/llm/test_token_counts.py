"""Tests for token counting, checked against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import queries, token_counts
from tests.llm import plain
from tests.support.compare import assert_rows_equal

MODEL_PATH = plain.get_tokenizer_path(queries.COUNTING_MODEL)
MODEL = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
TABLE = token_counts.load_merge_table(MODEL_PATH)
FRAGMENTS = st.sampled_from(
    [*" ▁\n\ta=.é梦🙂\x00\xa0", " " * 7, "the", "ing", "<s>", "<0x41>", "===="]
)
TEXTS = st.lists(
    st.text() | st.lists(FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=6
)


def assert_counts_match_tokenizer(texts):
    counts = token_counts.count_batch_tokens(TABLE, pa.array(texts, pa.large_string()))
    assert counts.tolist() == [len(MODEL.encode(text)) for text in texts]


def test_token_counts_match_reference(spark, corpus):
    assert_rows_equal(
        queries.token_counts(spark, corpus.path),
        plain.expected_token_count_rows(corpus.docs),
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_counts_match_tokenizer_on_arbitrary_texts(texts):
    assert_counts_match_tokenizer(texts)


@pytest.mark.parametrize(
    "alphabet", [" ", "a", "=-", "abcdefghijklmnopqrstuvwxyz", "梦ゼ🙂e"]
)
def test_counts_match_tokenizer_around_vectorized_pre_token_length_limit(alphabet):
    rng = random.Random(alphabet)
    assert_counts_match_tokenizer(
        ["".join(rng.choices(alphabet, k=n)) for n in (*range(250, 262), 20_000)]
    )
