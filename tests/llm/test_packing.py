"""Tests for chunking and sequence packing, checked against the tokenizers library, best-fit decreasing and exhaustive search."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import queries, token_ids
from gleanery.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    n_bins,
    pack_lengths,
)
from gleanery.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm import plain
from tests.llm.corpora import prose
from tests.support.compare import assert_rows_equal

FRAGMENTS = st.sampled_from(
    [*"   \n\t\x85\xa0 　\x1caZé1'!.,;:?@[`{🙂", "'s", "the", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.text() | st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5
)


@cache
def fewest_bins_possible(lengths: tuple, capacity: int, room: int = 0) -> int:
    def count_bins_with_next_item(index: int) -> int:
        needs_new_bin = lengths[index] > room
        remaining = (capacity if needs_new_bin else room) - lengths[index]
        return needs_new_bin + fewest_bins_possible(
            lengths[:index] + lengths[index + 1 :], capacity, remaining
        )

    return min(map(count_bins_with_next_item, range(len(lengths))), default=0)


def assert_valid_packing(packing, histogram, capacity):
    packed_counts = Counter()
    for pattern, n in packing:
        assert n > 0 and 0 < sum(pattern) <= capacity
        packed_counts.update(
            {length: n * count for length, count in Counter(pattern).items()}
        )
    assert packed_counts == Counter(histogram)


def test_packing_is_complete_contiguous_and_no_worse_than_best_fit(spark, corpus):
    packed_df = queries.packed_pieces(spark, corpus.path)
    sequences = defaultdict(list)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), plain.expected_chunk_rows(corpus.docs)
    )
    for row in packed_df.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= plain.count_best_fit_bins(
        [length for chunks in sequences.values() for _, length in chunks], 1024
    )


def test_texts_round_trip_through_packed_sequences(documents):
    texts = [prose(n, n) for n in range(12)]
    path = plain.get_tokenizer_path(queries.PACKING_VOCABULARY)
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(texts), path, 50256, capacity=16), capacity=16
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    ids = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    decoded = Tokenizer.from_file(path).decode_batch(ids, skip_special_tokens=False)
    assert decoded == [f"{text}<|endoftext|>" for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(plain.get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = token_ids.Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_packing_is_optimal_for_small_inputs():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.randint(12, 40)
        lengths = tuple(
            sorted(
                rng.randint(capacity // 6, capacity * 3 // 5)
                for _ in range(rng.randint(0, 9))
            )
        )
        counts = np.bincount(lengths, minlength=capacity + 1)
        packing = pack_lengths(Counter(lengths), capacity)
        assert_valid_packing(packing, Counter(lengths), capacity)
        assert (
            bin_count_lower_bound(counts)
            <= n_bins(packing)
            == fewest_bins_possible(lengths, capacity)
        )
        assert n_bins(best_fit_decreasing(counts)) == plain.count_best_fit_bins(
            lengths, capacity
        )
        n_improved += n_bins(packing) < n_bins(best_fit_decreasing(counts))
        fewest_bins_possible.cache_clear()
    assert n_improved


def test_search_cost_is_independent_of_item_count():
    histogram = {4: 2 * 10**12, 3: 4 * 10**12}
    assert (
        n_bins(pack_lengths(histogram, 10))
        == 2 * 10**12
        < n_bins(pack_lengths(histogram, 10, search_steps=0))
    )


@pytest.mark.parametrize("search_steps", [0, 50, 20_000])
def test_packs_all_items_for_any_search_budget(search_steps):
    rng = random.Random(2)
    histogram = Counter(rng.randint(40, 110) for _ in range(3000))
    assert_valid_packing(pack_lengths(histogram, 256, search_steps), histogram, 256)
