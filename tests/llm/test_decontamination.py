"""Tests for benchmark decontamination, checked against a brute-force sliding-window scan."""

import random

import numpy as np
import pytest

from gleanery.llm import queries
from gleanery.llm.decontamination import (
    WINDOW_STRIDES,
    join_similar_windows,
    find_benchmark_passages,
    with_window_simhash,
)
from tests.llm import plain
from tests.llm.corpora import prose
from tests.support.compare import assert_rows_equal


@pytest.fixture
def passages(spark, documents):
    def find_passages(texts, items, **options):
        benchmark_df = spark.createDataFrame(
            list(enumerate(items)), "item_id bigint, text string"
        ).coalesce(1)
        matches_df = find_benchmark_passages(documents(texts), benchmark_df, **options)
        return matches_df.select("key.doc_id", "item_id", "first_word", "similarity")

    return find_passages


def test_contamination_flags_match_reference(spark, corpus):
    similarities = plain.compute_max_similarities(
        corpus.docs, corpus.rows("benchmark", "item_id", "text")
    )
    expected = [
        (doc[0], value >= 0.8, value * (value >= 0.8))
        for doc, value in zip(corpus.docs, similarities)
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, corpus.path).drop("n_items"), expected
    )


def test_finds_items_of_any_length_at_any_offset_with_split_index(passages):
    items = [
        " ".join(f"i{length}w{n}" for n in range(length))
        for length in (*range(1, 41), 57, 58, 77, 78, 300)
    ]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(17)]
    texts = [
        f"{prose(offset, offset)} {items[item_id]} {prose(item_id, offset % 3)}"
        for item_id, offset in cases
    ]
    matches_df = passages(texts, items, max_index_rows=25_000).filter("similarity = 1")
    assert_rows_equal(
        matches_df, [(doc_id, *case, 1.0) for doc_id, case in enumerate(cases)]
    )


def test_matches_reformatted_and_lightly_edited_quotes_but_not_fragments_or_reordered_words(
    passages,
):
    words = prose("item", 60).split()
    quotes = [
        [f"{word.upper()}!!" for word in words],
        [*words[:30], "other", *words[31:]],
        words[2:],
    ]
    texts = [" ".join(quote) for quote in (*quotes, words[:30], sorted(words))]
    assert_rows_equal(
        passages(texts, [" ".join(words)]),
        [(0, 0, 0, 1.0), (1, 0, 0, 51 / 56), (2, 0, 0, 54 / 56)],
    )


@pytest.mark.parametrize("replacement", [["other"], []], ids=["replaced", "left out"])
def test_high_recall_on_quotes_with_one_word_edited(passages, replacement):
    rng = random.Random(1)
    items = [prose(f"item {n}", 32 + n % 70) for n in range(210)]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        edit_index = rng.randrange(len(words))
        prefix = prose(n, rng.randrange(1, 40))
        texts.append(
            " ".join(
                [
                    prefix,
                    *words[:edit_index],
                    *replacement,
                    *words[edit_index + 1 :],
                    prose(-n),
                ]
            )
        )
    matches = passages(texts, items).collect()
    assert all(row.doc_id == row.item_id for row in matches) and len(
        matches
    ) >= 0.98 * len(items)


def test_downweights_template_shared_by_all_items(passages):
    items = [f"{prose('template', 60)} {prose(n, 8)}" for n in range(30)]
    texts = [f"{prose('template', 60)} {prose('own', 8)}", items[7]]
    assert_rows_equal(passages(texts, items), [(1, 7, 0, 1.0)])


def test_window_simhash_equals_bitwise_majority(spark):
    hashes = np.random.default_rng(1).integers(0, 2**64, 70, np.uint64)
    cases = [(start, width) for start in (0, 7) for width in WINDOW_STRIDES]
    rows = [
        (start, width, hashes[start : start + width].view(np.int64).tolist())
        for start, width in cases
    ]
    windows_df = with_window_simhash(
        spark.createDataFrame(rows, "start int, width int, ballots array<bigint>")
    )
    expected = [
        (start, width, plain.bitwise_majority(hashes[start : start + width]))
        for start, width in cases
    ]
    assert (
        sorted((*row[:2], row.fingerprint % 2**64) for row in windows_df.collect())
        == expected
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_similarity_join_returns_exactly_the_fingerprints_within_hamming_radius(
    spark, radius
):
    rng = random.Random(radius)
    distances = [distance for distance in range(radius + 3) for _ in range(100)]
    masks = np.array(
        [sum(1 << bit for bit in rng.sample(range(64), n)) for n in distances],
        np.uint64,
    ).view(np.int64)
    rows = [(n, 7, 12345 ^ mask) for n, mask in enumerate(masks.tolist())]
    probes_df = spark.createDataFrame(rows, "n int, width int, fingerprint long")
    matches_df = join_similar_windows(
        probes_df,
        spark.createDataFrame([(7, 12345)], "width int, fingerprint long"),
        radius,
    )
    assert_rows_equal(
        matches_df.select("n").distinct(),
        [(n,) for n, distance in enumerate(distances) if distance <= radius],
    )
