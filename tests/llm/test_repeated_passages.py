"""Tests for repeated passage removal, checked against an in-memory index of all word windows."""

import random
from itertools import groupby

import pytest

from gleanery.llm import queries, repeated_passages
from gleanery.llm.repeated_passages import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import prose
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings


def test_passage_removal_matches_reference(spark, corpus):
    removals_df = queries.passage_removal(spark, corpus.path)
    assert_rows_equal(
        removals_df.drop("longest_copy"),
        plain.expected_passage_removal_rows(corpus.docs),
    )


@pytest.mark.parametrize("window_words, n_letters", [(1, 400), (4, 6), (13, 2)])
def test_removes_dense_repeats_across_small_tasks_and_batches(
    spark, documents, window_words, n_letters
):
    rng = random.Random(window_words)
    texts = [
        " ".join(str(rng.randrange(n_letters)) for _ in range(rng.randrange(50)))
        for _ in range(90)
    ]
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": 2}):
        result_df = remove_repeated_passages(
            documents(texts), window_words, max_words=window_words, windows_per_task=40
        )
    digests = [
        (row.doc_id, row.n_removed, plain.sha256(" ".join(row.text.split())))
        for row in sorted(result_df.collect())
    ]
    assert digests == [
        (row[0], *row[2:])
        for row in plain.expected_passage_removal_rows(
            list(enumerate(texts)), window_words
        )
    ]


def test_keeps_first_occurrence_and_measures_duplicates_by_prefix_doubling(documents):
    words = prose("source", 60).split()
    quotes = [
        f"\tbefore{n}\n{' '.join(words[:n])}  after{n} \n" for n in (12, 13, 25, 26, 60)
    ]
    self_repeating_text = f"{prose('own', 20)} {prose('own', 20)}"
    assert_rows_equal(
        remove_repeated_passages(
            documents([" ".join(words), *quotes, self_repeating_text])
        ),
        [
            (0, " ".join(words), [], 0, 0),
            (1, quotes[0], [], 0, 0),
            (2, "\tbefore13\nafter13 \n", [(1, 14)], 13, 13),
            (3, "\tbefore25\nafter25 \n", [(1, 26)], 25, 13),
            (4, "\tbefore26\nafter26 \n", [(1, 27)], 26, 26),
            (5, "\tbefore60\nafter60 \n", [(1, 61)], 60, 52),
            (6, self_repeating_text, [], 0, 0),
        ],
    )


def test_deduplicates_identical_passages_before_prefix_doubling(documents, monkeypatch):
    row_counts_by_level = {}
    original_survivors = repeated_passages._DoublingLevel.survivors

    def spy_survivors(level, df):
        row_counts_by_level[level.length] = df.count()
        return original_survivors(level, df)

    monkeypatch.setattr(repeated_passages._DoublingLevel, "survivors", spy_survivors)
    words = prose("common", 110).split()
    result_df = remove_repeated_passages(
        documents([f"a{n} {(' ' * (1 + n % 3)).join(words)} z{n}" for n in range(30)])
    )
    assert_rows_equal(
        result_df.filter("doc_id > 0"),
        [(n, f"a{n} z{n}", [(1, 111)], 110, 104) for n in range(1, 30)],
    )
    assert row_counts_by_level == {13: 1}


def find_spans_and_longest_match(rows, doc_id, text, lengths) -> tuple[list, int]:
    def make_windows(text, length):
        words = (text or "").split()
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    def find_duplicate_starts(length):
        earlier_texts = (
            other_text
            for other_id, other_text in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        )
        seen_windows = {
            window
            for other_text in earlier_texts
            for window in make_windows(other_text, length)
        }
        return [
            start
            for start, window in enumerate(make_windows(text, length))
            if window in seen_windows
        ]

    duplicate_positions = sorted(
        {
            start + n
            for start in find_duplicate_starts(lengths[0])
            for n in range(lengths[0])
        }
    )
    runs = (
        [position for _, position in run]
        for _, run in groupby(
            enumerate(duplicate_positions), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0], run[-1] + 1) for run in runs], max(
        filter(find_duplicate_starts, lengths), default=0
    )


@pytest.mark.parametrize("window_words, max_words", [(1, 4), (5, None), (6, 23)])
def test_handles_overlapping_passages_with_null_empty_and_duplicate_rows(
    spark, window_words, max_words
):
    rng = random.Random(window_words)
    source_words = [f"w{n}" for n in range(400)]

    def sample_passages() -> str:
        return " ".join(
            word
            for _ in range(3)
            for word in source_words[rng.randrange(400) :][: rng.randrange(2, 30)]
        )

    rows = [(rng.randrange(-5, 40), sample_passages()) for _ in range(50)]
    rows += [
        *rows[:5],
        *((rng.randrange(40), text) for _, text in rows[3:12]),
        (None, rows[0][1]),
    ]
    rows += [
        (None, None),
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "n o p q r s t"),
        (4, "n o p q r s t"),
    ]
    rows += [
        (5, "a b c d e f"),
        (6, "f g h i j k"),
        (7, "a b c d e f g h i j k a b c d e f x a b c d e f"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    lengths = [
        window_words << n for n in range(6) if window_words << n <= (max_words or 99)
    ]
    assert_rows_equal(
        remove_repeated_passages(docs_df, window_words, max_words).select(
            "doc_id", "removed", "longest_copy"
        ),
        [
            (doc_id, *find_spans_and_longest_match(rows, doc_id, text, lengths))
            for doc_id, text in rows
        ],
    )
