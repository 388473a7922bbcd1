"""Tests for text statistics, checked against a Python reference, and for thresholds fitted per language and source."""

import random

import numpy as np
import pytest

from gleanery.llm import quality_rules, queries
from tests.llm import plain
from tests.llm.corpora import junk, prose
from tests.support.compare import assert_rows_equal, collect_sorted_rows

SCHEMA = "doc_id bigint, lang string, source string, text string"


def test_rule_results_match_reference_and_labels(spark, corpus):
    results_df = queries.rule_verdicts(spark, corpus.path).filter(
        "kept = (NOT base_failed AND failed_rules = '')"
    )
    assert_rows_equal(
        results_df.drop("kept", "failed_rules"),
        plain.expected_quality_rule_rows(corpus.docs),
    )
    if len(corpus.docs) >= 1000:
        passed_by_id = dict(
            results_df.filter("NOT base_failed").select("doc_id", "kept").collect()
        )
        labels = corpus.rows("labels", "doc_id", "quality")
        outcomes = [
            (label, passed_by_id[doc_id])
            for doc_id, label in labels
            if doc_id in passed_by_id
        ]
        assert outcomes.count((1, False)) <= 0.01 * outcomes.count((1, True))
        assert outcomes.count((0, True)) <= 0.1 * outcomes.count((0, False))


def test_text_stats_match_reference_on_repetitive_texts(documents):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "é🙂", "\n", "# "], k=rng.randrange(60))
        )
        for _ in range(300)
    ]
    stats_df = quality_rules.compute_text_stats(documents(texts))
    counts_df = stats_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        counts_df,
        [row[:-1] for row in plain.expected_quality_rule_rows(enumerate(texts))],
    )


def test_thresholds_depend_on_language_and_source(spark):
    groups = [
        ("en", "news", prose, 90),
        ("en", "markup", junk, 20),
        ("de", None, junk, 20),
    ]
    baseline_rows = [
        (0, lang, source, make_text(n))
        for lang, source, make_text, size in groups
        for n in range(size)
    ]
    group_keys = [
        ("en", "news"),
        ("en", "markup"),
        ("en", "rare"),
        ("de", "rare"),
        ("de", None),
    ]
    docs_df = spark.createDataFrame(
        baseline_rows + [(1, *key, junk("same")) for key in group_keys], SCHEMA
    )
    rejected_df = quality_rules.evaluate_quality_rules(docs_df, min_peers=20).filter(
        "NOT kept"
    )
    assert_rows_equal(
        rejected_df.select("doc_id", "lang", "source"),
        [(1, "en", "news"), (1, "en", "rare")],
    )


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(spark):
    texts = [prose(n, 3) for n in range(400)]
    docs_df = spark.createDataFrame(
        [(n, "en", "a", text) for n, text in enumerate(texts)], SCHEMA
    )
    stats_df = quality_rules.compute_text_stats(docs_df)
    sketches = [
        quality_rules.build_signal_sketches(stats_df.filter(predicate))
        for predicate in ("doc_id < 99", "doc_id >= 99")
    ]
    merged_df = quality_rules.merge_sketches(*sketches)
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quality_rules.build_signal_sketches(stats_df)
    )

    rules = [rule._replace(margin=0.0) for rule in quality_rules.RULES]
    thresholds = (
        quality_rules.fit_thresholds(merged_df, reach=0.0, rules=rules).first().fences
    )
    quartiles = np.quantile(
        [(len(text) - 2) / 3 for text in texts], [0.25, 0.75], method="inverted_cdf"
    )
    assert list(thresholds["word_length"]) == pytest.approx(quartiles, rel=0.01)
