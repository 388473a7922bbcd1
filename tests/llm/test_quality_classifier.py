"""Tests for the k-NN quality classifier, using held-out recall and a reference weighted vote."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import queries
from gleanery.llm.quality_classifier import (
    SIMILARITY_EXPONENT,
    fit_quality_model,
    score_quality,
    compute_term_frequencies,
    predict_knn_scores,
)
from tests.llm.corpora import Corpus, junk, prose
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_every_row_and_meets_held_out_recall_targets(spark, corpus):
    scores_df = queries.quality_scores(spark, corpus.path).filter(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.3)"
    )
    assert_rows_equal(
        scores_df.select("doc_id", "held_out"),
        [(doc_id, is_held_out(doc_id)) for doc_id, _ in corpus.docs],
    )
    predictions_by_id = dict(
        scores_df.filter("held_out").select("doc_id", "predicted").collect()
    )
    for target_label, min_recall in [(0, 0.85), (1, 0.98)]:
        ids = [
            doc_id
            for doc_id, label in corpus.rows("labels", "doc_id", "quality")
            if label == target_label
        ]
        predictions = [
            predictions_by_id[doc_id] for doc_id in ids if doc_id in predictions_by_id
        ]
        assert predictions.count(target_label) >= min_recall * len(predictions)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [(n, (junk, prose)[n % 2](n)) for n in range(40)]
    results = []
    for flip_labels in (False, True):
        labels = [(n, n % 2 ^ (flip_labels and is_held_out(n))) for n in range(40)]
        results.append(
            queries.quality_scores(
                spark, Corpus.of(tmp_path_factory.mktemp("labels"), docs, labels).path
            )
        )
    assert collect_sorted_rows(results[0]) == collect_sorted_rows(results[1])


def test_training_sample_is_capped_and_deduplicated(spark, documents):
    labels_df = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS quality")
    assert (
        len(
            fit_quality_model(
                documents(map(prose, range(50))), labels_df, max_examples=7
            ).examples
        )
        == 7
    )
    assert fit_quality_model(documents(["same"] * 50), labels_df).labels.tolist() == [
        0.5
    ]


def test_idf_includes_rows_outside_training_sample(spark, documents):
    texts = [*map(prose, range(20)), *map(junk, range(10)), prose(1), "", None]
    model = fit_quality_model(
        documents(texts), spark.range(5).selectExpr("id AS doc_id", "1 AS quality"), 2
    )
    has_term = (
        compute_term_frequencies(
            pa.array([text or "" for text in texts], pa.large_string())
        )
        > 0
    )
    assert model.idf == pytest.approx(
        np.log((1 + len(texts)) / (1 + has_term.sum(axis=0))) + 1
    )


def test_score_defaults_to_one_half_without_labels(spark, documents):
    docs_df = documents(["some text", "", None])
    model = fit_quality_model(
        docs_df, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert_rows_equal(score_quality(docs_df, model).select("score"), [(0.5,)] * 3)


def test_knn_scores_match_reference():
    rng = np.random.default_rng(1)
    similarities = rng.uniform(-1, 1, (30, 50))
    labels = rng.integers(0, 2, 50)
    neighbours = np.argsort(-similarities)[:, :5]
    expected = [
        np.average(labels[indices], weights=row[indices] ** SIMILARITY_EXPONENT)
        for row, indices in zip(similarities, neighbours)
    ]
    assert predict_knn_scores(similarities, labels, 5) == pytest.approx(expected)


def test_knn_includes_ties_and_falls_back_to_mean_label_without_similar_neighbours():
    similarities = np.array([[0.5, 0.5, 0.5, 0.1], [0.0, -0.2, -0.1, -0.9]])
    assert predict_knn_scores(similarities, np.array([1, 0, 0, 0]), 1) == pytest.approx(
        [1 / 3, 1 / 4]
    )
