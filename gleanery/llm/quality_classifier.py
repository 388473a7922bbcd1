"""A k-nearest-neighbours classifier for text quality.

Each text is represented as a TF-IDF vector of hashed words and structural features, using document frequencies
from the whole corpus. Latent semantic analysis (LSA) on a bounded labelled sample reduces the dimensionality. The
sample's vectors are broadcast, and exact cosine similarities between each document and all examples are computed
in blocks, without a shuffle.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    EncodedSegments,
    map_texts,
    split_words,
    iter_text_slices,
    configure_arrow_batch_size,
    get_utf8_buffers,
)
from gleanery.llm.columns import nest_columns, text_or_empty, unnest_columns

# ASCII character classes for word-shape features. All other bytes form one extra class and are treated as letters.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]{}-",
    b"#$%&*+/<=>@\\^_`|~",
)
WORD_BUCKETS = 1024

# Neighbours are weighted by cosine similarity to this power, so a few close, rare examples outweigh distant common ones.
SIMILARITY_EXPONENT = 8

_N_KINDS = len(CHARACTER_CLASSES) + 1
_N_WORD_LENGTHS = 24
_N_TEXT_LENGTHS = 8
_N_TERMS = WORD_BUCKETS + _N_KINDS**3 + _N_WORD_LENGTHS + _N_TEXT_LENGTHS + 2
_TEXTS_AT_ONCE = 1024
_PRODUCTS_PER_BLOCK = 1 << 20


class QualityModel(NamedTuple):
    """IDF weights, LSA components, and the labelled examples as unit vectors in the latent space."""

    idf: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, n_dimensions: int = 48
) -> QualityModel:
    """Fit the model on the documents that appear in ``labels`` (``doc_id``, ``quality`` from 0 to 1).

    At most ``max_examples`` documents are sampled by a hash of their id, which bounds the data collected and
    later broadcast. Label rows containing nulls are ignored. Identical texts are deduplicated and their labels
    averaged. IDF weights need no labels and are computed over all rows in a separate scan.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    candidates = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(candidates.limit(max_examples)), "doc_id"
    )
    compressed_tf = map_texts(
        lambda batch: [
            zlib.compress(row, 1) for row in compute_term_frequencies(batch)
        ],
        pa.binary(),
    )
    sample = (
        labelled_docs.select(
            F.xxhash64(text_or_empty()).alias("text_hash"),
            "label",
            compressed_tf.alias("terms"),
        )
        .groupBy("text_hash")
        .agg(F.avg("label").alias("label"), F.first("terms").alias("terms"))
        .orderBy("text_hash")
        .take(max_examples)
    )
    frequencies = np.zeros((len(sample), _N_TERMS), np.float32)
    for i, row in enumerate(sample):
        frequencies[i] = np.frombuffer(zlib.decompress(row.terms), np.float32)

    idf = compute_idf(docs)
    tf_idf = _apply_tf_idf(frequencies, idf)
    components = _compute_top_singular_vectors(tf_idf, n_dimensions)
    return QualityModel(
        idf,
        components,
        _normalize_rows(tf_idf @ components),
        np.array([row.label for row in sample]),
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each term, which is 1 for a term present in every row.

    Each task emits one count per term, regardless of its input size.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last entry holds the total row count.
        counts = np.zeros(_N_TERMS + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], _TEXTS_AT_ONCE):
                counts += np.append(
                    np.count_nonzero(compute_term_frequencies(texts), axis=0),
                    len(texts),
                )
        yield pa.record_batch([np.arange(len(counts)), counts], ["term", "n_rows"])

    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_doc_frequencies, "term bigint, n_rows bigint"
    )
    totals = np.zeros(_N_TERMS + 1)
    for term, n_rows in partial_counts.groupBy("term").sum("n_rows").collect():
        totals[term] = n_rows
    return (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1).astype(np.float32)


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 9
) -> DataFrame:
    """Add ``score``: the mean label of each text's nearest neighbours, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. A text with no similar example gets the mean of all
    labels, or 0.5 if there are none. Null or empty text is scored normally, with length as its only feature.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> np.ndarray:
        idf, components, examples, labels = broadcast_model.value
        if not len(labels):
            return np.full(len(texts), 0.5)
        vectors = _normalize_rows(
            _apply_tf_idf(compute_term_frequencies(texts), idf) @ components
        )
        blocks = np.array_split(
            vectors, len(vectors) * len(labels) // _PRODUCTS_PER_BLOCK + 1
        )
        return np.concatenate(
            [
                predict_knn_scores(block @ examples.T, labels, n_neighbours)
                for block in blocks
            ]
        )

    return docs.withColumn(
        "score", map_texts(score_batch, pa.float64(), _TEXTS_AT_ONCE)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all input columns."""
    return unnest_columns(
        score_quality(nest_columns(docs, text=F.col("text")), model).filter(
            F.col("score") >= min_score
        )
    )


def predict_knn_scores(
    similarities: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of the nearest examples for each row of the similarity matrix."""
    kth = max(len(labels) - n_neighbours, 0)
    rows, neighbours = np.nonzero(
        similarities >= np.partition(similarities, kth, axis=1)[:, [kth]]
    )
    weights = np.maximum(similarities[rows, neighbours], 0) ** SIMILARITY_EXPONENT
    total_weight = np.bincount(rows, weights)
    weighted_sum = np.bincount(rows, weights * labels[neighbours])
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(total_weight), labels.mean()),
        where=total_weight > 0,
    )


def compute_term_frequencies(texts: pa.LargeStringArray) -> np.ndarray:
    """Return one row per text containing the square roots of its term counts.

    The terms are hashed words, word shapes, word lengths, the log-scaled text length, consecutive
    duplicate words, and repeated word trigrams.
    """
    words = split_words(texts)
    text_index = words.text_numbers()
    hashes = words.hashes()
    shapes, lengths = _compute_word_shapes_and_lengths(words)
    length_buckets = np.minimum(
        np.frexp(np.diff(words.borders))[1], _N_TEXT_LENGTHS - 1
    )

    def count_terms(
        row_indices: np.ndarray, terms: np.ndarray | int, n_terms: int
    ) -> np.ndarray:
        return np.bincount(
            row_indices * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)

    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_index[1:] == text_index[:-1])
    trigrams = text_index[2:] << 40 | (
        (hashes[:-2] * 9 + hashes[1:-1] * 3 + hashes[2:]) >> 24
    ).view(np.int64)
    trigrams = np.sort(trigrams[text_index[2:] == text_index[:-2]])
    counts = [
        count_terms(text_index, (hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS),
        count_terms(text_index, shapes[words.codes], _N_KINDS**3),
        count_terms(
            text_index,
            np.minimum(lengths, _N_WORD_LENGTHS - 1)[words.codes],
            _N_WORD_LENGTHS,
        ),
        count_terms(np.arange(len(texts)), length_buckets, _N_TEXT_LENGTHS),
        count_terms(text_index[1:][repeats_previous], 0, 1),
        count_terms(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40, 0, 1),
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _compute_word_shapes_and_lengths(
    words: EncodedSegments,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's shape code (the classes of its first, middle and last bytes) and byte length."""
    byte_classes = np.zeros(256, np.int64)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        byte_classes[list(characters)] = class_id
    data, offsets = get_utf8_buffers(words.distinct)
    starts, ends = offsets[:-1], offsets[1:]
    first, middle, last = (
        byte_classes[data[positions]]
        for positions in (starts, (starts + ends) // 2, ends - 1)
    )
    return (first * _N_KINDS + middle) * _N_KINDS + last, ends - starts


def _apply_tf_idf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply IDF weights in place, normalising word and structural features separately so they contribute equally."""
    frequencies *= idf
    for feature_group in np.hsplit(frequencies, [WORD_BUCKETS]):
        _normalize_rows(feature_group)
    return frequencies


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place, leaving all-zero rows unchanged."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-6)[
        :, None
    ]
    return vectors


def _compute_top_singular_vectors(matrix: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Compute an orthonormal basis of the top right singular vectors by subspace iteration with a fixed seed."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], min(n_dimensions, len(matrix))), np.float32
    )
    for _ in range(8):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis
