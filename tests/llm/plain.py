"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import xxhash
from tokenizers import Tokenizer

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def passes_luhn(digits):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def find_base_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def expected_personal_data_rows(docs):
    for doc_id, text in docs:
        spans = find_base_pii_spans(text)
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        yield doc_id, *counts, sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )


def expected_token_count_rows(docs):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    for doc_id, text in docs:
        n_tokens = len(model.encode(text or ""))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096


def expected_chunk_rows(docs, tokenizer_name="byte_bpe_50k.json", capacity=1024):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                np.array(ids[start:end], "<u4").tobytes()
            )


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((capacity if best_fit is None else best_fit) - length)
    return len(free_space)


def bitwise_majority(hashes):
    bits = (
        np.array(hashes, np.uint64).reshape(-1, 1) >> np.arange(64, dtype=np.uint64) & 1
    )
    return sum(
        1 << bit
        for bit, n_ones in enumerate(bits.sum(axis=0))
        if 2 * n_ones > len(hashes)
    )


def simhash(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = make_ngrams(words, 3) or [words] * bool(words)
    return bitwise_majority(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ]
    )


def find_connected_components(fingerprints, max_distance):
    """Map each unsigned fingerprint to the smallest fingerprint in its connected component."""
    distinct = np.array(sorted(set(fingerprints)), np.uint64)
    labels = {}
    for root in distinct.tolist():
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = root
                frontier += distinct[
                    np.bitwise_count(distinct ^ np.uint64(node)) <= max_distance
                ].tolist()
    return labels


def expected_near_duplicate_rows(docs):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    labels = find_connected_components([value for _, value in fingerprints], 2)
    ids_by_component = defaultdict(set)
    for doc_id, value in fingerprints:
        ids_by_component[labels[value]] |= {doc_id} - {None}
    return [
        (doc_id, f"{value:016x}", min(ids_by_component[labels[value]], default=None))
        for doc_id, value in fingerprints
    ]


def split_normalized_words(text):
    return re.findall(r"[^\W_]+", (text or "").upper())


def compute_max_similarities(docs, items):
    """Yield each document's maximum similarity to any benchmark item.

    Similarity is the IDF-weighted fraction of an item's shingles found in a window of that item's length.
    """
    unique_items = {tuple(split_normalized_words(text)) for _, text in items} - {()}
    shingles = {
        item: set(make_ngrams(item, min(5, len(item)))) for item in unique_items
    }
    items_by_shingle = defaultdict(list)
    for item in unique_items:
        for shingle in shingles[item]:
            items_by_shingle[shingle].append(item)

    def sum_idf(shingle_set):
        return sum(
            math.log1p(len(unique_items) / len(items_by_shingle[shingle]))
            for shingle in shingle_set
        )

    for _, text in docs:
        words, max_similarity = split_normalized_words(text), 0.0
        doc_shingles = {
            shingle
            for length in {len(key) for key in items_by_shingle}
            for shingle in make_ngrams(words, length)
        }
        for item in {
            item
            for shingle in doc_shingles & items_by_shingle.keys()
            for item in items_by_shingle[shingle]
        }:
            for end in range(1, len(words) + 1):
                window_shingles = make_ngrams(
                    words[max(end - len(item), 0) : end], min(5, len(item))
                )
                max_similarity = max(
                    max_similarity,
                    sum_idf(shingles[item].intersection(window_shingles))
                    / sum_idf(shingles[item]),
                )
        yield round(max_similarity, 9)


def expected_passage_removal_rows(docs, window_words=13):
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in (
            make_ngrams(split_words(text), window_words) if doc_id is not None else ()
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(make_ngrams(words, window_words)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + window_words))
        remaining_words = (
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), sha256(
            " ".join(remaining_words)
        )


def expected_licence_rows(docs):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    for doc_id, text in docs:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
        matches = [
            (start, phrases[window])
            for length in (2, 3)
            for start, window in enumerate(map(" ".join, make_ngrams(words, length)))
            if window in phrases
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def expected_quality_rule_rows(docs):
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        windows = make_ngrams(words, 5)
        window_counts = Counter(windows)
        repeated = {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), len(repeated), failed
