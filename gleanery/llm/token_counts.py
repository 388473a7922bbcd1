"""Token counting for SentencePiece BPE models, using vectorized rank-ordered merges.

Each batch of texts is split into pre-tokens, and the distinct pre-tokens are stored as one ragged array of symbols.
In each round, every pre-token merges its lowest-rank pair simultaneously. The remaining symbols are the tokens.
"""

import heapq
import re
import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from gleanery.llm.batches import (
    lengths_to_offsets,
    map_texts,
    segment_sums,
    split_before_spaces,
    get_utf8_buffers,
)

SPACE_MARK = "▁"

# Vectorized merging takes one round per merge, so its cost is quadratic. Longer pre-tokens use a heap instead.
MAX_VECTORIZED_SYMBOLS = 256

_NO_MERGE = np.iinfo(np.int32).max

# Contains full-width letters, a ligature and repeated whitespace, which a normalising model would change.
_NORMALIZATION_TEST_TEXT = "  Ｆine  ﬁsh\n\tand chips "


class MergeTable(NamedTuple):
    """BPE vocabulary arrays. ``ranks`` and ``merged`` align with ``pairs``, plus a final sentinel for unknown pairs."""

    characters: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each symbol pair in ``pairs``, or -1 if it is not found."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)


def load_merge_table(model_path: str) -> MergeTable:
    """Load a SentencePiece model, which must be BPE with byte fallback and must not normalise its input."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = {
        model.id_to_piece(i): i
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    }
    merges = {
        ids[piece[:split]] << 32 | ids[piece[split:]]: piece_id
        for piece, piece_id in ids.items()
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    }
    _, ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in merges.values()],
        return_inverse=True,
    )
    characters = np.full(sys.maxunicode + 1, -1, np.int32)
    for character in (piece for piece in ids if len(piece) == 1):
        characters[ord(character)] = ids[character]
    merged = np.array([*merges.values(), -1], np.int32)
    table = MergeTable(
        characters,
        pd.Index(list(merges), np.int64),
        np.append(ranks, _NO_MERGE),
        merged,
    )

    crosses_words = any(
        re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in ids
    )
    counts_match = count_batch_tokens(
        table, pa.array([_NORMALIZATION_TEST_TEXT], pa.large_string())
    )[0] == len(model.encode(_NORMALIZATION_TEST_TEXT))
    if (
        crosses_words
        or not counts_match
        or model.decode(model.encode(_NORMALIZATION_TEST_TEXT))
        != _NORMALIZATION_TEST_TEXT
    ):
        raise ValueError(
            f"{model_path} is no BPE model with byte fallback, pieces within words and no normalisation"
        )
    return table


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the model produces for the text, excluding BOS and EOS tokens.

    Null or empty text has zero tokens, and special-token strings are treated as ordinary text. The model file is
    read on the driver, and no shuffle is needed.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        tuple(load_merge_table(model_path))
    )
    counts = map_texts(
        lambda texts: count_batch_tokens(MergeTable(*broadcast_table.value), texts),
        pa.int64(),
    )
    return docs.withColumn("n_tokens", counts)


def count_batch_tokens(table: MergeTable, texts: pa.LargeStringArray) -> np.ndarray:
    """Return the token count of each text."""
    # The model prepends a space to every non-empty text and treats its own space marker as a space.
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
    )
    pre_tokens = split_before_spaces(prefixed)
    # Merging a few thousand pre-tokens at a time keeps each round's arrays in the CPU cache.
    chunks = (
        pre_tokens.distinct[start : start + 8192]
        for start in range(0, len(pre_tokens.distinct), 8192)
    )
    counts = np.concatenate([_count_pre_tokens(table, chunk) for chunk in chunks])
    return segment_sums(counts[pre_tokens.codes], pre_tokens.borders) * (
        np.diff(get_utf8_buffers(texts)[1]) > 0
    )


def _count_pre_tokens(table: MergeTable, pre_tokens: pa.LargeStringArray) -> np.ndarray:
    joined = get_utf8_buffers(pre_tokens)[0].tobytes().decode().replace(" ", SPACE_MARK)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = table.characters[code_points]
    lengths = pc.utf8_length(pre_tokens).to_numpy()
    offsets = lengths_to_offsets(lengths)

    # An out-of-vocabulary character never merges and falls back to one token per UTF-8 byte.
    extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") * (
        symbols < 0
    )
    counts = segment_sums(extra_bytes, offsets)
    is_short = lengths <= MAX_VECTORIZED_SYMBOLS
    counts[is_short] += _merge_vectorized(
        table, symbols[np.repeat(is_short, lengths)], lengths[is_short]
    )
    for i in np.flatnonzero(~is_short):
        counts[i] += _merge_by_heap(table, symbols[offsets[i] : offsets[i + 1]])
    return counts


def _merge_vectorized(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the number of symbols left after merging each of the sequences concatenated in ``symbols``."""
    counts = lengths.copy()
    active = np.arange(len(lengths))
    while len(active):
        ends = np.cumsum(lengths)
        pair_indices = table.find(symbols, np.roll(symbols, -1))
        pair_indices[ends - 1] = -1
        # Packing the position into the low bits makes the minimum the leftmost pair with the lowest rank.
        best = np.minimum.reduceat(
            table.ranks[pair_indices] << 32 | np.arange(len(symbols)), ends - lengths
        )
        has_merge = best >> 32 != _NO_MERGE
        positions = best[has_merge] & 0xFFFFFFFF
        symbols[positions] = table.merged[pair_indices[positions]]

        keep_mask = np.repeat(has_merge, lengths)
        keep_mask[positions + 1] = False
        symbols = symbols[keep_mask]
        active = active[has_merge]
        lengths = lengths[has_merge] - 1
        counts[active] = lengths
    return counts


def _merge_by_heap(table: MergeTable, sequence: np.ndarray) -> int:
    """Return the number of symbols left after merging one long sequence, stored as a linked list."""
    size = len(sequence)
    symbols = [*sequence.tolist(), -1]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    pair_indices = [*table.find(sequence[:-1], sequence[1:]).tolist(), -1]
    heap = [
        int(table.ranks[pair_index]) << 32 | pos
        for pos, pair_index in enumerate(pair_indices)
        if pair_index >= 0
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if table.ranks[pair_indices[pos]] != rank:
            continue
        right, size = next_pos[pos], size - 1
        symbols[pos], pair_indices[right] = int(table.merged[pair_indices[pos]]), -1
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (pos, prev_pos[pos]) if pos else (pos,):
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            pair_indices[left] = (
                table.pairs.get_loc(pair) if pair in table.pairs else -1
            )
            if pair_indices[left] >= 0:
                heapq.heappush(heap, int(table.ranks[pair_indices[left]]) << 32 | left)
    return size
