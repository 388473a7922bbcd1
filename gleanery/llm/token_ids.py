"""Encode documents as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gleanery.llm.batches import (
    lengths_to_offsets,
    split_before_spaces,
    get_utf8_buffers,
)

MAX_REMEMBERED_WORDS = 400_000
MAX_CACHE_BYTES = 16 << 20

# No byte-level token joins a letter to one of these, so splitting them off caches one word instead of several variants.
WORD_DELIMITERS = ".,;:!?\n"


class Encoder:
    """Encodes batches of texts without added special tokens, truncation or padding.

    A byte-level vocabulary encodes a word the same way in any context, so token ids are cached per word. The
    tokenizer is then called only on cache misses, which are a small fraction of the words in prose.
    """

    def __init__(self, vocabulary_json: str):
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(vocabulary_json))
        self._forget()

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                list(map(len, ids))
            )
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._forget()
        words = split_before_spaces(texts, WORD_DELIMITERS)
        cache_indices = (
            pc.index_in(words.distinct, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        self._learn(words.distinct.filter(is_new))
        ids = self._ids.take(cache_indices[words.codes])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.borders]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _learn(self, words: pa.LargeStringArray) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            [word_list[start : start + 256]] for start in range(0, len(word_list), 256)
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoded = (
            self._tokenizer.encode_batch_fast(batch, **options)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), get_utf8_buffers(words)[1]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(offsets, ids)]
        )


def _token_bytes(vocabulary: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the vocabulary is not plain byte-level BPE."""
    pre_tokenizer = vocabulary["pre_tokenizer"] or {}
    model = vocabulary["model"]
    added_tokens = vocabulary["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
    )
    modifies_text = vocabulary["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_word_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    strips_whitespace = any(
        token["lstrip"] or token["rstrip"] for token in added_tokens
    )
    spans_words = any(
        character in token["content"]
        for token in added_tokens
        for character in f" {WORD_DELIMITERS}"
    )
    if (
        not is_byte_level
        or modifies_text
        or has_word_affixes
        or strips_whitespace
        or spans_words
    ):
        return None
    if sum(len(token) == 1 for token in model["vocab"]) < 256:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
