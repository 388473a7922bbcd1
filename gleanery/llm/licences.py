"""Detection of licence notices and SPDX identifier tags in documents.

An Aho-Corasick automaton matches all phrases in a single pass over a text's words, ignoring case, punctuation and
line breaks. The expression after each SPDX tag is then parsed. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from gleanery.llm.batches import map_texts
from gleanery.llm.licence_terms import DEFAULT_OPENNESS_SCORE, evaluate, openness

SPDX_TAG = "spdx license identifier"
MALFORMED_TAG_LABEL = "malformed-tag"

# Maps common licence notice phrases to their labels.
NOTICE_LABELS = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0": "cc0",
    "into the public domain": "public-domain",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
}

_NOTICE_TYPE = pa.struct(
    {"phrase": pa.string(), "label": pa.string(), "word": pa.int64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)

# Translation table for UTF-8 bytes: lower-cases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def scan_licences(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_LABELS
) -> DataFrame:
    """Add a ``licence`` struct column with the fields ``n_words``, ``notices``, ``labels`` and ``score``.

    ``notices`` holds a (``phrase``, ``label``, zero-based ``word`` index) entry for every match, including overlaps.
    ``labels`` holds the sorted, distinct labels of all notices and SPDX tags. ``score`` is the openness, from 0 to 1,
    of the most restrictive notice or tag, ignoring phrases nested in a longer match. It defaults to 0.5 when the
    terms are unknown, including for null or empty text.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(_join_padded_words(words), (phrase, label, len(words)))
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> list[dict]:
        return [
            _scan_text(automaton, text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return docs.withColumn("licence", map_texts(scan_batch, _SCAN_RESULT_TYPE))


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words match. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    notices = []
    tag_ends = []
    labels = set()
    scores = []
    max_end = 0
    matches = sorted(
        _iter_phrase_matches(automaton, _join_padded_words(words)),
        key=lambda match: (match[0], -match[1]),
    )
    for start, end, phrase, label in matches:
        if phrase == SPDX_TAG:
            tag_ends.append(end)
            continue
        notices.append((phrase, label, start))
        labels.add(label)
        if end > max_end:
            scores.append(openness(label))
            max_end = end
    for expression in _iter_spdx_expressions(text, tag_ends) if tag_ends else ():
        terms = evaluate(expression)
        labels |= terms.labels if terms else {MALFORMED_TAG_LABEL}
        scores.append(terms.openness if terms else DEFAULT_OPENNESS_SCORE)
    score = min(scores, default=DEFAULT_OPENNESS_SCORE)
    return {
        "n_words": len(words),
        "notices": notices,
        "labels": sorted(labels),
        "score": score,
    }


def _iter_phrase_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield the start word index, exclusive end word index, phrase and label of each match."""
    n_words = prev_end_pos = 0
    for end_pos, (phrase, label, length) in automaton.iter(padded_text):
        n_words = n_words + padded_text.count(" ", prev_end_pos, end_pos)
        prev_end_pos = end_pos
        yield n_words - length, n_words, phrase, label


def _iter_spdx_expressions(text: bytes, tag_ends: list[int]) -> Iterator[str]:
    """Yield the original text after each SPDX tag and its separator, up to the next tag."""
    words = re.finditer(rb"[^ ]+", text.translate(_NORMALIZATION_TABLE))
    n_consumed = 0
    spans = []
    for end in tag_ends:
        tag_words = list(
            islice(words, end - len(SPDX_TAG.split()) - n_consumed, end - n_consumed)
        )
        spans.append((tag_words[0].start(), tag_words[-1].end()))
        n_consumed = end
    for (_, start), (stop, _) in zip(spans, [*spans[1:], (len(text), None)]):
        yield text[start:stop].decode("latin-1").lstrip(" \t:=\"'")
