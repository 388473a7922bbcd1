"""Detect and mask personally identifiable information (PII).

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower
their scores. Each document is processed without a shuffle, in time linear in its length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import map_texts
from gleanery.llm.columns import nest_columns, unnest_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CUE_BONUS = 0.35
DOUBT_PENALTY = 0.2

# Context words that indicate a PII type, and negative ones that suggest a non-personal identifier.
CARD_CONTEXT_WORDS = "amex card credit debit mastercard visa"
IP_CONTEXT_WORDS = "address client host ip"
PHONE_CONTEXT_WORDS = "call fax mobile phone tel"
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order release serial sku tracking version".split()
)

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_RUN_PATTERN = "[0-9](?:[ -]?[0-9])++"
_INTERNATIONAL_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# Every supported PII type contains at least one of these characters.
_PII_PREFILTER_RE = re.compile("[0-9@:]")

# Yields the (start, end) offsets of each candidate in a text.
CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """A detector for one PII type. If ``score`` is below ``MIN_SCORE``, a match needs a word from ``cues`` nearby."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    cues: str


def _make_regex_finder(pattern: str) -> CandidateFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost email spans by scanning outwards from each @; a single regex would be quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _make_embedded_number_finder(
    number_pattern: str, run_pattern: str, is_valid: Callable[[str], bool]
) -> CandidateFinder:
    """Build a finder for ``number_pattern`` within runs that fail validation, e.g. a card number plus expiry date."""
    number_re = re.compile(f"(?<![0-9]){number_pattern}(?![0-9])")
    run_re = re.compile(run_pattern)
    return lambda text: (
        match.span()
        for run in run_re.finditer(text)
        if not is_valid(run[0])
        for match in number_re.finditer(text, *run.span())
    )


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def is_card_number(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def is_iban(found: str) -> bool:
    """Return whether the match has a valid IBAN length and passes the mod-97 check."""
    compact = found.replace(" ", "")
    rotated = compact[4:] + compact[:4]
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    )


def _is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return len(re.findall("[^:]+", found)) >= 3


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(found: str) -> bool:
    return len(set(found)) >= 10 and len(re.findall("[0-9][A-Za-z]", found)) >= 2


# The first four types have base scores high enough that negative context cannot push them below MIN_SCORE.
RECOGNIZERS = (
    Recognizer("email", _find_email_addresses, bool, 0.9, "contact email mail mailto"),
    Recognizer(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.75,
        IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _make_regex_finder(_DIGIT_RUN_PATTERN),
        is_card_number,
        0.8,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _make_regex_finder(_INTERNATIONAL_PHONE_PATTERN),
        _is_phone,
        0.75,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjoined_card",
        _make_embedded_number_finder(
            "[3-6](?:[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{14,15})",
            _DIGIT_RUN_PATTERN,
            is_card_number,
        ),
        is_card_number,
        0.6,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjoined_phone",
        _make_embedded_number_finder(
            r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
            _INTERNATIONAL_PHONE_PATTERN,
            _is_phone,
        ),
        _is_phone,
        0.6,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _make_regex_finder(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?\b"
        ),
        is_iban,
        0.85,
        "account bank iban transfer",
    ),
    Recognizer(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        _is_phone,
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.55,
        "security social ssn",
    ),
    Recognizer(
        "credential",
        _make_regex_finder(r"(?<![\w-])[A-Za-z0-9_-]{20,}+"),
        _looks_random,
        0.3,
        "apikey bearer key password secret token",
    ),
)


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, ordered by type as in ``RECOGNIZERS`` and then by start offset."""
    if not _PII_PREFILTER_RE.search(text):
        return []
    spans = (
        Span(
            recognizer.kind, start, end, _score_candidate(recognizer, text, start, end)
        )
        for recognizer in RECOGNIZERS
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    )
    return [span for span in spans if span.score >= min_score]


def _score_candidate(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    has_positive_cue = not words.isdisjoint(recognizer.cues.split())
    has_negative_cue = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            recognizer.score
            + CUE_BONUS * has_positive_cue
            - DOUBT_PENALTY * has_negative_cue,
            1.0,
        ),
        2,
    )


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Return the text with its spans replaced by placeholders, or ``None`` if there are no spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``spans``: an array of (``kind``, ``start``, ``end``, ``score``), empty for null or empty text.

    Spans of the same type are the leftmost non-overlapping matches; spans of different types may overlap.
    A candidate that fails validation is dropped, and its recognizer does not retry substrings of it.
    """
    spans = map_texts(
        lambda texts: [find_pii_spans(text, min_score) for text in texts.to_pylist()],
        pa.list_(_SPAN_TYPE),
    )
    return docs.withColumn("spans", spans)


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``; null text stays null.

    Overlapping spans are merged into one placeholder, named after the earliest span, with ties going to the longest.
    If an ``n_chars`` column exists, it is recomputed for the modified texts.
    """

    def mask_batch(texts: pa.Array) -> list[str | None]:
        return [
            _mask_spans(text, find_pii_spans(text, min_score))
            for text in texts.to_pylist()
        ]

    updates = {"text": F.coalesce("masked", "row.text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length("masked").cast(docs.schema["n_chars"].dataType), "row.n_chars"
        )
    return unnest_columns(
        nest_columns(docs, masked=map_texts(mask_batch, pa.string())), **updates
    )
