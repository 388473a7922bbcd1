"""Lenient HTML parser, called once per row by ``functions.html``.

Spark's ``xpath`` requires well-formed XML, which scraped pages are not. A single regular expression
tokenizes the page several times faster than ``html.parser``. No DOM tree is built: an element is
identified by the token index of its start tag.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from html import unescape
from html.entities import html5
from itertools import chain, zip_longest
from typing import NamedTuple

# Void elements have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP_RE = re.compile(
    r"""<(?:
        (?P<tag> (?=[Ss]) (?P<code>(?i:script|style)) (?=[\s/>]) | /?+[A-Za-z][^\s/>]*+ )
        (?P<attributes> [^>=]*+ (?: =\s*+ (?:"[^"]*+"|'[^']*+')?+ [^>=]*+ )*+ ) >?+
        (?: (?<!/>) (?(code) .*? (?=</(?i:(?P=code))[\s>]|\Z)         # code is neither markup nor text
                           | (?P<leaf>[^<]*+) </(?!/)(?P=tag)> ) )?+  # an element of plain text is taken whole
      | !--.*?(?:--\s*>|\Z)                                           # a comment
      | [!?/][^>]*+>?                                                 # a doctype or the like
    )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_TRAILING_UNQUOTED_VALUE_RE = re.compile(r"""=\s*+[^\s"']++\Z""", re.ASCII)
_NAMED_ENTITY_RE = re.compile("&([A-Za-z][A-Za-z0-9]*+[;=]?)")

ROOT_ELEMENT = -1


class Selector(NamedTuple):
    """Matches elements by tag (any tag if None) and, optionally, by attribute presence or value.

    ``equals`` matches the entire value; ``has_word`` matches one whitespace-separated token, as in a class list.
    """

    tag: str | None
    attribute: str | None = None
    equals: str | None = None
    has_word: str | None = None


class Page:
    """A tokenized HTML page. Unclosed elements end with their parent; unmatched end tags are ignored.

    Start and end tags are paired lazily, when an extractor first needs the element hierarchy. Page-wide attribute
    searches do not need it, nor does reading an element's attributes or the text of a leaf element.
    """

    def __init__(self, html: str):
        # Each match yields five entries: the preceding text and the four capture groups.
        parts = _MARKUP_RE.split(html)
        self._tags = parts[1::5]
        self._attributes = parts[3::5]
        self._leaves = parts[4::5]
        self._texts = parts[0::5]
        self._ends = self._by_tag = None

    def _pair_tags(self) -> None:
        tags = self._tags
        # End index of each element. The extra final entry is for the root element.
        self._ends = ends = [*range(len(tags)), len(tags)]
        self._by_tag = by_tag = defaultdict(list)
        open_tags, open_elements = [], []
        for position, (tag, leaf) in enumerate(zip(tags, self._leaves)):
            if leaf is not None:
                tag = tag.lower()
                by_tag[tag].append(position)
                if tag in _VOID_TAGS:
                    self._leaves[position], self._texts[position + 1] = (
                        "",
                        leaf + self._texts[position + 1],
                    )
            elif tag is None:
                continue
            elif tag[0] != "/":
                tag = tag.lower()
                raw_attrs = self._attributes[position]
                by_tag[tag].append(position)
                if tag not in _VOID_TAGS and (
                    raw_attrs[-1:] != "/"
                    or _TRAILING_UNQUOTED_VALUE_RE.search(raw_attrs)
                ):
                    ends[position] = len(tags)
                    open_tags.append(tag)
                    open_elements.append(position)
            elif (tag := tag[1:].lower()) in reversed(open_tags):
                ends[open_elements.pop()] = position
                while open_tags.pop() != tag:
                    ends[open_elements.pop()] = position

    def find(
        self, selector: Selector, parent: int, not_inside: Sequence[str] = ()
    ) -> list[int]:
        """Return matching descendants of ``parent`` in document order, excluding those in a ``not_inside`` tag."""
        tag, attribute, equals, has_word = selector
        if attribute is None:
            return self._below(parent, tag, not_inside)
        # Prefilter: only parse attributes that contain the target text, or an entity that could encode it.
        target = equals or has_word or ""
        raw_attrs = self._attributes
        tags = self._tags
        if parent == ROOT_ELEMENT and not not_inside:
            candidates = [
                i
                for i, text in enumerate(raw_attrs)
                if text and (target in text or "&" in text)
            ]
            candidates = [
                i
                for i in candidates
                if tags[i][0] != "/" and (not tag or tags[i].lower() == tag)
            ]
        else:
            candidates = [
                i
                for i in self._below(parent, tag, not_inside)
                if target in raw_attrs[i] or "&" in raw_attrs[i]
            ]
        values = ((i, self.attribute(i, attribute)) for i in candidates)
        if has_word is not None:
            return [i for i, value in values if value and has_word in value.split()]
        return [
            i for i, value in values if value is not None and equals in (None, value)
        ]

    def _below(
        self, parent: int, tag: str | None, not_inside: Sequence[str] = ()
    ) -> list[int]:
        if self._ends is None:
            self._pair_tags()
        matches = (
            self._by_tag[tag]
            if tag
            else sorted(i for positions in self._by_tag.values() for i in positions)
        )
        matches = matches[
            bisect_left(matches, parent + 1) : bisect_left(matches, self._ends[parent])
        ]
        for excluded_tag in not_inside:
            for excluded in self._below(parent, excluded_tag):
                del matches[
                    bisect_left(matches, excluded + 1) : bisect_left(
                        matches, self._ends[excluded]
                    )
                ]
        return matches

    def text(self, element: int) -> str:
        """Return all text inside the element, with entities decoded and whitespace preserved."""
        if self._ends is None and (
            self._leaves[element] is None or self._tags[element].lower() in _VOID_TAGS
        ):
            self._pair_tags()
        if (leaf := self._leaves[element]) is not None:
            return _decode_entities(leaf)
        start, end = element + 1, self._ends[element]
        fragments = chain.from_iterable(
            zip_longest(self._texts[start : end + 1], self._leaves[start:end])
        )
        return "".join(map(_decode_entities, filter(None, fragments)))

    def attribute(self, element: int, name: str) -> str | None:
        """Return the attribute value with entities decoded, or None if the attribute is missing."""
        for raw_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(
            self._attributes[element]
        ):
            if raw_name.lower() == name:
                value = double_quoted or single_quoted or unquoted
                return (
                    _decode_entities(_NAMED_ENTITY_RE.sub(_escape_non_entity, value))
                    if "&" in value
                    else value
                )
        return None


def _escape_non_entity(match: re.Match) -> str:
    """Escape ``&`` unless it starts a complete entity name, so attributes preserve ``&region=`` as in browsers."""
    return match[0] if match[1] in html5 else f"&amp;{match[1]}"


def _decode_entities(text: str) -> str:
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        # Python rejects numeric character references with thousands of digits. One bad page must not fail the job.
        return text
