"""Plain-Python reference parsers for text, numbers and HTML. They share no code with the library under test."""

import json
import math
import re
from datetime import date, datetime, timedelta
from functools import cache
from html.parser import HTMLParser

from pandas._libs.parsers import STR_NA_VALUES


def number(text: str | None) -> float | None:
    text = (text or "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    return finite_or_none(float(text))


def whole(text: str | None) -> int | None:
    text = (text or "").strip()
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text, re.ASCII) and -(2**63) <= int(text) < 2**63
        else None
    )


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def is_missing(text: str | None) -> bool:
    return text is None or text in STR_NA_VALUES


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_json(text: str):
    """Parse a JSON string, returning None if it is invalid."""
    try:
        return json.loads(text)
    except ValueError:
        return None


def normalize_whitespace(text: str | None) -> str | None:
    return None if text is None else " ".join(text.split())


def local(instant: datetime) -> datetime:
    return instant + timedelta(hours=5, minutes=45)


class Element:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def all(self, tag=None, word=None, exact=None, **attributes) -> list["Element"]:
        """Return descendants matching the tag, class name (``word``), full class string (``exact``) and attributes."""
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                classes = child.attributes.get("class")
                if (
                    tag in (None, child.tag)
                    and exact in (None, classes)
                    and (word is None or word in (classes or "").split())
                    and attributes.items() <= child.attributes.items()
                ):
                    matches.append(child)
                matches += child.all(tag, word, exact, **attributes)
        return matches

    def first(self, *args, **kwargs) -> "Element | None":
        return next(iter(self.all(*args, **kwargs)), None)

    def text_of(self, *args, **kwargs) -> str | None:
        element = self.first(*args, **kwargs)
        return element and element.text

    def nearest(self, *tags) -> "Element | None":
        ancestor = self.parent
        while ancestor and ancestor.tag not in tags:
            ancestor = ancestor.parent
        return ancestor


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs, self.open)
        self.open.children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open = element

    def handle_endtag(self, tag):
        closed_element = self.open if self.open.tag == tag else self.open.nearest(tag)
        if closed_element:
            self.open = closed_element.parent

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)


@cache
def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
