"""URL resolution and host and domain extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import ColumnOrName, as_column

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN_PATTERN = f"(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"
_URL_PARTS_PATTERN = rf"(?s)\A({_ORIGIN_PATTERN})([^?#]*+)(.*)"
_DOT_SEGMENT_PATTERN = rf"\A{_ORIGIN_PATTERN}(?=/)[^?#]*?/\.\.?(?:[/?#]|\z)"


def resolve_url(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base`` into an absolute URL, following RFC 3986.

    Only dot segments are normalized: case, repeated slashes and fragments are preserved. A link whose
    scheme differs from the base URL's is returned unchanged.
    """
    href = as_column(href)

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, rf"\A{pattern}", 0)

    prefix = (
        F.when(href.startswith("//"), extract_base_prefix(_SCHEME_PATTERN))
        .when(href.startswith("/"), extract_base_prefix(_ORIGIN_PATTERN))
        .when(href.startswith("?"), F.substring_index(strip_fragment(base), "?", 1))
        .when(href.startswith("#") | (href == ""), strip_fragment(base))
        .when(href.rlike(rf"\A{_SCHEME_PATTERN}"), "")
        .otherwise(
            F.concat(
                extract_base_prefix(f"{_ORIGIN_PATTERN}(?:[^?#]*(?=/))?"), F.lit("/")
            )
        )
    )
    # Wrap the URL in a single-element array to bind it to a lambda variable, so it is evaluated only once.
    url_array = F.array(F.concat(prefix, href))
    return F.get(
        F.transform(
            url_array,
            lambda url: _remove_dot_segments(url, extract_base_prefix(_SCHEME_PATTERN)),
        ),
        0,
    )


def _remove_dot_segments(url: Column, scheme: Column) -> Column:
    origin, path, suffix = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(r"/(?!\./)[^/]*+"), 0
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return F.when(segment == "/..", parent).otherwise(F.concat(acc, segment))

    resolved = F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), suffix)
    has_dot_segment = url.contains("/.") & url.rlike(_DOT_SEGMENT_PATTERN)
    return F.when(
        has_dot_segment & F.startswith(F.lower(url), F.lower(scheme)), resolved
    ).otherwise(url)


def strip_fragment(url: ColumnOrName) -> Column:
    """Remove the fragment from a URL, starting at the first ``#``."""
    return F.substring_index(url, "#", 1)


def is_web_url(url: ColumnOrName) -> Column:
    """Return whether the URL is crawlable, meaning it starts with ``http://`` or ``https://``."""
    return as_column(url).rlike(r"\Ahttps?://")


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercase host without the port, or an empty string if the URL has no ``://``."""
    return F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))


def bare_domain(text: ColumnOrName) -> Column:
    """Extract the lowercase domain from a URL, dropping the scheme, ``www.`` prefix and path."""
    return F.regexp_extract(F.lower(text), r"\A(?:https?://)?+(?:www\.)?+([^/]*)", 1)
