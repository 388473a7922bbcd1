"""SQL fragments shared by the DuckDB reference queries of several packages. Those queries run only in tests."""

from gleanery.functions.text import MISSING_MARKERS

_WHITESPACE_PATTERN = r"[\s\x{0B}\x{85}\p{Z}]"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, yielding null if invalid."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return finite_or_null(
        f"TRY_CAST(regexp_extract({strip_whitespace(expr)}, '{pattern}') AS DOUBLE)"
    )


def parse_bigint(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 64-bit integer, yielding null if invalid."""
    return (
        f"TRY_CAST(regexp_extract({strip_whitespace(expr)}, '^[+-]?[0-9]+$') AS BIGINT)"
    )


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a yyyy-MM-dd date, yielding null if invalid."""
    has_iso_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {has_iso_format} THEN TRY_CAST({expr} AS DATE) END"


def is_missing(expr: str) -> str:
    """Return a SQL predicate that is true if ``expr`` is null or a missing-value marker."""
    return f"(coalesce({expr}, '') IN {MISSING_MARKERS})"


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Render ``template`` once per name, replacing every ``@`` with the name, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)
