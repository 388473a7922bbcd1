"""Strict numeric parsing for scraped text. Invalid input returns null and never raises.

A plain cast is both too lenient (it parses ``1d`` as 1.0) and too strict (it rejects a non-breaking
space), so the number is first extracted with a regular expression.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import ColumnOrName, as_column
from gleanery.functions.text import regexp_extract_or_null

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+){_PADDING_PATTERN}\z"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}([+-]?+[0-9]++){_PADDING_PATTERN}\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null."""
    # Modulo infinity leaves finite values unchanged and turns infinite ones into NaN. Unlike a
    # conditional, this evaluates an expensive argument only once.
    return F.nanvl(as_column(number) % math.inf, F.lit(None))


def plain_double(text: ColumnOrName) -> Column:
    """Parse a signed, finite double such as ``-1.25``. Text containing a comma returns null."""
    return finite_or_null(
        regexp_extract_or_null(text, _NUMBER_PATTERN, 1).try_cast("double")
    )


def grouped_double(text: ColumnOrName) -> Column:
    """Parse a double, ignoring comma separators in any position: ``1,23,456.5`` returns 123456.5."""
    return plain_double(F.replace(text, F.lit(",")))


def plain_long(text: ColumnOrName) -> Column:
    """Parse an optional sign and digits as a 64-bit integer; ``12.0`` returns null."""
    return regexp_extract_or_null(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_long_removing_literal(text: ColumnOrName, literal: str) -> Column:
    """Remove ``literal`` and parse the rest as a long: ``142 min`` without `` min`` returns 142."""
    return plain_long(F.replace(text, F.lit(literal)))


def grouped_long(text: ColumnOrName) -> Column:
    """Parse a long, ignoring comma separators in any position: ``1,234`` returns 1234."""
    return parse_long_removing_literal(text, ",")


def first_integer(text: ColumnOrName) -> Column:
    """Parse the first sequence of digits as a long: ``(II) (2019)`` returns 2019."""
    return regexp_extract_or_null(text, "[0-9]+").try_cast("bigint")


def integral_long(text: ColumnOrName) -> Column:
    """Parse a number in any notation whose value is a 64-bit integer: ``12``, ``12.0`` or ``1.2e1``."""
    number_text = regexp_extract_or_null(text, _NUMBER_PATTERN, 1)
    as_decimal = number_text.try_cast("decimal(38, 19)")
    # The decimal preserves full 64-bit precision; the double detects fractions too small for the decimal's scale.
    is_integral = (as_decimal % 1 == 0) & (number_text.try_cast("double") % 1 == 0)
    return F.coalesce(
        plain_long(text), F.when(is_integral, as_decimal.try_cast("bigint"))
    )


def floor_to_decade(year: ColumnOrName) -> Column:
    """Round the year down to a multiple of ten."""
    return F.try_subtract(year, F.pmod(year, F.lit(10))).try_cast("bigint")
