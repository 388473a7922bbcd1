"""Parse CSV file contents stored in a string column.

Spark's CSV source applies one schema to all files and pads ragged records. This parser preserves each
file's header and field counts, which are needed to validate a file before loading it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import ColumnOrName

_QUOTED_PART_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PART_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?![\r\n]|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def csv_records(text: ColumnOrName) -> Column:
    """Parse RFC 4180 text into records, including the header. Each record is an array of unquoted fields.

    Lines end in LF or CRLF, and empty lines are skipped.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0), _split_fields
    )


def _split_fields(record: Column) -> Column:
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf"(?s)\A(?:{_QUOTED_PART_PATTERN})?+(.*)", group)
        for group in (1, 2)
    )
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
