"""Native expressions over documents that several operators share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def text_or_empty() -> Column:
    """The ``text`` column, empty where it is null."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column, word: str = WORD_PATTERN) -> Column:
    """The array of a text's words."""
    return F.regexp_extract_all(text, F.lit(word), 0)


def row_key() -> Column:
    """A join key that tells documents apart even where their ids repeat or are null."""
    # With the very type that it has once stored, a join adds no cast, and later steps can reuse its shuffle.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def nest_columns(rows: DataFrame, **working: Column) -> DataFrame:
    """The caller's columns in one struct ``row`` beside the ``working`` columns, so that no names can clash."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working.items()),
    )


def unnest_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """The columns that :func:`boxed` has put away, with the ``results`` in place of namesakes or after them."""
    own = {
        name: (
            results.pop(name.lower()) if name.lower() in results else F.col("row")[name]
        )
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(column.alias(name) for name, column in (own | results).items())
    )
