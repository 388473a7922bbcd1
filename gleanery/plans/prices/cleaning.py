"""Validation, cleaning and auditing of staged price rows, whose eleven fields are all strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.clock import parse_date
from gleanery.functions.numbers import plain_double, plain_long
from gleanery.functions.text import MISSING_MARKERS
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.ranking import top_per_group
from gleanery.plans.prices import FEATURES, PRICE_FIELDS

_PARSERS = dict.fromkeys(PRICE_FIELDS, plain_double) | {
    "sn": plain_long,
    "trade_date": parse_date,
    "txns": plain_long,
}


def replace_missing_with_null(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every price field."""
    return df.withColumns(
        {
            name: F.expr(f"if({name} IN {MISSING_MARKERS}, NULL, {name})")
            for name in PRICE_FIELDS
        }
    )


def validate_rows(df: DataFrame, date_first: bool = False) -> DataFrame:
    """Add a ``typed`` struct of the parsed date and features, and a failure ``reason`` (null for valid rows).

    A row with a missing value is ``incomplete``, even if that field is not a feature. The date only labels
    the row, so it may be null. Any other reason names the first field that fails to parse. With
    ``date_first``, a malformed date takes precedence over ``incomplete``.
    """
    typed_fields = ("trade_date", *FEATURES)
    typed = F.struct(*(_PARSERS[name](name).alias(name) for name in typed_fields))
    checks = [
        f"WHEN {name} IS NOT NULL AND typed.{name} IS NULL THEN 'bad_{name}'"
        for name in typed_fields
    ]
    is_incomplete = " OR ".join(
        f"{name} IS NULL" for name in PRICE_FIELDS if name != "trade_date"
    )
    checks.insert(1 if date_first else 0, f"WHEN {is_incomplete} THEN 'incomplete'")
    reason = F.expr(f"CASE {' '.join(checks)} END")
    normalized_df = replace_missing_with_null(df)
    return with_columns_no_pushdown(normalized_df, {"typed": typed}).withColumn(
        "reason", reason
    )


def get_clean_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, with any passthrough columns followed by the typed date and features."""
    passthrough_cols = [
        name
        for name in validated_df.columns
        if name not in (*PRICE_FIELDS, "typed", "reason")
    ]
    return validated_df.filter("reason IS NULL").select(*passthrough_cols, "typed.*")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the malformed rows as strings with their rejection reason, excluding those marked ``incomplete``."""
    return validated_df.filter("reason != 'incomplete'").drop("typed")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the lowest ``row_id`` and counting the copies.

    Strings are compared exactly, and all missing values are treated as equal.
    """
    grouped = replace_missing_with_null(df).groupBy("symbol", *PRICE_FIELDS)
    deduplicated_df = grouped.agg(
        F.expr("min(row_id) AS row_id"), F.expr("count(*) AS n_copies")
    )
    return deduplicated_df.select("row_id", "symbol", *PRICE_FIELDS, "n_copies")


def audit_nulls(df: DataFrame) -> DataFrame:
    """Count missing and malformed values per symbol and field, aggregating before the unpivot."""
    count_exprs = [F.expr("count(*) AS n_rows")]
    for name, parse in _PARSERS.items():
        count_exprs += [
            F.expr(f"count({name}) AS {name}_given"),
            F.count(parse(name)).alias(f"{name}_valid"),
        ]
    totals_df = replace_missing_with_null(df).groupBy("symbol").agg(*count_exprs)
    stack_args = ", ".join(
        f"'{name}', n_rows - {name}_given, {name}_given - {name}_valid"
        for name in PRICE_FIELDS
    )
    return totals_df.selectExpr(
        "symbol",
        "n_rows",
        f"stack({len(PRICE_FIELDS)}, {stack_args}) AS (field_name, n_missing, n_malformed)",
        f"least({', '.join(f'{name}_given' for name in PRICE_FIELDS)}) < n_rows AS symbol_has_missing",
    ).select(
        "symbol",
        "field_name",
        "n_rows",
        "n_missing",
        "n_malformed",
        "symbol_has_missing",
    )


def get_first_rows_per_symbol(clean_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` clean rows per symbol in source order, with the symbol's clean row count."""
    counts_df = clean_df.groupBy("symbol").agg(F.expr("count(*) AS n_clean"))
    first_rows_df = top_per_group(clean_df, ["symbol"], ["row_id"], limit).join(
        counts_df, "symbol"
    )
    return first_rows_df.select("symbol", "place", "row_id", *FEATURES, "n_clean")
