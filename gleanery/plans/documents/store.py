"""Filter and parse collections in the document store, which holds each document as a JSON string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import ColumnOrName
from gleanery.functions.json_text import shield_numbers, unshield_numbers
from gleanery.functions.json_values import json_object
from gleanery.operators.columns import with_columns_no_pushdown


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant column ``output_col``, which is null unless the input is exactly one JSON value.

    Duplicate object keys keep their last value. As a side effect, this enables the session setting that allows them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value and ignores trailing content. To detect it, wrap the text in an
    # array followed by its own hash: the hash is the second element only if the text is a single value.
    wrapped_json = F.expr(
        f"try_parse_json(concat('[', {input_col}, ',', xxhash64({input_col}), ']'))"
    )
    wrapped_df = df.withColumn(output_col, wrapped_json)
    is_single_value = (
        f"try_variant_get({output_col}, '$[1]', 'bigint') = xxhash64({input_col})"
    )
    return with_columns_no_pushdown(
        wrapped_df,
        {
            output_col: F.expr(
                f"if({is_single_value}, variant_get({output_col}, '$[0]'), NULL)"
            )
        },
    )


def parse_documents(store: DataFrame) -> DataFrame:
    """Add the parsed document as ``doc``, which is null if ``doc_json`` is not a valid JSON object."""
    with_object_text = store.withColumn(
        "object_text", F.when(F.col("doc_json").rlike(r"\A\s*+\{"), F.col("doc_json"))
    )
    return with_parsed_json(with_object_text, "object_text", "doc").drop("object_text")


def filter_valid_documents(store: DataFrame) -> DataFrame:
    """Return the rows that contain a valid JSON object, parsed as ``doc``."""
    return parse_documents(store).filter("doc IS NOT NULL")


def filter_collection_rows(
    store: DataFrame, database: str, collection: str
) -> DataFrame:
    """Return the raw rows of one collection. The filter is pushed down to the scan, so no other collection is parsed."""
    return store.filter((store.db_name == database) & (store.coll_name == collection))


def get_collection_documents(
    store: DataFrame, database: str, collection: str
) -> DataFrame:
    """Return the valid, parsed documents of one collection."""
    return filter_valid_documents(filter_collection_rows(store, database, collection))


def parse_non_id_fields(doc_json: ColumnOrName) -> Column:
    """Parse a valid document into a map without ``_id``, encoding numbers so ``fields_to_json`` restores them losslessly."""
    return F.map_filter(
        json_object(F.try_parse_json(shield_numbers(doc_json))),
        lambda name, _: name != "_id",
    )


def fields_to_json(fields: ColumnOrName) -> Column:
    """Serialize a map of fields to JSON, restoring any numbers encoded by ``shield_numbers``."""
    return unshield_numbers(F.to_json(fields))
