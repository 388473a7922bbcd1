"""Schema profiling and sampling for schemaless collections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.json_values import json_object, json_type
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.joins import salted_join
from gleanery.operators.ranking import top_per_group
from gleanery.plans.documents import COLLECTION_KEYS
from gleanery.sources.scratch import materialize

_FIELD_KEYS = (*COLLECTION_KEYS, "field_path", "json_type")


def profile_fields(documents: DataFrame, levels_per_pass: int = 3) -> DataFrame:
    """Count documents by collection, field path and JSON type. Arrays are not traversed.

    Documents are grouped by schema, and one representative per schema is flattened within its row,
    ``levels_per_pass`` levels at a time. Only more deeply nested schemas need another pass, so depth is
    unlimited and one pass is usually enough.
    """
    by_schema = documents.groupBy(*COLLECTION_KEYS, F.schema_of_variant("doc"))
    pending = by_schema.agg(
        F.expr("count(*) AS n_docs"), F.expr("any_value(doc) AS doc")
    ).selectExpr(
        *COLLECTION_KEYS,
        "n_docs",
        "array(struct(string(NULL) AS field_path, 'object' AS json_type)) AS seen",
        "array(struct(string(NULL) AS field_path, doc AS value)) AS unopened",
    )
    counts = None
    while True:
        for _ in range(levels_per_pass):
            pending = _flatten_one_level(pending)
        # A schema that is not yet fully flattened yields one row with a null path and type.
        paths = pending.selectExpr(
            "*", "inline_outer(if(size(unopened) = 0, array_distinct(seen), NULL))"
        )
        pass_counts = materialize(
            paths.groupBy(*_FIELD_KEYS).agg(F.expr("sum(n_docs) AS n_docs")),
            "field-counts",
        )
        counts = pass_counts if counts is None else counts.union(pass_counts)
        if pass_counts.filter("json_type IS NULL").isEmpty():
            break
        pending = materialize(pending.filter("size(unopened) > 0"), "deep-documents")

    root_counts = counts.filter("field_path IS NULL AND json_type = 'object'")
    collection_sizes = root_counts.groupBy(*COLLECTION_KEYS).agg(
        F.expr("sum(n_docs) AS collection_docs")
    )
    field_counts = salted_join(
        counts.filter("field_path IS NOT NULL"),
        collection_sizes,
        COLLECTION_KEYS,
        spread_by=["field_path"],
    )
    return field_counts.groupBy(*_FIELD_KEYS).agg(
        F.expr("sum(n_docs) AS n_docs"),
        F.expr("max(collection_docs) AS collection_docs"),
    )


def _flatten_one_level(documents: DataFrame) -> DataFrame:
    """Append the fields of the ``unopened`` objects to ``seen``, and replace ``unopened`` with their nested objects."""

    def get_child_fields(parent: Column) -> Column:
        return F.transform(
            F.map_entries(json_object(parent["value"])),
            lambda field: F.struct(
                F.concat_ws(".", parent["field_path"], field["key"]).alias(
                    "field_path"
                ),
                json_type(field["value"]).alias("json_type"),
                field["value"].alias("value"),
            ),
        )

    return with_columns_no_pushdown(
        documents, {"fields": F.flatten(F.transform("unopened", get_child_fields))}
    ).selectExpr(
        *COLLECTION_KEYS,
        "n_docs",
        "seen || transform(fields, f -> struct(f.field_path AS field_path, f.json_type AS json_type)) AS seen",
        "filter(fields, f -> f.json_type = 'object') AS unopened",
    )


def sample_per_collection(
    documents: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample each collection uniformly by taking the lowest hashes, so the result is independent of row order."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_no")
    sample = top_per_group(
        documents.drop("doc"), COLLECTION_KEYS, [sample_hash, "doc_no"], size
    )
    return sample.select("doc_no", *COLLECTION_KEYS, "doc_id", "doc_json")
