"""Aggregate one collection and upsert the results into another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json_values import json_string
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.partitioning import materialize_range_blocks
from gleanery.plans.documents.commands import group_documents
from gleanery.plans.documents.inserts import assign_doc_numbers
from gleanery.plans.documents.store import (
    filter_collection_rows,
    fields_to_json,
    get_collection_documents,
    parse_non_id_fields,
    parse_documents,
)
from gleanery.sources.files import require_disjoint_paths
from gleanery.sources.tables import DOC_STORE


def merge_aggregate(
    spark: SparkSession,
    store_path: str,
    database: str,
    source: str,
    group_field: str,
    mean_field: str,
    target: str,
    new_store_path: str,
    count_as: str = "count",
    mean_as: str = "mean",
) -> DataFrame:
    """Upsert the count and mean of each group in the ``source`` collection into the ``target`` collection.

    Group keys are the string values of ``group_field``. Each is the id of a ``target`` document, which is inserted
    if absent. Rows that are not JSON objects are left unchanged. The whole store is written to the new directory
    ``new_store_path``, so a failed run leaves the original intact. Returns the target documents with the action
    taken on each.
    """
    require_disjoint_paths(spark, store_path, new_store_path)
    store = DOC_STORE.read(spark, store_path)
    source_docs = get_collection_documents(store, database, source)
    aggregates = group_documents(
        source_docs,
        group_field,
        mean_field,
        mean_field,
        unwind=False,
        key_type="string",
    )
    aggregates = aggregates.select(
        json_string("value").alias("doc_id"), "n_entries", "mean"
    )
    target_docs = parse_documents(filter_collection_rows(store, database, target))
    target_docs = target_docs.selectExpr(
        "doc_no", "doc_id", "doc_json", "doc IS NOT NULL AS is_readable"
    )
    joined = target_docs.join(aggregates, "doc_id", "full")

    action = F.expr(
        """CASE WHEN is_readable IS NULL THEN 'inserted'
                            WHEN is_readable THEN if(n_entries IS NULL, 'kept', 'updated') END"""
    )
    old_fields = parse_non_id_fields(F.expr("if(is_readable, doc_json, '{}')"))
    new_fields = F.create_map(
        F.lit(count_as),
        F.expr("n_entries::variant"),
        F.lit(mean_as),
        F.expr("mean::variant"),
    )
    merged_fields = F.map_concat(
        F.map_filter(old_fields, lambda name, _: ~name.isin(count_as, mean_as)),
        new_fields,
    )
    joined = with_columns_no_pushdown(
        joined,
        {
            "action": action,
            "fields": F.when(F.isnull("n_entries"), old_fields).otherwise(
                merged_fields
            ),
        },
    )
    results = joined.withColumns(
        {"n_fields": F.size("fields"), "new_json": fields_to_json("fields")}
    ).drop("fields")
    results = materialize_range_blocks(results, ["doc_id"], "merged")

    is_new = F.col("action").eqNullSafe("inserted")
    target_rows = results.filter(~is_new).unionByName(
        assign_doc_numbers(results.filter(is_new), ["doc_id"], store)
    )
    doc_json = F.expr("if(action IN ('inserted', 'updated'), new_json, doc_json)")
    target_rows = target_rows.withColumns(
        {"db_name": F.lit(database), "coll_name": F.lit(target), "doc_json": doc_json}
    )
    other_collections = store.filter(
        ~(store.db_name.eqNullSafe(database) & store.coll_name.eqNullSafe(target))
    )
    other_collections.union(target_rows.select(*store.columns)).write.parquet(
        new_store_path
    )

    report = results.filter("action IS NOT NULL").select(
        "doc_id", "action", "n_entries", "mean", "n_fields", "new_json"
    )
    return report.toDF("doc_id", "action", count_as, mean_as, "n_fields", "doc_json")
