"""Bulk execution of insert-one and insert-many commands."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.clock import utc_now
from gleanery.functions.json_text import shield_numbers
from gleanery.functions.json_values import json_object, json_string
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.joins import salted_join
from gleanery.operators.keyed import get_first_per_key
from gleanery.operators.partitioning import materialize_range_blocks
from gleanery.operators.sequences import with_running_total
from gleanery.plans.documents import COLLECTION_KEYS
from gleanery.plans.documents.commands import with_json_line
from gleanery.plans.documents.store import (
    filter_collection_rows,
    fields_to_json,
    filter_valid_documents,
    with_parsed_json,
)
from gleanery.sources.files import (
    append_parquet,
    read_parquet,
    overwrite_parquet,
    require_disjoint_paths,
)
from gleanery.sources.scratch import cached
from gleanery.sources.tables import DOC_INSERTS, DOC_STORE

_log = logging.getLogger(__name__)

_COMMAND_ORDER_COLUMNS = ("issued_at", "command_id", "doc_pos")
RECEIPT_FIELDS = (
    "command_id",
    "doc_pos",
    *COLLECTION_KEYS,
    "given_id",
    "n_fields",
    "outcome",
    "doc_id",
)

# A 128-bit hash of the object's collection, command and position: unique, and deterministic across recomputation.
_GENERATED_ID_SQL = "left(sha2(to_json(struct(db_name, coll_name, string(issued_at), command_id, doc_pos)), 256), 32)"

_OUTCOME_SQL = """
    CASE WHEN doc_pos IS NULL THEN 'bad_payload'
         WHEN doc_id IS NULL THEN 'bad_id'
         WHEN given_id IS NOT NULL AND NOT is_new THEN 'duplicate_id'
         ELSE 'inserted' END
"""


def parse_insert_payloads(commands: DataFrame) -> DataFrame:
    """Explode payloads into one row per object, with a given or generated ``doc_id`` (null if ``_id`` is not a string).

    A payload must be a single object, or a non-empty array of objects for insert-many. An invalid payload
    yields one row with a null ``doc_pos``. Each object is reserialized with its fields sorted by name and
    its numeric literals preserved exactly.
    """
    objects_sql = """if(insert_many,
        try_variant_get(parsed, '$', 'array<map<string, variant>>'),
        array(try_variant_get(parsed, '$', 'map<string, variant>')))"""
    parsed = with_parsed_json(
        commands.withColumn("payload", shield_numbers("payload")), "payload", "parsed"
    )
    with_objects = with_columns_no_pushdown(parsed, {"objects": F.expr(objects_sql)})
    exploded = with_objects.selectExpr(
        "command_id",
        "issued_at",
        *COLLECTION_KEYS,
        "posexplode_outer(if(forall(objects, object -> object IS NOT NULL), objects, NULL)) AS (doc_pos, object)",
    )
    with_fields = exploded.withColumns(
        {
            "given_id": json_string(F.expr("object['_id']")),
            "fields": F.expr("map_filter(object, (name, value) -> name != '_id')"),
        }
    )
    return with_fields.withColumn("doc_json", fields_to_json("fields")).selectExpr(
        *_COMMAND_ORDER_COLUMNS,
        *COLLECTION_KEYS,
        "given_id",
        "array_size(map_keys(fields)) AS n_fields",
        f"if(NOT map_contains_key(object, '_id'), {_GENERATED_ID_SQL}, given_id) AS doc_id",
        "doc_json",
    )


def resolve_insert_outcomes(objects: DataFrame, store: DataFrame) -> DataFrame:
    """Add each object's ``outcome``, and set ``is_new`` on the first occurrence of each id not yet in the store.

    Objects are deduplicated by id and joined back by position, so a heavily repeated id does not cause
    skew. A generated id can only be in the store already if its command was run before.
    """
    doc_key = [*COLLECTION_KEYS, "doc_id"]
    first_per_id = (
        objects.filter("doc_id IS NOT NULL")
        .groupBy(*doc_key)
        .agg(F.min(F.struct(*_COMMAND_ORDER_COLUMNS)).alias("first"))
    )
    new_objects = first_per_id.join(store, doc_key, "left_anti").selectExpr(
        "first.command_id", "first.doc_pos", "true AS is_new"
    )
    flagged = objects.join(new_objects, ["command_id", "doc_pos"], "left").fillna(
        {"is_new": False}
    )
    inserted_id = F.expr("if(outcome = 'inserted', doc_id, NULL)")
    return flagged.withColumn("outcome", F.expr(_OUTCOME_SQL)).withColumn(
        "doc_id", inserted_id
    )


def apply_insert_commands(
    commands: DataFrame, store_path: str, collection: tuple[str, str] | None = None
) -> DataFrame:
    """Append the commands' valid objects to the store in issue order, and return every object with its outcome.

    Collections and the store itself are created on first insert. Idempotent: reapplying the same commands
    appends nothing. If all commands target one ``collection``, pass it to skip scanning other collections' ids.
    """
    spark = commands.sparkSession
    store = read_parquet(spark, store_path, DOC_STORE.schema)
    existing_docs = filter_collection_rows(store, *collection) if collection else store
    with cached(parse_insert_payloads(commands)) as objects:
        outcomes = materialize_range_blocks(
            resolve_insert_outcomes(objects, existing_docs),
            _COMMAND_ORDER_COLUMNS,
            "insert-receipts",
        )
    new_docs = assign_doc_numbers(
        outcomes.filter("is_new"), _COMMAND_ORDER_COLUMNS, store
    ).select(*store.columns)
    _log.info("Inserted %d documents", append_parquet(new_docs, store_path))
    return outcomes.drop("is_new", "block")


def assign_doc_numbers(
    documents: DataFrame, order_by: Sequence[str], store: DataFrame
) -> DataFrame:
    """Assign consecutive ``doc_no`` values, continuing from the store's maximum.

    ``documents`` must have been range-partitioned on ``order_by`` by ``materialize_range_blocks``.
    """
    last_doc_no = store.agg(F.coalesce(F.max("doc_no"), F.lit(-1))).scalar()
    numbered = with_running_total(
        documents.withColumn("one", F.lit(1)), [], order_by, F.col("block"), "one"
    )
    return numbered.withColumn("doc_no", last_doc_no + F.col("running_total")).drop(
        "one", "running_total", "total"
    )


def insert_documents(
    spark: SparkSession, commands_path: str, store_path: str, rejects_path: str
) -> DataFrame:
    """Apply a table of insert commands to the document store and return a receipt for each object."""
    require_disjoint_paths(spark, commands_path, store_path, rejects_path)
    outcomes = apply_insert_commands(DOC_INSERTS.read(spark, commands_path), store_path)
    n_rejected = overwrite_parquet(
        outcomes.filter("outcome != 'inserted'").drop("doc_id"), rejects_path
    )
    _log.info("%d payloads and objects were refused", n_rejected)
    return outcomes.select(*RECEIPT_FIELDS)


def insert_payload(
    spark: SparkSession,
    store_path: str,
    database: str,
    collection: str,
    payload: str,
    insert_many: bool = False,
) -> DataFrame:
    """Insert one JSON object, or an array of them, into a collection and return the receipts with the ids."""
    values = [
        F.lit(0).cast("bigint"),
        utc_now(),
        *map(F.lit, (database, collection, insert_many, payload)),
    ]
    command = (
        spark.range(1)
        .select(*values)
        .toDF("command_id", "issued_at", *COLLECTION_KEYS, "insert_many", "payload")
    )
    return (
        apply_insert_commands(command, store_path, (database, collection))
        .select(*RECEIPT_FIELDS)
        .drop("command_id")
    )


def lookup_stored_documents(receipts: DataFrame, store: DataFrame) -> DataFrame:
    """Join each inserted or duplicate-id receipt to the stored document with that id, or to nulls if it is malformed."""
    doc_key = [*COLLECTION_KEYS, "doc_id"]
    lookups = receipts.filter("outcome IN ('inserted', 'duplicate_id')").selectExpr(
        "command_id",
        "doc_pos",
        *COLLECTION_KEYS,
        "given_id",
        "coalesce(doc_id, given_id) AS doc_id",
        "outcome = 'inserted' AS is_inserted",
    )
    matched_rows = get_first_per_key(
        store.join(lookups.select(*doc_key).distinct(), doc_key, "left_semi"),
        doc_key,
        ["doc_no"],
    )
    field_names = F.sort_array(
        F.array_union(F.map_keys(json_object("doc")), F.array(F.lit("_id")))
    )
    matched_docs = with_json_line(filter_valid_documents(matched_rows)).select(
        *doc_key, field_names.alias("field_names"), F.col("line").alias("found_json")
    )
    # Salt the join to avoid skew: any number of objects may share one id.
    joined = salted_join(
        lookups, matched_docs, doc_key, spread_by=["command_id", "doc_pos"], how="left"
    )
    return joined.select(*lookups.columns, "field_names", "found_json")
