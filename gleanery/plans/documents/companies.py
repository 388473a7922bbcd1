"""Queries over company documents, including nested funding rounds and parent hierarchies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.json_values import (
    json_array,
    json_field,
    json_number,
    json_string,
)
from gleanery.operators.chains import traverse_chains
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.sources.scratch import materialize


def _parse_funding_entry(entry: Column) -> Column:
    return F.struct(
        json_string(entry, "stage").alias("stage"),
        json_number(entry, "amount").alias("amount"),
    )


def unwind_funding(companies: DataFrame) -> DataFrame:
    """Explode funding rounds into one row each. A company with no rounds keeps one row with a null ``pos``."""
    entries = companies.select(
        "doc_id",
        json_string("doc", "name").alias("company_name"),
        F.posexplode_outer(json_array("doc", "rounds")),
    )
    return entries.withColumn("funding", _parse_funding_entry(entries.col)).select(
        "doc_id", "pos", "company_name", "funding.*"
    )


def filter_well_funded(
    companies: DataFrame, stages: Sequence[str], min_amount: float
) -> DataFrame:
    """Return the companies that raised at least ``min_amount`` in a single round in one of ``stages``.

    Companies must also have at least one tag, a country and no ``closed`` field.
    """

    def is_matching_round(funding: Column) -> Column:
        return funding["stage"].isin(*stages) & (funding["amount"] >= min_amount)

    active = companies.filter(
        F.isnull(json_field("doc", "closed"))
        & (F.array_size(json_array("doc", "tags")) > 0)
    )
    fields = {
        "company_name": json_string("doc", "name"),
        "country": json_string("doc", "location", "country"),
        "matching": F.filter(
            F.transform(json_array("doc", "rounds"), _parse_funding_entry),
            is_matching_round,
        ),
    }
    matched = with_columns_no_pushdown(active, fields).filter(
        "country IS NOT NULL AND array_size(matching) > 0"
    )
    return matched.selectExpr(
        "doc_id",
        "company_name",
        "country",
        "size(matching) AS n_matching",
        "array_max(matching.amount) AS max_amount",
    )


def find_ancestors(documents: DataFrame, parent_field: str = "parent") -> DataFrame:
    """Return one row per document and ancestor, following ``parent_field`` to any depth. Terminates on cycles."""
    parent_refs = documents.select(
        F.expr("doc_id AS node"), json_string("doc", parent_field).alias("successor")
    )
    parent_refs = materialize(parent_refs, "parents")
    edges = parent_refs.join(
        parent_refs.selectExpr("node AS successor"), "successor", "left_semi"
    )
    ancestors = traverse_chains(
        edges.selectExpr("node AS origin", "node"), edges
    ).filter("hops > 0")
    return ancestors.join(edges, "node", "left").selectExpr(
        "origin AS doc_id",
        "node AS ancestor_id",
        "hops",
        "successor IS NULL AS is_root",
    )
