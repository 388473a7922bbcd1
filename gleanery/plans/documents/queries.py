"""Document commands and queries that run on the tables in a data directory.

Commands write to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gleanery.functions.json_values import json_number, json_string, json_type
from gleanery.plans.documents import companies, films, inserts, merges, profile
from gleanery.plans.documents.store import (
    get_collection_documents,
    filter_valid_documents,
)
from gleanery.plans.movies.crawl import load_crawled_documents
from gleanery.sources.files import append_parquet
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import DOC_INSERTS, DOC_STORE, MOVIES, WEB_PAGES


def _load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_collection_documents(
        DOC_STORE.load(spark, data_dir), "directory", "companies"
    )


def _copy_store(spark: SparkSession, data_dir: str) -> str:
    store_path = f"{new_scratch_path(spark, 'documents')}/store"
    append_parquet(DOC_STORE.load(spark, data_dir), store_path)
    return store_path


def document_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending insert commands to a copy of the store and return the receipts."""
    store_path = _copy_store(spark, data_dir)
    return inserts.insert_documents(
        spark, DOC_INSERTS.path_in(data_dir), store_path, f"{store_path}.rejected"
    )


def document_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending insert commands to a copy of the store and look up the document stored under each id."""
    store_path = _copy_store(spark, data_dir)
    receipts = inserts.insert_documents(
        spark, DOC_INSERTS.path_in(data_dir), store_path, f"{store_path}.rejected"
    )
    return inserts.lookup_stored_documents(receipts, DOC_STORE.read(spark, store_path))


def document_aggregate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert review counts and mean star ratings into the catalog films and return the films."""
    store_path = DOC_STORE.path_in(data_dir)
    output_path = new_scratch_path(spark, "merged-store")
    aliases = {"count_as": "n_reviews", "mean_as": "mean_stars"}
    return merges.merge_aggregate(
        spark,
        store_path,
        "catalog",
        "reviews",
        "film",
        "stars",
        "films",
        output_path,
        **aliases,
    )


def document_find_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active companies that raised at least a million in a single stage a or b round."""
    return companies.filter_well_funded(
        _load_companies(spark, data_dir), stages=["a", "b"], min_amount=1_000_000
    )


def document_unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per funding entry of each company."""
    return companies.unwind_funding(_load_companies(spark, data_dir))


def document_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and indirect parents of each company."""
    return companies.find_ancestors(_load_companies(spark, data_dir))


def document_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the catalog films to a fixed schema."""
    return films.normalize_films(
        get_collection_documents(DOC_STORE.load(spark, data_dir), "catalog", "films")
    )


def collection_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog film with an array of its reviews."""
    store = DOC_STORE.load(spark, data_dir)
    return films.join_films_with_reviews(
        get_collection_documents(store, "catalog", "films"),
        get_collection_documents(store, "catalog", "reviews"),
    )


def collection_lookup_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog film with its reviews split into chunks, keeping row size bounded."""
    store = DOC_STORE.load(spark, data_dir)
    chunks = films.chunk_reviews(
        get_collection_documents(store, "catalog", "films"),
        get_collection_documents(store, "catalog", "reviews"),
    )
    return chunks.drop("doc_no")


def collection_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the movie collection with the catalog and archive films."""
    film_rows = DOC_STORE.load(spark, data_dir).filter(
        "db_name IN ('catalog', 'archive') AND coll_name = 'films'"
    )
    return films.union_movies_and_films(
        MOVIES.load(spark, data_dir), filter_valid_documents(film_rows)
    )


def collection_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged schema of every collection."""
    return profile.profile_fields(
        filter_valid_documents(DOC_STORE.load(spark, data_dir))
    )


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 documents from each collection, for spot checks."""
    return profile.sample_per_collection(
        filter_valid_documents(DOC_STORE.load(spark, data_dir))
    )
