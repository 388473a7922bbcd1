"""Compact the movie collection, or export it as CSV or JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.plans.movies import MOVIE_FIELDS
from gleanery.plans.movies.films import deduplicate_films
from gleanery.sources.files import (
    read_csv,
    overwrite_csv,
    overwrite_text,
    overwrite_parquet,
    require_disjoint_paths,
)
from gleanery.sources.tables import MOVIE_FIELDS_SCHEMA, MOVIES


def compact_movies(spark: SparkSession, movies_path: str, output_path: str) -> int:
    """Write the latest record for each film to a separate path and return the number of records."""
    require_disjoint_paths(spark, movies_path, output_path)
    return overwrite_parquet(
        deduplicate_films(MOVIES.read(spark, movies_path)), output_path
    )


def export_movies_csv(spark: SparkSession, movies_path: str, output_path: str) -> int:
    """Export the movie collection as RFC 4180 CSV and return the number of rows."""
    require_disjoint_paths(spark, movies_path, output_path)
    return overwrite_csv(
        MOVIES.read(spark, movies_path).select("movie_id", *MOVIE_FIELDS), output_path
    )


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export. Empty strings become null; all other values round-trip unchanged."""
    return read_csv(spark, path, f"movie_id bigint, {MOVIE_FIELDS_SCHEMA}")


def movie_to_json(*leading_exprs: str) -> Column:
    """Serialize a movie to JSON with its document field names, omitting nulls. The SQL ``leading_exprs`` come first."""
    aliases = {"list_rank": "rank", "movie_name": "name"}
    fields_sql = ", ".join(
        [
            *leading_exprs,
            *(f"{name} AS {aliases.get(name, name)}" for name in MOVIE_FIELDS),
        ]
    )
    return F.to_json(F.expr(f"({fields_sql})"), {"ignoreNullFields": "true"})


def export_movies_json(spark: SparkSession, movies_path: str, output_path: str) -> int:
    """Export the movie collection as JSON Lines and return the number of documents."""
    require_disjoint_paths(spark, movies_path, output_path)
    return overwrite_text(
        MOVIES.read(spark, movies_path).select(
            movie_to_json("string(movie_id) AS _id")
        ),
        output_path,
    )


def read_movies_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export, returning each line as ``doc_json`` with its ``movie_id``."""
    return spark.read.text(path).selectExpr(
        "bigint(get_json_object(value, '$._id')) AS movie_id", "value AS doc_json"
    )
