"""Movie jobs and reports that run on the tables in a data directory.

Jobs write to a new scratch directory and return the data they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gleanery.plans.movies import (
    MOVIE_FIELDS,
    crawl,
    exports,
    films,
    rating_model,
    statistics,
)
from gleanery.sources.files import append_parquet, collection_path, read_parquet
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import MOVIES, WEB_PAGES


def movie_cards_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed cards from all stored listing pages, flagging invalid cards with the field that failed."""
    return crawl.extract_movie_records(
        crawl.parse_listing_pages(WEB_PAGES.load(spark, data_dir))
    )


def movie_crawl_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cards from all reachable listing pages to a copy of the movie collection and return the copy."""
    root = new_scratch_path(spark, "movie-crawl")
    movies_path = collection_path(root, "catalog", "movies")
    append_parquet(MOVIES.load(spark, data_dir), movies_path)
    crawl.load_crawled_movies(
        spark, WEB_PAGES.path_in(data_dir), root, "catalog", "movies"
    )
    return read_parquet(spark, movies_path, crawl.COLLECTION_SCHEMA).select(
        "movie_id", "url", "card_no", *MOVIE_FIELDS
    )


def genre_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the movie collection by genre."""
    return statistics.summarize_by_genre(MOVIES.load(spark, data_dir))


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each duration bucket."""
    return statistics.count_by_bucket(
        MOVIES.load(spark, data_dir), "duration_in_min", [0, 60, 90, 120, 150, 180, 240]
    )


def vote_auto_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split vote counts into ten quantile buckets of roughly equal size."""
    return statistics.compute_vote_quantile_buckets(MOVIES.load(spark, data_dir))


def movie_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by facet value for faceted browsing."""
    return statistics.count_by_facet(MOVIES.load(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated films in each genre."""
    return films.get_top_films_per_genre(MOVIES.load(spark, data_dir))


def movie_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record for each film to a separate path and read the result back."""
    output_path = new_scratch_path(spark, "compacted-movies")
    exports.compact_movies(spark, MOVIES.path_in(data_dir), output_path)
    return spark.read.parquet(output_path)


def movie_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that entered, left or changed rank between loads of a list."""
    return films.compute_rank_changes(MOVIES.load(spark, data_dir))


def movies_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the movie collection as CSV and read it back."""
    output_path = new_scratch_path(spark, "movies-csv")
    exports.export_movies_csv(spark, MOVIES.path_in(data_dir), output_path)
    return exports.read_movies_csv(spark, output_path)


def movies_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the movie collection as JSON Lines and read the lines back."""
    output_path = new_scratch_path(spark, "movies-json")
    exports.export_movies_json(spark, MOVIES.path_in(data_dir), output_path)
    return exports.read_movies_json(spark, output_path)


def movie_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated films and for a holdout set of films from every fifth release year."""
    latest_films = films.get_latest_films(MOVIES.load(spark, data_dir))
    model_path = new_scratch_path(spark, "rating-model")
    return rating_model.predict_ratings(
        latest_films, F.expr("release_year % 5 = 0"), model_path
    ).predictions
