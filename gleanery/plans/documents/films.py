"""Queries over film documents and their reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.json_values import (
    json_array,
    json_long,
    json_number,
    json_string,
)
from gleanery.functions.numbers import floor_to_decade, plain_double
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.joins import salted_join
from gleanery.operators.partitioning import is_hot_key
from gleanery.operators.sequences import with_running_total
from gleanery.sources.scratch import materialize


def normalize_films(films: DataFrame) -> DataFrame:
    """Normalize loosely typed film documents to a fixed schema. Values of the wrong type become null."""
    origin = F.struct(
        json_string("doc", "details", "country").alias("country"),
        json_number("doc", "details", "gross").alias("gross"),
    )
    fields = {
        "title": json_string("doc", "name"),
        "decade": floor_to_decade(json_number("doc", "release_year")),
        "duration_hours": json_number("doc", "duration_in_min") / 60,
        "score": F.coalesce(
            json_number("doc", "rating"), plain_double(json_string("doc", "rating"))
        ),
        "n_tags": F.array_size(json_array("doc", "tags")),
        "origin": origin,
    }
    return films.withColumns(fields).select("doc_id", *fields)


def chunk_reviews(
    films: DataFrame, reviews: DataFrame, reviews_per_part: int = 256
) -> DataFrame:
    """Split each film's reviews, in storage order, into chunks of ``reviews_per_part``, numbered by ``part_no``.

    Only the last chunk may be smaller. A film without reviews keeps one row with a null ``part_no``.
    The chunks of a single film are distributed across tasks.
    """
    fields = {
        "doc_id": json_string("doc", "film"),
        "stars": json_number("doc", "stars"),
    }
    ratings = (
        with_columns_no_pushdown(reviews, fields)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_no", *fields, "1 AS one")
    )
    ratings = materialize(ratings, "reviews")
    chunks = (
        with_running_total(
            ratings, ["doc_id"], ["doc_no"], F.shiftright("doc_no", 20), "one"
        )
        .groupBy(
            "doc_id", F.expr(f"(running_total - 1) DIV {reviews_per_part} AS part_no")
        )
        .agg(F.expr("sort_array(collect_list((doc_no, stars))) AS reviews"))
    )
    titles = materialize(
        films.select("doc_id", "doc_no", json_string("doc", "name").alias("title")),
        "titles",
    )
    reviewed = salted_join(
        chunks, titles, ["doc_id"], ["part_no"], is_hot=is_hot_key(ratings, ["doc_id"])
    )
    unreviewed = titles.join(ratings.select("doc_id").distinct(), "doc_id", "left_anti")
    return unreviewed.unionByName(reviewed, allowMissingColumns=True)


def join_films_with_reviews(films: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each film with an array of all its reviews in storage order, empty if it has none.

    Chunks are sorted and collected in parallel, so the final task for a film only concatenates them. The
    array must still fit in one row; if it might not, use ``chunk_reviews`` directly.
    """
    chunks_by_film = chunk_reviews(films, reviews, reviews_per_part=4096).groupBy(
        "doc_id", "doc_no", "title"
    )
    film_reviews = chunks_by_film.agg(
        F.expr("flatten(sort_array(collect_list(reviews))) AS reviews")
    )
    return film_reviews.selectExpr(
        "doc_id", "title", "bigint(size(reviews)) AS n_reviews", "reviews"
    )


def union_movies_and_films(movies: DataFrame, films: DataFrame) -> DataFrame:
    """Union the typed movies table and the film documents by column name, keeping duplicates."""
    typed_movies = movies.selectExpr(
        "'movies' AS origin",
        "movie_id AS record_no",
        "movie_name",
        "release_year",
        "vote_count",
        "list_name",
    )
    fields = {
        "origin": F.concat_ws(".", "db_name", "coll_name"),
        "record_no": F.col("doc_no"),
        "movie_name": json_string("doc", "name"),
        "release_year": json_long("doc", "release_year"),
        "vote_count": json_long("doc", "vote_count"),
        "country": json_string("doc", "details", "country"),
    }
    return typed_movies.unionByName(
        films.withColumns(fields).select(*fields), allowMissingColumns=True
    )
