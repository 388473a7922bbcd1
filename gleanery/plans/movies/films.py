"""Deduplicate and rank films across repeated loads of the movie lists."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.clock import time_bucket
from gleanery.functions.numbers import plain_double
from gleanery.functions.text import comma_list
from gleanery.operators.joins import salted_join
from gleanery.operators.keyed import get_latest_per_key
from gleanery.operators.ranking import top_per_group
from gleanery.operators.sequences import with_lag_and_lead
from gleanery.plans.movies import FILM_KEY, LOAD_ORDER, MOVIE_FIELDS

_HAS_FILM_KEY = " AND ".join(f"{name} IS NOT NULL" for name in FILM_KEY)


def get_latest_films(movies: DataFrame) -> DataFrame:
    """Return the latest row for each film, with a ``genres`` array and its rating parsed as a numeric ``score``."""
    keyed_movies = movies.filter(_HAS_FILM_KEY).select(*MOVIE_FIELDS, *LOAD_ORDER)
    latest = get_latest_per_key(keyed_movies, FILM_KEY, LOAD_ORDER)
    return latest.withColumns(
        {"genres": comma_list("genre"), "score": plain_double("rating")}
    )


def deduplicate_films(movies: DataFrame) -> DataFrame:
    """Return the latest record for each film, with its load counts. Rows missing a name or year are not deduplicated."""
    keyed_movies = movies.drop("load_id").withColumn(
        "lone_id", F.expr(f"if({_HAS_FILM_KEY}, NULL, movie_id)")
    )
    agg_exprs = [
        "count(*) AS n_rows",
        "count(DISTINCT list_name) AS n_lists",
        "min(loaded_at) AS first_loaded_at",
    ]
    latest = get_latest_per_key(
        keyed_movies, [*FILM_KEY, "lone_id"], LOAD_ORDER, *map(F.expr, agg_exprs)
    )
    return latest.select(
        "movie_id", *MOVIE_FIELDS, "n_rows", "n_lists", "first_loaded_at"
    )


def get_top_films_per_genre(movies: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top-rated films in each genre, breaking ties by highest vote count."""
    rated = get_latest_films(movies).filter("score IS NOT NULL")
    film_genres = rated.selectExpr(
        "explode(genres) AS genre_name", *FILM_KEY, "score", "vote_count"
    )
    top_films = top_per_group(
        film_genres,
        ["genre_name"],
        [F.desc("score"), F.desc_nulls_last("vote_count"), *FILM_KEY],
        limit,
    )
    return top_films.select("genre_name", "place", *FILM_KEY, "score", "vote_count")


def compute_rank_changes(movies: DataFrame) -> DataFrame:
    """Return the films that entered, left or changed rank between consecutive loads of each list.

    Each rank is emitted twice, as the new rank for its own load and the old rank for the next load,
    and the rows are then grouped by load and film.
    """
    load_key = ["list_name", "load_id"]
    loads = movies.groupBy(*load_key).agg(F.expr("min(loaded_at) AS loaded_at"))
    day_bucket = time_bucket("loaded_at", timedelta(days=1))
    loads = with_lag_and_lead(
        loads, ["list_name"], ["loaded_at", "load_id"], day_bucket, "load_id"
    )
    ranks = movies.filter(f"{_HAS_FILM_KEY} AND list_rank IS NOT NULL").select(
        *load_key, *FILM_KEY, "list_rank", "movie_id"
    )
    stacked_ranks = salted_join(
        ranks, loads, load_key, spread_by=["movie_id"]
    ).selectExpr(
        "list_name",
        *FILM_KEY,
        """stack(2, nvl2(previous, load_id, NULL), NULL, list_rank,
                    following, list_rank, NULL) AS (compared_load, old_rank, new_rank)""",
    )
    rank_pairs = (
        stacked_ranks.filter("compared_load IS NOT NULL")
        .groupBy("list_name", F.expr("compared_load AS load_id"), *FILM_KEY)
        .agg(F.expr("min(old_rank) AS old_rank"), F.expr("min(new_rank) AS new_rank"))
    )
    movement_sql = """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                       WHEN new_rank < old_rank THEN 'up' ELSE 'down' END"""
    return rank_pairs.filter("old_rank IS DISTINCT FROM new_rank").withColumn(
        "movement", F.expr(movement_sql)
    )
