"""Aggregate statistics for the movie collection by genre, bucket and facet."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import floor_to_decade, plain_double
from gleanery.functions.text import comma_list
from gleanery.sources.files import create_empty_df

_FACETS = {
    "genre": ["genre"],
    "decade": ["decade"],
    "rating": ["rating"],
    "genre_decade": ["genre", "decade"],
    "all": [],
}


def summarize_by_genre(movies: DataFrame) -> DataFrame:
    """Aggregate counts, total votes, mean rating, year range and decades per genre.

    A row with multiple genres is counted once in each.
    """
    enriched_df = movies.withColumns(
        {"score": plain_double("rating"), "decade": floor_to_decade("release_year")}
    )
    return (
        enriched_df.withColumn("genre_name", F.explode(comma_list("genre")))
        .groupBy("genre_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT movie_name) AS n_names"),
            F.expr("coalesce(sum(vote_count), 0) AS total_votes"),
            F.expr("avg(score) AS mean_rating"),
            F.expr("min(release_year) AS first_year"),
            F.expr("max(release_year) AS last_year"),
            F.expr("sort_array(collect_set(decade)) AS decades"),
        )
    )


def count_by_bucket(
    movies: DataFrame, column: str, boundaries: Sequence[int]
) -> DataFrame:
    """Return the row count and mean votes for each ``[low, high)`` bucket of ``column``.

    Null and out-of-range values go in the ``other`` bucket.
    """
    value = F.col(column)
    bucket_cases = (
        F.when((value >= low) & (value < high), f"{low}-{high}")
        for low, high in pairwise(boundaries)
    )
    bucket_name = F.coalesce(*bucket_cases, F.lit("other")).alias("bucket_name")
    return movies.groupBy(bucket_name).agg(
        F.expr("count(*) AS n_rows"), F.expr("avg(vote_count) AS mean_votes")
    )


def compute_vote_quantile_buckets(movies: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Split vote counts into quantile buckets. Bounds are approximate, but row counts are exact."""
    quantiles = [k / n_buckets for k in range(1, n_buckets + 1)]
    bounds, max_votes = movies.agg(
        F.percentile_approx("vote_count", quantiles), F.max("vote_count")
    ).first()
    if max_votes is None:
        return create_empty_df(
            movies.sparkSession, "bucket_no int, upper_votes bigint, n_rows bigint"
        )
    bounds[-1] = max_votes
    cumulative_counts = ["0", *(f"count_if(vote_count <= {bound})" for bound in bounds)]
    bucket_structs = ", ".join(
        f"({k} AS bucket_no, {bound}L AS upper_votes, {cumulative_counts[k]} - {cumulative_counts[k - 1]} AS n_rows)"
        for k, bound in enumerate(bounds, 1)
    )
    return movies.selectExpr(f"inline(array({bucket_structs}))")


def count_by_facet(movies: DataFrame) -> DataFrame:
    """Aggregate row counts and votes by genre, decade, rating, (genre, decade) and overall in a single pass."""
    dimensions = ["genre", "decade", "rating"]
    stack_args = ", ".join(
        f"'{facet}', "
        + ", ".join(name if name in group_cols else "NULL" for name in dimensions)
        for facet, group_cols in _FACETS.items()
    )
    # Pre-aggregate at the finest grain and roll up from there, to avoid replicating every input row per facet.
    finest_grain = movies.withColumn("decade", floor_to_decade("release_year")).groupBy(
        *dimensions
    )
    return (
        finest_grain.agg(
            F.expr("count(*) AS n_rows"), F.expr("sum(vote_count) AS votes")
        )
        .selectExpr(
            f"stack({len(_FACETS)}, {stack_args}) AS (facet, {', '.join(dimensions)})",
            "n_rows",
            "votes",
        )
        .groupBy("facet", *dimensions)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("coalesce(sum(votes), 0) AS total_votes"),
        )
    )
