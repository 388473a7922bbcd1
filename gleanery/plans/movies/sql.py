"""DuckDB reference queries that define the expected results of the movie reports."""

from gleanery.plans.movies import MOVIE_FIELDS
from gleanery.plans.sql_terms import expand_template, parse_double, strip_whitespace

_FIELDS = expand_template("@", MOVIE_FIELDS)
_DECADE = "CAST(floor(release_year / 10) * 10 AS BIGINT)"
_GENRES = f"""list_filter(list_distinct(list_transform(string_split(genre, ','), lambda piece: {strip_whitespace("piece")})),
                          lambda piece: piece <> '')"""
_TOTAL_VOTES = "CAST(coalesce(sum(vote_count), 0) AS BIGINT)"

LATEST_FILMS = f"""
SELECT *, {parse_double("rating")} AS score FROM movies WHERE movie_name IS NOT NULL AND release_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_name, release_year ORDER BY loaded_at DESC, movie_id DESC) = 1
"""

COMPARISON_MATCHES = """
SELECT 'gt' AS filter_name, movie_id, movie_name FROM movies WHERE list_rank > 1
UNION ALL SELECT 'gte', movie_id, movie_name FROM movies WHERE vote_count >= 500000
UNION ALL SELECT 'lt', movie_id, movie_name FROM movies WHERE release_year < 1950
UNION ALL SELECT 'lte', movie_id, movie_name FROM movies WHERE duration_in_min <= 80
UNION ALL SELECT 'eq', movie_id, movie_name FROM movies WHERE rating = '8.0'
UNION ALL SELECT 'ne', movie_id, movie_name FROM movies WHERE genre IS DISTINCT FROM 'Drama'
"""

LOGICAL_MATCHES = f"""
SELECT movie_id, {_FIELDS} FROM movies
WHERE (contains(genre, 'Crime') OR contains(genre, 'Mystery') OR regexp_matches(movie_name, '^[Tt][Hh][Ee] '))
  AND (duration_in_min IS NULL OR duration_in_min <= 150)
  AND (release_year IS NULL OR release_year NOT IN (2020, 2021, 2022))
  AND (vote_count >= 20000 OR list_rank IN (1, 2, 3))
"""

SECOND_PAGE_BY_VOTES = f"""
SELECT row_number() OVER (ORDER BY vote_count DESC NULLS LAST, movie_id) AS place, movie_id, {_FIELDS}
FROM movies QUALIFY place BETWEEN 51 AND 100
"""

GENRE_SUMMARY = f"""
SELECT genre_name, count(*) AS n_rows, count(DISTINCT movie_name) AS n_names, {_TOTAL_VOTES} AS total_votes,
       avg({parse_double("rating")}) AS mean_rating, min(release_year) AS first_year, max(release_year) AS last_year,
       list_sort(list_distinct(list({_DECADE}))) AS decades
FROM (SELECT *, unnest({_GENRES}) AS genre_name FROM movies) GROUP BY genre_name
"""

DURATION_BUCKETS = """
SELECT coalesce(low || '-' || high, 'other') AS bucket_name, count(*) AS n_rows, avg(vote_count) AS mean_votes
FROM movies LEFT JOIN (VALUES (0, 60), (60, 90), (90, 120), (120, 150), (150, 180), (180, 240)) ranges(low, high)
  ON duration_in_min >= low AND duration_in_min < high
GROUP BY 1
"""

FACET_COUNTS = f"""
SELECT CASE grouping(genre, decade, rating) WHEN 3 THEN 'genre' WHEN 5 THEN 'decade' WHEN 6 THEN 'rating'
                                            WHEN 1 THEN 'genre_decade' ELSE 'all' END AS facet,
       genre, decade, rating, count(*) AS n_rows, {_TOTAL_VOTES} AS total_votes
FROM (SELECT *, {_DECADE} AS decade FROM movies)
GROUP BY GROUPING SETS ((genre), (decade), (rating), (genre, decade), ()) HAVING count(*) > 0
"""

TOP_FILMS_PER_GENRE = f"""
SELECT genre_name,
       CAST(row_number() OVER (PARTITION BY genre_name
                               ORDER BY score DESC, vote_count DESC NULLS LAST, movie_name, release_year) AS INTEGER)
           AS place,
       movie_name, release_year, score, vote_count
FROM (SELECT *, unnest({_GENRES}) AS genre_name FROM ({LATEST_FILMS}) WHERE score IS NOT NULL) QUALIFY place <= 5
"""

DEDUPLICATED_FILMS = f"""
SELECT movie_id, {_FIELDS}, count(*) OVER film AS n_rows, count(DISTINCT list_name) OVER film AS n_lists,
       min(loaded_at) OVER film AS first_loaded_at
FROM movies WHERE movie_name IS NOT NULL AND release_year IS NOT NULL
WINDOW film AS (PARTITION BY movie_name, release_year)
QUALIFY row_number() OVER (film ORDER BY loaded_at DESC, movie_id DESC) = 1
UNION ALL
SELECT movie_id, {_FIELDS}, 1, 1, loaded_at FROM movies WHERE movie_name IS NULL OR release_year IS NULL
"""

RANK_CHANGES = """
WITH loads AS (
    SELECT list_name, load_id, lag(load_id) OVER (PARTITION BY list_name ORDER BY min(loaded_at), load_id) AS earlier_id
    FROM movies GROUP BY list_name, load_id QUALIFY earlier_id IS NOT NULL
),
ranks AS (
    SELECT list_name, load_id, movie_name, release_year, min(list_rank) AS best FROM movies
    WHERE movie_name IS NOT NULL AND release_year IS NOT NULL AND list_rank IS NOT NULL GROUP BY ALL
),
newer AS (SELECT list_name, load_id, movie_name, release_year, best AS new_rank
          FROM ranks JOIN loads USING (list_name, load_id)),
older AS (SELECT l.list_name, l.load_id, movie_name, release_year, best AS old_rank
          FROM ranks r JOIN loads l ON r.list_name = l.list_name AND r.load_id = l.earlier_id)
SELECT list_name, load_id, movie_name, release_year, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
FROM older FULL JOIN newer USING (list_name, load_id, movie_name, release_year)
WHERE old_rank IS DISTINCT FROM new_rank
"""

MOVIES_AFTER_CSV = """
SELECT movie_id, list_rank, nullif(movie_name, '') AS movie_name, release_year, duration_in_min,
       nullif(genre, '') AS genre, nullif(rating, '') AS rating, vote_count
FROM movies
"""

MOVIES_AS_JSON = """
SELECT movie_id,
       '{' || concat_ws(',', '"_id":"' || movie_id || '"', '"rank":' || list_rank, '"name":' || to_json(movie_name),
                        '"release_year":' || release_year, '"duration_in_min":' || duration_in_min,
                        '"genre":' || to_json(genre), '"rating":' || to_json(rating),
                        '"vote_count":' || vote_count) || '}' AS doc_json
FROM movies
"""
