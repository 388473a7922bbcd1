"""Scrape movie list cards into a collection, then query, compact and export it."""

MOVIE_FIELDS = (
    "list_rank",
    "movie_name",
    "release_year",
    "duration_in_min",
    "genre",
    "rating",
    "vote_count",
)

# The release year distinguishes a film from its remakes. Later loads contain its more recent values.
FILM_KEY = ("movie_name", "release_year")
LOAD_ORDER = ("loaded_at", "movie_id")
