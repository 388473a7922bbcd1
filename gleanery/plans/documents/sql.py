"""DuckDB reference SQL for the expected results of the document queries."""

from gleanery.plans.sql_terms import parse_double

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _string_sql(path: str, json_col: str = "doc") -> str:
    return f"CASE WHEN json_type({json_col}, '{path}') = 'VARCHAR' THEN json_extract_string({json_col}, '{path}') END"


def _number_sql(path: str, json_col: str = "doc", sql_type: str = "DOUBLE") -> str:
    extract_sql = f"json_extract_string({json_col}, '{path}')"
    return f"CASE WHEN json_type({json_col}, '{path}') IN {_NUMERIC_TYPES} THEN TRY_CAST({extract_sql} AS {sql_type}) END"


def _integer_sql(path: str) -> str:
    return f"CASE WHEN {_number_sql(path)} % 1 = 0 THEN {_number_sql(path, sql_type='BIGINT')} END"


def _array_elements_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'ARRAY' THEN json_extract(doc, '{path}[*]') END"


def _value_or_elements_sql(path: str) -> str:
    return f"coalesce({_array_elements_sql(path)}, [json_extract(doc, '{path}')])"


_DOCUMENTS_CTE = """
documents AS (SELECT *, TRY_CAST(doc_json AS JSON) AS doc FROM doc_store WHERE json_type(doc) = 'OBJECT'),
films AS (SELECT * FROM documents WHERE db_name = 'catalog' AND coll_name = 'films'),
companies AS (SELECT * FROM documents WHERE db_name = 'directory' AND coll_name = 'companies')"""

FILMS_RANKED_ABOVE_ONE = f"""
WITH {_DOCUMENTS_CTE}
SELECT DISTINCT doc_no, doc_id, doc_json FROM (SELECT *, unnest({_value_or_elements_sql("$.rank")}) AS entry FROM films)
WHERE {_number_sql("$", "entry")} > 1
"""

LATE_STAGE_COMPANIES_AND_LONE_LABS = f"""
WITH {_DOCUMENTS_CTE},
late AS (SELECT doc_no FROM (SELECT doc_no, unnest({_value_or_elements_sql("$.rounds")}) AS entry FROM companies)
         WHERE {_string_sql("$.stage", "entry")} IN ('b', 'c'))
SELECT doc_no, doc_id, doc_json FROM companies
WHERE (doc_no IN (FROM late) OR ({_string_sql("$.name")} ILIKE '% labs' AND NOT json_exists(doc, '$.parent')))
  AND CAST(json_extract(doc, '$.closed') AS VARCHAR) IS DISTINCT FROM 'true'
"""

MOST_VOTED_GENRES = f"""
WITH {_DOCUMENTS_CTE},
entries AS (SELECT doc, unnest({_value_or_elements_sql("$.genre")}) AS entry FROM films
            WHERE {_number_sql("$.release_year")} >= 1990),
genres AS (
    SELECT {_string_sql("$", "entry")} AS genre, count(*) AS n_entries,
           coalesce(sum({_number_sql("$.vote_count")}), 0) AS total_votes, avg({_number_sql("$.rating")}) AS mean_rating
    FROM entries GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_votes DESC, genre) AS INTEGER) AS place, *
FROM genres WHERE genre IS NOT NULL QUALIFY place <= 10
"""

WELL_FUNDED_COMPANIES = f"""
WITH {_DOCUMENTS_CTE}
SELECT doc_id, {_string_sql("$.name")} AS company_name, {_string_sql("$.location.country")} AS country,
       CAST(count(*) AS INTEGER) AS n_matching, max({_number_sql("$.amount", "entry")}) AS max_amount
FROM (SELECT *, unnest({_array_elements_sql("$.rounds")}) AS entry FROM companies)
WHERE {_string_sql("$.stage", "entry")} IN ('a', 'b') AND {_number_sql("$.amount", "entry")} >= 1000000
  AND country IS NOT NULL AND len({_array_elements_sql("$.tags")}) > 0 AND NOT json_exists(doc, '$.closed')
GROUP BY ALL
"""

FUNDING_ENTRIES = f"""
WITH {_DOCUMENTS_CTE},
entries AS (
    SELECT doc_no, unnest(funding) AS entry, CAST(generate_subscripts(funding, 1) - 1 AS INTEGER) AS pos
    FROM (SELECT doc_no, {_array_elements_sql("$.rounds")} AS funding FROM companies)
)
SELECT doc_id, pos, {_string_sql("$.name")} AS company_name, {_string_sql("$.stage", "entry")} AS stage,
       {_number_sql("$.amount", "entry")} AS amount
FROM companies LEFT JOIN entries USING (doc_no)
"""

COMPANY_ANCESTORS = f"""
WITH RECURSIVE {_DOCUMENTS_CTE},
links AS (SELECT * FROM (SELECT doc_id AS child, {_string_sql("$.parent")} AS parent FROM companies)
          WHERE parent IN (SELECT doc_id FROM companies)),
walks AS (
    SELECT child AS doc_id, child AS ancestor_id, [child] AS seen FROM links
    UNION ALL
    SELECT doc_id, parent, list_append(seen, parent) FROM walks JOIN links ON child = ancestor_id
    WHERE NOT list_contains(seen, parent)
)
SELECT doc_id, ancestor_id, CAST(len(seen) - 1 AS INTEGER) AS hops,
       ancestor_id NOT IN (SELECT child FROM links) AS is_root
FROM walks WHERE len(seen) > 1
"""

NORMALIZED_FILMS = f"""
WITH {_DOCUMENTS_CTE}
SELECT doc_id, {_string_sql("$.name")} AS title, TRY_CAST(floor({_number_sql("$.release_year")} / 10) * 10 AS BIGINT) AS decade,
       {_number_sql("$.duration_in_min")} / 60 AS duration_hours,
       coalesce({_number_sql("$.rating")}, {parse_double(_string_sql("$.rating"))}) AS score,
       CAST(len({_array_elements_sql("$.tags")}) AS INTEGER) AS n_tags,
       struct_pack(country := {_string_sql("$.details.country")}, gross := {_number_sql("$.details.gross")}) AS origin
FROM films
"""

FILMS_WITH_REVIEWS = f"""
WITH {_DOCUMENTS_CTE},
matches AS (
    SELECT {_string_sql("$.film")} AS film,
           list(struct_pack(doc_no := doc_no, stars := {_number_sql("$.stars")}) ORDER BY doc_no) AS listed
    FROM documents WHERE db_name = 'catalog' AND coll_name = 'reviews' GROUP BY 1
)
SELECT doc_id, {_string_sql("$.name")} AS title, coalesce(len(listed), 0) AS n_reviews, coalesce(listed, []) AS reviews
FROM films LEFT JOIN matches ON film = doc_id
"""

REVIEW_CHUNKS = f"""
WITH {_DOCUMENTS_CTE},
numbered AS (
    SELECT {_string_sql("$.film")} AS film, doc_no, {_number_sql("$.stars")} AS stars,
           (row_number() OVER (PARTITION BY film ORDER BY doc_no) - 1) // 256 AS part_no
    FROM documents WHERE db_name = 'catalog' AND coll_name = 'reviews'
),
parts AS (
    SELECT film, part_no, list(struct_pack(doc_no := doc_no, stars := stars) ORDER BY doc_no) AS reviews
    FROM numbered GROUP BY 1, 2
)
SELECT doc_id, {_string_sql("$.name")} AS title, part_no, reviews FROM films LEFT JOIN parts ON film = doc_id
"""

MOVIES_AND_FILMS = f"""
WITH {_DOCUMENTS_CTE}
SELECT 'movies' AS origin, movie_id AS record_no, movie_name, release_year, vote_count, list_name,
       CAST(NULL AS VARCHAR) AS country
FROM movies
UNION ALL
SELECT db_name || '.films', doc_no, {_string_sql("$.name")}, {_integer_sql("$.release_year")}, {_integer_sql("$.vote_count")}, NULL,
       {_string_sql("$.details.country")}
FROM documents WHERE db_name IN ('catalog', 'archive') AND coll_name = 'films'
"""
