"""Reference SQL for the ingest queries."""

from starloom.plans.common_sql import (
    DELIVERED_MOVIES_CTE,
    DELIVERED_RATINGS_CTE,
    DELIVERED_USERS_CTE,
    HAS_IDS,
    VALID_RATINGS_CTE,
    cleaned,
    parse_int_field,
    build_query,
)

_CATALOG_CTE = cleaned("catalog", "delivered_movies")

INGEST_RAW_FILES = build_query(
    DELIVERED_RATINGS_CTE,
    DELIVERED_MOVIES_CTE,
    DELIVERED_USERS_CTE,
    _CATALOG_CTE,
    " UNION ALL ".join(
        f"""
SELECT '{table_name}' AS table_name, (SELECT count(*) FROM {raw_table}) AS lines_read,
       (SELECT count(*) FROM delivered_{table_name}) AS rows_valid,
       (SELECT count(*) FROM {output_table}) AS rows_written"""
        for table_name, raw_table, output_table in [
            ("ratings", "rating_lines", "delivered_ratings"),
            ("movies", "movie_lines", "catalog"),
            ("users", "user_lines", "delivered_users"),
        ]
    ),
)

INGEST_RATINGS = build_query(
    DELIVERED_RATINGS_CTE,
    "SELECT user_id, movie_id, rating, rated_at FROM delivered_ratings",
)

INGEST_MOVIES = build_query(
    DELIVERED_MOVIES_CTE,
    _CATALOG_CTE,
    "SELECT movie_id, title, genres, year FROM catalog",
)

INGEST_USERS = build_query(
    DELIVERED_USERS_CTE, "SELECT * EXCLUDE (line_id) FROM delivered_users"
)

QUARANTINE_RATING_LINES = f"""
WITH checked AS (
    SELECT line_id, raw_line, {parse_int_field(1)} AS user_id, {parse_int_field(2)} AS movie_id,
           {parse_int_field(3)} AS rating, {parse_int_field(4)} AS rated_at,
           CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                WHEN len(string_split(raw_line, '::')) <> 4 THEN 'field_count'
                WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                WHEN coalesce(rating, 0) NOT BETWEEN 1 AND 5 THEN 'bad_rating'
                WHEN coalesce(rated_at, 0) NOT BETWEEN 1 AND 4000000000 THEN 'bad_time'
           END AS fault
    FROM rating_lines)
SELECT line_id, raw_line, coalesce(fault, 'repeat') AS reason
FROM checked
QUALIFY fault IS NOT NULL OR row_number() OVER (
    PARTITION BY fault, user_id, movie_id, rating, rated_at ORDER BY line_id) > 1"""


def _build_column_profile_sql(table: str, column: str, numeric_expr: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
       min({numeric_expr}::BIGINT) AS min_value, max({numeric_expr}::BIGINT) AS max_value
FROM {table}"""


TABLE_PROFILE = " UNION ALL ".join(
    _build_column_profile_sql(table, column, column if column in int_cols else "NULL")
    for table, int_cols, string_cols in [
        ("ratings", ["user_id", "movie_id", "rating", "rated_at"], []),
        ("movies", ["movie_id"], ["title", "genres"]),
        ("users", ["user_id", "age", "occupation"], ["gender", "zip_code"]),
    ]
    for column in int_cols + string_cols
)

INTEGRITY_AUDIT = f"""
SELECT 'incomplete_rating' AS check_name, count(*) AS n_found
FROM ratings WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL
UNION ALL SELECT 'rating_out_of_range', count(*) FROM ratings WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - count(*)
FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'repeated_pair', count(*)
FROM (SELECT 1 FROM ratings WHERE {HAS_IDS} GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'unknown_user', count(user_id) FROM ratings ANTI JOIN users USING (user_id)
UNION ALL SELECT 'lost_without_genres', count(*)
FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies GROUP BY 1 HAVING count(genres) = 0)
UNION ALL SELECT 'repeated_movie_id', count(movie_id)
FROM (SELECT movie_id FROM movies GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'repeated_user_id', count(user_id)
FROM (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'user_under_20', count(DISTINCT user_id)
FROM users ANTI JOIN (
    SELECT user_id FROM ratings GROUP BY 1 HAVING count(DISTINCT movie_id) >= 20) USING (user_id)"""

DUPLICATE_MOVIE_ENTRIES = build_query(
    VALID_RATINGS_CTE,
    r"""
entries AS (
    SELECT movie_id, lower(trim(regexp_replace(title, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')) AS plain,
           min(title) AS title,
           (SELECT count(*) FROM valid WHERE movie_id = m.movie_id) AS n_ratings
    FROM movies m WHERE movie_id IS NOT NULL GROUP BY 1, 2),
shared AS (
    SELECT *, first(movie_id) OVER (alike ORDER BY n_ratings DESC, movie_id) AS main_movie_id,
           count(*) OVER alike AS n_entries, (sum(n_ratings) OVER alike)::BIGINT AS total_ratings,
           max(n_ratings) OVER alike AS most
    FROM entries WHERE plain <> ''
    WINDOW alike AS (PARTITION BY plain) QUALIFY n_entries > 1)""",
    """
SELECT * EXCLUDE (plain, most) FROM shared
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY most DESC, main_movie_id, plain) = 1""",
)
