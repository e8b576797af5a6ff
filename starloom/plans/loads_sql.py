"""Reference SQL for the incremental loads, expressed as full recomputations."""

from starloom.plans.common_sql import (
    DELIVERED_MOVIES_CTE,
    DELIVERED_RATINGS_CTE,
    DELIVERED_USERS_CTE,
    HAS_VALID_TIMESTAMP,
    IS_VALID,
    cleaned,
    epoch_to_date,
    build_query,
)

_COMBINED_RATINGS_CTE = """
pooled AS (
    SELECT user_id, movie_id, rating, rated_at, true AS is_stored FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, rated_at, false FROM delivered_ratings)"""

UPSERT_RATINGS = build_query(
    DELIVERED_RATINGS_CTE,
    _COMBINED_RATINGS_CTE,
    f"""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM pooled WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, rating DESC, is_stored DESC) = 1""",
)

UPSERT_MOVIES = build_query(
    DELIVERED_MOVIES_CTE,
    """
winners AS (
    SELECT movie_id, title, genres FROM delivered_movies WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)),
merged AS (
    SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'replaced', 'inserted') AS outcome
    FROM winners
    UNION ALL SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN winners USING (movie_id)
)""",
    cleaned("catalog", "merged"),
    "SELECT movie_id, title, genres, year, outcome FROM catalog",
)

UPSERT_USERS = build_query(
    DELIVERED_USERS_CTE,
    """
winners AS (
    SELECT user_id, gender, age, occupation, zip_code FROM delivered_users WHERE user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)),
differing AS (SELECT * FROM users EXCEPT SELECT * FROM winners)""",
    """
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM differing) THEN 'updated'
               WHEN user_id IN (SELECT user_id FROM users) THEN 'unchanged'
               ELSE 'inserted' END AS outcome
FROM winners
UNION ALL SELECT *, 'kept' FROM users ANTI JOIN winners USING (user_id)""",
)

REFRESH_MOVIE_AVERAGES = build_query(
    DELIVERED_RATINGS_CTE,
    _COMBINED_RATINGS_CTE,
    """
SELECT movie_id, count(*) FILTER (NOT is_stored) AS n_added, count(*) AS n_ratings,
       sum(rating)::BIGINT AS rating_sum, round(avg(rating) FILTER (is_stored)) AS previous_average,
       round(avg(rating)) AS rating_average
FROM pooled WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1""",
)

BACKFILL_MONTHLY_RATINGS = build_query(
    DELIVERED_RATINGS_CTE,
    _COMBINED_RATINGS_CTE,
    f"""
archive AS (
    SELECT user_id, movie_id, rating, rated_at, bool_or(is_stored) AS is_stored
    FROM pooled WHERE {HAS_VALID_TIMESTAMP} GROUP BY ALL)""",
    f"""
SELECT date_trunc('month', {epoch_to_date("rated_at")})::DATE AS month_start,
       count(*) FILTER (is_stored) AS rows_before, count(*) AS rows_after,
       sum(rating)::BIGINT AS rating_sum, rows_after > rows_before AS changed
FROM archive GROUP BY 1""",
)
