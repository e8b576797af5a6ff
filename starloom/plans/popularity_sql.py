"""Reference SQL for the joined table and the movie average and genre popularity reports."""

from starloom.plans.common_sql import (
    DELIVERED_MOVIES_CTE,
    DELIVERED_RATINGS_CTE,
    cleaned,
    build_query,
)


def _build_joined_cte(movies_table: str, ratings_table: str) -> str:
    return f"""{cleaned("catalog", movies_table)},
joined AS (
    SELECT movie_id, title, genres, year, user_id, rating, rated_at
    FROM catalog LEFT JOIN {ratings_table} USING (movie_id))"""


_GENRE_REPORT_SELECT = """
SELECT genres, count(*) AS total_movies,
       sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating)) // (2 * count(rating))) / 100
           AS average_for_genre
FROM joined GROUP BY 1"""

JOIN_MOVIES_RATINGS = build_query(
    _build_joined_cte("movies", "ratings"), "SELECT * FROM joined"
)

MOVIE_AVERAGE_RATING = build_query(
    _build_joined_cte("movies", "ratings"),
    "SELECT movie_id, title, round(avg(rating)) AS rating_average FROM joined GROUP BY 1, 2",
)
MOVIE_AVERAGE_DIRECT = MOVIE_AVERAGE_RATING

GENRE_POPULARITY = build_query(
    _build_joined_cte("movies", "ratings"), _GENRE_REPORT_SELECT
)
GENRE_POPULARITY_DIRECT = GENRE_POPULARITY

RESUME_REPORTS_AFTER_STOP = build_query(
    DELIVERED_MOVIES_CTE,
    DELIVERED_RATINGS_CTE,
    _build_joined_cte("delivered_movies", "delivered_ratings"),
    _GENRE_REPORT_SELECT,
)
