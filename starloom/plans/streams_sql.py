"""Reference SQL for the final output of the streaming jobs, computed in a single batch."""

from starloom.plans.common_sql import (
    DATED_RATINGS_CTE,
    DELIVERED_RATINGS_CTE,
    HAS_IDS,
    HAS_VALID_TIMESTAMP,
    IS_VALID,
    MOVIE_GENRES_CTE,
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    SERVING_MODEL_CTE,
    TITLES_CTE,
    UNSEEN_SCORES_CTE,
    VALID_RATINGS_CTE,
    LATEST_RATINGS_CTE,
    epoch_to_date,
    build_query,
    build_top_k_cte,
)

STREAM_INGEST_RATINGS = build_query(
    DELIVERED_RATINGS_CTE,
    f"SELECT DISTINCT user_id, movie_id, rating, rated_at FROM delivered_ratings WHERE {HAS_VALID_TIMESTAMP}",
)

STREAM_MOVIE_AVERAGE = build_query(
    TITLES_CTE,
    """
SELECT movie_id, title, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum,
       round(avg(rating)) AS rating_average
FROM ratings JOIN titles USING (movie_id) WHERE rating IS NOT NULL GROUP BY 1, 2""",
)

STREAM_GENRE_DAILY = build_query(
    DELIVERED_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    f"""
SELECT genre, {epoch_to_date("rated_at")} AS rating_day, count(*) FILTER (NOT is_late) AS n_ratings,
       avg(rating) FILTER (NOT is_late) AS mean_rating, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, received_at - rated_at > 86400 AS is_late FROM delivered_ratings WHERE {HAS_VALID_TIMESTAMP})
JOIN movie_genres USING (movie_id) GROUP BY 1, 2""",
)

STREAM_CURRENT_VOTES = build_query(
    VALID_RATINGS_CTE,
    LATEST_RATINGS_CTE,
    """
SELECT movie_id, count(*) AS n_users, sum(rating)::BIGINT AS rating_sum, avg(rating) AS mean_rating,
       n_rows - count(*) AS n_replaced
FROM votes JOIN (SELECT movie_id, count(*) AS n_rows FROM valid GROUP BY 1) USING (movie_id)
GROUP BY movie_id, n_rows""",
)

STREAM_RATING_SESSIONS = build_query(
    DATED_RATINGS_CTE,
    """
gaps AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
    FROM dated),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS number
    FROM gaps)""",
    """
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, number""",
)

STREAM_MODEL_ERROR = build_query(
    DELIVERED_RATINGS_CTE,
    SERVING_MODEL_CTE,
    f"""
SELECT {epoch_to_date("received_at")} AS received_day, count(*) AS n_ratings,
       count(*) FILTER (u IS NULL) AS n_new_user, count(*) FILTER (m IS NULL) AS n_new_movie,
       count(list_dot_product(u, m)) AS n_scored,
       sqrt(avg((list_dot_product(u, m) - rating) ** 2)) AS rmse
FROM delivered_ratings
LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
WHERE {IS_VALID} GROUP BY 1""",
)

STREAM_REFRESH_RECOMMENDATIONS = build_query(
    DELIVERED_RATINGS_CTE,
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    UNSEEN_SCORES_CTE,
    f"""
arrived AS (SELECT user_id, movie_id FROM delivered_ratings WHERE {HAS_IDS}),
candidates AS (
    SELECT * FROM unseen_scores ANTI JOIN arrived USING (user_id, movie_id)
    WHERE user_id IN (SELECT user_id FROM arrived))""",
    build_top_k_cte("lists", "candidates"),
    "SELECT * FROM lists",
)
