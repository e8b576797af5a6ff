"""Reference SQL for the model evaluation queries."""

from starloom.plans.common_sql import (
    DELIVERED_MOVIES_CTE,
    DELIVERED_RATINGS_CTE,
    DELIVERED_USERS_CTE,
    IS_VALID,
    MOVIE_GENRES_CTE,
    PROFILES_CTE,
    SCORES_CTE,
    SERVING_MODEL_CTE,
    CANONICAL_SPLIT_CTE,
    VALID_RATINGS_CTE,
    build_scores_cte,
    build_query,
    build_top_k_cte,
)


def _build_run_errors_cte(ratings_table: str) -> str:
    return f"""
errors AS (
    SELECT run_id, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) - rating AS error
    FROM {ratings_table} JOIN user_factors u USING (user_id)
    JOIN movie_factors m USING (movie_id, run_id))"""


def _build_upsert_cte(table: str, key: str) -> str:
    return f"""
all_{table} AS (
    SELECT * FROM (
        SELECT * FROM {table} ANTI JOIN delivered_{table} USING ({key})
        UNION ALL BY NAME
        SELECT * FROM delivered_{table}
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {key})))"""


PREDICT_RATINGS = build_query(
    CANONICAL_SPLIT_CTE,
    SERVING_MODEL_CTE,
    """
SELECT user_id, movie_id, rating, rated_at, list_dot_product(u, m)::FLOAT AS prediction
FROM validation JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)""",
)

SELECT_BEST_STORED_MODEL = build_query(
    CANONICAL_SPLIT_CTE,
    _build_run_errors_cte("validation"),
    """
measures AS (
    SELECT run_id, count(error) AS n_scored,
           (SELECT count(*) FROM validation) - count(error) AS n_dropped,
           sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM (SELECT run_id FROM user_factors INTERSECT SELECT run_id FROM movie_factors)
    LEFT JOIN errors USING (run_id) GROUP BY 1)""",
    """
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, run_id) = 1 AS is_best
FROM measures""",
)

# The input values for the approximate quantiles.
ABSOLUTE_ERRORS = build_query(
    VALID_RATINGS_CTE,
    _build_run_errors_cte("valid"),
    "SELECT run_id, abs(error) AS abs_error FROM errors",
)

BASELINE_RMSE = build_query(
    CANONICAL_SPLIT_CTE,
    """
scored AS (
    SELECT rating, (SELECT avg(rating) FROM training) AS global_mean, movie_mean, user_mean
    FROM validation
    JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM training GROUP BY 1) USING (movie_id)
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM training GROUP BY 1) USING (user_id))""",
    " UNION ALL ".join(f"""
SELECT '{predictor}' AS predictor, count(*) AS n_scored, sqrt(avg(({predictor} - rating) ** 2)) AS rmse,
       avg(abs({predictor} - rating)) AS mae
FROM scored""" for predictor in ("global_mean", "movie_mean", "user_mean")),
)

ERROR_BY_SEGMENT = build_query(
    VALID_RATINGS_CTE,
    SERVING_MODEL_CTE,
    MOVIE_GENRES_CTE,
    PROFILES_CTE,
    """
scored AS (
    SELECT movie_id, gender, age, rating, list_dot_product(u, m) AS score
    FROM valid JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
    LEFT JOIN profiles USING (user_id)
    WHERE rated_at % 5 = 0),
segments AS (
    SELECT 'rating' AS dimension, rating::VARCHAR AS segment, rating, score FROM scored
    UNION ALL SELECT 'gender', gender, rating, score FROM scored
    UNION ALL SELECT 'age', age::VARCHAR, rating, score FROM scored
    UNION ALL SELECT 'genre', genre, rating, score
    FROM scored LEFT JOIN movie_genres USING (movie_id))""",
    """
SELECT dimension, segment, count(*) AS n_scored, avg(rating) AS mean_rating,
       avg(score) AS mean_prediction, sqrt(avg((score - rating) ** 2)) AS rmse
FROM segments GROUP BY 1, 2""",
)

DELIVERY_DRIFT = build_query(
    DELIVERED_RATINGS_CTE,
    DELIVERED_MOVIES_CTE,
    DELIVERED_USERS_CTE,
    _build_upsert_cte("movies", "movie_id"),
    _build_upsert_cte("users", "user_id"),
    MOVIE_GENRES_CTE.replace("FROM movies", "FROM all_movies"),
    PROFILES_CTE.replace("FROM users", "FROM all_users"),
    f"""
described AS (
    SELECT movie_id, gender, age, rating, is_new
    FROM (SELECT user_id, movie_id, rating, false AS is_new FROM ratings
          UNION ALL SELECT user_id, movie_id, rating, true FROM delivered_ratings)
    LEFT JOIN profiles USING (user_id)
    WHERE {IS_VALID}),
counts AS (
    SELECT dimension, segment, count(*) FILTER (NOT is_new) AS n_stored,
           count(*) FILTER (is_new) AS n_delivered
    FROM (SELECT 'rating' AS dimension, rating::VARCHAR AS segment, is_new FROM described
          UNION ALL SELECT 'gender', gender, is_new FROM described
          UNION ALL SELECT 'age', age::VARCHAR, is_new FROM described
          UNION ALL SELECT 'genre', genre, is_new
          FROM described LEFT JOIN movie_genres USING (movie_id))
    GROUP BY 1, 2),
shares AS (
    SELECT *, n_stored / nullif(sum(n_stored) OVER whole, 0) AS stored_share,
           n_delivered / nullif(sum(n_delivered) OVER whole, 0) AS delivered_share
    FROM counts WINDOW whole AS (PARTITION BY dimension))""",
    """
SELECT *, (delivered_share - stored_share)
          * ln(greatest(delivered_share, 1e-6) / greatest(stored_share, 1e-6)) AS drift
FROM shares""",
)

RANKING_METRICS = build_query(
    CANONICAL_SPLIT_CTE,
    SCORES_CTE,
    """
trained AS (SELECT user_id, movie_id FROM training WHERE rating BETWEEN 1 AND 5),
relevant AS (SELECT user_id, movie_id FROM validation WHERE rating IN (4, 5) EXCEPT FROM trained),
candidates AS (SELECT * FROM scores ANTI JOIN trained USING (user_id, movie_id))""",
    build_top_k_cte("lists", "candidates"),
    """
per_user AS (
    SELECT user_id, count(*) AS n_relevant, count(place) AS hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM relevant LEFT JOIN lists USING (user_id, movie_id)
    WHERE user_id IN (SELECT user_id FROM user_factors WHERE run_id = 'run2') GROUP BY 1)""",
    """
SELECT user_id, n_relevant, hits, hits / 10 AS precision_at_10, hits / n_relevant AS recall_at_10,
       gain / (SELECT sum(1 / log2(place + 1)) FROM range(1, 11) places(place)
               WHERE place <= n_relevant) AS ndcg_at_10
FROM per_user""",
)

RECOMMENDATION_EXPOSURE = build_query(
    SERVING_MODEL_CTE,
    SCORES_CTE,
    build_top_k_cte("lists", "scores"),
    """
counts AS (
    SELECT v.movie_id, count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first,
           (SELECT count(DISTINCT user_id) FROM ratings r WHERE r.movie_id = v.movie_id) AS n_raters
    FROM movie_vectors v LEFT JOIN lists USING (movie_id) GROUP BY 1)""",
    """
SELECT *, sum(n_lists) OVER (ORDER BY n_lists DESC, movie_id) / nullif(sum(n_lists) OVER (), 0)
              AS cumulative_share
FROM counts""",
)

COMPARE_MODEL_LISTS = build_query(
    SCORES_CTE,
    build_scores_cte("new_scores", "run4"),
    build_top_k_cte("old_lists", "scores"),
    build_top_k_cte("new_lists", "new_scores"),
    """
SELECT user_id, len(list_intersect(old_ids, new_ids))::INT AS n_shared,
       old_ids[1] = new_ids[1] AS same_first,
       [id FOR id IN new_ids IF NOT list_contains(old_ids, id)] AS added,
       [id FOR id IN old_ids IF NOT list_contains(new_ids, id)] AS dropped
FROM (SELECT user_id, list(movie_id ORDER BY place) AS old_ids FROM old_lists GROUP BY 1)
JOIN (SELECT user_id, list(movie_id ORDER BY place) AS new_ids FROM new_lists GROUP BY 1)
    USING (user_id)""",
)
