"""Reference SQL for the deterministic train/validation splits."""

from starloom.plans.common_sql import (
    DATED_RATINGS_CTE,
    CANONICAL_SPLIT_CTE,
    LATEST_RATINGS_CTE,
    build_query,
)

HASH_SPLIT = """
SELECT user_id, movie_id, rating, rated_at,
       (('0x' || md5(concat('42:', user_id, ':', movie_id))[:8])::BIGINT % 100)::INT AS bucket,
       if(bucket < 80, 'train', 'validation') AS subset
FROM ratings"""

TIME_SPLIT = build_query(
    DATED_RATINGS_CTE,
    """
late_enough AS (
    SELECT rated_at FROM dated
    QUALIFY 5 * count(*) OVER (ORDER BY rated_at) >= 4 * count(*) OVER ()),
labelled AS (
    SELECT *,
           if(rated_at <= (SELECT min(rated_at) FROM late_enough), 'train', 'validation') AS subset
    FROM dated),
training AS (SELECT * FROM labelled WHERE subset = 'train')""",
    """
SELECT subset, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, min(rated_at) AS first_at, max(rated_at) AS last_at,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM training)
                        OR movie_id NOT IN (SELECT movie_id FROM training)) AS n_cold
FROM labelled GROUP BY 1""",
)

PER_USER_TIME_SPLIT = build_query(
    LATEST_RATINGS_CTE,
    """
SELECT user_id, movie_id, rating, rated_at,
       row_number() OVER (
           PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id) AS recency,
       if(recency <= count(*) OVER (PARTITION BY user_id) // 5, 'validation', 'train') AS subset
FROM votes""",
)

COLD_START_REPORT = build_query(
    CANONICAL_SPLIT_CTE,
    """
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM training) AS knows_user,
           movie_id IN (SELECT movie_id FROM training) AS knows_movie
    FROM validation),
statuses(status, knows_user, knows_movie) AS (
    VALUES ('scorable', true, true), ('new_user', false, true),
           ('new_movie', true, false), ('both_new', false, false))""",
    """
SELECT status, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       count(rating) / (SELECT nullif(count(*), 0) FROM validation) AS share
FROM statuses LEFT JOIN flagged USING (knows_user, knows_movie) GROUP BY 1""",
)
