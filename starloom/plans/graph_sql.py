"""Reference SQL for the graph queries, using unrolled iterations or recursive CTEs."""

from starloom.plans.common_sql import (
    LIKES_CTE,
    PROFILES_CTE,
    SEEN_PAIRS_CTE,
    LATEST_RATINGS_CTE,
    build_query,
)

# Each recursion level holds the remaining ratings. Pruning stops once all meet both minimum degrees.
DENSE_RATING_CORE = build_query(
    LATEST_RATINGS_CTE,
    """
levels AS (
    SELECT user_id, movie_id, rating, rated_at, true AS stays, false AS is_last FROM votes
    UNION ALL
    SELECT *, bool_and(stays) OVER ()
    FROM (SELECT user_id, movie_id, rating, rated_at,
                 count(*) OVER (PARTITION BY user_id) >= 20
                     AND count(*) OVER (PARTITION BY movie_id) >= 5 AS stays
          FROM levels WHERE levels.stays AND NOT is_last))""",
    "SELECT user_id, movie_id, rating, rated_at FROM levels WHERE is_last",
)


def _build_bias_iteration_cte(number: int) -> str:
    return f"""
movies_{number} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_ratings, sum(centered - bias) / (count(*) + 10) AS bias
    FROM centered_votes JOIN users_{number - 1} USING (user_id) GROUP BY 1),
users_{number} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(centered - bias) / (count(*) + 10) AS bias
    FROM centered_votes JOIN movies_{number} USING (movie_id) GROUP BY 1)"""


BIAS_BASELINE = build_query(
    LATEST_RATINGS_CTE,
    """
centered_votes AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS centered FROM votes),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM votes)""",
    *map(_build_bias_iteration_cte, range(1, 11)),
    """
SELECT *, (SELECT avg(rating) FROM votes) AS global_mean
FROM (SELECT 'user' AS kind, user_id AS entity_id, n_ratings, bias FROM users_10
      UNION ALL SELECT 'movie', * FROM movies_10)""",
)

# Propagate the minimum label between users who share a movie until the labels converge.
RATING_GRAPH_COMPONENTS = build_query(
    SEEN_PAIRS_CTE,
    """
labels(user_id, component) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM seen
    UNION ALL
    SELECT seen.user_id, min(offers.component)
    FROM (SELECT movie_id, min(component) AS component
          FROM labels JOIN seen USING (user_id) GROUP BY 1) offers
    JOIN seen USING (movie_id)
    JOIN recurring.labels held ON held.user_id = seen.user_id AND offers.component < held.component
    GROUP BY 1),
members AS (
    SELECT 'user' AS kind, user_id AS entity_id, component FROM labels
    UNION SELECT 'movie', movie_id, component FROM labels JOIN seen USING (user_id))""",
    """
SELECT *, count(*) FILTER (kind = 'user') OVER (PARTITION BY component) AS n_users,
       count(*) FILTER (kind = 'movie') OVER (PARTITION BY component) AS n_movies
FROM members""",
)


def _build_walk_step_cte(number: int) -> str:
    return f"""
movies_{number} AS MATERIALIZED (
    SELECT age, movie_id, sum(mass / n_likes) AS mass
    FROM edges JOIN users_{number - 1} USING (user_id) GROUP BY 1, 2),
users_{number} AS MATERIALIZED (
    SELECT age, user_id, 0.85 * sum(mass / n_admirers) AS mass
    FROM edges JOIN movies_{number} USING (movie_id) GROUP BY 1, 2
    UNION ALL SELECT age, user_id, 0.15 * mass FROM users_0)"""


MOVIE_WALK_RANK = build_query(
    LIKES_CTE,
    PROFILES_CTE,
    """
edges AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_likes,
           count(*) OVER (PARTITION BY movie_id) AS n_admirers
    FROM likes),
users_0 AS (
    SELECT age, user_id, 1 / count(*) OVER (PARTITION BY age) AS mass
    FROM profiles SEMI JOIN likes USING (user_id) WHERE age IS NOT NULL)""",
    *map(_build_walk_step_cte, range(1, 11)),
    "SELECT * FROM movies_10",
)
