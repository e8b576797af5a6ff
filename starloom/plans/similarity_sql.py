"""Reference SQL for movie similarity, association rules and user overlap, comparing all pairs."""

from starloom.plans.common_sql import (
    LIKES_CTE,
    SEEN_PAIRS_CTE,
    SERVING_MODEL_CTE,
    LATEST_RATINGS_CTE,
    build_query,
)

_SIMILARITY_RANK_EXPR = """row_number() OVER (
    PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INT"""

SIMILAR_MOVIES_BY_FACTORS = build_query(
    SERVING_MODEL_CTE,
    """
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           list_dot_product(a.m, b.m) / (a.norm * b.norm) AS similarity
    FROM movie_vectors a JOIN movie_vectors b ON a.movie_id <> b.movie_id
    WHERE a.norm > 0 AND b.norm > 0)""",
    f"""
SELECT movie_id, {_SIMILARITY_RANK_EXPR} AS place, similar_movie_id, similarity
FROM pairs QUALIFY place <= 10""",
)

SIMILAR_MOVIES_BY_RATINGS = build_query(
    LATEST_RATINGS_CTE,
    """
scaled AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm FROM votes),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
           sum(a.rating * b.rating) / (a.norm * b.norm) AS similarity
    FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2, a.norm, b.norm HAVING n_common >= 5)""",
    f"""
SELECT movie_id, {_SIMILARITY_RANK_EXPR} AS place, similar_movie_id, n_common, similarity
FROM pairs QUALIFY place <= 10""",
)

ALSO_LIKED_RULES = build_query(
    LIKES_CTE,
    """
likers AS (SELECT count(DISTINCT user_id) AS n, greatest(5, n / 100) AS support FROM likes),
liked_singles AS (
    SELECT user_id, [movie_id] AS ids FROM likes
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= (SELECT support FROM likers)),
liked_pairs AS (
    SELECT user_id, a.ids || b.ids AS ids
    FROM liked_singles a JOIN liked_singles b USING (user_id) WHERE a.ids[1] < b.ids[1]
    QUALIFY count(*) OVER (PARTITION BY a.ids, b.ids) >= (SELECT support FROM likers)),
liked_triples AS (
    SELECT user_id, a.ids || b.ids AS ids
    FROM liked_pairs a JOIN liked_singles b USING (user_id) WHERE a.ids[2] < b.ids[1]),
frequent AS (
    SELECT ids, count(*) AS n_users
    FROM (FROM liked_singles UNION ALL FROM liked_pairs UNION ALL FROM liked_triples)
    GROUP BY 1 HAVING count(*) >= (SELECT support FROM likers)),
rules AS (
    SELECT [id FOR id IN ids IF id <> also_liked] AS liked, also_liked, n_users
    FROM (SELECT *, unnest(ids) AS also_liked FROM frequent WHERE len(ids) > 1))""",
    """
SELECT liked, also_liked, rules.n_users, rules.n_users / premise.n_users AS confidence,
       confidence / (conclusion.n_users / (SELECT n FROM likers)) AS lift
FROM rules JOIN frequent premise ON premise.ids = liked
JOIN frequent conclusion ON conclusion.ids = [also_liked]""",
)

NEIGHBOR_RECOMMENDATIONS = build_query(
    LIKES_CTE,
    SEEN_PAIRS_CTE,
    """
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM likes),
neighbors AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2, a.n, b.n
    QUALIFY row_number() OVER (
        PARTITION BY a.movie_id ORDER BY similarity DESC, neighbor_id) <= 20),
scores AS (
    SELECT user_id, neighbor_id AS movie_id, sum(similarity) AS score
    FROM likes JOIN neighbors USING (movie_id) GROUP BY 1, 2)""",
    """
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS place,
       movie_id, score
FROM scores ANTI JOIN seen USING (user_id, movie_id) QUALIFY place <= 10""",
)

# Ground truth for the overlapping-user search: all pairs that meet the Jaccard threshold.
ALL_OVERLAPPING_USERS = build_query(
    LATEST_RATINGS_CTE,
    "\nsized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM votes QUALIFY n >= 20)",
    """
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY 1, 2, a.n, b.n HAVING overlap >= 0.5""",
)
