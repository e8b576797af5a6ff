"""Reference SQL for exact recommendations, computed by scoring every user-movie pair."""

from starloom.plans.common_sql import (
    LIKES_CTE,
    MOVIE_GENRES_CTE,
    PROFILES_CTE,
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    SERVING_MODEL_CTE,
    TITLES_CTE,
    UNSEEN_SCORES_CTE,
    cleaned,
    build_query,
    build_top_k_cte,
)

RECOMMEND_TOP_MOVIES = build_query(
    SCORES_CTE,
    build_top_k_cte("lists", "scores"),
    cleaned("catalog", "movies"),
    """
SELECT user_id, movie_id AS movie_id_recommended, title, score::FLOAT AS predicted_rating
FROM lists SEMI JOIN users USING (user_id) LEFT JOIN catalog USING (movie_id)""",
)

RECOMMENDATION_LISTS = build_query(
    SCORES_CTE,
    build_top_k_cte("lists", "scores"),
    """
SELECT user_id, list({movie_id: movie_id, rating: score::FLOAT} ORDER BY place) AS recommendations
FROM lists SEMI JOIN users USING (user_id) GROUP BY 1""",
)

RECOMMEND_UNSEEN = build_query(
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    UNSEEN_SCORES_CTE,
    TITLES_CTE,
    build_top_k_cte("lists", "unseen_scores SEMI JOIN titles USING (movie_id)"),
    """
SELECT user_id, place, movie_id, title, score
FROM lists SEMI JOIN users USING (user_id) JOIN titles USING (movie_id)""",
)

RECOMMEND_WITH_FALLBACK = build_query(
    SCORES_CTE,
    SERVING_MODEL_CTE,
    SEEN_PAIRS_CTE,
    LIKES_CTE,
    PROFILES_CTE,
    """
admirers AS (
    SELECT age AS band, movie_id AS liked_id, count(*) AS n
    FROM likes JOIN profiles USING (user_id) GROUP BY 1, 2),
offers AS (
    SELECT user_id, movie_id, score FROM scores SEMI JOIN profiles USING (user_id)
    UNION ALL
    SELECT user_id, movie_id, coalesce(n, 0)
    FROM (SELECT * FROM profiles ANTI JOIN user_vectors USING (user_id))
    JOIN (SELECT DISTINCT movie_id FROM ratings) ON movie_id IS NOT NULL
    LEFT JOIN admirers ON band IS NOT DISTINCT FROM age AND liked_id = movie_id)""",
    build_top_k_cte("lists", "offers ANTI JOIN seen USING (user_id, movie_id)"),
    """
SELECT *, if(user_id IN (SELECT user_id FROM user_vectors), 'model', 'popular') AS source
FROM lists""",
)

RECOMMEND_PER_GENRE = build_query(
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    UNSEEN_SCORES_CTE,
    MOVIE_GENRES_CTE,
    """
shelves AS (
    SELECT user_id, genre,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS shelf
    FROM seen JOIN movie_genres USING (movie_id) GROUP BY 1, 2 QUALIFY shelf <= 3)""",
    """
SELECT user_id, shelf, genre,
       row_number() OVER (PARTITION BY user_id, shelf ORDER BY score DESC, movie_id)::INT AS place,
       movie_id, score
FROM shelves JOIN movie_genres USING (genre) JOIN unseen_scores USING (user_id, movie_id)
QUALIFY place <= 10""",
)

AUDIENCE_PER_MOVIE = build_query(
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    UNSEEN_SCORES_CTE,
    """
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS place,
       user_id, score
FROM unseen_scores SEMI JOIN users USING (user_id) QUALIFY place <= 10""",
)

EXPLAIN_RECOMMENDATIONS = build_query(
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    UNSEEN_SCORES_CTE,
    SERVING_MODEL_CTE,
    LIKES_CTE,
    build_top_k_cte("lists", "unseen_scores"),
    """
reasons AS (
    SELECT lists.user_id, place, liked.movie_id AS because_movie_id,
           list_dot_product(listed.m, liked.m) / (listed.norm * liked.norm) AS similarity
    FROM lists JOIN likes USING (user_id)
    JOIN movie_vectors listed ON listed.movie_id = lists.movie_id AND listed.norm > 0
    JOIN movie_vectors liked ON liked.movie_id = likes.movie_id AND liked.norm > 0
    QUALIFY row_number() OVER (PARTITION BY lists.user_id, place
                               ORDER BY round(similarity, 9) DESC, because_movie_id) = 1)""",
    """
SELECT user_id, place, movie_id, because_movie_id, similarity
FROM lists LEFT JOIN reasons USING (user_id, place)""",
)

DIVERSIFY_RECOMMENDATIONS = build_query(
    SCORES_CTE,
    SEEN_PAIRS_CTE,
    UNSEEN_SCORES_CTE,
    MOVIE_GENRES_CTE,
    build_top_k_cte("pool", "unseen_scores", k=50),
    """
turns AS (
    SELECT user_id, 1 AS turn, movie_id, score, 0 AS n_alike, genres, place = 1 AS is_pick
    FROM pool
    LEFT JOIN (SELECT movie_id, list(genre) AS genres FROM movie_genres GROUP BY 1) USING (movie_id)
    UNION ALL
    SELECT user_id, rest.turn + 1, rest.movie_id, rest.score,
           rest.n_alike + coalesce(list_has_any(rest.genres, pick.genres)::INT, 0) AS alike,
           rest.genres,
           row_number() OVER (
               PARTITION BY user_id ORDER BY rest.score - 0.25 * alike DESC, rest.movie_id) = 1
    FROM turns rest JOIN turns pick USING (user_id)
    WHERE pick.is_pick AND NOT rest.is_pick AND rest.turn < 10)""",
    "SELECT user_id, turn AS place, movie_id, score, n_alike FROM turns WHERE is_pick",
)
