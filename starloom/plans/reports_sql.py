"""Reference SQL for the movie, genre and user reports."""

from starloom.plans.common_sql import (
    DATED_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    PROFILES_CTE,
    TITLES_CTE,
    VALID_RATINGS_CTE,
    LATEST_RATINGS_CTE,
    YEAR_PATTERN,
    YEAR_WITH_LEADING_SPACE_PATTERN,
    build_query,
)

_RELEASE_YEAR_EXPR = f"try_cast(regexp_extract(title, {YEAR_PATTERN}, 1) AS INT)"

MOVIE_CATALOG = build_query(
    TITLES_CTE,
    MOVIE_GENRES_CTE,
    VALID_RATINGS_CTE,
    f"""
SELECT movie_id, trim(regexp_replace(title, {YEAR_WITH_LEADING_SPACE_PATTERN}, '', 'g'), ' ') AS title,
       {_RELEASE_YEAR_EXPR} AS release_year, coalesce(genres, []) AS genre_list,
       coalesce(n, 0) AS n_ratings, mean_rating
FROM titles
LEFT JOIN (SELECT movie_id, list(genre ORDER BY genre) AS genres FROM movie_genres GROUP BY 1)
    USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM valid GROUP BY 1)
    USING (movie_id)""",
)

MOVIE_RATING_STATS = build_query(
    VALID_RATINGS_CTE,
    """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       median(rating) AS median_rating,
       [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS star_counts
FROM valid GROUP BY 1""",
)

RELEASE_YEAR_RATINGS = build_query(
    TITLES_CTE,
    VALID_RATINGS_CTE,
    f"""
SELECT {_RELEASE_YEAR_EXPR} AS release_year, count(DISTINCT movie_id) AS n_movies,
       count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       first(movie_id ORDER BY n_raters DESC, movie_id) FILTER (n_raters > 0) AS top_movie_id
FROM titles
LEFT JOIN valid USING (movie_id)
LEFT JOIN (SELECT movie_id, count(DISTINCT user_id) AS n_raters FROM valid GROUP BY 1)
    USING (movie_id)
GROUP BY 1""",
)

GENRE_VOLUME = build_query(
    MOVIE_GENRES_CTE,
    VALID_RATINGS_CTE,
    """
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM valid GROUP BY 1),
genre_means AS (
    SELECT genre, avg(movie_mean) AS mean_of_movies
    FROM movie_genres LEFT JOIN movie_means USING (movie_id) GROUP BY 1)""",
    """
SELECT genre, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS n_rated_movies,
       count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       mean_of_movies
FROM movie_genres JOIN genre_means USING (genre) LEFT JOIN valid USING (movie_id)
GROUP BY ALL""",
)

TOP_MOVIES_PER_GENRE = build_query(
    LATEST_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    TITLES_CTE,
    """
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY mean_rating DESC, n_users DESC, movie_id)::INT AS place,
       movie_id, title, n_users, mean_rating
FROM (SELECT movie_id, count(*) AS n_users, avg(rating) AS mean_rating FROM votes GROUP BY 1)
JOIN movie_genres USING (movie_id) JOIN titles USING (movie_id)
WHERE n_users >= 20 QUALIFY place <= 10""",
)

GENRE_BY_DEMOGRAPHICS = build_query(
    VALID_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    PROFILES_CTE,
    """
SELECT genre,
       CASE grouping(gender, age, occupation)
           WHEN 7 THEN 'total' WHEN 3 THEN 'gender' WHEN 5 THEN 'age' WHEN 1 THEN 'gender_age'
           ELSE 'occupation' END AS breakdown,
       gender, age, occupation, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM valid JOIN movie_genres USING (movie_id) LEFT JOIN profiles USING (user_id)
GROUP BY genre, GROUPING SETS ((), (gender), (age), (gender, age), (occupation))""",
)

# Exact distinct counts that ``approx_genre_audience`` estimates.
EXACT_GENRE_AUDIENCE = build_query(
    DATED_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    """
SELECT genre, period, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM (SELECT *, unnest([strftime(rating_day, '%Y-%m'), strftime(rating_day, '%Y'), 'all']) AS period
      FROM dated JOIN movie_genres USING (movie_id))
GROUP BY 1, 2""",
)

USER_ACTIVITY = build_query(
    VALID_RATINGS_CTE,
    DATED_RATINGS_CTE,
    PROFILES_CTE,
    """
volumes AS (
    SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
    FROM valid GROUP BY 1),
spans AS (
    SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at,
           count(DISTINCT rating_day) AS n_days
    FROM dated GROUP BY 1)""",
    """
SELECT user_id, user_id IN (SELECT user_id FROM profiles) AS listed, coalesce(n, 0) AS n_ratings,
       coalesce(movies, 0) AS n_movies, n_movies >= 20 AS has_20_movies, mean_rating,
       first_at, last_at, coalesce(n_days, 0) AS active_days
FROM (SELECT user_id FROM profiles UNION SELECT user_id FROM valid)
LEFT JOIN volumes USING (user_id) LEFT JOIN spans USING (user_id)""",
)

USER_GENRE_AFFINITY = build_query(
    LATEST_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    """
remaining AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_user, count(*) OVER () AS n_all
    FROM votes SEMI JOIN movie_genres USING (movie_id)),
by_genre AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS n_genre
    FROM remaining JOIN movie_genres USING (movie_id))""",
    """
SELECT user_id, genre, count(*) AS n_movies, avg(rating) AS mean_rating,
       count(*) / n_user AS share, count(*) / n_user / (n_genre / n_all) AS lift
FROM by_genre GROUP BY user_id, genre, n_user, n_genre, n_all""",
)
