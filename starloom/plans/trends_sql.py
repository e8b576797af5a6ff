"""Reference SQL for the time-series reports."""

from starloom.plans.common_sql import DATED_RATINGS_CTE, MOVIE_GENRES_CTE, build_query

GENRE_MONTHLY_TREND = build_query(
    DATED_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    """
rated AS (
    SELECT genre, date_trunc('month', rating_day)::DATE AS month_start, count(*) AS n,
           sum(rating) AS total
    FROM dated JOIN movie_genres USING (movie_id) GROUP BY 1, 2),
months AS (
    SELECT genre,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM rated GROUP BY 1)""",
    """
SELECT genre, month_start, coalesce(n, 0) AS n_ratings,
       coalesce(n, 0) - lag(coalesce(n, 0)) OVER three_months AS n_change, total / n AS mean_rating,
       sum(total) OVER three_months / sum(n) OVER three_months AS mean_3_months
FROM months LEFT JOIN rated USING (genre, month_start)
WINDOW three_months AS (PARTITION BY genre ORDER BY month_start ROWS 2 PRECEDING)""",
)

TRENDING_MOVIES = build_query(
    DATED_RATINGS_CTE,
    """
weekly AS (
    SELECT movie_id, date_trunc('week', rating_day)::DATE AS week_start,
           count(DISTINCT user_id) AS n_users
    FROM dated GROUP BY 1, 2),
gains AS (
    SELECT w.*, coalesce(p.n_users, 0) AS previous_users, w.n_users - previous_users AS gain
    FROM weekly w
    LEFT JOIN weekly p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7)""",
    """
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id)::INT AS place,
       movie_id, n_users, previous_users, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10""",
)

RATING_BURSTS = build_query(
    DATED_RATINGS_CTE,
    """
daily AS (
    SELECT movie_id, rating_day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, sum(rating) AS total
    FROM dated GROUP BY 1, 2)""",
    """
SELECT d.movie_id, d.rating_day, d.n_ratings, d.n_users, d.mean_rating,
       coalesce(sum(p.n_ratings), 0)::BIGINT AS prior_ratings,
       sum(p.total) / sum(p.n_ratings) AS prior_mean
FROM daily d
LEFT JOIN daily p ON p.movie_id = d.movie_id AND d.rating_day - p.rating_day BETWEEN 1 AND 28
WHERE d.n_ratings >= 10
GROUP BY 1, 2, 3, 4, 5 HAVING 28 * d.n_ratings >= 5 * prior_ratings""",
)

MOVIE_AVERAGE_AS_OF = build_query(
    DATED_RATINGS_CTE,
    """
SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER of_movie AS movie_count, avg(rating) OVER of_movie AS movie_mean,
       count(*) OVER of_user AS user_count, avg(rating) OVER of_user AS user_mean
FROM dated
WINDOW of_movie AS (PARTITION BY movie_id ORDER BY rated_at
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_user AS (PARTITION BY user_id ORDER BY rated_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)
