"""Explicit schemas for all tables shared between jobs. Schema inference is not used."""

# Source tables: typed, but not validated.
RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
MOVIES = "movie_id bigint, title string, genres string"
USERS = "user_id bigint, gender string, age int, occupation int, zip_code string"

# Raw input files, one row per line.
LINES = "line_id bigint, raw_line string"
RATING_LINES = "line_id bigint, received_at bigint, raw_line string"

# Saved factor models.
USER_FACTORS = "user_id bigint, features array<float>, run_id string"
MOVIE_FACTORS = "movie_id bigint, features array<float>, run_id string"

# Legacy schemas of the cleaned tables, and the mapping from current to legacy column names.
LEGACY_RATINGS = "user_id int, movie_id int, rating int, timestamp bigint"
LEGACY_MOVIES = "movie_id int, title string, genres string, year string"
LEGACY_USERS = "user_id int, gender string, age int, ocuppation int, zipCode int"
LEGACY_COLUMN_NAMES = {
    "rated_at": "timestamp",
    "occupation": "ocuppation",
    "zip_code": "zipCode",
}

# Batch job outputs.
CLEAN_MOVIES = f"{MOVIES}, year string"
CLEAN_USERS = f"{USERS}, zip_number int"
JOINED = f"{CLEAN_MOVIES}, user_id bigint, rating int, rated_at bigint"
MOVIE_AVERAGES = "movie_id bigint, title string, rating_average double"
GENRE_POPULARITY = "genres string, total_movies bigint, average_for_genre double"
RECOMMENDATIONS = (
    "user_id bigint, movie_id_recommended bigint, title string, predicted_rating float"
)
