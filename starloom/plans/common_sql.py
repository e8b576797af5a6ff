"""CTEs and SQL builders shared by the reference queries.

The statements target DuckDB, with views named after the dataset's tables. They favor simplicity
over performance, including the use of all-pairs joins, and are intended for small datasets.
"""

YEAR_PATTERN = r"'\(([0-9]{4})\)'"
YEAR_WITH_LEADING_SPACE_PATTERN = r"'[ \t\n\x0B\f\r]*\([0-9]{4}\)'"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT, deduplicating the CTEs."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {','.join(dict.fromkeys(ctes))} {final_select}"


def parse_int_field(position: int, data_type: str = "BIGINT") -> str:
    """Return SQL that strictly parses the ``raw_line`` field at 1-based ``position`` as an integer."""
    field = f"split_part(raw_line, '::', {position})"
    is_integer = f"regexp_full_match({field}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({field} AS {data_type}) END"


def parse_text_field(position: int) -> str:
    """Return SQL that extracts and trims the ``raw_line`` field at 1-based ``position``."""
    return f"trim(nullif(split_part(raw_line, '::', {position}), ''), ' ')"


def epoch_to_date(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT)"


def cleaned(cte_name: str, source_table: str) -> str:
    """Build a CTE that splits the year from each movie title and explodes the genres into rows."""
    return f"""
{cte_name} AS (
    SELECT * REPLACE (regexp_replace(title, {YEAR_WITH_LEADING_SPACE_PATTERN}, '', 'g') AS title,
                      unnest(string_split(genres, '|')) AS genres),
           regexp_extract(title, {YEAR_PATTERN}, 1) AS year
    FROM {source_table})"""


def build_scores_cte(cte_name: str, run_id: str) -> str:
    """Build a CTE that scores every user-movie pair for a model run."""
    return f"""
{cte_name} AS (
    SELECT user_id, movie_id, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS score
    FROM user_factors u JOIN movie_factors m USING (run_id)
    WHERE run_id = '{run_id}')"""


def build_top_k_cte(cte_name: str, scores_table: str, k: int = 10) -> str:
    """Build a CTE with each user's top ``k`` rows of ``scores_table`` and their rank as ``place``."""
    return f"""
{cte_name} AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place,
           movie_id, score
    FROM {scores_table} QUALIFY place <= {k})"""


HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"
IS_VALID = f"{HAS_IDS} AND rating BETWEEN 1 AND 5"
HAS_VALID_TIMESTAMP = f"{IS_VALID} AND rated_at BETWEEN 1 AND 4000000000"

DELIVERED_RATINGS_CTE = f"""
delivered_ratings AS (
    SELECT line_id, received_at, {parse_int_field(1)} AS user_id, {parse_int_field(2)} AS movie_id,
           {parse_int_field(3, "INT")} AS rating, {parse_int_field(4)} AS rated_at
    FROM rating_lines
    WHERE coalesce(user_id, movie_id, rating, rated_at) IS NOT NULL)"""

DELIVERED_MOVIES_CTE = f"""
delivered_movies AS (
    SELECT line_id, {parse_int_field(1)} AS movie_id, {parse_text_field(2)} AS title, {parse_text_field(3)} AS genres
    FROM movie_lines
    WHERE movie_id IS NOT NULL OR title IS NOT NULL OR genres IS NOT NULL)"""

DELIVERED_USERS_CTE = f"""
delivered_users AS (
    SELECT line_id, {parse_int_field(1)} AS user_id, {parse_text_field(2)} AS gender,
           {parse_int_field(3, "INT")} AS age, {parse_int_field(4, "INT")} AS occupation,
           {parse_text_field(5)} AS zip_code, {parse_int_field(5, "INT")} AS zip_number
    FROM user_lines
    WHERE coalesce(user_id, age, occupation) IS NOT NULL
       OR coalesce(gender, zip_code) IS NOT NULL)"""

VALID_RATINGS_CTE = f"\nvalid AS (SELECT * FROM ratings WHERE {IS_VALID})"

DATED_RATINGS_CTE = f"\ndated AS (SELECT *, {epoch_to_date('rated_at')} AS rating_day FROM ratings WHERE {HAS_VALID_TIMESTAMP})"

SEEN_PAIRS_CTE = (
    f"\nseen AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE {HAS_IDS})"
)

LIKES_CTE = f"""
likes AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE {HAS_IDS} AND rating IN (4, 5))"""

LATEST_RATINGS_CTE = f"""
votes AS (
    SELECT * FROM ratings WHERE {IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

CANONICAL_SPLIT_CTE = f"""
complete AS (SELECT * FROM ratings WHERE {HAS_IDS} AND rating IS NOT NULL),
training AS (SELECT * FROM complete WHERE rated_at IS NULL OR rated_at % 5 <> 0),
validation AS (SELECT * FROM complete WHERE rated_at % 5 = 0)"""

MOVIE_GENRES_CTE = """
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE movie_id IS NOT NULL AND genre <> '')"""

TITLES_CTE = """
titles AS (
    SELECT movie_id, min(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY 1)"""

PROFILES_CTE = """
profiles AS (
    SELECT user_id, min(gender) AS gender, min(age) AS age, min(occupation) AS occupation
    FROM users WHERE user_id IS NOT NULL GROUP BY 1)"""

SERVING_MODEL_CTE = """
user_vectors AS (SELECT user_id, features::DOUBLE[] AS u FROM user_factors WHERE run_id = 'run2'),
movie_vectors AS (
    SELECT movie_id, features::DOUBLE[] AS m, sqrt(list_dot_product(m, m)) AS norm
    FROM movie_factors WHERE run_id = 'run2')"""

SCORES_CTE = build_scores_cte("scores", "run2")

UNSEEN_SCORES_CTE = (
    "\nunseen_scores AS (SELECT * FROM scores ANTI JOIN seen USING (user_id, movie_id))"
)
