"""Top-k recommendations from a factor model.

Recommendations have the columns ``user_id, place, movie_id, score``. ``place`` is the 1-based rank
by descending score, with ties broken by ascending id. ``seen`` is any DataFrame with ``user_id``
and ``movie_id`` columns, such as the ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.catalog import (
    get_distinct_ids,
    movie_genres,
    get_movie_titles,
    get_user_profiles,
)
from starloom.operators.factors import FactorModel
from starloom.operators.matching import find_top_k_matches
from starloom.operators.ordering import top_k_per_group
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.votes import USER_MOVIE_KEY, get_seen_pairs, get_viewing_history
from starloom.sources.scratch import checkpoint, stage

# Default number of recommendations per list.
LIST_LENGTH = 10


def recommend(
    model: FactorModel, k: int = LIST_LENGTH, seen: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` movies for each user in the model, excluding the pairs in ``seen``."""
    return find_top_k_matches(
        model.users, model.movies, k, query="user_id", item="movie_id", excluded=seen
    )


def recommend_users_for_movies(
    model: FactorModel, k: int = LIST_LENGTH, seen: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` users for each movie as ``movie_id, place, user_id, score``."""
    return find_top_k_matches(
        model.movies, model.users, k, query="movie_id", item="user_id", excluded=seen
    )


def nest_recommendations(recs: DataFrame) -> DataFrame:
    """Collect each user's ``recommendations`` into a ranked array of ``movie_id, rating``."""
    entry = F.struct("movie_id", F.col("score").cast("float").alias("rating"))
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", entry.alias("entry")))
    )
    return recs.groupBy("user_id").agg(sorted_entries["entry"].alias("recommendations"))


def join_movie_titles(
    recs: DataFrame, catalog: DataFrame, fan_out: bool = False
) -> DataFrame:
    """Add titles and return ``user_id, movie_id_recommended, title, predicted_rating``.

    This is the published schema. Each recommendation appears once, with the movie's
    lexicographically smallest title. With ``fan_out`` it appears once per matching catalog row,
    which for the cleaned catalog is once per genre.
    """
    titles = (
        catalog.select("movie_id", "title") if fan_out else get_movie_titles(catalog)
    )
    return join_lookup(recs, titles, "movie_id", how="left").select(
        "user_id",
        F.col("movie_id").alias("movie_id_recommended"),
        "title",
        F.col("score").cast("float").alias("predicted_rating"),
    )


def recommend_unseen(
    model: FactorModel,
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` unrated ``movies`` for each of ``users``, with titles."""
    titles = LookupTable(get_movie_titles(movies), "movie_id")
    recs = recommend(model.for_users(users).for_movies(titles.table), k, ratings)
    return titles.join(recs).select("user_id", "place", "movie_id", "title", "score")


def recommend_with_fallback(
    model: FactorModel, ratings: DataFrame, users: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend unseen movies to each of ``users``, with a popularity fallback for cold starts.

    ``source`` is ``model`` for users in the model and ``popular`` for the rest. The fallback score
    is the number of users of the same age who like the movie.
    """
    history = stage(get_viewing_history(ratings))
    personalized = recommend(model.for_users(users), k, history)
    popular = _recommend_popular_by_age(
        history, get_distinct_ids(ratings, "movie_id"), users, model.users, k
    )
    return personalized.withColumn("source", F.lit("model")).unionByName(
        popular.withColumn("source", F.lit("popular"))
    )


def _recommend_popular_by_age(
    history: DataFrame,
    rated_movies: DataFrame,
    users: DataFrame,
    known_users: DataFrame,
    k: int,
) -> DataFrame:
    """Recommend the most liked movies in their age group to users not in ``known_users``.

    Popularity is expressed as a rank-1 factor model with one candidate pool per age, containing
    only the movies liked by that age group. An extra pool of all rated movies at score 0 backfills
    short lists, which avoids a cross join of ages and movies.
    """
    age_pool = F.concat_ws(" ", F.lit("age"), F.col("age").cast("string")).alias("pool")
    user_pools = LookupTable(
        get_user_profiles(users).select("user_id", age_pool), "user_id"
    )
    like_counts = (
        user_pools.join(history.where("liked")).groupBy("pool", "movie_id").count()
    )
    fallback_pool = rated_movies.select(F.lit("all"), "movie_id", F.lit(0))
    movie_vectors = like_counts.union(fallback_pool).withColumn(
        "features", F.array(F.col("count").cast("double"))
    )
    cold_start_users = LookupTable(
        user_pools.table.join(known_users, "user_id", "left_anti"), "user_id"
    )
    user_vectors = cold_start_users.table.select(
        "user_id",
        F.explode(F.array("pool", F.lit("all"))).alias("pool"),
        F.array(F.lit(1.0)).alias("features"),
    )
    seen = cold_start_users.join(history, "left_semi")
    candidates = find_top_k_matches(
        user_vectors,
        movie_vectors,
        k,
        query="user_id",
        item="movie_id",
        excluded=seen,
        within=["pool"],
    )
    deduplicated = candidates.groupBy(*USER_MOVIE_KEY).agg(
        F.max("score").alias("score")
    )
    return top_k_per_group(deduplicated, ["user_id"], [F.desc("score"), "movie_id"], k)


def recommend_per_genre(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n_genres: int = 3,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend unseen movies in each user's most watched genres; ``shelf`` is the genre's rank."""
    seen = stage(get_seen_pairs(ratings))
    genres = LookupTable(movie_genres(movies), "movie_id")
    genre_counts = genres.join(seen).groupBy("user_id", "genre").count()
    top_genres = checkpoint(
        top_k_per_group(
            genre_counts, ["user_id"], [F.desc("count"), "genre"], n_genres, "shelf"
        )
    )
    recs = find_top_k_matches(
        top_genres.join(model.users, "user_id"),
        genres.table.join(model.movies, "movie_id"),
        k,
        query="user_id",
        item="movie_id",
        excluded=seen,
        within=["genre"],
    )
    return recs.join(top_genres, ["user_id", "genre"]).select(
        "user_id", "shelf", "genre", "place", "movie_id", "score"
    )
