"""Item-based collaborative filtering: similar movies and recommendations without a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import rounded_sort_key
from starloom.operators.cooccurrence import symmetrize_pairs, count_common_users
from starloom.operators.matrix import RatingMatrix
from starloom.operators.ordering import top_k_per_group
from starloom.operators.recommend import LIST_LENGTH
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.votes import USER_MOVIE_KEY, current_votes, get_viewing_history

# Number of nearest neighbors scored for each liked movie.
NEIGHBORHOOD_SIZE = 20


def find_similar_by_ratings(
    ratings: DataFrame, k: int = LIST_LENGTH, min_common: int = 5
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbors by cosine similarity of their current ratings.

    Only pairs with at least ``min_common`` users in common are considered.
    """
    matrix = RatingMatrix.of(current_votes(ratings).drop("rated_at"))
    norms = matrix.cells.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.col("rating") ** 2)).alias("size")
    )
    pairs = _join_pair_sizes(count_common_users(matrix, "rating", min_common), norms)
    cosine = F.col("product") / (F.col("size") * F.col("other_size"))
    similarities = symmetrize_pairs(pairs.withColumn("similarity", cosine))
    order_by = [rounded_sort_key(F.col("similarity")).desc(), "other_id"]
    return top_k_per_group(similarities, ["movie_id"], order_by, k).select(
        "movie_id",
        "place",
        F.col("other_id").alias("similar_movie_id"),
        "n_common",
        "similarity",
    )


def recommend_from_neighbors(
    ratings: DataFrame, k: int = LIST_LENGTH, n_neighbors: int = NEIGHBORHOOD_SIZE
) -> DataFrame:
    """Recommend the ``k`` unseen movies most similar to each user's liked movies.

    Returns ``user_id, place, movie_id, score``.
    """
    scores = compute_neighbor_scores(
        RatingMatrix.of(get_viewing_history(ratings)), n_neighbors
    )
    order_by = [rounded_sort_key(F.col("score")).desc(), "movie_id"]
    recommendations = top_k_per_group(scores, ["user_id"], order_by, k)
    return recommendations.select("user_id", "place", "movie_id", "score")


def compute_neighbor_scores(
    history: RatingMatrix, n_neighbors: int = NEIGHBORHOOD_SIZE
) -> DataFrame:
    """Return ``user_id, movie_id, score`` for every unseen neighbor of a user's liked movies.

    ``history`` holds the output of ``get_viewing_history``. Two movies are compared by the Jaccard
    similarity of the users who like them, and a score is the sum of the similarities to the user's
    liked movies.
    """
    likes = history.where(F.col("liked"))
    like_counts = likes.cells.groupBy("movie_id").agg(F.count("*").alias("size"))
    pairs = _join_pair_sizes(count_common_users(likes), like_counts)
    jaccard = F.col("n_common") / (
        F.col("size") + F.col("other_size") - F.col("n_common")
    )
    similarities = symmetrize_pairs(pairs.withColumn("similarity", jaccard))
    neighbor = F.struct(F.col("other_id").alias("movie_id"), "similarity")
    neighbors = (
        top_k_per_group(
            similarities, ["movie_id"], [F.desc("similarity"), "other_id"], n_neighbors
        )
        .groupBy("movie_id")
        .agg(F.collect_list(neighbor).alias("neighbors"))
    )

    # Seen movies enter the same aggregation with a null similarity, which marks them for exclusion.
    seen_marker = F.array(
        F.struct("movie_id", F.lit(None).cast("double").alias("similarity"))
    )
    candidates = F.coalesce(
        F.when(F.col("liked"), F.concat(seen_marker, "neighbors")), seen_marker
    )
    # Rows per user are skewed and hash unevenly, so size tasks for twice their share of candidates.
    partitioned_history = history.by_user(fan_out=2 * (1 + n_neighbors))
    return (
        join_lookup(partitioned_history, neighbors, "movie_id", how="left")
        .select("user_id", F.inline(candidates))
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            F.sum("similarity").alias("score"),
            F.bool_or(F.isnull("similarity")).alias("seen"),
        )
        .where(~F.col("seen"))
        .drop("seen")
    )


def _join_pair_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    size_lookup = LookupTable(sizes, "movie_id")
    return size_lookup.join(
        size_lookup.join(pairs), movie_id="other_id", size="other_size"
    )
