"""A second-stage ranker that learns to blend features from several recommenders."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.numbers import coalesce_zero, rounded_sort_key
from starloom.functions.ratings import is_held_out, is_valid
from starloom.operators.als import AlsParams, fit_als
from starloom.operators.catalog import get_genre_lists, get_user_profiles
from starloom.operators.factors import FactorModel, get_vector_length
from starloom.operators.matrix import RatingMatrix
from starloom.operators.neighbors import compute_neighbor_scores
from starloom.operators.ordering import top_k_per_group
from starloom.operators.recommend import LIST_LENGTH, recommend
from starloom.operators.skew import (
    SORTED_ROWS_PER_ENTRY,
    LookupTable,
    repartition_by_row_count,
)
from starloom.operators.splitting import Split
from starloom.operators.votes import USER_MOVIE_KEY, liked_pairs, get_viewing_history
from starloom.sources.scratch import checkpoint_measured, stage

RANKING_FEATURES = (
    "factor_score",
    "neighbor_score",
    "popularity",
    "genre_match",
    "peer_popularity",
)
INTERCEPT = "intercept"

# Weight both recommenders equally when the training set is empty or has only one class.
DEFAULT_WEIGHTS = {"factor_score": 1.0, "neighbor_score": 1.0}


def blended_recommendations(
    model: FactorModel,
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by blended score, with their ranking features.

    The weights are fitted on candidates generated from the training ratings, with held-out likes
    as labels, then applied to candidates generated from all ratings. ``model`` may have been
    trained on the held-out ratings, so to avoid label leakage the training candidates come from a
    proxy model of the same rank, fitted on the training ratings only.
    """
    generator = CandidateGenerator(users, movies)
    train, validation = Split.where(ratings, is_held_out())

    def fit_weights() -> dict[str, float]:
        proxy_model = fit_als(
            train, AlsParams(rank=max(1, get_vector_length(model.movies)))
        )
        return fit_blend_weights(
            generator.candidates(proxy_model, train), liked_pairs(validation)
        )

    weights, candidates = run_concurrently(
        ratings.sparkSession, fit_weights, lambda: generator.candidates(model, ratings)
    )
    return rerank(candidates, weights, k)


class CandidateGenerator:
    """Generates unseen candidate movies for each user and computes their ``RANKING_FEATURES``.

    ``factor_score``     model score minus the mean rating; 0 if the model cannot score the pair
    ``neighbor_score``   neighborhood score divided by the user's maximum; 0 outside its top movies
    ``popularity``       log1p of the movie's viewer count
    ``genre_match``      share of the user's movies in each genre, averaged over the movie's genres
    ``peer_popularity``  log1p of the movie's like count among users of the same gender and age
    """

    def __init__(
        self, users: DataFrame, movies: DataFrame, candidates_per_source: int = 30
    ):
        """Each of the two recommenders supplies up to ``candidates_per_source`` movies per user."""
        self._per_source = candidates_per_source
        peer_group = F.xxhash64(F.to_json(F.struct("gender", "age"))).alias("peers")
        self._peers = LookupTable(
            get_user_profiles(users).select("user_id", peer_group), "user_id"
        )
        self._genres = LookupTable(get_genre_lists(movies), "movie_id")

    def candidates(self, model: FactorModel, ratings: DataFrame) -> DataFrame:
        """Return the top factor-model and neighborhood candidates with their ranking features."""
        history = RatingMatrix.of(get_viewing_history(ratings))
        viewer_counts = history.cells.groupBy("movie_id").agg(
            F.count("*").alias("audience")
        )
        candidate_pairs, mean_rating, genre_preferences, *popularity_lookups = (
            run_concurrently(
                ratings.sparkSession,
                lambda: stage(self._proposals(model, history)),
                lambda: ratings.where(is_valid())
                .agg(coalesce_zero(F.avg("rating")))
                .first()[0],
                lambda: LookupTable(self._tastes(history), "user_id"),
                lambda: LookupTable(self._peer_likes(history), "peers", "movie_id"),
                lambda: LookupTable(viewer_counts, "movie_id"),
            )
        )
        df = model.score(candidate_pairs, keep_unknown=True)
        # Each user has few candidates, so these joins need no salting and share one shuffle.
        for lookup in [self._peers, genre_preferences]:
            df = df.join(lookup.hinted, "user_id", "left")

        genre_share_sum = F.aggregate(
            "genre_list",
            F.lit(0.0),
            lambda acc, genre: acc + coalesce_zero(F.col("taste")[genre]),
        )
        # The taste map is wide, so reduce it to a scalar before any join that may shuffle by movie.
        genre_match = coalesce_zero(F.try_divide(genre_share_sum, F.size("genre_list")))
        df = self._genres.join(df, "left").withColumn("genre_match", genre_match)
        for lookup in popularity_lookups:
            df = lookup.join(df, "left")
        return df.select(
            *USER_MOVIE_KEY,
            coalesce_zero(F.col("score") - mean_rating).alias("factor_score"),
            "neighbor_score",
            F.log1p(coalesce_zero("audience")).alias("popularity"),
            "genre_match",
            F.log1p(coalesce_zero("peer_likes")).alias("peer_popularity"),
        )

    def _proposals(self, model: FactorModel, history: RatingMatrix) -> DataFrame:
        order_by = [rounded_sort_key(F.col("score")).desc(), "movie_id"]
        neighbor_recs = top_k_per_group(
            compute_neighbor_scores(history), ["user_id"], order_by, self._per_source
        )
        normalized_score = F.expr("score / max(score) OVER (PARTITION BY user_id)")
        factor_recs = recommend(model, self._per_source, history.cells)
        combined = neighbor_recs.select(
            *USER_MOVIE_KEY, normalized_score.alias("neighbor_score")
        ).union(factor_recs.select(*USER_MOVIE_KEY, F.lit(0.0)))
        # Few pairs are duplicates, so partial aggregation before the shuffle would only spill.
        n_rows = 2 * self._per_source * history.approx_users()
        by_user = repartition_by_row_count(
            combined, SORTED_ROWS_PER_ENTRY * n_rows, "user_id"
        )
        return by_user.groupBy(*USER_MOVIE_KEY).agg(
            F.max("neighbor_score").alias("neighbor_score")
        )

    def _peer_likes(self, history: RatingMatrix) -> DataFrame:
        likes = self._peers.join(history.cells.where("liked"))
        return likes.groupBy("peers", "movie_id").agg(F.count("*").alias("peer_likes"))

    def _tastes(self, history: RatingMatrix) -> DataFrame:
        """Return, per user, a map from genre to the share of their movies in that genre."""
        genre_shares = (
            self._genres.join(history.by_user())
            .withColumn("genre", F.explode("genre_list"))
            .groupBy("user_id", "genre")
            .agg(
                F.count("*").alias("n_movies"),
                F.sum(1 / F.size("genre_list")).alias("part"),
            )
            .withColumn(
                "share", F.expr("n_movies / sum(part) OVER (PARTITION BY user_id)")
            )
        )
        share_by_genre = F.map_from_entries(F.collect_list(F.struct("genre", "share")))
        return genre_shares.groupBy("user_id").agg(share_by_genre.alias("taste"))


def fit_blend_weights(
    candidates: DataFrame, held_out_likes: DataFrame
) -> dict[str, float]:
    """Fit logistic regression weights that predict ``held_out_likes`` from the ranking features."""
    # Join the likes on user_id alone to avoid reshuffling the much larger candidate set.
    likes = LookupTable(
        held_out_likes.groupBy("user_id").agg(F.collect_set("movie_id").alias("likes"))
    )
    label = coalesce_zero(
        F.array_contains("likes", F.col("movie_id")).cast("double")
    ).alias("label")
    examples, metrics = checkpoint_measured(
        candidates.join(likes.hinted, "user_id", "left").select(
            *RANKING_FEATURES, label
        ),
        hit_rate=F.avg("label"),
    )
    if metrics["hit_rate"] in (None, 0.0, 1.0):
        return dict(DEFAULT_WEIGHTS)
    assembled = VectorAssembler(
        inputCols=list(RANKING_FEATURES), outputCol="features"
    ).transform(examples)
    lr_model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-5).fit(assembled)
    return {
        **dict(zip(RANKING_FEATURES, map(float, lr_model.coefficients))),
        INTERCEPT: lr_model.intercept,
    }


def rerank(
    candidates: DataFrame, weights: dict[str, float], k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` candidates by ``score``, the predicted probability of a like."""
    log_odds = F.lit(weights.get(INTERCEPT, 0.0))
    for feature in RANKING_FEATURES:
        log_odds += weights.get(feature, 0.0) * F.col(feature)
    scored = candidates.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return top_k_per_group(
        scored, ["user_id"], [F.desc("score"), "movie_id"], k
    ).select("user_id", "place", "movie_id", "score", *RANKING_FEATURES)
