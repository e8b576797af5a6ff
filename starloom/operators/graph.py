"""Iterative message-passing algorithms on the bipartite user-movie graph."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import weighted_sum
from starloom.operators.catalog import get_distinct_ids, get_user_profiles
from starloom.operators.factors import union_by_kind
from starloom.operators.matrix import RatingMatrix
from starloom.operators.quality import EXPECTED_MOVIES
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.votes import current_votes, liked_pairs
from starloom.sources.scratch import checkpoint, stage

_WALKS_PER_BUNDLE = 16


class RatingGraph:
    """Context manager that caches the cells of a rating matrix as graph ``edges``.

    For a narrow matrix the edges are partitioned by user once. Each iteration then broadcasts the
    movie values, updates the users within their partitions and shuffles only partial sums per
    movie. Otherwise each half-iteration is a salted join. Lost partitions are recomputed from the
    stored matrix.
    """

    def __init__(self, matrix: RatingMatrix):
        self._is_by_user = matrix.is_narrow
        self.edges = matrix.by_user().sortWithinPartitions("user_id")

    def __enter__(self) -> Self:
        self.edges.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.edges.unpersist()

    def from_users(self, user_values: DataFrame) -> DataFrame:
        """Inner-join the edges with ``user_values`` on ``user_id``."""
        if self._is_by_user:
            return self.edges.join(user_values.hint("merge"), "user_id")
        return join_lookup(self.edges, user_values, "user_id")

    def from_movies(self, movie_values: LookupTable) -> DataFrame:
        """Inner-join the edges with ``movie_values`` on ``movie_id``."""
        return movie_values.join(self.edges)


def find_k_core(
    ratings: DataFrame, min_movies: int = EXPECTED_MOVIES, min_users: int = 5
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets a minimum degree.

    Users with fewer than ``min_movies`` movies and movies with fewer than ``min_users`` users are
    pruned until an iteration removes no more movies.
    """

    def get_ids_with_min_degree(
        edges: DataFrame, key: str, min_degree: int
    ) -> DataFrame:
        return (
            edges.groupBy(key).count().where(F.col("count") >= min_degree).select(key)
        )

    with RatingGraph(RatingMatrix.of(current_votes(ratings))) as graph:
        movies = LookupTable(
            get_ids_with_min_degree(graph.edges, "movie_id", min_users), "movie_id"
        )
        while True:
            edges = graph.from_users(
                get_ids_with_min_degree(
                    graph.from_movies(movies), "user_id", min_movies
                )
            )
            remaining_movies = LookupTable(
                get_ids_with_min_degree(edges, "movie_id", min_users), "movie_id"
            )
            if remaining_movies.n_rows == movies.n_rows:
                return stage(movies.join(edges).select(*graph.edges.columns))
            movies = remaining_movies


def fit_bias_baseline(
    ratings: DataFrame, sweeps: int = 10, damping: float = 10
) -> DataFrame:
    """Model each rating as ``global_mean`` plus a movie ``bias`` plus a user ``bias``.

    Each sweep fits the movie biases and then the user biases to the other side's residuals.
    ``damping`` is a pseudo-count that shrinks the bias of ids with few ratings toward zero.
    """
    with RatingGraph(RatingMatrix.of(current_votes(ratings).drop("rated_at"))) as graph:
        global_mean = F.lit(graph.edges.agg(F.avg("rating")).first()[0]).cast("double")

        def fit_biases(edges: DataFrame, key: str) -> DataFrame:
            residual_sum = F.sum(F.col("rating") - global_mean - F.col("bias"))
            return edges.groupBy(key).agg(
                F.count("*").alias("n_ratings"),
                (residual_sum / (F.count("*") + damping)).alias("bias"),
            )

        movie_biases = LookupTable(
            fit_biases(graph.edges.withColumn("bias", F.lit(0.0)), "movie_id"),
            "movie_id",
        )
        for _ in range(sweeps - 1):
            user_biases = fit_biases(graph.from_movies(movie_biases), "user_id")
            movie_biases = LookupTable(
                fit_biases(graph.from_users(user_biases), "movie_id"), "movie_id"
            )
        user_biases = checkpoint(fit_biases(graph.from_movies(movie_biases), "user_id"))
    return union_by_kind(user_biases, movie_biases.table).withColumn(
        "global_mean", global_mean
    )


def compute_personalized_pagerank(
    ratings: DataFrame, users: DataFrame, steps: int = 10, restart: float = 0.15
) -> DataFrame:
    """Return ``age, movie_id, mass``: personalized PageRank over likes, seeded by each age group.

    The random walk moves from a user to a liked movie and on to any user who likes it, or returns
    to its seed users with probability ``restart``. The masses of each age group sum to 1.

    Walks for several ages are batched into one array (a ``bundle``, indexed by ``lane``), so each
    step processes an edge once for the whole batch.
    """
    with RatingGraph(RatingMatrix.of(liked_pairs(ratings)).with_degrees()) as graph:
        profiles = (
            get_user_profiles(users).select("user_id", "age").where(F.isnotnull("age"))
        )
        seed_users = checkpoint(
            profiles.join(get_distinct_ids(graph.edges, "user_id"), "user_id")
        )
        age_groups = LookupTable(
            _assign_bundles(seed_users.groupBy("age").count()), "age"
        )
        n_lanes = max(1, min(age_groups.n_rows, _WALKS_PER_BUNDLE))

        def aggregate_mass(df: DataFrame, key: str) -> DataFrame:
            mass = weighted_sum("mass", "weight", n_lanes)
            return df.groupBy(key, "bundle").agg(mass.alias("mass"))

        def propagate_to_movies(user_mass: DataFrame) -> DataFrame:
            weight = (1 / F.col("user_degree")).alias("weight")
            return graph.from_users(user_mass).select(
                "movie_id", "bundle", "mass", weight
            )

        def propagate_to_users(movie_mass: LookupTable) -> DataFrame:
            weight = (1 - restart) / F.col("movie_degree")
            return graph.from_movies(movie_mass).withColumn("weight", weight)

        seed_weights = [
            (F.col("lane") == lane).cast("int") / F.col("count")
            for lane in range(n_lanes)
        ]
        initial_mass = age_groups.join(seed_users).withColumn(
            "mass", F.array(*seed_weights)
        )
        movie_mass = LookupTable(
            aggregate_mass(propagate_to_movies(initial_mass), "movie_id"), "movie_id"
        )
        # A restart followed by a step equals the first step, so add the restart mass at the movies.
        restart_mass = movie_mass.table.withColumn("weight", F.lit(restart))
        for _ in range(steps - 1):
            contributions = propagate_to_movies(
                aggregate_mass(propagate_to_users(movie_mass), "user_id")
            )
            movie_mass = LookupTable(
                aggregate_mass(contributions.union(restart_mass), "movie_id"),
                "movie_id",
            )

    exploded_mass = F.posexplode("mass").alias("lane", "mass")
    nonzero_mass = movie_mass.table.select("movie_id", "bundle", exploded_mass).where(
        F.col("mass") > 0
    )
    return nonzero_mass.join(age_groups.table, ["bundle", "lane"]).select(
        "age", "movie_id", "mass"
    )


def _assign_bundles(walks: DataFrame) -> DataFrame:
    """Assign each row a unique pair of batch id (``bundle``) and array index (``lane``)."""
    numbered = walks.withColumn("number", F.monotonically_increasing_id())
    lane = F.col("number") % _WALKS_PER_BUNDLE
    return numbered.withColumns({"bundle": F.col("number") - lane, "lane": lane}).drop(
        "number"
    )
