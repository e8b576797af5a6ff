"""Association rules over liked movies, with one or two antecedents and a single consequent.

Uses a level-wise (Apriori) search limited to itemsets of three movies. MLlib's FP-growth cannot
limit itemset size, so a few accounts sharing a hundred movies would yield 2**100 frequent itemsets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.cooccurrence import count_common_users, count_itemset_support
from starloom.operators.matrix import RatingMatrix
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.votes import liked_pairs
from starloom.sources.scratch import checkpoint


def mine_association_rules(
    ratings: DataFrame, min_support: Fraction = Fraction(1, 100), min_users: int = 5
) -> DataFrame:
    """Return ``liked, also_liked, n_users, confidence, lift`` for each rule with enough support.

    A rule is kept if at least ``min_users`` users like all of its movies and they make up at least
    ``min_support`` of the users who like any movie.
    """
    likes = RatingMatrix.of(liked_pairs(ratings))
    total_users = likes.cells.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(min_support * total_users))
    is_frequent = F.col("n_users") >= min_count

    like_counts = likes.cells.groupBy("movie_id").agg(F.count("*").alias("n_users"))
    frequent_movies = LookupTable(like_counts.where(is_frequent), "movie_id")
    likes = likes.only_movies(frequent_movies)
    pairs = checkpoint(count_common_users(likes, min_common=min_count).drop("product"))
    triples = count_itemset_support(
        likes, _generate_candidate_triples(pairs, frequent_movies), total_users
    ).where(is_frequent)

    single_itemsets = frequent_movies.table.select(
        F.array("movie_id").alias("movies"), "n_users"
    )
    pair_itemsets = pairs.select(F.array("movie_id", "other_id"), "n_common").toDF(
        "movies", "n_users"
    )
    rules = (
        pair_itemsets.unionByName(triples)
        .withColumn("also_liked", F.explode("movies"))
        .withColumn("liked", F.array_remove("movies", F.col("also_liked")))
    )
    antecedents = LookupTable(single_itemsets.unionByName(pair_itemsets), "movies")
    rules = antecedents.join(rules, movies="liked", n_users="n_liked")
    rules = frequent_movies.join(rules, movie_id="also_liked", n_users="n_also_liked")
    confidence = F.col("n_users") / F.col("n_liked")
    return rules.select(
        "liked",
        "also_liked",
        "n_users",
        confidence.alias("confidence"),
        (confidence * total_users / F.col("n_also_liked")).alias("lift"),
    )


def _generate_candidate_triples(
    pairs: DataFrame, frequent_movies: LookupTable
) -> DataFrame:
    """Return the sorted ``movies`` triples whose three pairs are all frequent (Apriori pruning).

    Each pair is an edge directed from the less popular to the more popular movie. Very popular
    movies have a high degree but few outgoing edges, which keeps the number of two-hop paths small.
    """
    pairs_with_counts = frequent_movies.join(
        frequent_movies.join(pairs), movie_id="other_id", n_users="other_users"
    )
    endpoints = F.sort_array(
        F.array(
            F.struct("n_users", "movie_id"),
            F.struct(
                F.col("other_users").alias("n_users"),
                F.col("other_id").alias("movie_id"),
            ),
        )
    )["movie_id"]
    edges = LookupTable(
        pairs_with_counts.select(
            endpoints[0].alias("source"), endpoints[1].alias("target")
        ),
        "source",
    )
    paths = edges.join(
        edges.table.toDF("first", "second"), source="second", target="third"
    )
    triangles = join_lookup(
        paths, edges.table.toDF("first", "third"), "first", "third", how="left_semi"
    )
    return triangles.select(
        F.sort_array(F.array("first", "second", "third")).alias("movies")
    )
