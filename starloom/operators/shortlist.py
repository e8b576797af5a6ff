"""Approximate top-k recommendations that cut scoring cost by pruning movie clusters per user.

Every movie is considered for every user through its cluster. Results depend only on the user's own
vector and the catalog, so users with niche preferences are served as well as any others.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starloom.operators.factors import FactorModel
from starloom.operators.matching import find_top_k_matches, count_preceding_duplicates
from starloom.operators.recommend import LIST_LENGTH

DEFAULT_RADIUS_FACTOR = 0.45

_MOVIES_PER_CLUSTER = 32
_KMEANS_ITERATIONS = 4
_USER_BATCH_SIZE = 4096


def approx_recommend(
    model: FactorModel, k: int = LIST_LENGTH, optimism: float = DEFAULT_RADIUS_FACTOR
) -> DataFrame:
    """Approximate ``recommend``: scores are exact, but some of the true top ``k`` may be missed.

    A cluster is searched if a movie offset from its centroid toward the user by ``optimism`` times
    the cluster radius would enter the top ``k``. With ``optimism=1`` the search is exact.
    """
    users = model.users
    movies = model.movies
    search = partial(_search_clusters, optimism)
    return find_top_k_matches(
        users, movies, k, query="user_id", item="movie_id", search=search
    )


class MovieClusterIndex:
    """A k-means index over movie vectors.

    ``scouts`` holds the seed movies, which are scored for every user: the largest-norm movie of
    each cluster and the ``k`` largest-norm movies overall.
    """

    def __init__(self, movies: np.ndarray, k: int):
        self.movies, self.k = movies, k
        # At most k movies with identical vectors can appear in a top-k result.
        eligible = np.flatnonzero(count_preceding_duplicates(movies) < k)
        eligible = eligible[
            np.argsort(-np.linalg.norm(movies[eligible], axis=1), kind="stable")
        ]
        self.centers = movies[eligible[::_MOVIES_PER_CLUSTER]]
        for _ in range(_KMEANS_ITERATIONS):
            affinity = 2 * movies[eligible] @ self.centers.T - (self.centers**2).sum(
                axis=1
            )
            labels = affinity.argmax(axis=1)
            clusters = [eligible[labels == label] for label in np.unique(labels)]
            self.centers = np.array(
                [movies[cluster].mean(axis=0) for cluster in clusters]
            )
        offsets = (
            movies[cluster] - center for cluster, center in zip(clusters, self.centers)
        )
        self.radii = np.array(
            [np.linalg.norm(offset, axis=1).max() for offset in offsets]
        )
        self.scouts = np.union1d([cluster[0] for cluster in clusters], eligible[:k])
        self.others = [np.setdiff1d(cluster, self.scouts) for cluster in clusters]

    def first_look(self, users: np.ndarray, optimism: float) -> tuple[np.ndarray, ...]:
        """Return each user's top k seeds, their scores (lowest last) and a cluster probe mask."""
        scores = users @ self.movies[self.scouts].T
        k = min(self.k, len(self.scouts))
        top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        scores = np.take_along_axis(scores, top_k, axis=1)
        margin = optimism * np.outer(np.linalg.norm(users, axis=1), self.radii)
        return (
            self.scouts[top_k],
            scores,
            users @ self.centers.T + margin > scores[:, -1:],
        )

    def best_cells(self, users: np.ndarray, optimism: float) -> np.ndarray:
        """Return each user's top k seed or probed movies as flat indices into the score matrix."""
        seeds, seed_scores, probe_mask = self.first_look(users, optimism)
        seed_rows = np.repeat(np.arange(len(users)), seeds.shape[1])
        candidates = [(seed_rows, seeds.ravel(), seed_scores.ravel())]
        for members, rows in zip(self.others, map(np.flatnonzero, probe_mask.T)):
            scores = users[rows] @ self.movies[members].T
            row_idx, member_idx = np.nonzero(scores > seed_scores[rows, -1:])
            candidates.append(
                (rows[row_idx], members[member_idx], scores[row_idx, member_idx])
            )
        rows, columns, scores = map(np.concatenate, zip(*candidates))
        order = np.argsort(-scores)
        order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
        row_starts = np.searchsorted(rows[order], np.arange(len(users)))
        top_k = order[row_starts[:, None] + np.arange(seeds.shape[1])]
        return np.sort(rows[top_k] * len(self.movies) + columns[top_k]).ravel()


def _search_clusters(
    optimism: float, users: np.ndarray, movies: np.ndarray, k: int
) -> Iterator[tuple[slice, np.ndarray]]:
    index = MovieClusterIndex(movies, k)
    for start in range(0, len(users), _USER_BATCH_SIZE):
        batch = slice(start, start + _USER_BATCH_SIZE)
        yield batch, index.best_cells(users[batch], optimism)
