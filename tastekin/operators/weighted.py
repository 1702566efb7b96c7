"""Predictors that weight each rater of a movie by their similarity to the target user.

All of them adjust the user's mean by ``sum(similarity * dev) / sum(abs(similarity))``, or fall back
to the mean when no rater contributes. They differ in which raters they include.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekin.functions.numbers import EPSILON, snap_to_unit_range
from tastekin.operators.all_votes import compute_all_vote_sums
from tastekin.operators.baseline import (
    Baseline,
    apply_deviations,
    compute_mean_deviations,
)
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.neighbours import RANK_EXPR, count_top_k_expr, truncate_lists
from tastekin.operators.ratings import RATING_KEY, get_distinct_pairs
from tastekin.operators.search import NeighbourSearch
from tastekin.operators.similarity import COSINE, USER_PAIR_KEY, SimilarityMeasure
from tastekin.operators.votes import (
    dense_tallies,
    compute_deviations_by_size,
    tallies,
    votes,
)
from tastekin.scaling.products import to_factor, packs
from tastekin.scaling.skew import attach, build_ranking_order, top_k
from tastekin.session import Limits
from tastekin.sources.scratch import materialize

NEIGHBOURS = 300
# Minimum number of ratings at which votes on a dense matrix are aggregated in tiles.
TILES_FROM = 500_000


def uniform_predictor(matrix: RatingMatrix) -> Baseline:
    """Build the predictor with equal weights for all raters, which reduces to the baseline."""
    movie_deviations = materialize(compute_mean_deviations(matrix.cells), "deviations")
    return Baseline(matrix.user_means, movie_deviations, matrix.scale)


@dataclass(frozen=True)
class AllRatersPredictor:
    """Predict from all raters of the movie, including the target user.

    Similarities are computed on demand.
    """

    matrix: RatingMatrix
    measure: SimilarityMeasure

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the weighted ``deviation`` and ``prediction`` to each user-movie pair."""
        vote_sums = compute_all_vote_sums(
            self.matrix, self.measure, get_distinct_pairs(pairs)
        )
        return _predict_from_sums(self.matrix, pairs, vote_sums)


@dataclass(frozen=True)
class PrecomputedSimilarityPredictor:
    """Predict from a caller-supplied table of ``user_id``, ``other_id`` and ``similarity``.

    The table must have at most one row per ordered pair. Missing and null similarities count as 0.
    """

    matrix: RatingMatrix
    similarities: DataFrame

    def nonzero(self) -> DataFrame:
        """Return the non-null, non-zero similarities."""
        return (
            self.similarities.select(*USER_PAIR_KEY, "similarity")
            .dropna()
            .filter("similarity <> 0")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the weighted ``deviation`` and ``prediction`` to each user-movie pair."""
        similarities = self.nonzero()
        with_counts = attach(
            similarities, similarities.groupBy("user_id").count(), "user_id", "inner"
        )
        cells = to_factor(
            with_counts, "bigint(other_id)", "bigint(user_id)", "similarity", "count"
        )
        lists = packs(cells).selectExpr("key AS user_id", "ids", "values AS scores")
        lists = materialize(lists, "similarities")
        return _predict_from_sums(
            self.matrix, pairs, tallies(self.matrix, lists, get_distinct_pairs(pairs))
        )


@dataclass(frozen=True)
class NearestNeighbours:
    """Predict from the user's ``k`` nearest neighbours, weighted by similarity.

    ``neighbours`` holds either the neighbour lists or the search that computes them.
    """

    matrix: RatingMatrix
    neighbours: DataFrame | NeighbourSearch
    k: int

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        k: int = NEIGHBOURS,
        users: DataFrame | None = None,
        measure: SimilarityMeasure = COSINE,
    ) -> "NearestNeighbours":
        """Find the neighbours of all users, or only of ``users`` if given.

        On a large matrix the search is lazy and reruns for each batch of predictions until
        ``lists`` is accessed. Access it first when predicting repeatedly for the same users.
        """
        search = NeighbourSearch(matrix, k, measure, users)
        return cls(matrix, search if search.pays_to_wait() else search.lists(), k)

    @property
    def lists(self) -> DataFrame:
        return (
            self.neighbours.lists()
            if isinstance(self.neighbours, NeighbourSearch)
            else self.neighbours
        )

    def lists_to_save(self) -> DataFrame:
        """Return ``lists``, skipping the intermediate copy if the search is still pending."""
        return (
            self.neighbours.lists_to_read_once() if self._is_unlisted() else self.lists
        )

    def narrowed(self, users: DataFrame) -> "NearestNeighbours":
        """Return a copy of the model with only the given users' neighbour lists."""
        user_ids = users.select("user_id").distinct()
        return replace(
            self, neighbours=self.lists.join(user_ids, "user_id", "left_semi")
        )

    def truncated(self, k: int) -> "NearestNeighbours":
        """Return a copy truncated to ``k`` neighbours, equivalent to refitting with that ``k``."""
        self._require(k)
        return replace(
            self, neighbours=truncate_lists(self.lists, count_top_k_expr(k)), k=k
        )

    def first_movies(self, count: int) -> DataFrame:
        """Return catalogue movies, including at least the ``count`` with lowest ``movie_id``."""
        return self.matrix.movies

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the weighted ``deviation`` and ``prediction`` to each user-movie pair."""
        if self._is_unlisted():
            deviations = self.neighbours.deviations(get_distinct_pairs(pairs), [self.k])
            deviation_col = snap_to_unit_range(F.expr("deviations[0]")).alias(
                "deviation"
            )
            return _predict_from_deviations(
                self.matrix, pairs, deviations.select(*RATING_KEY, deviation_col)
            )
        summary = self.matrix.summary
        pack_size = Limits.of(self.matrix.spark).pack_size
        is_dense = summary.meetings > max(summary.users**2, pack_size * summary.ratings)
        tally_fn = (
            dense_tallies if is_dense and summary.ratings >= TILES_FROM else tallies
        )
        return _predict_from_sums(
            self.matrix,
            pairs,
            tally_fn(self.matrix, self.lists, get_distinct_pairs(pairs)),
        )

    def predict_at(self, pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Return a ``prediction`` for each pair at each neighbourhood size ``k``.

        ``supported`` is true if any neighbour contributed. A shorter neighbour list is a prefix of
        a longer one, so the votes are computed once for all sizes.
        """
        self._require(max(sizes))
        distinct_pairs = get_distinct_pairs(pairs)
        sizes = sorted(sizes)
        if self._is_unlisted():
            deviations = self.neighbours.deviations(distinct_pairs, sizes)
        else:
            deviations = compute_deviations_by_size(
                tallies(self.matrix, self.lists, distinct_pairs, RANK_EXPR), sizes
            )
        # Join the deviations last because they make up most of the row size.
        joined = attach(
            self.matrix.user_means.predict(pairs, "_mean"), deviations, RATING_KEY
        )
        prediction = self.matrix.scale.rating(
            "_mean", F.expr("ifnull(deviations[at], 0)")
        )
        return joined.select("*", F.posexplode(F.lit(sizes)).alias("at", "k")).select(
            *pairs.columns,
            "k",
            prediction.alias("prediction"),
            F.expr("deviations[at] IS NOT NULL AS supported"),
        )

    def explain(self, pairs: DataFrame, top_n: int = 3) -> DataFrame:
        """Return each pair's ``top_n`` neighbours, ranked by absolute ``contribution``."""
        pair_window = Window.partitionBy(*RATING_KEY)
        contribution = F.expr("similarity * dev") / F.sum(F.abs("similarity")).over(
            pair_window
        )
        contributions = votes(
            self.matrix, self.lists, get_distinct_pairs(pairs)
        ).select(
            *RATING_KEY,
            F.col("other_id").alias("neighbour_id"),
            "similarity",
            contribution.alias("contribution"),
        )
        non_negligible = contributions.filter(F.abs("contribution") >= EPSILON)
        top_contributors = top_k(
            non_negligible,
            RATING_KEY,
            build_ranking_order(F.abs("contribution"), "neighbour_id"),
            top_n,
        )
        return attach(pairs, top_contributors, RATING_KEY, "inner")

    def _is_unlisted(self) -> bool:
        return (
            isinstance(self.neighbours, NeighbourSearch) and self.neighbours.is_pending
        )

    def _require(self, k: int) -> None:
        if k > self.k:
            raise ValueError(
                f"The model has {self.k} neighbours, but {k} are asked for."
            )


def _predict_from_sums(
    matrix: RatingMatrix, pairs: DataFrame, vote_sums: DataFrame
) -> DataFrame:
    return _predict_from_deviations(matrix, pairs, _deviations(vote_sums))


def _predict_from_deviations(
    matrix: RatingMatrix, pairs: DataFrame, deviations: DataFrame
) -> DataFrame:
    with_deviations = attach(pairs, deviations, RATING_KEY)
    return apply_deviations(
        with_deviations, pairs.columns, matrix.user_means, matrix.scale
    )


def _deviations(vote_sums: DataFrame) -> DataFrame:
    # Every real vote has a weight (force) of at least EPSILON, so a smaller total is
    # floating-point cancellation error.
    deviation = F.expr(f"if(sum(force) > {EPSILON / 2}, sum(pull) / sum(force), 0)")
    return vote_sums.groupBy(*RATING_KEY).agg(
        snap_to_unit_range(deviation).alias("deviation")
    )
