"""Nearest-neighbour search for users who rated hot movies (those with very many raters).

A self-join on a hot movie is quadratic in its raters, so each user's hot movies are excluded from
candidate generation. Candidates come from the user's other movies, and the hot movies' contribution
to those similarities is added by lookup. All remaining users share only hot movies with the user.

Users with similar ratings on the same hot movies are grouped into a bucket (``shelf``). Raters are
ranked once per bucket against its representative: a synthetic user who is at least as similar to
every rater as any bucket member is. Only the top candidates need to be compared, and the cutoff
score is an upper bound for all the rest. The result is exact.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekin.kernels.rows import EntryRole
from tastekin.operators.long_tail import BARS_FROM, is_self_join_cheap
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.meetings import Meetings
from tastekin.operators.similarity import SimilarityMeasure, to_user_factor
from tastekin.scaling.products import multiply_distinct, stock_shelves
from tastekin.scaling.skew import attach
from tastekin.scaling.threshold import Pass, CandidateIndex
from tastekin.session import Limits
from tastekin.sources.scratch import materialize_with_aggregates

# Floating-point tolerance: a similarity and its upper bound accumulate different rounding errors.
ROUNDING = 1e-14
# On a dense matrix, buckets must cover this fraction of query users to justify the lookup cost.
LEAST_SHARE = 0.25


@dataclass(frozen=True)
class Fans:
    """Users who share a bucket with others, and one pass over each bucket's top candidates.

    Attributes:
        set_aside: the bucketed users' hot-movie cells, as a user factor.
        strongest: the search pass, whose candidates are raters identified by ``other_id``.
    """

    matrix: RatingMatrix
    measure: SimilarityMeasure
    set_aside: DataFrame
    strongest: Pass

    @classmethod
    def among(
        cls,
        matrix: RatingMatrix,
        cells: DataFrame,
        measure: SimilarityMeasure,
        depth: int,
    ) -> "Fans | None":
        """Bucket the users in ``cells``, or return None if that saves no work at this ``depth``.

        Deeper passes use finer buckets, which balances the two costs and tightens the bounds.
        """
        hot_key_size = Limits.of(matrix.spark).hot_key_size
        if matrix.summary.most_raters <= max(hot_key_size, depth):
            return None
        query_cells = _filter_hot_movie_cells(
            cells.filter(F.col("movies") <= hot_key_size), measure, hot_key_size
        )
        if is_self_join_cheap(matrix, query_cells):
            return None
        bucketed = _assign_user_buckets(
            query_cells, measure, fineness=isqrt(depth) // 4 + 1
        )
        bucketed, stats = materialize_with_aggregates(
            bucketed, "fans", fans=F.count_if("first")
        )
        if not stats["fans"] or _tiles_are_cheaper(matrix, query_cells, stats["fans"]):
            return None
        hot_cells = _filter_hot_movie_cells(
            matrix.cells, measure, hot_key_size
        ).selectExpr("*", "sign(value) side")
        candidates = stock_shelves(
            _select_bucket_representatives(bucketed, measure),
            hot_cells,
            matrix.summary.ratings,
            measure.combine,
            depth,
        )
        user_buckets = bucketed.filter("first").select(
            "id", "shelf", "own", "least", "count"
        )
        user_buckets = user_buckets.withColumnRenamed("id", "user_id")

        def upper_bound(score: Column) -> Column:
            return (
                measure.ceiling(score, *map(F.col, ("own", "least", "count")))
                + ROUNDING
            )

        candidates = candidates.toDF("shelf", "other_id", "value")
        index = CandidateIndex(
            ["shelf"], "other_id", candidates, user_buckets, upper_bound
        )
        search_pass = Pass.begin(
            index, depth, user_buckets.select("user_id"), stats["fans"]
        )
        return cls(matrix, measure, bucketed, search_pass)

    def closest(self, k: int) -> DataFrame:
        """Return each bucketed user's top ``k`` neighbours as matrix product records.

        Candidates are the co-raters of the user's non-hot movies and the bucket's top candidates.
        """
        matrix, search_pass = self.matrix, self.strongest
        hot_key_size = Limits.of(matrix.spark).hot_key_size
        hot_cells = _filter_hot_movie_cells(matrix.cells, self.measure, hot_key_size)
        cold_cells = to_user_factor(matrix.cells, self.measure.value)
        cold_cells = cold_cells.filter(f"value <> 0 AND degree <= {hot_key_size}")
        query_cells = cold_cells.join(search_pass.users.toDF("id"), "id", "left_semi")
        bucket_exprs = "shelf AS key", f"{search_pass.depth}L AS degree"
        user_buckets = search_pass.shelves.follows.selectExpr(
            "user_id AS id", *bucket_exprs
        )
        top_candidates = search_pass.tops.selectExpr("other_id AS id", *bucket_exprs)
        factors = Meetings.all_of(
            [
                Meetings.walked(query_cells, cold_cells, EntryRole.WALKED),
                Meetings.looked_up(
                    self.set_aside,
                    hot_cells,
                    query_cells,
                    cold_cells,
                    EntryRole.LOOKED_UP,
                ),
                Meetings.looked_up(
                    self.set_aside,
                    hot_cells,
                    user_buckets,
                    top_candidates,
                    EntryRole.SHELVED,
                ),
            ]
        )
        records = multiply_distinct(
            *factors, matrix.summary.ratings, self.measure.combine, k
        )
        return records.withColumnRenamed("row", "user_id")


def _tiles_are_cheaper(matrix: RatingMatrix, own: DataFrame, fans: int) -> bool:
    """Return whether nearly all users overlap and most query users need a full scan anyway."""
    summary = matrix.summary
    if summary.users < BARS_FROM or summary.meetings <= summary.users**2:
        return False
    return fans < LEAST_SHARE * own.select("id").distinct().count()


def _filter_hot_movie_cells(
    cells: DataFrame, measure: SimilarityMeasure, hot_key_size: int
) -> DataFrame:
    return to_user_factor(cells, measure.value).filter(
        f"value <> 0 AND degree > {hot_key_size}"
    )


def _assign_user_buckets(
    own: DataFrame, measure: SimilarityMeasure, fineness: int
) -> DataFrame:
    """Add a bucket (``shelf``) and normalised value (``bearing``), dropping single-user buckets.

    Each cell also gets its user's cell ``count`` and maximum absolute value (``own``), the bucket's
    minimum of that value (``least``), and a flag marking the user's ``first`` cell.
    """
    user_window = Window.partitionBy("id")
    normalised = own.withColumns(
        {
            "own": F.max(F.abs("value")).over(user_window),
            "count": F.count("*").over(user_window),
            "first": F.col("key") == F.min("key").over(user_window),
        }
    ).withColumn(
        "bearing", F.col("value") / measure.extent(F.col("own"), F.col("count"))
    )
    # Quantise with asinh: bins are roughly linear for values up to 1 and logarithmic above that.
    bin_expr = f"floor(asinh(bearing * sqrt(count)) * {fineness})"
    bucket_hash = F.bit_xor(
        F.expr(f"xxhash64(key, abs(value) = own, {bin_expr})")
    ).over(user_window)
    bucketed = normalised.withColumn("shelf", bucket_hash)
    bucket_stats = bucketed.groupBy("shelf").agg(
        F.min("own").alias("least"), F.count_if("first").alias("fans")
    )
    return attach(
        bucketed, bucket_stats.filter("fans > 1").drop("fans"), "shelf", "inner"
    )


def _select_bucket_representatives(
    bucketed: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Select the ``bearing`` that maximises similarity per bucket, movie and sign (``side``)."""
    sign_expr = f"side * {measure.direction}"
    return (
        bucketed.selectExpr("*", "explode(array(-1D, 1D)) AS side")
        .groupBy(F.col("shelf").alias("id"), "key", "side", "degree")
        .agg(F.expr(f"{sign_expr} * max({sign_expr} * bearing) AS value"))
    )
