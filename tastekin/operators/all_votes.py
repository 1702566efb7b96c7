"""Similarity-weighted votes from all raters of a movie.

Votes are aggregated in the task that computes the similarities, so similarities are never stored or
shuffled. For each query user, they are computed only against the raters of the queried movies, and
the query user's hot (heavily rated) movies are looked up only for those raters.

A query for a hot movie has too many voters for this approach. Its votes are first aggregated as if
the voters shared only hot movies with the query user. Users with identical vectors over the hot
movies form an equivalence class, and classes are compared instead of users: Jaccard produces few
classes, and cosine uses a tree. A per-user correction then accounts for the voters who also share
non-hot movies with the query user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.rows import EntryRole
from tastekin.operators.long_tail import is_self_join_cheap
from tastekin.operators.matrix import RatingMatrix
from tastekin.operators.meetings import Meetings
from tastekin.operators.ratings import RATING_KEY
from tastekin.operators.similarity import COSINE, SimilarityMeasure, to_user_factor
from tastekin.scaling.boxes import VECTOR, compute_tallies_by_box, tallies_in_tiles
from tastekin.scaling.grids import tile_size, vectors
from tastekin.scaling.products import aggregate_weighted_votes
from tastekin.scaling.skew import attach, semi_join
from tastekin.session import Limits
from tastekin.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)


def compute_all_vote_sums(
    matrix: RatingMatrix, measure: SimilarityMeasure, query_pairs: DataFrame
) -> DataFrame:
    """Return partial ``pull`` and ``force`` sums for distinct (user, movie) pairs.

    ``pull`` is the sum of similarity times deviation, and ``force`` is the sum of absolute
    similarities. A pair may have several rows, which must be summed to get its totals.
    """
    hot_key_threshold = Limits.of(matrix.spark).hot_key_size
    values = to_user_factor(matrix.cells, measure.value).filter("value <> 0")
    voters = to_user_factor(matrix.cells, "dev")
    queries = to_user_factor(query_pairs.join(matrix.movies, "movie_id"), "0")

    def sum_votes(*parts: Meetings) -> DataFrame:
        sums = aggregate_weighted_votes(
            *Meetings.all_of(parts), matrix.summary.ratings, measure.combine
        )
        return sums.toDF(*RATING_KEY, "pull", "force")

    if is_self_join_cheap(matrix, values.union(queries)):
        return sum_votes(
            Meetings.walked(semi_join(values, queries, "id"), values, EntryRole.WALKED),
            Meetings.walked(queries, voters, EntryRole.VOTE),
        )
    is_hot = F.col("degree") > hot_key_threshold
    queries, stats = materialize_with_aggregates(
        queries, "asks", hot=F.count_if(is_hot)
    )
    query_values = materialize(semi_join(values, queries, "id"), "own")
    correction_keys = semi_join(
        query_values.filter(~is_hot), queries.filter(is_hot), "id"
    )
    candidate_keys = queries.filter(~is_hot).unionByName(correction_keys)
    row_sums = sum_votes(
        Meetings.walked(
            query_values.filter(~is_hot), values.filter(~is_hot), EntryRole.WALKED
        ),
        Meetings.looked_up(
            query_values.filter(is_hot),
            values.filter(is_hot),
            candidate_keys,
            voters,
            EntryRole.LOOKED_UP,
        ),
        Meetings.walked(
            queries.filter(~is_hot), voters.filter(~is_hot), EntryRole.VOTE
        ),
        Meetings.looked_up(
            queries.filter(is_hot),
            voters.filter(is_hot),
            correction_keys,
            voters,
            EntryRole.CORRECTION,
        ),
    )
    if not stats["hot"]:
        return row_sums
    return row_sums.union(
        _compute_vote_sums_by_class(
            measure, *(df.filter(is_hot) for df in (queries, voters, values))
        )
    )


def _compute_vote_sums_by_class(
    measure: SimilarityMeasure, queries: DataFrame, voters: DataFrame, values: DataFrame
) -> DataFrame:
    """Compute vote sums as if users shared only hot movies. Inputs must contain only hot movies."""
    profiles = materialize(vectors(values), "profiles")
    query_profiles = queries.selectExpr("id", "key AS pool").join(profiles, "id")
    votes = voters.selectExpr("id", "key AS pool", "value AS dev")
    votes = (
        semi_join(votes, query_profiles, "pool").join(profiles, "id").groupBy(VECTOR)
    )
    representative_id = F.min("id").alias("id")
    voter_classes = votes.agg(
        representative_id, F.sum("dev").alias("devs"), F.count("*").alias("heads")
    )
    voter_classes, num_classes = materialize_with_count(voter_classes, "classes")
    query_classes = query_profiles.groupBy(VECTOR).agg(representative_id)
    if measure is COSINE and num_classes >= tile_size(voter_classes.sparkSession):
        sums = compute_tallies_by_box(
            materialize(query_classes, "asking"), voter_classes
        )
    else:
        sums = tallies_in_tiles(query_classes, voter_classes, measure.tally)
    sums = sums.groupBy(VECTOR).agg(
        F.sum("pull").alias("pull"), F.sum("force").alias("force")
    )
    return attach(query_profiles, sums, VECTOR, "inner").select(
        "id", "pool", "pull", "force"
    )
