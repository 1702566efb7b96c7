"""Locality-aware batching of rows that share many keys, based on a few sampled keys per row.

A row's ``picks`` are a sample of its most frequent keys, and the top one is its ``favourite``. Very
similar rows can still have dozens of different favourites, so each sampled key is mapped to the
favourite it most often co-occurs with. A row's cluster key (``home``) is the one that most of its
sampled keys map to.

Cluster keys only affect how often shared data is shuffled, never the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.scaling.skew import attach
from tastekin.sources.scratch import materialize

PICKS = 6
# A sampled key maps to another favourite unless it is itself the favourite this many times as often.
FOLLOWING = 4
FURTHER_LEADS = 2
# Below this many entries, clustering costs more than it saves, so favourites are used directly.
HOMES_FROM = 20_000_000


def picks(key: str, degree: str, max_degree: int) -> Column:
    """Build the ``picks`` aggregate: the most frequent key per hash bucket, up to ``max_degree``."""
    # Add a fraction derived from the key's hash to break ties between equally frequent keys.
    popularity = f"{degree} + pmod(xxhash64({key}), 1000000000) / 1e9"
    bucket_filter = (
        f"{degree} <= {max_degree} AND pmod(xxhash64('lot', {key}), {PICKS}) ="
    )
    bucket_maxima = (
        f"max(if({bucket_filter} {bucket}, {popularity}, NULL))"
        for bucket in range(PICKS)
    )
    return F.expr(f"array_compact(array({', '.join(bucket_maxima)})) AS picks")


def seats(row_stats: DataFrame, entries: int, capacity: int, count: int) -> DataFrame:
    """Assign each ``row`` to one of ``count`` batches, returned as ``crowd``.

    Rows with the same cluster key stay together as far as the batch ``capacity`` allows; larger
    clusters are salted. ``row_stats`` is a materialized table of each ``row`` with its ``picks``
    and its share of the total ``entries``.
    """
    if entries < HOMES_FROM:
        clustered = row_stats.withColumn("home", F.array_max("picks"))
    else:
        clustered = materialize(
            row_stats.drop("picks").join(_assign_home_keys(row_stats), "row", "left"),
            "homes",
        )
    clustered = clustered.selectExpr(
        "row", "entries", "ifnull(home, xxhash64(row)) AS home"
    )
    salt_counts = clustered.groupBy("home").agg(
        F.expr(f"ceil(2 * sum(entries) / {capacity}) AS parts")
    )
    batch_expr = f"pmod(xxhash64(home, pmod(xxhash64(row), parts)), {count}) AS crowd"
    return attach(clustered, salt_counts, "home", "inner").selectExpr("row", batch_expr)


def _assign_home_keys(row_stats: DataFrame) -> DataFrame:
    sampled_keys = row_stats.selectExpr(
        "row", "array_max(picks) AS favourite", "explode(picks) AS pick"
    )
    support = f"count * if(pick = favourite, 1, {FOLLOWING})"
    parent_key = F.expr(f"max_by(favourite, ({support}, favourite)) AS home")
    cooccurrences = sampled_keys.groupBy("pick", "favourite").count()
    ancestors = parents = materialize(
        cooccurrences.groupBy("pick").agg(parent_key), "leads"
    )
    for _ in range(FURTHER_LEADS):
        ancestors = (
            ancestors.toDF("pick", "via")
            .join(parents.toDF("via", "home"), "via")
            .drop("via")
        )
    # Break ties for the mode in favour of the most popular key.
    cluster_key = (-F.mode(-F.col("home"), deterministic=True)).alias("home")
    return (
        attach(sampled_keys, ancestors, "pick", "inner").groupBy("row").agg(cluster_key)
    )
