"""Analytics on the directed nearest-neighbour graph: hubs, communities and PageRank.

``links`` is the output of ``neighbours.find_positive_links``. A user's out-degree is small but
their in-degree is unbounded, so incoming links are only ever counted or summed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.operators.matrix import RatingMatrix
from tastekin.scaling.components import connected_components
from tastekin.scaling.skew import attach
from tastekin.sources.scratch import materialize, materialize_with_count

STEPS_PER_CHECKPOINT = 5


def find_mutual_links(links: DataFrame) -> DataFrame:
    """Return the links that exist in both directions."""
    reversed_links = links.selectExpr(
        "neighbour_id AS user_id", "user_id AS neighbour_id"
    )
    return links.select(*reversed_links.columns).join(
        reversed_links, reversed_links.columns, "left_semi"
    )


def compute_hub_stats(matrix: RatingMatrix, links: DataFrame) -> DataFrame:
    """Return each user's in-degree (``chosen_by``) and number of ``mutual`` links."""
    in_degrees = links.groupBy("neighbour_id").count().toDF("user_id", "chosen_by")
    mutual_counts = (
        find_mutual_links(links).groupBy("user_id").count().toDF("user_id", "mutual")
    )
    users = matrix.users.select("user_id", "movies")
    return (
        users.join(in_degrees, "user_id", "left")
        .join(mutual_counts, "user_id", "left")
        .fillna(0)
    )


def find_communities(matrix: RatingMatrix, links: DataFrame) -> DataFrame:
    """Assign each user to a connected component of the mutual-link graph.

    ``community_id`` is the smallest user id in the component, and ``members`` is its size.
    """
    components = connected_components(
        find_mutual_links(links).filter("user_id < neighbour_id")
    )
    labelled = matrix.users.join(
        components.toDF("user_id", "component"), "user_id", "left"
    )
    labelled = labelled.selectExpr(
        "user_id", "ifnull(component, user_id) AS community_id"
    )
    sizes = labelled.groupBy("community_id").agg(F.count("*").alias("members"))
    return attach(labelled, sizes, "community_id", "inner").select(
        *labelled.columns, "members"
    )


def compute_pagerank(
    matrix: RatingMatrix,
    links: DataFrame,
    num_iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each user's PageRank (``influence``), weighting links by similarity.

    Dangling users (no outgoing links) distribute their rank uniformly. Similarity is symmetric, so
    they have no incoming links either: each holds only the base rank, and their total can be
    computed without scanning the data.
    """
    adjacency_lists, num_linked_users = materialize_with_count(
        links.groupBy("user_id").agg(
            F.expr("collect_list(struct(neighbour_id, similarity)) AS links"),
            F.expr("sum(similarity) AS total"),
        ),
        "lists",
    )
    num_users = max(matrix.summary.users, 1)
    base_rank = 1 / num_users
    contributions = adjacency_lists.selectExpr("user_id", "0D AS received")

    def with_pagerank(df: DataFrame) -> DataFrame:
        pagerank = base_rank + damping * F.expr("ifnull(received, 0)")
        return df.join(contributions, "user_id", "left").withColumn(
            "influence", pagerank
        )

    for iteration in range(1, num_iterations + 1):
        contributions = (
            with_pagerank(adjacency_lists)
            .selectExpr("influence / total AS rate", "inline(links)")
            .groupBy(F.col("neighbour_id").alias("user_id"))
            .agg(F.expr("sum(rate * similarity) AS received"))
        )
        base_rank = (
            1 - damping + damping * (num_users - num_linked_users) * base_rank
        ) / num_users
        if iteration % STEPS_PER_CHECKPOINT == 0:
            contributions = materialize(contributions, "influence")
    return with_pagerank(matrix.users).select("user_id", "influence")
