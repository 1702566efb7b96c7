"""Connected components for graphs of any size, computed in tasks of bounded size."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.forest import local_roots
from tastekin.scaling.skew import attach
from tastekin.session import Limits
from tastekin.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) with a union-find in every task.
    Edges are hash-partitioned, so a high-degree node does not skew any one task, and each node is
    merged into the lowest-hash node that any task can reach from it. Each round shrinks the graph
    by a constant factor regardless of its diameter, until the remaining edges fit in one task.
    """
    edges_per_task = Limits.of(edges.sparkSession).piece_size
    edges, num_edges = materialize_with_count(edges.toDF("node", "other"), "links")
    merge_maps = []
    while num_edges > edges_per_task:
        partitioned = edges.repartition(
            ceil(num_edges / edges_per_task), "node", "other"
        )
        roots = materialize(
            _find_local_roots(partitioned, seed=len(merge_maps)), "stars"
        )
        representatives = roots.groupBy("node").agg(
            F.min_by("root", "priority").alias("component")
        )
        merge_maps.append(materialize(representatives, "merge"))
        relabelled = roots.join(merge_maps[-1], "node").join(
            merge_maps[-1].toDF("root", "other"), "root"
        )
        contracted_edges = relabelled.filter("component <> other").selectExpr(
            "least(component, other) AS node", "greatest(component, other) AS other"
        )
        edges, num_edges = materialize_with_count(contracted_edges.distinct(), "links")
    labels = _find_local_roots(edges.coalesce(1), seed=None).selectExpr(
        "node", "root AS component"
    )
    for merge_map in reversed(merge_maps):
        joined = attach(merge_map, labels.toDF("component", "final"), "component")
        labels = joined.selectExpr("node", "ifnull(final, component) AS component")
    labels = materialize(labels, "components")
    return _relabel_by_min_node(labels) if merge_maps else labels


def _find_local_roots(edges: DataFrame, seed: int | None) -> DataFrame:
    return edges.mapInArrow(
        partial(local_roots, seed=seed), "node BIGINT, root BIGINT, priority BIGINT"
    )


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return attach(labels, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )
