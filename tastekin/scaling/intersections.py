"""Bulk intersection of id lists with each key's cells, using joins driven by the shorter side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.scaling.products import packs
from tastekin.scaling.skew import attach, semi_join, union_all
from tastekin.session import Limits
from tastekin.sources.scratch import materialize_with_aggregates


def find_matching_cells(
    id_lists: DataFrame, requests: DataFrame, cells: DataFrame, *extra_exprs: str
) -> DataFrame:
    """For each requested (row, key) pair, return the key's cells whose ``id`` is in the row's list.

    Each match has ``row``, ``key``, ``id``, ``value`` and the list's ``score``. If both sides are
    within ``pack_size``, they are intersected as arrays. Otherwise the entries of the shorter side
    are looked up in the longer one, so a hot key or row is shuffled only once, however often it is
    requested.

    Args:
        id_lists: ``row``, ``ids`` and ``scores``. A list may be split into any number of chunks.
        requests: distinct ``row`` and ``key``, with the key's ``degree`` and the list's ``length``.
        cells: ``id``, ``key``, ``value`` and ``degree``.
        extra_exprs: additional output columns, as SQL expressions over the columns of ``id_lists``
            and the match's list index ``at``.
    """
    pack_size = Limits.of(id_lists.sparkSession).pack_size
    fits_in_pack = F.greatest("degree", "length") <= pack_size
    has_fewer_cells = F.col("degree") <= F.col("length")
    requests, metrics = materialize_with_aggregates(
        requests,
        "wanted",
        long_lists=F.count_if(~fits_in_pack & has_fewer_cells),
        crowded_keys=F.count_if(~fits_in_pack & ~has_fewer_cells),
    )

    def filter_requests(condition: Column) -> DataFrame:
        return requests.filter(condition).select("row", "key")

    def select_at_index(df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr("row", *columns, "id", "scores[at] AS score", *extra_exprs)

    def explode_lists(df: DataFrame, *columns: str) -> DataFrame:
        # A non-outer explode would add a filter to the scan of the lists and prevent its reuse.
        return select_at_index(
            df.selectExpr("*", "posexplode_outer(ids) AS (at, id)"), *columns
        )

    low_degree_cells = semi_join(
        cells.filter(F.col("degree") <= pack_size), filter_requests(fits_in_pack), "key"
    )
    packed_cells = packs(low_degree_cells).selectExpr("key", "ids AS met", "values")
    joined = attach(
        attach(filter_requests(fits_in_pack), packed_cells, "key", "inner"),
        id_lists,
        "row",
        "inner",
    )
    intersected = joined.withColumn("id", F.explode(F.array_intersect("ids", "met")))
    lookup_exprs = (
        "array_position(ids, id) - 1 AS at",
        "values[array_position(met, id) - 1] AS value",
    )
    match_dfs = [
        select_at_index(intersected.selectExpr("*", *lookup_exprs), "key", "value")
    ]
    if metrics["long_lists"]:
        long_list_requests = filter_requests(~fits_in_pack & has_fewer_cells)
        probe_df = long_list_requests.join(cells.drop("degree"), "key")
        match_dfs.append(
            probe_df.join(
                explode_lists(semi_join(id_lists, long_list_requests, "row")),
                ["row", "id"],
            )
        )
    if metrics["crowded_keys"]:
        # Use the same join as above, so that Spark reuses the shuffle of the lists.
        probe_df = explode_lists(
            attach(
                filter_requests(~fits_in_pack & ~has_fewer_cells),
                id_lists,
                "row",
                "inner",
            ),
            "key",
        )
        match_dfs.append(
            probe_df.join(
                cells.filter(f"degree > {pack_size}").drop("degree"), ["key", "id"]
            )
        )
    return union_all(match_dfs)
