"""Tests for the skew-handling operators and their physical plans."""

import random

import pytest
from pyspark.sql import functions as F

from tastekin.plans import statistics
from tastekin.scaling.components import connected_components
from tastekin.scaling.intersections import find_matching_cells
from tastekin.scaling.products import deal, stripes
from tastekin.scaling.skew import attach, add_rank, compute_running_totals, top_k
from tastekin.scaling.threshold import CandidateIndex, find_top_items
from tastekin.session import Limits, apply_default_settings
from tests.brute_force import rank_ids
from tests.support import assert_same_rows, create_df


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0.

    The session is configured to trigger skew join handling as it would at cluster scale.
    """
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 6000, numPartitions=6)
    return df.selectExpr("id", "if(id % 3 = 0, 0, id % 97) AS key")


def test_join_with_aggregate_uses_skew_join(lopsided, capsys):
    joined_df = attach(lopsided, lopsided.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").sum("id", "count"), capsys
    )


def test_pack_join_uses_skew_join(lopsided, capsys):
    left_df = lopsided.selectExpr("id AS row", "key", "2 AS degree")
    right_df = lopsided.filter("id < 100").selectExpr(
        "id", "key", "1D AS value", "2 AS degree"
    )
    assert "skew=true" in get_executed_plan(stripes(left_df, right_df), capsys)


def test_top_k_applies_group_limit_before_shuffle(lopsided, capsys):
    plan = get_executed_plan(top_k(lopsided, ["key"], [F.desc("id")], 943), capsys)
    assert "943, Partial" in plan


@pytest.mark.parametrize("by", [[], ["key"]])
def test_ranks_continue_across_partitions(lopsided, by):
    window = f"{'PARTITION BY key' if by else ''} ORDER BY id DESC"
    expected = lopsided.selectExpr("*", f"row_number() OVER ({window}) AS rank")
    assert_same_rows(add_rank(lopsided, by, [F.desc("id")]), expected)
    assert_same_rows(
        top_k(lopsided, by, [F.desc("id")], 1500), expected.filter("rank <= 1500")
    )


def test_running_totals_continue_across_partitions(lopsided):
    df = lopsided.withColumn("amount", F.col("id") % 7 - 2)
    expected = df.selectExpr(
        "id", "key", "sum(amount) OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert_same_rows(
        compute_running_totals(df, ["key"], [F.desc("id")], ["amount"]), expected
    )


def test_pack_and_piece_sizes_are_bounded_for_hot_key(tight_spark):
    limits, num_raters = Limits.of(tight_spark), 3000
    right_df = tight_spark.range(num_raters).selectExpr(
        "id", "1 key", "1D value", f"{num_raters} degree"
    )
    left_df = right_df.filter("id < 2").withColumnRenamed("id", "row")
    stripes_df = stripes(left_df, right_df)
    pieces_df = (
        deal(stripes_df, left_df, num_raters)
        .groupBy("row", "piece")
        .agg(F.sum(F.size("ids")).alias("n"))
    )
    sizes = [row.n for row in pieces_df.collect()]
    assert stripes_df.agg(F.max(F.size("ids"))).first()[0] <= 3 * limits.pack_size
    assert max(sizes) <= 1.5 * limits.piece_size
    assert sum(sizes) == 2 * num_raters


def test_find_matching_cells_intersects_requested_cells_with_lists(
    either_spark, capsys
):
    rng = random.Random(0)
    ids = [-(2**63), 2**63 - 1, *range(-1, 38)]
    lists, cells = (
        {
            i: {id: rng.random() for id in rng.sample(ids, size)}
            for i, size in enumerate(sizes)
        }
        for sizes in ([0, 1, 8, 8, 9, 30], [1, 5, 8, 9, 20, 40])
    )
    requests = [
        (r, k, len(cells[k]), len(lists[r])) for r in lists for k in cells if r != k
    ]
    cell_rows = [
        (id, k, value, len(cells[k])) for k in cells for id, value in cells[k].items()
    ]
    matches_df = find_matching_cells(
        either_spark.createDataFrame(
            [(row, [*scores], [*scores.values()]) for row, scores in lists.items()],
            "row BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>",
        ),
        create_df(
            either_spark,
            requests,
            "row BIGINT, key BIGINT, degree BIGINT, length BIGINT",
        ),
        create_df(
            either_spark,
            cell_rows,
            "id BIGINT, key BIGINT, value DOUBLE, degree BIGINT",
        ),
        "at",
    ).select("row", "key", "id", "value", "score", "at")
    expected = [
        (row, key, id, cells[key][id], score, position)
        for row, key, *_ in requests
        for position, (id, score) in enumerate(lists[row].items())
        if id in cells[key]
    ]
    assert_same_rows(matches_df, expected)
    assert "MapInArrow" not in get_executed_plan(matches_df, capsys)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    plan = get_executed_plan(
        statistics.user_averages(spark, str(data_dir / "sf0.001")), capsys
    )
    assert "PushedFilters: [IsNotNull(" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


def search_single_candidate_list(spark, item_values, depth):
    """Return the top three items of ``{item: value}`` for one user, and the depth of each pass."""
    scan_depths = []

    def score_candidates(search_pass):
        scan_depths.append(search_pass.depth)
        return search_pass.offers().withColumnRenamed("value", "score")

    items_df = create_df(
        spark, item_values.items(), "item BIGINT, value DOUBLE"
    ).withColumn("shelf", F.lit(0))
    user_df = spark.range(1).selectExpr("id AS user_id", "0 AS shelf", "3 AS list_size")
    top_df = find_top_items(
        CandidateIndex(["shelf"], "item", items_df, user_df, lambda v: v),
        user_df,
        score_candidates,
        3,
        depth,
    )
    return [row.item for row in top_df.orderBy("rank").collect()], scan_depths


def test_finds_near_tie_beyond_initial_scan_depth(spark):
    values = {item: 0.5 + item * 1e-11 for item in range(30)}
    assert search_single_candidate_list(spark, values, 5) == (
        rank_ids(values)[:3],
        [5, 40],
    )


@pytest.mark.parametrize("catalogue", [100, 10_000])
def test_scan_depth_is_independent_of_catalogue_size(spark, catalogue):
    values = {
        item: 0.5 + item * 1e-11 if item < 30 else 1 / item for item in range(catalogue)
    }
    assert search_single_candidate_list(spark, values, 5) == (
        rank_ids(values)[:3],
        [5, 40],
    )


def test_ties_with_floating_point_noise_need_only_one_pass(spark):
    values = {item: 0.5 + (item % 3) * 2**-53 for item in range(300)}
    assert search_single_candidate_list(spark, values, 5) == ([0, 1, 2], [5])


def test_connected_components_of_long_chains_and_star_graph(either_spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 800)
    chains = [nodes[:2], nodes[2:100], nodes[100:600]]
    star = nodes[600:]
    edges = [
        edge[::step]
        for chain in chains
        for edge in zip(chain, chain[1:])
        for step in (1, -1)
    ]
    edges += [(max(star), node) for node in star]
    labels_df = connected_components(
        create_df(either_spark, edges, "node BIGINT, other BIGINT")
    )
    assert_same_rows(
        labels_df, [(node, min(group)) for group in (*chains, star) for node in group]
    )
