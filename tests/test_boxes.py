"""Tests comparing bounding-box aggregation with dense matrix products, on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from tastekin.scaling import boxes

ASKERS, TILE = 200, 300


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.tastekin.piece_size", 4 * TILE)
    return session


def vectors(spark, points, pools, **extra_columns):
    columns = {
        "pool": pools,
        "id": np.arange(len(points)),
        "keys": [np.flatnonzero(point) for point in points],
        "values": [point[point != 0] for point in points],
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def assert_tallies(spark, queries, points, pools=1):
    rng = np.random.default_rng(0)
    deviations = rng.normal(size=len(points))
    rater_counts = rng.integers(1, 4, len(points))
    query_pools, rater_pools = (
        np.arange(len(side)) % pools for side in (queries, points)
    )
    raters_df = vectors(spark, points, rater_pools, devs=deviations, heads=rater_counts)
    tallies_df = boxes.compute_tallies_by_box(
        vectors(spark, queries, query_pools), raters_df
    )
    actual = np.zeros((len(queries), 2))
    index_by_values = {tuple(query[query != 0]): i for i, query in enumerate(queries)}
    for pool, _, values, *sums in tallies_df.select(
        *boxes.VECTOR, "pull", "force"
    ).collect():
        assert pool == query_pools[index_by_values[tuple(values)]]
        actual[index_by_values[tuple(values)]] += sums
    weights = queries @ points.T * (query_pools[:, None] == rater_pools)
    assert actual == pytest.approx(
        np.column_stack([weights @ deviations, abs(weights) @ rater_counts]), 1e-9
    )


def test_tiles_scanned_per_query_grow_as_square_root_of_tile_count(
    session, monkeypatch
):
    rng = np.random.default_rng(1)
    tiles_per_query = {}
    original_tallies_in_tiles = boxes.tallies_in_tiles

    def tallies_in_tiles_spy(queries_df, *args):
        tiles_per_query[num_raters] = queries_df.count() / ASKERS
        return original_tallies_in_tiles(queries_df, *args)

    monkeypatch.setattr(boxes, "tallies_in_tiles", tallies_in_tiles_spy)
    for num_raters in (16 * TILE, 64 * TILE):
        assert_tallies(
            session, rng.normal(size=(ASKERS, 3)), rng.normal(size=(num_raters, 3))
        )
    assert tiles_per_query[64 * TILE] < 2.2 * tiles_per_query[16 * TILE]
    assert tiles_per_query[64 * TILE] < 3 * 64 / 6


def test_handles_varied_group_sizes_ties_and_keys_missing_from_queries(session):
    rng = np.random.default_rng(2)
    # The last two groups get no bounding boxes: one has too many keys, the other too few raters.
    group_sizes = {
        (0,): 700,
        (0, 1): 1500,
        (1, 2, 3): 2600,
        tuple(range(9)): 700,
        (0, 9): 20,
    }
    points = np.concatenate(
        [
            rng.choice([-1.0, -0.5, 0.25, 0.5, 1.0], (size, 10))
            * np.isin(range(10), keys)
            for keys, size in group_sizes.items()
        ]
    )
    queries = rng.normal(size=(ASKERS, 10)) * (rng.random((ASKERS, 10)) < 0.4)
    assert_tallies(session, queries[queries.any(axis=1)], points, pools=2)
