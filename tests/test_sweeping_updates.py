"""Tests that large models skip unnecessary passes over the matrix. Uses synthetic ratings."""

import pyarrow.parquet as pq

from tastekin.operators import blockbusters, long_tail
from tastekin.operators.neighbours import links, neighbour_lists
from tastekin.operators.similarity import COSINE
from tastekin.sources.store import Store
from tests.support import assert_same_rows
from tests.test_blockbusters import SkewedDataset


def test_skips_indexing_hot_movie_that_is_cheap_to_scan(spark, monkeypatch):
    monkeypatch.setattr(long_tail, "WALKS_FROM", 0, raising=False)
    monkeypatch.delattr(blockbusters, "stock_shelves")
    session = spark.newSession()
    session.conf.set("spark.tastekin.hot_key_size", 40)
    dataset = SkewedDataset(session, 310, shares=[0.2])
    assert_same_rows(links(neighbour_lists(dataset.matrix, 10)), dataset.links(COSINE))


def test_shards_use_zstd_compression(spark, tmp_path):
    Store(spark, str(tmp_path)).replace("ids", spark.range(100), key=["id"])
    columns = [
        pq.read_metadata(f).row_group(0).column(0) for f in tmp_path.rglob("*.parquet")
    ]
    assert {column.compression for column in columns} == {"ZSTD"}
