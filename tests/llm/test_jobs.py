"""Test the jobs and the pipeline on sample and edge-case tables."""

import random
import zlib
from collections import Counter
from hashlib import sha256
from math import ceil

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastekin import cli
from tastekin.llm import nearest, queries, recipe
from tastekin.llm.embedding_dedup import Tile
from tastekin.llm.frames import stored
from tastekin.llm.inputs import SCHEMAS, read_corpus_table
from tests.llm.brute_force import compute_simhash, find_repeated_positions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    generate_duplicate_texts,
    split_words,
)
from tests.support import create_arrow_table, assert_same_rows, create_df


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def run_duckdb_query(query, folder, *tables):
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{folder}/{table}.parquet").to_view(table)
        return connection.sql(query).fetchall()


@pytest.fixture(scope="module", params=["sample", "odd"])
def documents_folder(request, folder, tmp_path_factory):
    if request.param == "sample":
        return folder
    path = tmp_path_factory.mktemp("odd")
    texts = generate_duplicate_texts(0)
    tables = {
        "documents": [(i, text, [None, "", "en"][i % 3]) for i, text in texts.items()],
        "labels": [(i, [None, 0, 1][i // 3 % 3], i % 2) for i in texts if i % 5],
        "benchmark": [
            *enumerate(EDGE_CASE_TEXTS),
            (9, generate_text(0, 30)),
            (10, generate_text(0, 70)),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), path / f"{name}.parquet"
        )
    return str(path)


def test_filter_audit_matches_reference_sql(spark, documents_folder):
    expected = run_duckdb_query(
        queries.FILTER_ORDER_AUDIT_SQL, documents_folder, "documents", "labels"
    )
    assert len(expected) % 600 == 0 and all(map(any, zip(*expected)))
    assert_same_rows(queries.filter_order_audit(spark, documents_folder), expected)


def test_benchmark_overlaps_match_reference_sql(spark, documents_folder):
    expected = run_duckdb_query(
        queries.BENCHMARK_OVERLAPS_SQL, documents_folder, "documents", "benchmark"
    )
    assert {contaminated for *_, contaminated in expected} == {False, True}
    assert_same_rows(queries.benchmark_overlaps(spark, documents_folder), expected)


def test_hard_negatives_match_reference_sql(spark, folder):
    expected = run_duckdb_query(queries.HARD_NEGATIVES_SQL, folder, "embeddings")
    assert expected
    assert_same_rows(queries.hard_negatives(spark, folder), expected)


def test_bounds_prune_most_cosine_computations_on_small_table(
    spark, folder, monkeypatch
):
    checked_pairs, remaining_pairs = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_contenders = Tile.contenders

    def count_candidates(tile, rows, other, columns, threshold):
        assert sum(stage.shape[1] - 2 for stage in tile.stages) < tile.vectors.shape[1]
        checked_pairs.add(len(rows) * len(columns))
        rows, columns = original_contenders(tile, rows, other, columns, threshold)
        remaining_pairs.add(len(rows) * len(columns))
        return rows, columns

    monkeypatch.setattr(Tile, "contenders", count_candidates)
    total_pairs = queries.embedding_near_duplicates(spark, folder).count() ** 2 / 2
    assert checked_pairs.value >= total_pairs > 100 * remaining_pairs.value


def test_nearest_embeddings_recall_depends_on_hash_table_probes(
    spark, data_dir, monkeypatch
):
    folder, ground_truth = (
        str(data_dir / "sf0.1"),
        """
        SELECT a.vec_id, b.vec_id FROM embeddings a JOIN embeddings b ON a.vec_id <> b.vec_id
        WHERE a.vec_id % 20 = 0 QUALIFY 20 >= row_number() OVER (
            PARTITION BY a.vec_id ORDER BY list_inner_product(a.embedding, b.embedding) DESC)""",
    )
    ground_truth = set(run_duckdb_query(ground_truth, folder, "embeddings"))

    def compute_recall():
        neighbours = queries.nearest_embeddings(spark, folder).collect()
        assert Counter(row.query_id for row in neighbours) == Counter(
            query_id for query_id, _ in ground_truth
        )
        return len(
            ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
        ) / len(ground_truth)

    assert compute_recall() >= 0.9
    monkeypatch.setattr(nearest, "_probes_needed", lambda *_: 1)
    assert compute_recall() < 0.5


def test_fingerprints_are_sixteen_hex_digits(spark, documents_folder):
    texts = run_duckdb_query(
        "SELECT doc_id, text FROM documents", documents_folder, "documents"
    )
    result_df = queries.simhash_near_duplicates(spark, documents_folder)
    expected = [(doc_id, f"{compute_simhash(text):016x}") for doc_id, text in texts]
    assert_same_rows(result_df.select("doc_id", "fingerprint"), expected)


def test_mix_sources_upsamples_to_150_percent_of_word_count(spark, folder):
    rows = queries.mix_sources(spark, folder).collect()
    texts = run_duckdb_query("SELECT doc_id, text FROM documents", folder, "documents")
    assert {row.doc_id: row.size for row in rows} == {
        i: len(split_words(text)) for i, text in texts
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    sampled_words, total_words = (
        sum(row[name] for row in rows) for name in ("taken", "size")
    )
    assert sampled_words == pytest.approx(1.5 * total_words, rel=0.03)


def test_repeated_word_windows_match_reference_sql(spark, documents_folder):
    folder = documents_folder
    expected = run_duckdb_query(queries.REPEATED_WORD_WINDOWS_SQL, folder, "documents")
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(queries.repeated_word_windows(spark, folder), expected)


@pytest.mark.parametrize("precision", [pa.float32(), pa.float64()], ids=str)
def test_embedding_near_duplicates_match_reference_sql(spark, tmp_path, precision):
    vectors = np.random.default_rng(0).normal(size=(150, 6)).tolist()
    embeddings = pa.array([*vectors, None, [0] * 6], pa.list_(precision))
    table = pa.table({"vec_id": range(152), "embedding": embeddings})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_duckdb_query(
        queries.EMBEDDING_NEAR_DUPLICATES_SQL, tmp_path, "embeddings"
    )
    assert any(n_links for _, n_links, _, _ in expected)
    assert_same_rows(queries.embedding_near_duplicates(spark, str(tmp_path)), expected)


def test_repeated_byte_string_digests_match_brute_force(spark, documents_folder):
    folder = documents_folder
    query = "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    doc_bytes = dict(run_duckdb_query(query, folder, "documents"))
    expected = []
    for doc_id, removed in find_repeated_positions(doc_bytes, 100).items():
        remaining = bytes(
            byte for pos, byte in enumerate(doc_bytes[doc_id]) if pos not in removed
        )
        n_spans = sum(pos - 1 not in removed for pos in removed)
        expected.append(
            (
                doc_id,
                len(doc_bytes[doc_id]),
                len(removed),
                n_spans,
                sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_byte_strings(spark, folder), expected)


def test_toxicity_recall_and_precision_on_holdout_set(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels_df = read_corpus_table(spark, folder, "labels")
    scored_rows = (
        queries.toxicity_scores(spark, folder).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


@pytest.fixture(scope="module")
def book_outcomes(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rng = random.Random(0)
    docs_df, labels_df = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = recipe.train_toxicity_model(spark, folder)
    scored_df = model.classify(
        docs_df.join(labels_df, "doc_id").filter(recipe.HOLDOUT_PREDICATE),
        recipe.TOXICITY_THRESHOLD,
    )
    correct_rows = scored_df.filter("predicted = toxic").orderBy("doc_id").collect()
    clean_texts, toxic_texts = (
        [row.text for row in correct_rows if row.toxic == label] for label in (0, 1)
    )
    # Synthetic books of about 25,000 words each, with and without a toxic document in the middle.
    halves = [
        [" ".join(rng.sample(clean_texts, 32)) for _ in range(2)] for _ in range(20)
    ]
    books = [(0, " ".join(parts)) for parts in halves]
    books += [(1, f" {rng.choice(toxic_texts)} ".join(parts)) for parts in halves]
    predictions_df = model.classify(
        create_df(spark, books, "toxic INT, text STRING"), recipe.TOXICITY_THRESHOLD
    )
    return Counter(map(tuple, predictions_df.select("toxic", "predicted").collect()))


def test_toxicity_classification_is_robust_to_document_length(book_outcomes):
    assert book_outcomes[1, 1] == 20 and book_outcomes[0, 0] >= 19


@pytest.mark.xfail(
    reason="Weak evidence from two joined texts can add up within one passage."
)
def test_no_false_positives_on_clean_books(book_outcomes):
    assert book_outcomes[0, 1] == 0


def test_sample_document_packing_is_near_optimal(spark, folder):
    packed_df = queries.pack_documents(spark, folder)
    n_tokens, n_sequences = packed_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert n_sequences <= ceil(n_tokens / 4096) + 1


def test_job_runs_from_cli(spark, folder, tmp_path):
    jobs = {job.__name__: job for job in queries.JOBS}
    output_path = str(tmp_path / "counts")
    cli.main(["word_piece_counts", "--folder", folder, "--save", output_path], jobs)
    texts = run_duckdb_query("SELECT doc_id, text FROM documents", folder, "documents")
    counts_df = spark.read.parquet(output_path).select("doc_id", "n_words")
    assert_same_rows(
        counts_df, [(doc_id, len(split_words(text))) for doc_id, text in texts]
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    # Synthetic rows: edge-case texts, a duplicate row, a null ID, and a passage shared by two documents.
    passage = generate_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 200)} {passage}",
        f"{passage} {generate_text(2, 9000)}",
    ]
    edge_case_rows = [(1000 + i, text) for i, text in enumerate(texts)] + [
        (1003, "one"),
        (None, "no id"),
    ]
    docs_df = read_corpus_table(spark, folder, "documents")
    docs_df = docs_df.union(create_df(spark, edge_case_rows, SCHEMAS["documents"]))
    stage_dfs = [
        docs_df.withColumns(
            dict.fromkeys(("score", "removed", "size", "row"), F.lit("mine"))
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, trimmed, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    dropped_ids = {row.doc_id for row in raw} - {row.doc_id for row in filtered}
    labels = dict(
        run_duckdb_query("SELECT doc_id, toxic FROM labels", folder, "labels")
    )
    assert sum(labels.get(i) == 1 for i in dropped_ids) >= 0.7 * sum(labels.values())
    assert sum(labels.get(i) == 0 for i in dropped_ids) <= 2
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    words = {row.doc_id: tuple(split_words(row.text)) for row in deduplicated}
    removed = find_repeated_positions(words, 20)
    remaining = {
        i: [word for pos, word in enumerate(words[i]) if pos not in removed[i]]
        for i in words
    }
    assert len(removed[1008]) == 60
    assert {row.doc_id: split_words(row.text) for row in trimmed} == {
        i: doc_words
        for i, doc_words in remaining.items()
        if doc_words or not removed[i]
    }
    assert all(row.n_chars == len(row.text) for row in trimmed if removed[row.doc_id])
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_pipeline_packs_filtered_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    labels = dict(
        run_duckdb_query("SELECT doc_id, toxic FROM labels", folder, "labels")
    )
    packed_counts = Counter(
        labels.get(doc_id) for doc_id in {row.doc_id for row in pieces}
    )
    input_counts = Counter(labels.values())
    assert (
        packed_counts[1] <= 0.3 * input_counts[1]
        and packed_counts[0] >= 0.6 * input_counts[0]
    )
    assert max(row.offset + row.length for row in pieces) <= 4096


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            create_arrow_table([], SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
