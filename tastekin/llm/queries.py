"""Jobs that apply each corpus operator to a full table and report row-level results.

Texts and token ids are reported as digests, so runs can be compared without storing a second copy
of the corpus. The operators themselves return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.llm import recipe
from tastekin.llm.chat_trees import build_prefix_trees, decode_prefix_trees
from tastekin.llm.decontamination import Benchmark
from tastekin.llm.embedding_dedup import cluster_embeddings
from tastekin.llm.filter_audit import (
    compute_filter_interactions,
    evaluate_quality_filters,
)
from tastekin.llm.hard_negatives import mine_negatives
from tastekin.llm.inputs import read_corpus_table
from tastekin.llm.nearest import VectorIndex
from tastekin.llm.packing import pack_pieces
from tastekin.llm.simhash import cluster_by_simhash
from tastekin.llm.substrings import remove_repeated_windows
from tastekin.llm.suffix_dedup import remove_repeated_strings
from tastekin.llm.token_counts import with_token_counts
from tastekin.llm.words import WHITESPACE_PATTERN
from tastekin.session import job


@job
def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = recipe.tokenize_documents(read_corpus_table(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


@job
def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each conversation's turns and loss text, as decoded from the prefix trees."""
    return compute_conversation_digests(
        read_corpus_table(spark, folder, "conversations")
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute the ``format_conversations`` output for any DataFrame of conversations."""
    trees = build_prefix_trees(conversations, recipe.CHAT_VOCABULARY)
    serialized_turns = F.expr(
        "array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return decode_prefix_trees(trees, recipe.CHAT_VOCABULARY).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(serialized_turns).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "tree_id",
    )


@job
def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, folder, "documents")
    clusters = cluster_by_simhash(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


@job
def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the rest."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    kept_digest = _sha256(
        F.trim(F.regexp_replace(F.ifnull("text", F.lit("")), WHITESPACE_PATTERN, " "))
    )
    return remove_repeated_windows(docs, recipe.WINDOW_WORDS).select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


REPEATED_WORD_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


@job
def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words, word-piece tokens and unknown words."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, recipe.WORD_PIECE_VOCABULARY).drop("text")


@job
def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier substring, and hash the rest."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs, recipe.MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


@job
def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether it is retained."""
    return cluster_embeddings(
        read_corpus_table(spark, folder, "embeddings"), recipe.MIN_COSINE
    )


EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b
    ON a.vec_id <> b.vec_id
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.9),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


@job
def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = recipe.train_toxicity_model(spark, folder).classify(
        docs, recipe.TOXICITY_THRESHOLD
    )
    return scored.selectExpr(
        "doc_id", f"{recipe.HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


@job
def nearest_embeddings(
    spark: SparkSession, folder: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``every``."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return VectorIndex.of(embeddings).search(
        embeddings.filter(F.col("vec_id") % every == 0), k
    )


@job
def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return recipe.plan_source_mix(
        read_corpus_table(spark, folder, "documents")
    ).decisions(recipe.MIX_BUDGET_RATIO)


@job
def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the five quality filters remove per language, for every filter order."""
    labels = read_corpus_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    filter_results = evaluate_quality_filters(
        read_corpus_table(spark, folder, "documents"), ["lang"]
    )
    labelled = filter_results.join(labels, "doc_id", "left")
    loss_columns = {"good_lost": "good", "toxic_lost": "toxic"}
    return compute_filter_interactions(labelled, "lang", recipe.FILTERS, loss_columns)


FILTER_ORDER_AUDIT_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
verdicts AS MATERIALIZED (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM verdicts, orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INT AS step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, step, letter
"""


@job
def hard_negatives(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """Mine positives and hard negatives for each vector whose id is a multiple of ``every``."""
    return build_training_triples(read_corpus_table(spark, folder, "embeddings"), every)


def build_training_triples(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Compute the ``hard_negatives`` output for any DataFrame of labelled embeddings."""
    return mine_negatives(embeddings, F.col("vec_id") % every == 0)


HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
        list_inner_product(list_resize(a.v, len(b.v), 0), b.v)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
    FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10
"""


@job
def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    items = read_corpus_table(spark, folder, "benchmark")
    benchmark = Benchmark.of(items, recipe.BENCHMARK_WINDOW_WORDS)
    serialized_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark.overlaps(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(serialized_item_ids).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true, item_id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents) AS given(is_item, id, text)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND words <> []),
words AS (
    SELECT is_item, id, size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)),
windows AS MATERIALIZED (
    SELECT is_item, id, size, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY is_item, id, size ORDER BY place
        ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = size),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


JOBS = (
    pack_documents,
    format_conversations,
    simhash_near_duplicates,
    repeated_word_windows,
    word_piece_counts,
    repeated_byte_strings,
    embedding_near_duplicates,
    toxicity_scores,
    nearest_embeddings,
    mix_sources,
    filter_order_audit,
    hard_negatives,
    benchmark_overlaps,
)


def _sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)
