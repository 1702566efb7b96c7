"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Every n-gram of ``gram`` words is hashed, and each sliding window selects its minimum hash as its
fingerprint. Identical windows select the same fingerprint, so there are no false negatives.
Adjacent windows usually do too, so a text has few fingerprints. When a document fingerprint matches
a benchmark fingerprint, the surrounding windows are verified by exact word comparison.

The search uses only built-in Spark functions and scans the documents once. Only a bounded-size
Bloom filter is broadcast, and only the few context words around the fingerprints that pass it are
shuffled. A larger benchmark lets more candidates through the filter but has no other effect.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastekin.llm.frames import deduplicate_by_key, stored, materialize_with_aggregate

# Matches runs of letters, digits and non-ASCII characters. Assumes A-Z is already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of 64-bit blocks in the Bloom filter. With five million fingerprints, the false
# positive rate is still only about 2%.
BLOOM_FILTER_BLOCKS = 1 << 20

_POSITION_BITS = 31
_BLOOM_BLOCK_EXPR = f"pmod(fingerprint, {BLOOM_FILTER_BLOCKS})"
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(fingerprint, {n}) & 63))" for n in (40, 46, 52)
)


@dataclass(frozen=True)
class Benchmark:
    """An index of benchmark items that can be reused to search multiple corpora.

    A window is ``window`` consecutive words of an item. A shorter item forms a single window that
    is hashed whole, and an item with no words has no windows. Duplicate items count once, and texts
    that share an ``item_id`` are treated as one item. An item with a null id still produces matches
    but is not listed in ``item_ids``.

    Attributes:
        windows: each distinct ``phrase``, its ``length`` in words, and an ``item_id`` containing it.
        fingerprints: each distinct ``fingerprint`` with its ``leads``, the word offsets of the
            fingerprint within the windows that select it.
        lengths: the distinct window lengths.
    """

    windows: DataFrame
    fingerprints: DataFrame
    lengths: tuple[int, ...]
    window: int
    gram: int

    @classmethod
    def of(cls, items: DataFrame, window: int = 10, gram: int = 5) -> "Benchmark":
        """Build the index from ``item_id`` and ``text`` rows. ``gram`` only affects performance."""
        if not 0 < gram <= window:
            raise ValueError("A gram must have from one word to as many as a window.")
        tokenized = _rank_ngrams(items, "item_id", gram).filter("size(words) > 0")
        tokenized = tokenized.withColumn(
            "length", F.least(F.size("words"), F.lit(window))
        )
        starts = tokenized.selectExpr(
            "*", "explode(sequence(0, size(words) - length)) AS start"
        )
        windows = _add_winnowing_fingerprints(starts, window, gram).selectExpr(
            "item_id",
            "length",
            "array_join(slice(words, start + 1, length), ' ') AS phrase",
            "fingerprint",
            "at - start AS lead",
        )
        windows, lengths = materialize_with_aggregate(
            windows.distinct(), "windows", F.collect_set("length")
        )
        fingerprints = windows.groupBy("fingerprint").agg(
            F.collect_set("lead").alias("leads")
        )
        return cls(
            windows.select("phrase", "length", "item_id"),
            stored(fingerprints, "fingerprints"),
            tuple(sorted({window, *(lengths or ())})),
            window,
            gram,
        )

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return benchmark overlap statistics per ``doc_id``, computed on the untruncated ``text``.

        Returns:
            n_words: the number of words in the text, or 0 if it is null.
            n_hit: the number of words covered by at least one matching window.
            spans: the sorted, maximal spans of matched words, as half-open ``[start, end)`` ranges.
            item_ids: the sorted ids of the items with a matching window.

        Rows with a null id are dropped, and duplicate ids keep the smallest text. Other columns are
        ignored, and empty input gives empty output. An empty benchmark matches nothing.
        """
        docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
        prefiltered = stored(self._screened(docs), "screened")
        matches = stored(self._extended(prefiltered.filter("passes")), "occurrences")
        matched_items = (
            matches.select("doc_id", "phrase")
            .distinct()
            .join(self.windows, "phrase")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        word_counts = prefiltered.filter("first").select("doc_id", "n_words")
        return (
            word_counts.join(
                _merge_overlap_spans(matches).join(matched_items, "doc_id"),
                "doc_id",
                "left",
            )
            .withColumns(
                {name: F.ifnull(name, F.array()) for name in ("spans", "item_ids")}
            )
            .fillna(0, ["n_hit"])
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop all rows whose ``doc_id`` overlaps the benchmark, preserving every column."""
        contaminated = self.overlaps(docs).filter("n_hit > 0").select("doc_id")
        return docs.join(contaminated, "doc_id", "left_anti")

    def fingerprints_of(self, docs: DataFrame) -> DataFrame:
        """Return each text's fingerprints, with the word position (``at``) and the ``start`` of the
        first window that selects each. Every text, even an empty one, has exactly one ``first`` row.
        """
        starts_expr = f"explode(sequence(0, greatest(size(words) - {self.lengths[0]}, 0))) AS start"
        windows = _rank_ngrams(docs, "doc_id", self.gram).selectExpr("*", starts_expr)
        windows = windows.withColumn("length", F.explode(F.lit(list(self.lengths))))
        # The minimum hash is new if it just entered the window or a smaller hash just left it.
        is_new_fingerprint = (
            f"length < {self.window} OR start = 0 OR at = start + {self.window - self.gram} "
            "OR get(ranks, start - 1) < get(ranks, at)"
        )
        return (
            _add_winnowing_fingerprints(windows, self.window, self.gram)
            .withColumn("first", F.expr(f"start = 0 AND length = {self.window}"))
            .filter(
                f"first OR (start + length <= size(words) AND ({is_new_fingerprint}))"
            )
        )

    def _screened(self, docs: DataFrame) -> DataFrame:
        """Return fingerprints that pass the Bloom filter, with context, plus all ``first`` rows."""
        bloom_filter = self.fingerprints.groupBy(
            F.expr(f"{_BLOOM_BLOCK_EXPR} AS block")
        )
        bloom_filter = F.broadcast(
            bloom_filter.agg(F.expr(f"bit_or({_BLOOM_MASK_EXPR}) AS marks"))
        )
        return (
            self.fingerprints_of(docs)
            .withColumn("block", F.expr(_BLOOM_BLOCK_EXPR))
            .join(bloom_filter, "block", "left")
            .withColumn(
                "passes",
                F.expr(f"marks IS NOT NULL AND marks | {_BLOOM_MASK_EXPR} = marks"),
            )
            .filter("passes OR first")
            .selectExpr(
                *("doc_id", "first", "passes", "fingerprint", "length", "start", "at"),
                "bigint(size(words)) AS n_words",
                "if(passes, slice(words, start + 1, at - start + length), NULL) AS context",
            )
        )

    def _extended(self, prefiltered: DataFrame) -> DataFrame:
        """Return every exact window match as ``doc_id``, ``phrase``, ``start`` and ``length``.

        Each fingerprint match is verified once per offset in ``leads``, regardless of how many
        items and documents share the fingerprint.
        """
        candidates = (
            prefiltered.join(self.fingerprints, "fingerprint")
            .withColumn("lead", F.explode("leads"))
            .filter("at - lead >= start")
            .selectExpr(
                "doc_id",
                "array_join(slice(context, at - lead - start + 1, length), ' ') AS phrase",
                "at - lead AS start",
                "length",
            )
        )
        return candidates.join(self.windows, ["phrase", "length"], "left_semi")


def _rank_ngrams(texts: DataFrame, key: str, gram: int) -> DataFrame:
    """Tokenize each text into ``words`` and hash its n-grams into ``ranks``.

    A rank packs the n-gram's position into the low bits of its hash, so a window's minimum rank
    also encodes its position, and ties between identical n-grams go to the first occurrence.
    """
    lowercased = F.translate(
        F.ifnull("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    tokenized = texts.select(
        key, F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")
    )
    hash_expr = f"xxhash64({', '.join(['word', *(f'words[at + {n}]' for n in range(1, gram))])})"
    first_words_expr = f"slice(words, 1, greatest(size(words) - {gram - 1}, 0))"
    ranks_expr = f"transform({first_words_expr}, (word, at) -> shiftleft({hash_expr}, {_POSITION_BITS}) | at)"
    return tokenized.withColumn("ranks", F.expr(ranks_expr))


def _add_winnowing_fingerprints(
    windows: DataFrame, window: int, gram: int
) -> DataFrame:
    """Add the ``fingerprint`` and its position ``at`` to each (``start``, ``length``) window."""
    rank_exprs = ", ".join(f"get(ranks, start + {n})" for n in range(window - gram + 1))
    argmin_expr = f"int(least({rank_exprs}, NULL) & {2**_POSITION_BITS - 1})"
    is_full = f"length = {window}"
    with_position = windows.withColumn(
        "at", F.expr(f"if({is_full}, {argmin_expr}, start)")
    )
    ngram_expr = f"slice(words, at + 1, if({is_full}, {gram}, length))"
    return with_position.withColumn(
        "fingerprint", F.expr(f"xxhash64({ngram_expr}, length)")
    )


def _merge_overlap_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans and count their words."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "length")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn("end", F.expr("start + length"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
