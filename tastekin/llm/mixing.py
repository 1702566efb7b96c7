"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each document gets a deterministic hash (the ``draw`` column). A source meets its target with a
number of full passes, plus a partial pass over the documents whose hash is below its threshold.
The threshold comes from a histogram of word counts by hash, in which only the boundary bucket is
refined. Because hashes are deterministic, the mix for a smaller budget is a subset of the mix for
any larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastekin.llm.frames import stored, materialize_with_aggregate, unwrap_rows
from tastekin.llm.words import WORD_PATTERN
from tastekin.scaling.skew import add_rank, union_all

DRAW_BITS = 60
BUCKET_BITS = 12

_QUOTA_COLUMNS = ("share", "source", "source_size", "target", "passes")


@dataclass(frozen=True)
class Mix:
    """A sampling plan giving the number of copies of each document, for one or more budgets.

    A document's size is its word count, or 0 for null or empty text. A null source is treated as a
    regular source. Every row counts as a document, even without an id; rows with the same id and
    text get the same number of copies. A source's sampled word count differs from its target by at
    most half the size of one such group. Empty input gives empty output, and results are
    deterministic. Documents are never split, however long, and other columns do not affect sampling.

    Attributes:
        sized: each document's ``doc_id``, ``source``, ``size`` and ``draw``.
        cutoffs: the ``source_size``, ``target``, number of full ``passes`` and ``threshold`` for
            each ``share`` and ``source``.
        seed: the seed of the sampling hash.
    """

    sized: DataFrame
    cutoffs: DataFrame
    seed: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        shares: Sequence[float],
        max_passes: int,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix for each of ``shares``, a fraction of the total word count (1.5 is 150%).

        ``weights`` is either a mapping from source to weight (0 for unlisted sources), or a
        sequence assigned cyclically to the sources in code point order, nulls last. Each source is
        capped at ``max_passes`` passes; any shortfall is redistributed to the others by weight.
        """
        size = F.ifnull(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        )
        doc_sizes = docs.select("doc_id", "source", size.alias("size"), _draw(seed))
        doc_sizes, total_words = materialize_with_aggregate(
            doc_sizes, "sizes", "sum(size)"
        )
        sources = stored(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            "sources",
        )
        sources = _assign_weights(sources, weights)
        targets = union_all(
            _compute_targets(sources, share * total_words, max_passes).withColumn(
                "share", F.lit(float(share))
            )
            for share in set(shares)
        )
        return cls(doc_sizes, _compute_cutoffs(doc_sizes, targets), seed)

    def decisions(self, share: float) -> DataFrame:
        """Return each document's source size and target, ``copies`` and words ``taken``."""
        return self._with_copies(self.sized, share).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def select(self, docs: DataFrame, share: float) -> DataFrame:
        """Sample the corpus this mix was planned on, emitting each full row once per copy."""
        hashed_docs = docs.select(
            "source", _draw(self.seed), F.struct("*").alias("row")
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return unwrap_rows(self._with_copies(hashed_docs, share).select("row", repeats))

    def _with_copies(self, hashed_docs: DataFrame, share: float) -> DataFrame:
        cutoffs = self.cutoffs.filter(F.col("share") == share)
        copies = F.expr("passes + int(draw < threshold)")
        return _join_sources(hashed_docs, cutoffs).withColumn("copies", copies)


def _draw(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(doc_hash, 64 - DRAW_BITS).alias("draw")


def _join_sources(
    df: DataFrame, lookup: DataFrame, extra_condition: str = "true", how: str = "inner"
):
    """Null-safe join on source. Spark broadcasts a small lookup, or else splits skewed sources."""
    lookup = lookup.withColumnRenamed("source", "same_source")
    return df.join(
        lookup, F.expr(f"source <=> same_source AND {extra_condition}"), how
    ).drop("same_source")


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            source_weights, "source STRING, weight DOUBLE"
        )
        return stored(
            _join_sources(sources, source_weights, how="left").fillna(0, "weight"),
            "weights",
        )
    weight_cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    ranked_sources = add_rank(sources, [], [F.asc_nulls_last("source")])
    weight = weight_cycle[((F.col("rank") - 1) % len(weights)).cast("int")]
    return stored(ranked_sources.withColumn("weight", weight), "weights")


def _compute_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until no new source is capped."""
    cap = F.col("source_size") * max_passes
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * level)
            )
        level = next_level


def _compute_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each boundary bucket to one hash, included if that is at least as close to target."""
    quotas = targets.selectExpr(
        "*", "ifnull(floor(try_divide(target, source_size)), 0) AS passes"
    )
    quotas = quotas.selectExpr(
        *_QUOTA_COLUMNS, "target - passes * source_size AS wanted", "0L AS parent"
    )
    resolved = [
        quotas.filter("wanted <= 0").selectExpr(*_QUOTA_COLUMNS, "0L AS threshold")
    ]
    unresolved = quotas.filter("wanted > 0")
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = _find_boundary_buckets(doc_sizes, unresolved, shift)
        boundaries, num_unresolved = materialize_with_aggregate(
            boundaries, "boundaries", "count_if(low < high)"
        )
        threshold = "low + int(2 * wanted >= words) AS threshold"
        resolved.append(
            boundaries.filter("low = high").selectExpr(*_QUOTA_COLUMNS, threshold)
        )
        unresolved = boundaries.filter("low < high").select(
            *_QUOTA_COLUMNS, "wanted", "parent"
        )
        if not num_unresolved:
            break
        in_boundary_bucket = f"shiftright(draw, {shift}) = parent"
        doc_sizes = stored(
            _join_sources(doc_sizes, unresolved, in_boundary_bucket, "left_semi"),
            "undecided",
        )
    return stored(union_all(resolved), "cutoffs")


def _find_boundary_buckets(
    doc_sizes: DataFrame, quotas: DataFrame, shift: int
) -> DataFrame:
    """Find the bucket in each quota's ``parent`` where cumulative words first exceed ``wanted``."""
    histogram = doc_sizes.groupBy(
        "source", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    buckets = _join_sources(
        histogram, quotas, f"shiftright(bucket, {BUCKET_BITS}) = parent"
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("share", "source").orderBy("bucket")
    )
    remaining = buckets.withColumn(
        "wanted", F.col("wanted") - (cumulative_words - F.col("words"))
    )
    return remaining.filter("wanted >= 0 AND wanted < words").selectExpr(
        *_QUOTA_COLUMNS, "wanted", "bucket AS parent", "words", "low", "high"
    )
