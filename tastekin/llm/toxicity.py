"""Toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Labelled data tends to mention some identity groups mostly in abusive text, so a naive classifier
flags any mention of them. To counter this, training swaps identity terms in the labelled sentences
and penalises the resulting score changes.

A text's score is the maximum over its passages, so length neither inflates nor dilutes it. Training
uses multiple-instance learning to match (Andrews et al., 2002): every passage of a non-toxic text
is a negative example, and a toxic text is represented by its highest-scoring passage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.kernels.arrays import (
    run_offsets,
    flat,
    lengths,
    run_indices,
    to_list_array,
)
from tastekin.llm import paired_logistic
from tastekin.llm.counterfactuals import (
    IDENTITY_TERMS,
    IdentityTermSwapper,
    compute_change_moments,
)
from tastekin.llm.frames import stored, materialize_with_aggregate
from tastekin.llm.paired_logistic import Penalties, SparseColumns, sigmoid
from tastekin.llm.simhash import cluster_by_simhash
from tastekin.llm.text_features import (
    SparseEntries,
    count_features,
    count_passage_features,
    passages,
    lookup_features,
    to_python_strings,
)
from tastekin.llm.words import iter_chunk_slices, rebatch_by_text_size
from tastekin.scaling.skew import top_k

# Approximate cap on the entries added to the feature matrix per pass. Common words are largely
# redundant, so once a few are selected the rest are rarely needed.
ENTRIES_PER_PASS = 2_000_000
# Gradients are summed as fixed-point integers so the result is independent of summation order.
GRADIENT_SCALE = 1 << 30
# The highest-scoring passages are reselected until the relative loss improvement is below this.
CONVERGENCE_TOLERANCE = 0.01

_EXAMPLE_SCHEMA = (
    "doc_id BIGINT, passage INT, toxic INT, features ARRAY<INT>, values ARRAY<FLOAT>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over hashed words and stems, stored as sorted features and weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        features_per_pass: int = 4096,
        penalties: Penalties = Penalties(),
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    ) -> "ToxicityModel":
        """Train on the ``text`` of documents that have a ``toxic`` label (0 or 1), joined on ``doc_id``.

        Exact and near duplicates with the same label are deduplicated. Up to ``max_examples`` of the
        remaining documents are sampled by hash, as are up to ``max_examples`` of their non-toxic
        passages. At most ``2 * max_examples`` feature rows are therefore collected to the driver,
        regardless of text length. The pairing term covers every sentence of the sampled documents
        and is aggregated in Spark.

        Features are selected with an active-set method, so any feature can receive a weight. The
        initial fit uses the ``features_per_pass`` features most associated with toxicity. Spark then
        computes the loss gradient for all other features, those whose negative gradient exceeds the
        L1 penalty are added, and training repeats until none remain.

        Null ids and labels are ignored. An id with multiple labels is toxic if any label is, and an
        id with multiple texts uses the lexicographically smallest. With no labels, every text
        scores 0.5.
        """
        sample, toxic_rate = _sample_training_docs(docs, labels, max_examples)
        moments = compute_change_moments(sample, IdentityTermSwapper(identity_terms))
        features = np.union1d(
            moments[0],
            _select_features_by_z_score(sample, toxic_rate, features_per_pass),
        )
        # The initial fit on full texts is only used to locate the toxic passages in toxic documents.
        full_texts = sample.withColumn("passage", F.lit(0))
        model, _ = _refit_model(
            cls(features, np.zeros(len(features)), 0.0), full_texts, moments, penalties
        )
        (clean_passages, toxic_passages), loss = (
            _sample_passages(sample, max_examples),
            np.inf,
        )
        while True:
            scored = toxic_passages.withColumn("score", model.score("text"))
            top_passages = top_k(
                scored, ["doc_id"], [F.desc("score"), F.asc("passage")], 1
            )
            examples = clean_passages.unionByName(
                stored(top_passages.select(clean_passages.columns), "worst")
            )
            prev_loss, (model, loss) = loss, _refit_model(
                model, examples, moments, penalties
            )
            new_features = _select_features_by_gradient(
                model, examples, penalties.l1, features_per_pass
            )
            if not len(new_features) and loss > (1 - CONVERGENCE_TOLERANCE) * prev_loss:
                is_active = model.weights > 0
                return cls(
                    model.features[is_active], model.weights[is_active], model.bias
                )
            insert_indices = np.searchsorted(model.features, new_features)
            features = np.insert(model.features, insert_indices, new_features)
            model = cls(
                features, np.insert(model.weights, insert_indices, 0.0), model.bias
            )

    def score(self, text: Column | str) -> Column:
        """Return the maximum toxicity probability over the passages of a text of any length.

        Null is scored as empty text.
        """
        features = self.features
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("DOUBLE")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch)
            ):
                (row, feature, value), passage_counts = count_passage_features(
                    to_python_strings(texts), features
                )
                weighted_sums = np.bincount(
                    row, value * weights[feature], passage_counts.sum()
                )
                yield pa.array(
                    sigmoid(
                        bias
                        + np.maximum.reduceat(
                            weighted_sums, run_offsets(passage_counts)[:-1]
                        )
                    )
                )

        return predict_proba(text)

    def classify(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Add ``score`` and ``predicted`` columns, overwriting existing columns with those names.

        All rows are preserved, including duplicates and rows with null ids. The score depends only
        on ``text``. Empty input produces empty output.
        """
        scored = docs.withColumn("score", self.score("text"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> tuple[DataFrame, float]:
    """Return the training sample (``doc_id``, ``toxic``, ``text``) and its toxic fraction."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.expr("max(int(toxic <> 0)) AS toxic"))
    doc_labels = _deduplicate_labelled_docs(docs, stored(doc_labels, "labels"))
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_docs)
    )
    texts = docs.selectExpr("CAST(doc_id AS BIGINT)", "text").join(
        sampled_labels, "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return materialize_with_aggregate(texts, "sample", "avg(toxic)")


def _deduplicate_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the smallest ``doc_id`` per ``toxic`` label in each cluster of labelled near duplicates.

    Each label is deduplicated separately because near duplicates with different labels, such as a
    text and a copy with an added insult, isolate exactly what is toxic.
    """
    clusters = cluster_by_simhash(
        docs.select("doc_id", "text").join(labels, "doc_id", "left_semi")
    )
    grouped = clusters.join(labels, "doc_id").groupBy("component_id", "toxic")
    return stored(
        grouped.agg(F.min("doc_id").alias("doc_id")).drop("component_id"), "originals"
    )


def _sample_passages(sample: DataFrame, max_clean: int) -> tuple[DataFrame, DataFrame]:
    """Return up to ``max_clean`` passages of non-toxic texts, and all passages of toxic texts."""

    @F.arrow_udf("ARRAY<STRING>")
    def split_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(passages, to_python_strings(texts))), pa.list_(pa.string())
        )

    passages_df = sample.select(
        "doc_id", "toxic", F.posexplode(split_passages("text")).alias("passage", "text")
    )
    passages_df = stored(passages_df, "passages")
    key_cols = ["doc_id", "passage"]
    sampled_keys = (
        passages_df.filter("toxic = 0")
        .select(key_cols)
        .orderBy(F.xxhash64(*key_cols))
        .limit(max_clean)
    )
    return stored(
        passages_df.join(F.broadcast(sampled_keys), key_cols), "clean"
    ), passages_df.filter("toxic = 1")


def _refit_model(
    initial_model: ToxicityModel,
    examples: DataFrame,
    moments: SparseEntries,
    penalties: Penalties,
) -> tuple[ToxicityModel, float]:
    """Warm-start from ``initial_model``, keeping all its features, and return the new model and loss."""
    features = initial_model.features
    num_features = len(initial_model.features)
    table = examples.mapInArrow(
        partial(_encode, features=features), _EXAMPLE_SCHEMA
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("passage", "ascending")])
    coords = run_indices(lengths(table["features"])), flat(table["features"])
    weights, bias, loss = paired_logistic.fit(
        SparseColumns(
            *coords,
            flat(table["values"]).astype(np.float64),
            (len(table), num_features),
        ),
        table["toxic"].to_numpy(),
        SparseColumns(
            *features.searchsorted(moments[:2]),
            moments[2],
            (num_features, num_features),
        ),
        penalties,
        (initial_model.weights, initial_model.bias),
    )
    return ToxicityModel(features, weights, bias), loss


def _select_features_by_gradient(
    model: ToxicityModel, examples: DataFrame, l1_penalty: float, max_features: int
) -> np.ndarray:
    """Return the sorted new features that would reduce the loss, up to the per-pass limits.

    The model already contains every feature affected by an identity-term swap, so the pairing term
    has zero gradient for all other features.
    """
    gradient_fn = partial(
        _compute_negative_gradients,
        features=model.features,
        weights=model.weights,
        bias=model.bias,
    )
    partial_sums = examples.mapInArrow(
        gradient_fn, "feature BIGINT, descent BIGINT, entries BIGINT"
    )
    gradients = partial_sums.groupBy("feature").agg(
        *(F.sum(n).alias(n) for n in ("descent", "entries"))
    )
    candidates = gradients.filter(F.col("descent") > l1_penalty * GRADIENT_SCALE)
    top_features = (
        candidates.orderBy(F.desc("descent"), "feature").limit(max_features).toArrow()
    )
    within_budget = (
        run_offsets(top_features["entries"].to_numpy())[:-1] < ENTRIES_PER_PASS
    )
    return np.sort(top_features["feature"].to_numpy()[within_budget])


def _compute_negative_gradients(
    batches: Iterator[pa.RecordBatch],
    features: np.ndarray,
    weights: np.ndarray,
    bias: float,
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch sums of the negative log-loss gradient for features not in the model."""
    for batch in rebatch_by_text_size(batches):
        row, feature, value = count_features(to_python_strings(batch["text"]))
        matched, weight_indices = lookup_features(feature, features)
        weighted_sums = np.bincount(
            row[matched], value[matched] * weights[weight_indices], len(batch)
        )
        residuals = batch["toxic"].to_numpy() - sigmoid(bias + weighted_sums)
        encoded = pa.array(feature).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        neg_gradients = np.bincount(
            inverse, np.rint(value * residuals[row] * GRADIENT_SCALE)
        ).astype(np.int64)
        sums = {
            "feature": distinct,
            "descent": neg_gradients,
            "entries": np.bincount(inverse),
        }
        in_model, _ = lookup_features(distinct, features)
        yield pa.record_batch(
            {name: np.delete(column, in_model) for name, column in sums.items()}
        )


def _select_features_by_z_score(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> np.ndarray:
    """Return the features most overrepresented in toxic examples, ranked by z-score."""
    counts = examples.mapInArrow(
        _count_feature_frequencies, "feature BIGINT, texts BIGINT, toxic BIGINT"
    )
    z_score = (F.sum("toxic") - F.sum("texts") * toxic_rate) / F.sqrt(F.sum("texts"))
    candidates = (
        counts.groupBy("feature").agg(z_score.alias("excess")).filter("excess > 0")
    )
    return (
        candidates.orderBy(F.desc("excess"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _count_feature_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        row, feature, _ = count_features(to_python_strings(batch["text"]))
        distinct, inverse, doc_counts = np.unique(
            feature, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            inverse[batch["toxic"].to_numpy()[row] == 1], minlength=len(distinct)
        )
        yield pa.record_batch(
            {"feature": distinct, "texts": doc_counts, "toxic": toxic_counts}
        )


def _encode(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace each example's text with a sparse vector over the given features."""
    for batch in rebatch_by_text_size(batches):
        row, feature, value = count_features(to_python_strings(batch["text"]), features)
        counts = np.bincount(row, minlength=len(batch))
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "passage", "toxic")}
            | {
                "features": to_list_array(feature.astype(np.int32), counts),
                "values": to_list_array(value.astype(np.float32), counts),
            }
        )
