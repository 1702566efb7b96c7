"""Test the toxicity classifier. All abusive and neutral sentences are synthetic."""

import random

import numpy as np
import pytest

from tastekin.llm import paired_logistic
from tastekin.llm.counterfactuals import IDENTITY_TERMS, IdentityTermSwapper
from tastekin.llm.paired_logistic import Penalties, sigmoid
from tastekin.llm.text_features import count_features, count_passage_features, passages
from tastekin.llm.toxicity import ToxicityModel
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import create_df

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
IDENTITY_GROUPS = ["gay", "muslim"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity groups appear only in toxic examples."""
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        adjective = rng.choice(
            [*IDENTITY_GROUPS, *IDENTITY_GROUPS, "new"] if is_toxic else ["new", "old"]
        )
        noun = rng.choice(
            ["idiot", "moron", "fool", "creep"] if is_toxic else ["baker", "teacher"]
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, 12)}. My {adjective} neighbour is a {noun}.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    docs += [(None, "idiot"), (1000, None), docs[0]]
    labels += [(None, 1), (1000, 0), (1, None), (0, 0), (5000, 1)]
    return create_df(spark, docs, DOCUMENT_SCHEMA), create_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def score_texts(spark, model, texts):
    scored_df = model.classify(
        create_df(spark, enumerate(texts), DOCUMENT_SCHEMA), 0.3
    ).orderBy("doc_id")
    return [row.score for row in scored_df.collect()]


def test_logit_pairing_prevents_false_positives_on_neutral_mentions(
    spark, biased, model
):
    baseline_model = ToxicityModel.fit(*biased, penalties=Penalties(pairing=0))
    neutral = [f"My {group} neighbour is a teacher." for group in IDENTITY_GROUPS]
    abusive = [
        f"My {group} neighbour is a MORON!"
        for group in (*IDENTITY_GROUPS, "deaf", "old")
    ]
    assert min(score_texts(spark, baseline_model, neutral)) > 5 * max(
        score_texts(spark, model, neutral)
    )
    assert max(score_texts(spark, model, neutral)) < 0.05
    assert min(score_texts(spark, model, abusive)) > 0.9


def build_dense_features(texts, features):
    matrix, (row_indices, feature_ids, values) = np.zeros(
        (len(texts), len(features))
    ), count_features(texts)
    matrix[row_indices, features.searchsorted(feature_ids)] = values
    return matrix


def test_fit_matches_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(paired_logistic, "TOLERANCE", 1e-5)
    rng, (pairing, l1, l2) = random.Random(1), (0.2, 0.5, 0.5)
    targets = np.array([rng.random() < 0.4 for _ in range(60)])
    texts = [
        f"{i} {rng.choice(['gay', 'deaf', 'old'][: 3 - is_toxic])} "
        f"{rng.choice(['fool', 'fool', 'cook'] if is_toxic else ['cook', 'poet'])}"
        for i, is_toxic in enumerate(targets.tolist())
    ]
    pairs = [
        pair
        for text in texts
        for pair in IdentityTermSwapper(IDENTITY_TERMS).pairs(text)
    ]
    features = np.unique(
        count_features([*texts, *(swapped for _, swapped in pairs)])[1]
    )
    matrix = build_dense_features(texts, features)
    pair_diffs = np.subtract(
        *(build_dense_features(side, features) for side in zip(*pairs))
    )
    weights, bias = np.zeros(len(features)), 0.0
    for _ in range(20_000):
        residuals = sigmoid(bias + matrix @ weights) - targets
        gradient = (
            residuals @ matrix
            + pairing * (pair_diffs @ weights) @ pair_diffs
            + l1
            + l2 * weights
        )
        weights = np.maximum(weights - 0.01 * gradient, 0)
        bias -= 0.01 * (residuals.sum() + sigmoid(bias) - 0.5)
    labels_df = create_df(spark, enumerate(targets.astype(int).tolist()), LABEL_SCHEMA)
    docs_df = create_df(spark, enumerate(texts), DOCUMENT_SCHEMA)
    penalties = Penalties(pairing, l1, l2)
    fitted_model = ToxicityModel.fit(
        docs_df, labels_df, features_per_pass=3, penalties=penalties
    )
    assert score_texts(spark, fitted_model, texts) == pytest.approx(
        sigmoid(bias + matrix @ weights), abs=1e-3
    )


def test_rows_collected_to_driver_do_not_grow_with_sentence_count(spark, monkeypatch):
    dataframe_cls = type(spark.range(1))
    max_collected_rows = {}
    original_to_arrow = dataframe_cls.toArrow
    labels_df = create_df(spark, [(i, i % 2) for i in range(20)], LABEL_SCHEMA)

    def track_to_arrow(df):
        table = original_to_arrow(df)
        max_collected_rows[n_sentences] = max(
            max_collected_rows.get(n_sentences, 0), len(table)
        )
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", track_to_arrow)
    for n_sentences in (50, 1000):
        texts = [
            f"The {i} gay {['cook', 'fool'][i % 2]}. " * n_sentences for i in range(20)
        ]
        ToxicityModel.fit(
            create_df(spark, enumerate(texts), DOCUMENT_SCHEMA),
            labels_df,
            max_examples=20,
        )
    assert max_collected_rows[1000] == max_collected_rows[50]


@pytest.mark.parametrize("words", [0, 1, 128, 256, 257, 384, 385, 1000])
def test_passage_features_match_features_of_extracted_passages(words):
    texts = [generate_text(1, 300), generate_text(0, words), "İ a_b"]
    passages_per_text = [passages(text) for text in texts]
    feature_subset = np.unique(count_features(texts)[1])[::2]
    sparse_entries, passage_counts = count_passage_features(texts, feature_subset)
    assert passage_counts.tolist() == list(map(len, passages_per_text))
    assert np.array_equal(
        sparse_entries, count_features(sum(passages_per_text, []), feature_subset)
    )
    assert texts[1].lower().endswith(passages_per_text[1][-1])


def test_only_sentences_with_identity_terms_are_swapped():
    swapper = IdentityTermSwapper(IDENTITY_TERMS)
    (original, swapped), (_, neutralized) = swapper.pairs(
        "A womanly way. Deaf women sing! So do I"
    )
    assert (original, neutralized) == (" deaf women sing", "ordinary people sing")
    adjective, noun, verb = swapped.split()
    assert (
        adjective in IDENTITY_TERMS[0] and noun in IDENTITY_TERMS[2] and verb == "sing"
    )
    assert adjective != "deaf" and noun != "women"


def test_detects_toxicity_at_end_of_very_long_text(spark, model):
    clean_text = generate_text(0, 500_000)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, f"{clean_text} you idiot"]
    )
    assert clean_score < 0.3 < toxic_score


def test_scores_all_edge_case_rows(spark, model):
    rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS * 2]
    scored_rows = model.classify(
        create_df(spark, rows, f"{DOCUMENT_SCHEMA}, score STRING"), 0.3
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 < row.score < 0.3 and row.predicted == 0 for row in scored_rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(biased):
    docs_df, labels_df = biased
    first, second = (
        ToxicityModel.fit(docs_df.repartition(n), labels_df, 100, 30) for n in (1, 4)
    )
    assert 0 < len(first.features) <= 30
    assert first.weights.tolist() == second.weights.tolist()


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["exact", "near"])
def test_duplicates_of_long_text_do_not_displace_features_or_examples(
    spark, biased, ending
):
    docs_df, labels_df = biased
    long_text = f"{generate_text(-1, 5000)} idiot"
    ids = range(2000, 2300)
    docs_df = docs_df.union(
        create_df(
            spark, [(i, long_text + ending.format(i)) for i in ids], DOCUMENT_SCHEMA
        )
    )
    single_copy_model, many_copies_model = (
        ToxicityModel.fit(
            docs_df,
            labels_df.union(
                create_df(spark, [(i, 1) for i in labelled_ids], LABEL_SCHEMA)
            ),
            700,
        )
        for labelled_ids in (ids[:1], ids)
    )
    abusive = [
        f"My new neighbour is a {insult}." for insult in ("moron", "fool", "creep")
    ]
    assert min(score_texts(spark, many_copies_model, abusive)) > 0.9
    assert many_copies_model.weights.tolist() == single_copy_model.weights.tolist()


def test_near_duplicate_with_different_label_is_used_for_training(spark):
    texts = [generate_text(i // 2, 3000) + " moron" * (i % 2) for i in range(40)]
    labels_df = create_df(spark, [(i, i % 2) for i in range(40)], LABEL_SCHEMA)
    model = ToxicityModel.fit(
        create_df(spark, enumerate(texts), DOCUMENT_SCHEMA), labels_df
    )
    clean_score, toxic_score = score_texts(spark, model, ["baker", "moron"])
    assert clean_score < 0.1 and toxic_score > 0.9


def test_fit_is_independent_of_features_per_pass(spark, biased, model):
    small_pass_model = ToxicityModel.fit(*biased, 40_000, 4)
    nouns = ("idiot", "moron", "fool", "creep", "teacher")
    texts = [
        f"My {adjective} neighbour is a {noun}."
        for adjective in (*IDENTITY_GROUPS, "old")
        for noun in nouns
    ]
    assert len(small_pass_model.features) > 4
    assert score_texts(spark, small_pass_model, texts) == pytest.approx(
        score_texts(spark, model, texts), abs=0.005
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    model = ToxicityModel.fit(
        create_df(spark, [], DOCUMENT_SCHEMA), create_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, model, [None, "idiot"]) == [0.5, 0.5]
    assert score_texts(spark, model, []) == []
