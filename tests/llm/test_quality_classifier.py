from random import Random

import numpy as np
import pytest

from piecework.llm.arrays import sigmoid
from piecework.llm.network import fit_mlp, fit_temperature
from piecework.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    learn_word_vectors,
    score_quality,
    hash_words_to_buckets,
)
from piecework.llm.words import WORD_PUNCT_SPLIT, TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_labelled_texts,
    collect_sorted,
    labels,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    texts, label_values = zip(*generate_labelled_texts(800))
    return fit_quality_model(
        documents(spark, [*texts, None]), labels(spark, label_values[:600])
    )


def test_word_vectors_capture_shared_context_and_are_independent_of_partitioning(spark):
    rng = Random(1)
    texts = [
        f"the {rng.choice(['cat', 'dog'])} sleeps. I drive a car home"
        for _ in range(200)
    ]
    vectors = learn_word_vectors(documents(spark, texts))
    cat, dog, car = vectors[
        hash_words_to_buckets(TokenizedTexts([b"cat dog car"], WORD_PUNCT_SPLIT))
    ]
    assert cat @ dog > cat @ car + 0.2
    assert np.array_equal(
        vectors, learn_word_vectors(documents(spark, texts).coalesce(1))
    )


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    targets = features[:, 0] * features[:, 1] > 0
    mlp = fit_mlp(features[:2000], targets[:2000].astype(float))
    assert np.mean((mlp.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_classifies_unseen_documents(spark, model):
    texts, true_labels = zip(*generate_labelled_texts(400, seed=9))
    rows = collect_sorted(score_quality(documents(spark, texts), model))
    assert (
        np.mean([row.predicted == label for row, label in zip(rows, true_labels)])
        > 0.98
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)


def test_score_depends_only_on_full_text(spark, model):
    prefix = generate_text(1, 20_000, vocabulary=400)
    texts = [*EDGE_CASE_TEXTS, prefix, prefix + " w1$$$" * 100_000]
    rows = collect_sorted(
        score_quality(with_conflicting_columns(documents(spark, texts * 2)), model)
    )
    scores = [row.score for row in rows]
    assert scores[: len(texts)] == scores[len(texts) :] and all(
        0 <= s <= 1 for s in scores
    )
    assert scores[0] == scores[1] and scores[-1] < 0.7 <= scores[-2]
    assert_columns_preserved(rows[0], ["score", "predicted"])


def test_model_without_labels_retains_all_rows_and_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    retained_rows = drop_low_quality(
        docs_df, fit_quality_model(docs_df, labels(spark, [None]))
    ).collect()
    assert len(retained_rows) == len(EDGE_CASE_TEXTS)
    assert_columns_preserved(retained_rows[0])


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_quality(
        docs_df, fit_quality_model(docs_df, labels(spark, [0, 1]))
    ).isEmpty()
