import numpy as np
import pytest

from piecework.llm.boosted_trees import fit_boosted_trees
from piecework.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tests.llm import brute_force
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
def untrained(spark):
    return fit_quality_rules(documents(spark, []), labels(spark, []))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 3))
    targets = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:2000], targets[:2000].astype(float), [0, 0, 0])
    assert (
        np.mean((model.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.97
    )


@pytest.mark.parametrize("direction", [-1, 0, 1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    features = np.random.default_rng(2).random((2000, 2))
    targets = np.sin(14 * features[:, 0]) + features[:, 1] > 0.5
    model = fit_boosted_trees(features, targets.astype(float), [direction, 0], trees=20)
    grid = np.stack(np.meshgrid(np.linspace(0, 1, 80), np.linspace(0, 1, 20)), axis=2)
    deltas = np.diff(model.probabilities(grid.reshape(-1, 2)).reshape(20, 80))
    assert set(np.sign(deltas.round(12)).ravel()) - {0} == (
        {direction} if direction else {-1, 1}
    )


@pytest.mark.parametrize(
    "known, score", [([], 1), ([1, 1], 1), ([0, 0], 0), ([0, 1], 0.5)]
)
def test_boosted_trees_handle_degenerate_training_data(known, score):
    model = fit_boosted_trees(np.zeros((len(known), 1)), np.array(known, float), [0])
    assert model.probabilities(np.ones((1, 1))).tolist() == [score]


def test_text_statistics_match_brute_force(spark, untrained):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a\n a\na\n\n \n \n<b>|",
        generate_text(1, 200_000, 70),
    ]
    scored_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts)), untrained
    )
    for row, text in zip(collect_sorted(scored_df), texts, strict=True):
        assert brute_force.compute_text_statistics(text).items() <= row.asDict().items()
        assert_columns_preserved(row, ["n_words", "score", "kept"])


def test_word_count_and_repetition_thresholds_are_inclusive(spark, untrained):
    repeated = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{repeated} {generate_text(2, 30)}",
        f"{repeated} {generate_text(2, 29)}",
        None,
    ]
    rows = collect_sorted(apply_quality_rules(documents(spark, texts), untrained))
    assert [row.kept for row in rows] == [False, True, True, False, False]
    assert all(row.kept != row.base_failed for row in rows)


def test_model_rejects_unseen_low_quality_documents_that_pass_base_rules(spark):
    (train_texts, train_labels), (test_texts, test_labels) = (
        zip(*generate_labelled_texts(300, seed)) for seed in (1, 2)
    )
    model = fit_quality_rules(
        documents(spark, train_texts),
        labels(spark, train_labels),
        max_training_rows=200,
    )
    rows = collect_sorted(apply_quality_rules(documents(spark, test_texts), model))
    assert tuple(row.kept for row in rows) == test_labels
    assert sum(not row.kept and not row.base_failed for row in rows) == 50


def test_handles_empty_input(spark, untrained):
    assert apply_quality_rules(documents(spark, []), untrained).isEmpty()
