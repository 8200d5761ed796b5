"""Tests for the language and toxicity classifiers: gradient checks and predictions on synthetic text."""

import random
from dataclasses import astuple

import numpy as np
import pytest

from floorledger.llm import text_cnn, toxicity
from floorledger.llm.byte_gru import PADDING, ByteGru, split_into_windows
from floorledger.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from floorledger.llm.text_cnn import TextCnn, hashed_words, init_cnn
from floorledger.llm.toxicity import (
    calibrated_threshold,
    fit_toxicity_model,
    score_toxicity,
)
from floorledger.llm.training import collect_training_sample
from tests.llm.support import make_documents_df, generate_text, table
from tests.support import to_multiset

# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "aa": ("kat", "lom", "sin"),
    "bb": ("tak", "mol", "nis"),
    "cc": ("жи", "ду", "фа"),
}
TOXIC_WORDS = {"aa": "grumble", "bb": "snorfle", "cc": "бяка"}
LABELLED_SCHEMA = "doc_id long, text string, lang string, toxic int"


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    return generate_text(random.Random(seed), num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for doc_id in range(450):
        language = list(SYLLABLES)[doc_id % 3]
        toxic = int(doc_id % 7 == 0)
        rows.append(
            (
                doc_id,
                f"{generate_language_text(language, 30, doc_id + 1)} {TOXIC_WORDS[language] * toxic}",
                language,
                toxic,
            )
        )
    edge_case_rows = [
        rows[0],
        (None, "x", "zz", 1),
        (900, None, "zz", 1),
        (901, "", "zz", 1),
        (902, "x", None, None),
    ]
    return table(spark, LABELLED_SCHEMA, rows + edge_case_rows)


def estimate_directional_derivative(
    loss_fn, weights: np.ndarray, direction: np.ndarray
) -> float:
    weights += 1e-6 * direction
    loss_plus = loss_fn()
    weights -= 2e-6 * direction
    loss_minus = loss_fn()
    weights += 1e-6 * direction
    return (loss_plus - loss_minus) / 2e-6


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(4, 3, rng).weights)
    )
    windows, labels = split_into_windows([b"seven b", b"ab", b"abc"], 5)

    def compute_loss():
        probabilities = network.probabilities(windows)[
            :, labels, np.arange(len(windows))
        ]
        return -np.log(probabilities[windows.T != PADDING]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        direction = rng.normal(size=weights.shape)
        assert (gradient * direction).sum() == pytest.approx(
            estimate_directional_derivative(compute_loss, weights, direction), rel=1e-4
        )


def test_cnn_gradients_match_finite_differences_across_chunks(monkeypatch):
    rng = np.random.default_rng(1)
    word_hashes = hashed_words("one two three four five six seven")
    buckets, *initial_weights = astuple(
        init_cnn([word_hashes] * 2, np.array([0, 1]), (1, 2, 3), 4, rng)
    )
    network = TextCnn(buckets, *(weights.astype(float) for weights in initial_weights))
    network.filter_bias[:] = 0.1
    unchunked_logit = network.logit(word_hashes)
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 2)
    dense_grads, embedding_indices, sparse_grads = network.gradients(
        network.rows(word_hashes), 1
    )
    np.add.at(
        embedding_grads := np.zeros_like(network.embeddings),
        embedding_indices,
        sparse_grads[None],
    )

    assert network.logit(word_hashes) == pytest.approx(unchunked_logit)
    for weights, gradient in zip(
        [*network.dense_weights, network.embeddings], [*dense_grads, embedding_grads]
    ):
        direction = rng.normal(size=weights.shape) * (
            network.mask if weights is network.filters else 1
        )
        expected = estimate_directional_derivative(
            lambda: np.log1p(np.exp(-network.logit(word_hashes))), weights, direction
        )
        assert (gradient * direction).sum() == pytest.approx(expected, rel=1e-4)


def test_language_id_uses_full_text_and_ignores_other_columns(spark, labelled):
    model = fit_language_model(labelled, steps=80)
    mixed_text = (
        f"{generate_language_text('aa', 10_000)} {generate_language_text('bb', 30_000)}"
    )
    cases = [
        (1, generate_language_text("aa", 9), "aa"),
        *[(2, generate_language_text("bb", 9).upper(), "bb")] * 2,
        (None, "жи", "cc"),
        (3, mixed_text, "bb"),
    ]
    cases += [(4, None, "und"), (5, "", "und"), (6, "12 + 🎲", "und")]
    docs_df = make_documents_df(spark, [case[:2] for case in cases]).selectExpr(
        "*", "'cc' AS lang"
    )

    predictions = identify_languages(docs_df, model).collect()
    assert model.languages == list(SYLLABLES)
    assert [row[:2] for row in predictions] == [
        (doc_id, language) for doc_id, _, language in cases
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    assert predictions[4].agreement == pytest.approx(0.75, abs=0.03)
    filtered_df = filter_by_language(docs_df, model, min_score=0.85, languages=["bb"])
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df.select("doc_id")
    ) == to_multiset([(2,), (2,)])


def test_detects_single_toxic_word_at_any_position_with_per_language_threshold(
    spark, labelled
):
    model = fit_toxicity_model(labelled, labelled, steps=60)
    long_text = generate_language_text("aa", 40_000)
    cases = [
        (1, f"{long_text} GRUMBLE!", 1, "aa"),
        (2, long_text, 0, "aa"),
        *[(3, f"snorfle {generate_language_text('bb', 9)}", 1, "bb")] * 2,
    ]
    cases += [
        (None, f"{generate_language_text('cc', 9)}, Бяка", 1, "cc"),
        (4, None, 0, None),
        (5, "", 0, None),
        (6, "?!", 0, None),
    ]

    docs_df = make_documents_df(spark, [case[:2] for case in cases]).selectExpr(
        "*", "1 AS toxic"
    )
    predictions = score_toxicity(docs_df, model).collect()
    assert [(row.doc_id, row.predicted, row.threshold_lang) for row in predictions] == [
        (doc_id, *expected) for doc_id, _, *expected in cases
    ]
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and model.thresholds.keys() == SYLLABLES.keys()
    )


def test_threshold_calibration_accounts_for_all_held_out_labels(
    spark, shuffling, monkeypatch
):
    rows, train_sizes, weight_sums = [], [], []
    for doc_id in range(3_000):
        language = "cc" if doc_id % 30 == 0 else "aa"
        toxic = int(doc_id % 7 == 0)
        rows.append(
            (
                doc_id,
                f"{generate_language_text(language, 30, doc_id)} {TOXIC_WORDS[language] * toxic}",
                language,
                toxic,
            )
        )

    def train_spy(network, texts, *args):
        train_sizes.append(len(texts))
        text_cnn.train_cnn(network, texts, *args)

    def calibrate_spy(logits, labels, weights):
        weight_sums.append(weights.sum())
        return calibrated_threshold(logits, labels, weights)

    def fit_thresholds(session):
        labelled_df = table(session, LABELLED_SCHEMA, rows)
        return fit_toxicity_model(
            labelled_df, labelled_df.union(labelled_df), max_rows=150, steps=20
        ).thresholds

    monkeypatch.setattr(toxicity, "train_cnn", train_spy)
    monkeypatch.setattr(toxicity, "calibrated_threshold", calibrate_spy)
    thresholds = fit_thresholds(spark)
    assert sum(weight_sums) == pytest.approx(len(rows) - train_sizes[0])
    assert thresholds.keys() == {"aa", "cc"} and 85 < min(weight_sums) < 105
    assert fit_thresholds(shuffling) == thresholds


def test_calibrated_threshold_separates_classes():
    labels = np.arange(400) % 2
    assert calibrated_threshold(1 + 4.0 * labels, labels) == pytest.approx(3, abs=0.2)
    assert calibrated_threshold(np.array([-9.0]), np.array([0])) == 0


def test_calibrated_threshold_rises_when_negative_class_is_upweighted():
    labels = np.arange(2_000) % 2
    logits = np.random.default_rng(1).normal(2.0 * labels - 1)
    assert (
        calibrated_threshold(logits, labels, np.where(labels, 0.1, 1.9))
        > calibrated_threshold(logits, labels) + 1
    )


def test_sample_is_proportional_to_sqrt_class_size_regardless_of_partitioning(
    spark, shuffling
):
    def collect_sample(session, num_partitions):
        df = session.range(0, 40_400, 1, num_partitions).selectExpr(
            "id AS doc_id", "'x' AS text", "id < 400 AS rare"
        )
        return collect_training_sample(
            df, df, "rare", max_rows=1_100, max_bytes=1 << 20
        )

    sample = collect_sample(spark, 1)
    assert len(sample) == 1_100 and sample == collect_sample(shuffling, 5)
    assert {(row.rare, row.class_rows) for row in sample} == {
        (True, 400),
        (False, 40_000),
    }
    assert sum(row.rare for row in sample) == pytest.approx(100, abs=25)


def test_learns_rare_language_from_small_sample(spark):
    languages = ["cc" if doc_id % 2_000 == 7 else "aa" for doc_id in range(20_000)]
    rows = [
        (doc_id, generate_language_text(language, 12, doc_id), language, 0)
        for doc_id, language in enumerate(languages)
    ]
    model = fit_language_model(
        table(spark, LABELLED_SCHEMA, rows), max_rows=200, steps=40
    )
    assert [
        prediction[0]
        for prediction in model.predict(
            [
                generate_language_text("aa", 9).encode(),
                generate_language_text("cc", 9).encode(),
            ]
        )
    ] == ["aa", "cc"]


def test_training_respects_sample_limits_and_handles_empty_sample(spark, labelled):
    assert len(fit_language_model(labelled, max_rows=1, steps=1).languages) == 1
    docs_df = make_documents_df(spark, [(1, "text"), (2, "123")])
    untrained_model = fit_language_model(labelled, max_bytes=20)
    assert to_multiset(identify_languages(docs_df, untrained_model)) == to_multiset(
        [(1, "und", 0, 0), (2, "und", 0, 0)]
    )
    assert to_multiset(
        filter_by_language(docs_df, untrained_model).select("doc_id")
    ) == to_multiset([(1,)])
    assert (
        score_toxicity(docs_df, fit_toxicity_model(labelled, labelled.limit(0)))
        .filter("score < 0.1")
        .count()
        == 2
    )
