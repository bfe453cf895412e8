"""Tests for the recurrent language model and corpus counts against reference implementations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, plan_of
from tests.llm.odd_corpus import create_docs_df, words_of
from tickbars.llm.lm_scoring import score_documents
from tickbars.llm.queries import document_likelihoods, read_table
from tickbars.llm.recurrent import END_UNIT, Network

SMALL_NETWORK = Network(hidden=5, classes=3, class_size=4, window=4)


def random_weights(rng: np.random.Generator) -> np.ndarray:
    return rng.normal(
        size=len(SMALL_NETWORK.initial_weights(np.ones(SMALL_NETWORK.n_units)))
    )


def reference_log_probs(flat_weights: np.ndarray, units: np.ndarray) -> np.ndarray:
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    w = SMALL_NETWORK.view(flat_weights)
    log_probs = []
    prev_unit = END_UNIT
    state = None
    for unit in units:
        state = np.zeros(SMALL_NETWORK.hidden) if prev_unit == END_UNIT else state
        input_proj = w.embedding[prev_unit] @ w.from_input
        state_proj = state @ w.from_state
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(unit, SMALL_NETWORK.class_size)
        class_prob = softmax(w.class_rows @ state + w.class_bias[:, 0])[class_id]
        member_prob = softmax(
            w.unit_rows[class_id] @ state + w.unit_bias[class_id, :, 0]
        )[member_id]
        log_probs.append(math.log(class_prob * member_prob))
        prev_unit = unit
    return np.array(log_probs)


def reference_unigram_scores(corpus: list[dict], is_held_out) -> pd.DataFrame:
    tokenized_docs = [[*words_of(row["text"]), None] for row in corpus]
    held_out_mask = [
        row["doc_id"] is None or is_held_out(row["doc_id"]) for row in corpus
    ]
    counts = Counter(
        token
        for doc, held_out in zip(tokenized_docs, held_out_mask)
        if not held_out
        for token in doc
    )
    smoothed_total = counts.total() + len(counts) + 1
    return pd.DataFrame(
        {
            "doc_id": pd.array([row["doc_id"] for row in corpus], "Int64"),
            "held_out": held_out_mask,
            "n_tokens": list(map(len, tokenized_docs)),
            "n_known": [
                sum(token in counts for token in doc) for doc in tokenized_docs
            ],
            "train_tokens": counts.total(),
            "base_score": [
                sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc)
                for doc in tokenized_docs
            ],
        }
    )


def test_hidden_state_persists_across_windows_and_resets_between_texts():
    rng = np.random.default_rng(0)
    lengths = [0, 0, 3_000, 1, *rng.integers(0, 9, 300)]
    units = np.concatenate(
        [[*rng.integers(1, SMALL_NETWORK.n_units, n), END_UNIT] for n in lengths]
    )
    flat_weights = random_weights(rng) / 2
    assert SMALL_NETWORK.log_probabilities(flat_weights, units) == pytest.approx(
        reference_log_probs(flat_weights, units)
    )


def test_gradient_matches_finite_differences():
    flat_weights = random_weights(np.random.default_rng(1))
    targets = np.array([[5, 11, END_UNIT, 2, 7, 7], [1, 4, 9, 9, 3, END_UNIT]], "u2")
    inputs = np.insert(targets[:, :-1], 0, END_UNIT, axis=1)
    gradient, _ = SMALL_NETWORK.gradient(
        flat_weights, inputs.T, targets.T, np.zeros((2, SMALL_NETWORK.hidden))
    )

    def loss(weights):
        return -np.mean(
            [reference_log_probs(weights, sequence) for sequence in targets]
        )

    numerical_gradient = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
        for step in np.eye(len(flat_weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_counts_are_exact_and_model_beats_baseline_on_held_out_texts(
    spark, corpus_dir, corpus
):
    actual = document_likelihoods(spark, corpus_dir).toArrow()
    expected = reference_unigram_scores(
        corpus, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert_same_table(actual.select(expected.columns), expected)
    scores = actual.to_pandas()
    assert np.isfinite(scores.score).all() and (scores.score < 0).all()
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


@pytest.mark.parametrize("least_held_out", [200, -100])
def test_counts_with_non_broadcast_words_or_no_training_data(
    spark, corpus_dir, corpus, least_held_out
):
    docs = read_table(spark, corpus_dir, "documents")
    held_out = F.col("doc_id") >= least_held_out
    actual = score_documents(
        docs, held_out, SMALL_NETWORK, rates=(), common_words=20
    ).toArrow()
    expected = reference_unigram_scores(corpus, lambda doc_id: doc_id >= least_held_out)
    assert_same_table(actual.select(expected.columns), expected)
    uniform_scores = np.log10(0.5) * np.array(actual["n_tokens"])
    untrained_scores = actual["base_score"] if least_held_out > 0 else uniform_scores
    assert np.allclose(actual["score"], untrained_scores, rtol=1e-3)


@pytest.mark.parametrize(
    "word, first_id", [("long" * 20, 0), ("untrained", 60)], ids=range(2)
)
def test_frequent_non_broadcast_word_is_salted(spark, early_salting, word, first_id):
    texts = [
        f"text {n} {word if first_id <= n < first_id + 30 else ''}" for n in range(90)
    ]
    scores_df = score_documents(
        create_docs_df(spark, texts), F.col("doc_id") >= 60, SMALL_NETWORK, rates=()
    )
    corpus = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    expected = reference_unigram_scores(corpus, lambda doc_id: doc_id >= 60)
    assert_same_table(scores_df.select(*expected.columns), expected)
    assert "_salt" in plan_of(scores_df)


def test_distributed_training_learns_word_order(spark):
    rng = random.Random(2)
    phrases = ["open the door", "close the window", "paint the wall"]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(400)]
    docs = create_docs_df(
        spark, ["open the door " * 20, "open the wall " * 20, *texts]
    ).repartition(3)
    scores_df = score_documents(docs, F.col("doc_id") < 2).where("held_out")
    seen_phrase, unseen_phrase = scores_df.orderBy("doc_id").collect()
    assert (
        seen_phrase.perplexity < 2
        and unseen_phrase.perplexity > 2 * seen_phrase.perplexity
    )
