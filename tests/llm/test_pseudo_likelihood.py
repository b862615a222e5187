import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from munipanel.llm import pseudo_likelihood as lm
from munipanel.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.texts import EDGE_CASE_TEXTS, with_ids, prose

MODEL_SHAPE = NetworkShape(radius=2, embedding=8, hidden=16, classes=4, class_size=8)


def bracketed(seed, phrases=300):
    """Generate synthetic text where predicting a middle word requires both left and right context."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(phrases)]
    return " ".join(f"left{a} middle{a}{b} right{b}" for a, b in pairs)


def counted(texts):
    return Counter(word for text in texts for word in (text or "").encode().split())


CORPUS = [*map(bracketed, range(120)), *EDGE_CASE_TEXTS[:-1], prose(1)]


@pytest.fixture(scope="module")
def model(documents):
    return lm.train(documents(with_ids(CORPUS)).coalesce(1), MODEL_SHAPE, epochs=2)


@pytest.fixture
def network():
    untrained = WindowNetwork.untrained(MODEL_SHAPE, np.ones(MODEL_SHAPE.tokens))
    return WindowNetwork(
        MODEL_SHAPE, np.random.default_rng(0).normal(0, 0.5, len(untrained.weights))
    )


def test_probabilities_sum_to_one(network):
    contexts = np.tile([3, 1, 4, 1], (MODEL_SHAPE.tokens, 1))
    total = np.exp(
        network.log_probabilities(contexts, np.arange(MODEL_SHAPE.tokens))
    ).sum()
    assert total == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(MODEL_SHAPE.tokens, size=(20, 4))
    targets = np.sort(rng.integers(MODEL_SHAPE.tokens, size=20))

    def loss(delta):
        return -WindowNetwork(MODEL_SHAPE, network.weights + delta).log_probabilities(
            contexts, targets
        )

    perturbations = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(delta) - loss(-delta)).sum() / 2e-6 for delta in perturbations
    ]
    assert np.allclose(
        network.gradient(contexts, targets), numerical_gradient, atol=1e-5
    )


def test_vocabulary_counts_all_words_in_corpus(documents):
    texts = [*map(prose, range(30)), *EDGE_CASE_TEXTS]
    counts = counted(texts)
    counts_df = lm.count_words(documents(with_ids(texts)), MODEL_SHAPE.tokens)
    vocabulary = lm.build_vocabulary(counts_df, MODEL_SHAPE.tokens)
    assert (
        vocabulary.words.to_pylist()
        == sorted(counts, key=lambda w: (-counts[w], w))[:24]
    )
    ids = vocabulary.ids(pa.array(list(counts)))
    assert (
        vocabulary.counts.tolist()
        == np.bincount(ids, [*counts.values()], MODEL_SHAPE.tokens).tolist()
    )
    assert sorted((bytes(row.word), row.n) for row in counts_df.collect()) == sorted(
        counts.items()
    )


@pytest.mark.parametrize("hot_bytes", [0, 450, 2**20])
def test_score_sums_log_probabilities_of_individually_masked_tokens(
    documents, model, monkeypatch, hot_bytes
):
    monkeypatch.setattr(lm, "HOT_WORD_BYTES", hot_bytes)
    counts = counted(CORPUS)
    rows = [
        *with_ids([*EDGE_CASE_TEXTS[:-1], bracketed(500, 800), prose(7)]),
        (3, "one"),
    ]
    scores = lm.score(documents(rows), model).collect()
    assert sorted(row.doc_id for row in scores) == sorted(doc_id for doc_id, _ in rows)
    for doc_id, n_tokens, log_likelihood, perplexity in scores:
        words = (rows[doc_id][1] or "").encode().split()
        ids = model.vocabulary.ids(pa.array(words, pa.binary()))
        padded = np.pad(ids, 2, constant_values=MODEL_SHAPE.tokens - 1)
        in_bucket_probs = [counts[word] or 1 for word in words] / np.maximum(
            model.vocabulary.counts[ids], 1
        )
        expected = np.log(in_bucket_probs).sum() + sum(
            model.network.log_probabilities(
                padded[[[i, i + 1, i + 3, i + 4]]], ids[[i]]
            )[0]
            for i in range(len(ids))
        )
        assert (n_tokens, log_likelihood) == (
            len(words),
            pytest.approx(expected, rel=1e-4),
        )
        assert perplexity == (
            pytest.approx(np.exp(-log_likelihood / n_tokens)) if words else None
        )


@pytest.mark.parametrize("hot_bytes", [0, 2**20])
def test_words_in_same_bucket_are_scored_by_frequency(
    documents, monkeypatch, hot_bytes
):
    monkeypatch.setattr(lm, "HOT_WORD_BYTES", hot_bytes, raising=False)
    # Synthetic data: a word and a garbled word with the same suffix, both too rare for their own ID.
    common_words = " ".join(f"w{i}" for i in range(30))
    model = lm.train(
        documents(with_ids([*[common_words] * 50, "shor " * 40, "qzxjkor"])),
        MODEL_SHAPE,
    )
    rows = [(None, f"w1 {word} w2 {word}") for word in ("shor", "shor", "qzxjkor")]
    garbled_score, *word_scores = sorted(
        row[2] for row in lm.score(documents(rows), model).collect()
    )
    assert word_scores == pytest.approx([garbled_score + 2 * np.log(40)] * 2, abs=1e-4)


def test_epoch_trains_on_every_token_once(documents, monkeypatch):
    targets = []
    original_gradient = WindowNetwork.gradient

    def gradient_spy(network, contexts, batch_targets):
        targets.extend(batch_targets)
        return original_gradient(network, contexts, batch_targets)

    monkeypatch.setattr(WindowNetwork, "gradient", gradient_spy)
    monkeypatch.setattr(
        lm, "sum_vectors", lambda df, task: task(df.toArrow().to_batches())
    )
    model = lm.train(
        documents(with_ids([*map(prose, range(9)), "one", None])), MODEL_SHAPE
    )
    assert (
        np.bincount(targets, minlength=MODEL_SHAPE.tokens).tolist()
        == model.vocabulary.counts.tolist()
    )


def test_shuffling_held_out_text_increases_perplexity(documents, model):
    words = bracketed(501).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        EDGE_CASE_TEXTS[-1],
    ]
    ordered, shuffled, long_doc = sorted(
        lm.score(documents(with_ids(texts)), model).collect()
    )
    # One-sided context alone would give a perplexity of 9 ** (1 / 3), about 2.08.
    assert ordered.pseudo_perplexity < 1.8 and shuffled.pseudo_perplexity > 15
    assert long_doc.n_tokens == 70_000


def test_model_trained_on_empty_corpus_can_score(documents):
    untrained = lm.train(documents([]), MODEL_SHAPE)
    assert lm.score(documents([]), untrained).isEmpty()
    scored = lm.score(documents([(None, "a b")]), untrained).first()
    assert scored.doc_id is None and scored.pseudo_perplexity == pytest.approx(
        MODEL_SHAPE.tokens
    )
