"""Toxicity classifier tests. Toxic texts are synthetic: neutral prose plus rude or invented words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from munipanel.llm import sparse_logistic, toxicity
from munipanel.llm.sparse_logistic import LinearModel, Presence
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, with_ids, prose

RUDE = ["idiot", "moron", "blorg"]
MENACING = ["zapyou", "krunch"]
LABEL_SCHEMA = "doc_id long, rude int, menacing int"
CATEGORIES = {
    "rude": "rude",
    "menacing": "menacing",
    "either": "rude + menacing",
}


def example(number):
    rng = random.Random(number)
    is_rude = rng.random() < 0.2
    is_menacing = rng.random() < 0.15
    toxic_words = [rng.choice(RUDE).upper()] * is_rude + [
        rng.choice(MENACING) + "!"
    ] * is_menacing
    return (
        number,
        " ".join([prose(number, 40), *toxic_words]),
        int(is_rude),
        int(is_menacing),
    )


def train(documents, frame, examples, extra_labels=(), **settings):
    docs_df = documents([row[:2] for row in examples])
    labels_df = frame(
        [(n, *labels) for n, _, *labels in examples] + list(extra_labels), LABEL_SCHEMA
    )
    categories = {name: F.expr(expression) for name, expression in CATEGORIES.items()}
    return toxicity.train_chain(docs_df, labels_df, categories, **settings)


@pytest.fixture(scope="module")
def chain(documents, frame):
    edge_cases = [(n, text, 0, None) for n, text in with_ids(EDGE_CASE_TEXTS, 900)]
    examples = [*map(example, range(300)), example(0), *edge_cases]
    return train(documents, frame, examples, [(None, 1, 1), (5000, 1, 1)])


def random_presence(num_rows=300, num_features=30):
    features = np.random.default_rng(0).random((num_rows, num_features)) < 0.1
    return features, Presence.of([np.nonzero(features)])


def test_fit_satisfies_optimality_conditions():
    features, presence = random_presence()
    labels = (features[:, 0] | features[:, 1]) ^ (np.arange(len(features)) % 25 == 0)
    empty_inputs = np.empty((len(features), 0))
    model = sparse_logistic.fit(presence, empty_inputs, labels.astype(float))
    residuals = model.probabilities(presence, empty_inputs) - labels
    assert {0, 1} <= set(model.weights) and min(model.weights.values()) > 0
    assert residuals.sum() == pytest.approx(0, abs=0.1)
    assert np.allclose(
        residuals @ features[:, list(model.weights)],
        -sparse_logistic.PENALTY,
        atol=0.05,
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    features, presence = random_presence()
    labels = features[:, 0].astype(float)
    folds = np.arange(300) % 3
    empty_inputs = np.empty((300, 0))
    flipped = np.where(folds == 0, 1 - labels, labels)
    before, after = (
        toxicity.predict_out_of_fold(presence, empty_inputs, y, folds)
        for y in (labels, flipped)
    )
    assert np.array_equal(before[folds == 0], after[folds == 0])
    assert not np.allclose(before[folds == 1], after[folds == 1])


def test_downstream_models_train_on_out_of_fold_probabilities():
    features, presence = random_presence()
    labels = np.column_stack(
        [features[:, :5].any(axis=1), features[:, :6].any(axis=1)]
    ).astype(float)
    folds = np.arange(300) % 3
    _, downstream_model = toxicity.fit_chain(presence, labels, folds)
    oof_probs = toxicity.predict_out_of_fold(
        presence, np.empty((300, 0)), labels[:, 0], folds
    )
    assert downstream_model == sparse_logistic.fit(
        presence, oof_probs[:, None], labels[:, 1]
    )
    assert downstream_model.slopes[0] > 3 and 5 in downstream_model.weights


def test_classifies_held_out_texts(documents, chain):
    held_out = [example(number) for number in range(1000, 1200)]
    scored_df = toxicity.classify(documents([row[:2] for row in held_out]), chain)
    expected = [(n, bool(a), bool(b), bool(a or b)) for n, _, a, b in held_out]
    assert_rows_equal(scored_df.select("doc_id", *CATEGORIES), expected)
    assert min(chain["either"].slopes) > 1
    assert (
        "Python" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("regexp_extract_all") == 1
    )


def test_flags_padded_toxic_text_but_not_edge_case_texts(documents, chain):
    padded_row = (None, prose(1, 30_000) + " moron")
    scored_df = toxicity.classify(
        documents([*with_ids(EDGE_CASE_TEXTS), padded_row, padded_row]), chain
    )
    expected = [*with_ids([False] * len(EDGE_CASE_TEXTS)), (None, True), (None, True)]
    assert_rows_equal(scored_df.select("doc_id", "either"), expected)


def test_downstream_model_uses_upstream_probabilities(spark, documents):
    feature = spark.range(1).select(F.hash(F.lit("bad"))).first()[0]
    models = {
        "a": LinearModel(-1.0, {feature: 3.0}, []),
        "b": LinearModel(-2.0, {}, [4.0]),
    }
    row = toxicity.classify(documents([(1, "Bad, bad.")]), models).first()
    assert row.a_probability == pytest.approx(1 / (1 + np.exp(-2)))
    assert row.b_probability == pytest.approx(
        1 / (1 + np.exp(2 - 4 * row.a_probability))
    )


def test_training_sample_respects_byte_limit(documents, frame, monkeypatch):
    sample_sizes, fit_chain = [], toxicity.fit_chain
    monkeypatch.setattr(
        toxicity,
        "fit_chain",
        lambda *args: sample_sizes.append(len(args[1])) or fit_chain(*args),
    )
    train(
        documents,
        frame,
        [*map(example, range(100))],
        sample_bytes=20 * toxicity.MIN_ROW_BYTES,
    )
    assert sample_sizes == [20]


def test_lexicon_refines_only_toxic_labels(frame):
    rows = [("You IDIOT.", 1), ("vile idiot", 1), ("blorg", 1), (None, 1)]
    rows += [("idiot", 0), ("a", None)]
    categories = toxicity.weak_labels_from_lexicon("toxic")
    assert list(categories) == ["insult", "contempt", "toxic"]
    actual = (
        frame(rows, "text string, toxic int").select(*categories.values()).collect()
    )
    assert actual == [
        (1, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
        (0, 0, 1),
        (0, 0, 0),
        (None,) * 3,
    ]


def test_empty_training_set_predicts_non_toxic(documents, frame):
    untrained_chain = train(documents, frame, [])
    assert toxicity.classify(documents([]), untrained_chain).isEmpty()
    assert (
        not toxicity.classify(documents([(1, "idiot")]), untrained_chain).first().either
    )
