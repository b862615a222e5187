from collections import Counter

import numpy as np
import pytest

from munipanel.llm import language
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, with_ids, prose

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_DOCS = [
    (seed, prose(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(8)
]


def reference_vector(text):
    def encode_letter(letter, shift):
        return np.roll(1.0 - 2 * np.unpackbits(language.letter_bits(letter)), 8 * shift)

    words = "".join(
        letter if letter.isalpha() else " " for letter in text.lower()
    ).split()
    padded = f" {' '.join(words)} "
    counts = Counter(padded[i : i + 3] for i in range(len(padded) - 2))
    return sum(
        (count / counts.total()) ** 0.5
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in counts.items()
    )


@pytest.fixture(scope="module")
def prototypes(documents):
    invalid_rows = [(90, None, "dd"), (91, "123", "dd"), (92, prose(0), None)]
    return language.learn_prototypes(
        documents(TRAINING_DOCS + invalid_rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize(
    "text", ["a", "Ab, ba! ab", "中文 😀 Straße\n42x", prose(1, 900, "bb")]
)
@pytest.mark.parametrize("stretch", [1, 7, 10_000])
def test_bit_packed_encoding_matches_reference_vector(text, stretch, monkeypatch):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", stretch)
    monkeypatch.setattr(language, "_TRIGRAMS_AT_ONCE", 50)
    encoder = language.Encoder()
    assert np.allclose(
        encoder.bundle(*encoder.trigrams(text)), reference_vector(text), atol=1e-4
    )


def test_prototype_is_normalized_sum_of_training_vectors(prototypes):
    assert set(prototypes) == set(SYLLABLES)
    vector_sum = sum(
        reference_vector(text) for _, text, lang in TRAINING_DOCS if lang == "bb"
    )
    assert np.allclose(
        prototypes["bb"], vector_sum / np.linalg.norm(vector_sum), atol=1e-5
    )


def test_classifies_unseen_texts_regardless_of_existing_label(documents, prototypes):
    expected = with_ids(list(SYLLABLES) * 10)
    docs = documents(
        [(n, prose(100 + n, 10, lang), "aa") for n, lang in expected], LABELLED_SCHEMA
    )
    assert_rows_equal(
        language.predict_language(docs, prototypes).select("doc_id", "lang_pred"),
        expected,
    )


def test_prediction_uses_full_text(documents, prototypes):
    docs = documents([(1, prose(1, 300, "aa") + prose(1, 30_000, "cc"))])
    assert language.predict_language(docs, prototypes).first().lang_pred == "cc"


def test_only_texts_without_letters_are_undetermined(documents, prototypes):
    predictions = language.predict_language(
        documents(with_ids(EDGE_CASE_TEXTS)), prototypes
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS)
    for doc_id, lang, score in predictions:
        has_letter = any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or ""))
        assert (
            lang in SYLLABLES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_ties_are_broken_alphabetically(documents, prototypes):
    tied_prototypes = {"zz": prototypes["aa"], "yy": prototypes["aa"]}
    assert (
        language.predict_language(documents([(1, prose(1))]), tied_prototypes)
        .first()
        .lang_pred
        == "yy"
    )


def test_filter_drops_documents_with_low_language_scores(documents, prototypes):
    valid_rows = [(1, prose(50)), (1, prose(50)), (None, prose(51, lang="cc"))]
    docs = documents([*valid_rows, (2, None), (3, "12 34"), (4, "完全 不同 的 文字")])
    assert_rows_equal(
        language.filter_by_language_score(docs, prototypes), documents(valid_rows)
    )


def test_empty_training_set_predicts_undetermined_and_keeps_all_rows(documents):
    empty_prototypes = language.learn_prototypes(documents([], LABELLED_SCHEMA))
    docs = documents([(1, "text")])
    assert_rows_equal(
        language.predict_language(docs, empty_prototypes), [(1, "und", 0.0)]
    )
    assert_rows_equal(language.filter_by_language_score(docs, empty_prototypes), docs)


def test_rejects_too_many_distinct_labels(documents, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="3 values"):
        language.learn_prototypes(documents(TRAINING_DOCS, LABELLED_SCHEMA))
