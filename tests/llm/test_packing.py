import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from munipanel.llm import packing, tokens
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, with_ids, prose

WINDOW = 64


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def encode_texts(encoder, texts):
    return [*map(ids_of, encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist())]


def reference_tokenizer(vocabulary=packing.VOCABULARY):
    tokenizer = Tokenizer.from_file(str(tokens.vocabulary_path(vocabulary)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary", [packing.VOCABULARY, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 16)
    encoder = tokens.TextEncoder(vocabulary)
    tokenize = reference_tokenizer(vocabulary)
    assert encoder.by_words == (vocabulary == packing.VOCABULARY)
    assert encode_texts(encoder, EDGE_CASE_TEXTS[1:]) == [
        *map(tokenize, EDGE_CASE_TEXTS[1:])
    ]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.text(" \t\n\x0b\x1c\x85\xa0\0aJΣs'.1\u0301\u030c中") | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [*map(tokenize, texts)]

    assert_matches_reference()


@given(st.integers(1, 70), st.lists(st.integers(0, 69)))
def test_placement_selects_best_fit_window(window_size, raw_lengths):
    windows = packing.OpenWindows(window_size)
    used_tokens = defaultdict(int)
    for length in (raw_length % window_size + 1 for raw_length in raw_lengths):
        best_fit_offset = max(
            (used for used in used_tokens.values() if used + length <= window_size),
            default=0,
        )
        window_id, offset = windows.place(length)
        assert offset == used_tokens[window_id] == best_fit_offset
        used_tokens[window_id] += length


def test_sequences_contain_every_token_once_with_low_padding(documents, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_LANE", 200)
    rng = random.Random(0)
    tokenize = reference_tokenizer()
    texts = [prose(n, rng.randint(1, 40)) for n in range(500)] + EDGE_CASE_TEXTS
    texts += ["a " * (WINDOW - 1), "a " * WINDOW]
    chunks_df = packing.pack(documents(with_ids(texts)), WINDOW)
    sequences = packing.build_sequences(chunks_df, WINDOW, pad_id=7).collect()

    chunks_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, end = ids_of(sequence.ids), 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end and start not in chunks_by_doc[doc_id]
            end += length
            chunks_by_doc[doc_id][start] = ids[offset:end]
        assert end == sequence.n_tokens <= WINDOW and ids[end:] == [7] * (WINDOW - end)
    for doc_id, text in with_ids(texts):
        ids = [*tokenize(text), packing.END_ID]
        assert chunks_by_doc[doc_id] == {
            i: ids[i : i + WINDOW] for i in range(0, len(ids), WINDOW)
        }
    min_sequences = math.ceil(sum(sequence.n_tokens for sequence in sequences) / WINDOW)
    assert len(sequences) <= 1.02 * min_sequences


def test_packing_ties_duplicates_and_null_ids_is_independent_of_partitioning(documents):
    docs = documents(
        [*with_ids(["a b c"] * 30), (1, "a b c"), (None, "a"), (None, None)]
    )
    chunks = packing.pack(docs, 8).collect()
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == 33
    assert_rows_equal(packing.pack(docs.repartition(5), 8).collect(), chunks)


def test_duplicate_rows_are_distributed_across_lanes(documents, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_LANE", 50)
    chunks = packing.pack(documents([(1, "a b c")] * 400).repartition(8), 8).collect()
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == 400
    assert len({chunk.sequence_id % 8 for chunk in chunks}) > 2


def test_empty_input(documents):
    assert packing.build_sequences(packing.pack(documents([]))).isEmpty()
