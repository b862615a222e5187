import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from munipanel.llm import simhash, tasks
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, with_ids, prose

UINT64_MASK = 2**64 - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    majority = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return signed(sum(is_set << bit for bit, is_set in enumerate(majority)))


def brute_force_groups(fingerprints, max_distance):
    labels = {doc_id: doc_id for doc_id, _ in fingerprints}
    for (a, left), (b, right) in combinations(fingerprints, 2):
        if ((left ^ right) & UINT64_MASK).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, bits, labels[doc_id]) for doc_id, bits in fingerprints]


def make_clustered_fingerprints(count=500):
    """Generate fingerprints with a dense cluster, a long chain, random values and duplicates."""
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]

    def random_mask(bits, num_bits):
        return sum(1 << bit for bit in rng.sample(bits, num_bits))

    cluster = [
        centre ^ random_mask(range(0, 64, 3), rng.randint(0, 5))
        for _ in range(count // 3)
    ]
    two_byte_variants = [
        (centre ^ UINT64_MASK) ^ rng.getrandbits(12) for _ in range(60)
    ]
    for _ in range(40):
        chain.append(chain[-1] ^ random_mask(range(64), 2))
    random_values = [rng.getrandbits(64) for _ in range(count // 3)]
    values = [
        *cluster,
        *two_byte_variants,
        *chain,
        *random_values,
        *random_values[:20],
        0,
        1,
        UINT64_MASK,
    ]
    rng.shuffle(values)
    return with_ids(map(signed, values), -5)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d", prose(1)], ids=range(len(EDGE_CASE_TEXTS) + 2)
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint((text or "").encode()) == reference_fingerprint(text)


def test_count_filter_keeps_exactly_the_pairs_sharing_at_least_six_bytes(monkeypatch):
    monkeypatch.setattr(simhash, "_TALLIES_AT_ONCE", 500)
    fingerprints = np.unique([bits for _, bits in make_clustered_fingerprints()])
    cell_ids = np.zeros_like(fingerprints)
    byte_matrix = fingerprints.view(np.uint8).reshape(-1, 8)
    blocks = list(simhash.candidate_pairs(cell_ids, cell_ids, fingerprints, 2))
    pairs = [pair for block in blocks for pair in np.column_stack(block).tolist()]
    shared_bytes = (byte_matrix[:, None] == byte_matrix[None, :]).sum(axis=2)
    assert (
        len(blocks) > 1 and pairs == np.argwhere(np.triu(shared_bytes >= 6, 1)).tolist()
    )


@pytest.mark.parametrize("distance, cell_size", [(0, 512), (2, 512), (2, 6), (3, 60)])
def test_groups_match_brute_force(frame, monkeypatch, distance, cell_size):
    monkeypatch.setattr(simhash, "CELL_SIZE", cell_size)
    fingerprints = make_clustered_fingerprints()
    groups_df = simhash.group_fingerprints(
        frame(fingerprints, "doc_id long, fingerprint long"), distance
    )
    assert_rows_equal(groups_df, brute_force_groups(fingerprints, distance))


def test_groups_duplicates_near_duplicates_and_edge_case_texts(
    documents, no_broadcasts
):
    long_text = prose(1, 5000)
    rows = with_ids(
        [
            long_text + " one",
            long_text.upper(),
            long_text,
            *[prose(2)] * 9,
            prose(3),
            *EDGE_CASE_TEXTS,
        ]
    )
    expected = brute_force_groups(
        [(n, reference_fingerprint(text)) for n, text in rows], 2
    )
    assert [component for _, _, component in expected[:4]] == [0, 0, 0, 3]
    assert_rows_equal(simhash.near_duplicate_groups(documents(rows)), expected)


def test_deduplicate_keeps_one_row_per_group_with_duplicate_rows(documents):
    retained_rows = [
        (1, prose(1)),
        (3, prose(3)),
        (4, None),
        (None, prose(1)),
        (None, prose(9)),
    ]
    duplicate_rows = [(1, prose(1)), (2, prose(1)), (2, prose(1)), (5, " ")]
    assert_rows_equal(
        simhash.deduplicate_documents(documents(retained_rows + duplicate_rows)),
        documents(retained_rows),
    )


def test_handles_empty_input_and_rejects_invalid_settings(documents):
    assert simhash.deduplicate_documents(documents([])).isEmpty()
    for settings in ({"shingle_words": 0}, {"max_distance": 8}):
        with pytest.raises(ValueError):
            simhash.near_duplicate_groups(documents([]), **settings)


@given(st.text("aB \n\x0b\x1cé"), st.integers(1, 9))
def test_fingerprint_is_independent_of_chunk_size(text, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "STRETCH_BYTES", chunk_size)
        assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)
